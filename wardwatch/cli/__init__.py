"""Command-line interface. Each job function's signature defines its arguments, and its docstring is the help text."""
