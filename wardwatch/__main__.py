"""CLI entry point. Run ``python -m wardwatch`` or pass this file to ``spark-submit``."""

from wardwatch.cli.main import main

if __name__ == "__main__":
    main()
