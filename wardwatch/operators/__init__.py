"""Skew-resistant DataFrame operators that stay distributed when one key holds a large fraction of the rows."""
