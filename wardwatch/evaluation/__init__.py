"""Model evaluation metrics, computed from score tables for multiple models at once."""
