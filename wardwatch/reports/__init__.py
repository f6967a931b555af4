"""Batch reports on events and on saved predictions."""
