"""Feature tables: model inputs as plain columns, one row per event."""
