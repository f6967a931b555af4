"""Streaming jobs.

Each ``start_...`` function takes a message stream and returns the running query. If the trigger interval ``every`` is
set (e.g. ``"10 seconds"``), the query runs until stopped; otherwise it processes the available data and terminates.
The checkpoint is stored in the output directory, so a restart with the same directory resumes without losing or
duplicating messages.
"""
