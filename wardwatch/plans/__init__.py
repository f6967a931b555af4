"""Multi-step jobs that write their results: dashboard, exploration, quality gate, backfill and daily run."""
