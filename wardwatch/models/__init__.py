"""Training, tuning, persistence and scoring for the risk and anomaly models, using Spark ML."""
