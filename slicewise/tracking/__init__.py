"""Run tracking and model versioning, backed by files in shared storage."""
