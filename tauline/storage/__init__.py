"""Persistence of results, models, checkpoints and intermediate tables on shared storage."""
