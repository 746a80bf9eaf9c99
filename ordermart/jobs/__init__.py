"""Batch jobs that load and maintain stored tables. Each job is safe to rerun after an interruption."""
