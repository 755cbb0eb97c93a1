"""Batch jobs that read input paths and write output tables. Each is safe to rerun after an interruption."""
