"""Data-parallel training. Examples stay on the executors; only weights and aggregated sums are transferred."""
