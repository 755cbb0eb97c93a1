"""Numerical implementation, serialization and scoring for the two classifier types."""
