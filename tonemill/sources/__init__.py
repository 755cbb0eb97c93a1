"""Readers for raw files and stored tables, and the output tables that jobs write."""
