"""Composed jobs: the full load, incremental loads, daily steps and report queries."""
