"""Continuous ingest and upkeep of current readings and daily means."""
