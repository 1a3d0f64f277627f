"""Whole jobs composed from the operators: backfill, refresh, rebuild and replay."""
