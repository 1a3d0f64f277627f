"""Readers with fixed schemas, and writers for published and versioned tables."""
