"""Approximate aggregates with known error, for when exact counts or rankings are too expensive."""
