"""Data quality: profiling, key and deduplication audits, and row validation."""
