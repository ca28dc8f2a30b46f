"""Tillbook: retail sales analytics on Apache Spark, from CSV exports to customer reports."""

__version__ = "0.1.0"
