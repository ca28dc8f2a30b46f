"""The star schema: customers, products and order lines derived from the flat sales table."""
