"""Customer, order line, product, region and time-based reports built on a ``SalesModel``."""
