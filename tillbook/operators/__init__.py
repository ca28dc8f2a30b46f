"""DataFrame operators that stay parallel when keys or values are heavily skewed."""
