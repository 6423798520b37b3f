"""Order analytics on Spark: load a shop's flat exports into nested documents and report on them."""

__version__ = "0.1.0"
