"""Change data capture on Spark: publish row changes, load a replica, read and audit it."""

__version__ = "0.1.0"
