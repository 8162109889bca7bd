"""Store assortments and member similarity for retail data, on PySpark."""

__version__ = "0.1.0"
