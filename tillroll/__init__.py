"""Order and clickstream analytics for a web shop, on PySpark."""

__version__ = "0.1.0"
