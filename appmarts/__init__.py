"""Product-analytics marts for mobile apps, built on PySpark."""

__version__ = "0.2.0"
