"""A PySpark sales and marketing warehouse that builds cleaned tables and reports from raw feeds."""

__version__ = "0.1.0"
