"""A retail order warehouse on Apache Spark: from CSV exports to a star schema and its reports."""

__version__ = "0.1.0"
