"""Wiki dump ingestion, database loading and load analytics on Apache Spark."""

__version__ = "0.1.0"
