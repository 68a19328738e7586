"""Hospital activity reporting and table replication on Apache Spark."""

__version__ = "0.1.0"
