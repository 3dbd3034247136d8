"""Movie rating analytics and recommendation on Apache Spark."""

__version__ = "0.2.0"
