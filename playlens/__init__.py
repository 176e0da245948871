"""Review analytics and game recommendation on Apache Spark."""

__version__ = "0.1.0"
