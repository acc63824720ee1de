"""A flight on-time performance data warehouse and analytics library built on Spark."""

__version__ = "0.1.0"
