"""Card behaviour profiles, business-use classification and explanations on Apache Spark."""

__version__ = "0.1.0"
