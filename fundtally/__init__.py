"""Load fund position files, reconcile their prices and rank the funds, on Apache Spark."""

__version__ = "0.1.0"
