"""Spark pipelines to clean food data, train a nutrition-grade classifier, score foods and monitor the results."""

__version__ = "0.1.0"
