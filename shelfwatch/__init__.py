"""Book-rating analytics, recommenders and phishing-site classifiers on Apache Spark."""

__version__ = "0.2.0"
