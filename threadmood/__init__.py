"""Sentiment analytics for discussion-forum archives, on Apache Spark."""

__version__ = "0.1.0"
