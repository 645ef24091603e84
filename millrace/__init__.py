"""Spark jobs for geo-tagged posts, movie ratings, taxi trip graphs and storage logs."""

__version__ = "0.1.0"
