"""Collect, store, monitor and analyse five-minute market prices with Apache Spark."""

__version__ = "0.1.0"
