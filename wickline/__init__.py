"""Spark pipelines that build candles and market analytics from trades."""

__version__ = "0.2.0"
