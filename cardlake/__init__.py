"""Cardlake: a bronze, silver and gold lakehouse for card transactions, built on Spark."""

__version__ = "0.2.0"
