"""Spark jobs to generate, validate, transfer and report on an online shop's order data."""

__version__ = "0.1.0"
