"""Tallyhouse: load, validate and report on a sales warehouse with Spark."""

__version__ = "0.1.0"
