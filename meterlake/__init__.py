"""Utility meter analytics on Apache Spark."""

from meterlake.rules import Rules

__all__ = ["Rules"]
