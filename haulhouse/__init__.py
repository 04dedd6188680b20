"""Haulhouse: a PySpark pipeline that loads daily freight CSV feeds into an audited star schema."""

__version__ = "0.1.0"
