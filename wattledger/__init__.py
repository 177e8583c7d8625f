"""A lakehouse for 15-minute electricity meter readings, built on PySpark."""

__version__ = "0.1.0"
