"""Tillhouse: a retail data warehouse built from an ERP system's feeds with Apache Spark."""

__version__ = "0.1.0"
