"""A Spark warehouse for insurance policy events: ingest, validation, star schema and analytics."""

__version__ = "0.1.0"
