"""A PySpark warehouse for airport weather reports, from CSV ingestion to an imputed fact table and reporting."""

__version__ = "0.1.0"
