"""wardflow: Spark jobs that extract, profile and audit hospital patient and billing data."""

__version__ = "0.1.0"
