"""PySpark jobs for a sales and hire warehouse, a transit access study and a corpus pipeline."""

__version__ = "0.1.0"
