"""A Spark data lake, serving marts and analytics for a film and television catalog."""

__version__ = "0.1.0"
