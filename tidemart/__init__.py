"""Website session analytics on Spark: from a CDC log to a date-partitioned lake to daily marts."""

__version__ = "0.1.0"
