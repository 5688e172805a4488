"""Data sources and sinks: the change log, the data lake, the marts and databases."""
