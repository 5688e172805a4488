import pytest


@pytest.fixture
def tiny_batches(setting):
    """Use small Arrow batches to catch code that assumes all rows arrive in one batch."""
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
