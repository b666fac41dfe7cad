import pytest

from stationlake.session import settings


@pytest.fixture(autouse=True, scope="package")
def tiny_batches(spark):
    """Reduce the Arrow batch size so that even small groups span multiple batches."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        yield
