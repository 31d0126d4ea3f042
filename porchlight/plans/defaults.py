"""Default arguments for the predefined queries. They match the sample data, which ends on 10 March 2024."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from porchlight.functions.tokens import TokenCipher
from porchlight.sources.scratch import new_scratch_path
from porchlight.sources.store import Store

# Dummy key for the sample data. It is not secure; pass your own cipher for real logs.
SAMPLE_CIPHER = TokenCipher(b"made-up-key-0001", b"made-up-iv-00001")

TODAY = date(2024, 3, 10)
YESTERDAY = date(2024, 3, 9)
SAVED_WATERMARK = datetime(2024, 3, 1)
RUN_START = datetime(2024, 3, 11)


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the shared checkpoint directory, for queries that run a job and return its output."""
    return Store(spark, new_scratch_path(spark, label))
