"""Helpers for building small DataFrames and comparing results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from porchlight.plans.sql import statement
from porchlight.session import changed_settings
from porchlight.sources.tables import SCHEMAS, load_folder_tables
from tests.model import ReferenceModel


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys are null), given a DDL schema or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark, schema: str, rows=()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 8) if isinstance(value, float) else value


def to_row_multiset(result) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of plain tuples."""
    rows = result.toArrow().to_pylist() if isinstance(result, DataFrame) else result
    return Counter(map(_normalize_value, rows))


def assert_rows_equal(actual, expected) -> None:
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    unexpected = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    mismatch_count = len(unexpected) + len(missing)
    assert (
        not mismatch_count
    ), f"{len(unexpected)} surplus: {unexpected[:3]} ...; {len(missing)} missing: {missing[:3]} ..."


def assert_expression_cases(
    spark, expression, cases: dict, input_type: str = "string"
) -> None:
    """Assert that an expression over the column ``given`` maps each key of ``cases`` to its value."""
    assert_rows_equal(
        make_df(spark, f"given {input_type}", zip(cases))
        .select("given", expression)
        .collect(),
        cases.items(),
    )


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each of a local session's shuffle files."""
    sizes = {}
    for folder in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(folder).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


@contextmanager
def traffic(spark) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the shuffle and output metrics of the stages run in the block."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = context.dagScheduler().nextJobId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().nextJobId()),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        # Stage info may be missing: Spark evicts skipped stages from its status store first.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled_rows=stage.shuffleWriteRecords(),
                shuffled_bytes=stage.shuffleWriteBytes(),
                written_bytes=stage.outputBytes(),
            )


def session_time_zone(spark, zone: str):
    return changed_settings(spark, {"spark.sql.session.timeZone": zone})


class SampleDataset:
    """A directory of input tables, exposed to DuckDB and the reference model."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self.tables = load_folder_tables(spark, self.folder)
        self.database = duckdb.connect()
        for name in SCHEMAS:
            if (path := Path(folder, f"{name}.parquet")).exists():
                self.database.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)

    def rows(self, name: str) -> list[tuple]:
        """Run one of the library's SQL statements in DuckDB and return its rows."""
        return self.database.sql(statement(name)).fetchall()

    @cached_property
    def world(self) -> ReferenceModel:
        return ReferenceModel(self)

    def run(self, query) -> pa.Table:
        """Run a predefined query on these tables and collect the result as an Arrow table."""
        return query(self.spark, self.folder).toArrow()

    def assert_matches(self, actual: pa.Table, sql: str) -> None:
        """Assert that ``actual`` has the same columns, types and rows as the result of ``sql``."""
        expected = self.database.sql(sql)
        assert actual.column_names == expected.columns
        assert self.database.from_arrow(actual).types == expected.types
        assert_rows_equal(actual.to_pylist(), expected.fetchall())
