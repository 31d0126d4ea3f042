"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from porchlight.sources.files import NO_SUCCESS_FILE_OPTIONS, Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)
_retained_row_count: ContextVar[int] = ContextVar("scratch_held_rows", default=0)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory.

    If none is configured, fall back to a directory in the warehouse, which must be accessible to all executors.
    """
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if not sc.master.startswith("local") and urlsplit(warehouse_dir).scheme in (
        "",
        "file",
    ):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(f"{warehouse_dir}/porchlight-scratch")
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so that iterative algorithms can truncate their lineage."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created within this context when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory.

    Paths created outside a :func:`scratch_scope` are not cleaned up, so results can be read later.
    """
    folder = Folder(spark, get_checkpoint_dir(spark))
    name = folder.new_name(f"{label}-")
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.discard, name)
    return folder / name


@contextmanager
def holding_up_to(rows: int) -> Iterator[None]:
    """Let :func:`materialize` keep results of up to ``rows`` rows in memory, similar to Spark's broadcast threshold."""
    token = _retained_row_count.set(rows)
    try:
        yield
    finally:
        _retained_row_count.reset(token)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute a DataFrame once for reuse.

    Reading it back from Parquet truncates the lineage, allows column pruning and gives the optimizer accurate size
    statistics, so it is broadcast only when small. ``options`` are passed to the writer.
    """
    spark = rows.sparkSession
    if (max_rows := _retained_row_count.get()) and (
        java_rows := rows._jdf.takeAsList(max_rows + 1)
    ).size() <= max_rows:
        return DataFrame(
            spark._jsparkSession.createDataFrame(java_rows, rows._jdf.schema()), spark
        )
    path = new_scratch_path(spark, "rows")
    rows.write.save(path, "parquet", **NO_SUCCESS_FILE_OPTIONS, **options)
    return spark.read.schema(rows.schema).parquet(path)
