"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are kept on shared storage, never in executor memory or on executor disks, so
losing an executor only requires retrying the tasks that it was running.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hitmill.sources.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_NAME = f"hitmill_{uuid4().hex[:12]}"
_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hitmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory."""
    return f"{_get_run_dir(spark)}/{prefix}-{uuid4().hex[:12]}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in this run's scratch directory and return its name."""
    name = f"{_RUN_NAME}_{uuid4().hex[:12]}"
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :location",
        {"name": name, "location": make_scratch_path(spark, "database")},
    )
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    Use this for results reused across branches or loop iterations. Unlike a checkpoint, the table
    is columnar and has accurate size statistics, so Spark broadcasts it only if it really is small.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "table")
    _temporary_paths.get([]).append(path)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        Location.of(table.sparkSession, _table_paths.pop(table)).remove()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized within the block on exit."""
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            Location.of(spark, path).remove()


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving its row order and isolating it from later source changes."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def cleanup_workspace(spark: SparkSession) -> None:
    """Delete this run's scratch databases and tables, invalidating DataFrames that read them."""
    if not spark.sparkContext.getCheckpointDir():
        return
    for database in spark.catalog.listDatabases(f"{_RUN_NAME}_*"):
        spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": database.name})
    Location.of(spark, _get_run_dir(spark)).remove()


def _get_run_dir(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{_RUN_NAME}"
