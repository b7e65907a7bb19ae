"""Intermediate tables that several Spark jobs read."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Folders to remove at the end of the running ``temporary_tables`` block.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)

#: Rows of a large table that a task takes from a shuffle, about.
ROWS_PER_TASK = 1_000_000
#: Rows that a task reads in each round of a fit, at most about.
ROWS_PER_ROUND = 100_000


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the session names for intermediate tables.

    A local session that names none gets a new temporary folder, which all of
    its tasks can read.  On a cluster such a folder would be unreadable to the
    other machines, so there RuntimeError is raised.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "name a shared folder first: spark.checkpoint.dir, or spark.sparkContext.setCheckpointDir(path)"
            )
        folder = tempfile.mkdtemp(prefix="run-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not used before, under the shared folder."""
    return f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for an intermediate table, removed by the ``temporary_tables`` block around it."""
    path = new_folder(spark, name)
    made = _made.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession):
    """Remove the intermediate tables of the jobs in this block when it ends.

    Results are lazy and read those tables, so write or collect them inside
    the block.  Tables that jobs write as their output stay, and so does all
    that was there before.  Without a block, intermediate tables are kept.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def written(df: DataFrame, name: str, folder: str | None = None, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table.

    Later jobs read the files instead of repeating the work, and a lost
    executor costs nothing.  ``folder`` defaults to a new one under the
    session's shared folder; a given folder is overwritten.
    """
    spark = df.sparkSession
    path = folder or scratch_folder(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def reused(df: DataFrame):
    """Keep ``df`` in memory and on local disk while several jobs read it.

    A lost executor's blocks are recomputed from the lineage, so this only
    saves work; it never changes results.  Released on exit.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def in_small_parts(table: DataFrame) -> DataFrame:
    """``table``, dealt anew where its tasks would read more than ``ROWS_PER_ROUND`` rows each.

    Files of few distinct values are small, so Spark packs very many rows into
    one task, which then take far more room in memory.
    """
    parts = table.count() // ROWS_PER_ROUND + 1
    return table.repartition(parts) if parts > table.rdd.getNumPartitions() else table


@contextmanager
def enough_partitions(table: DataFrame):
    """Let the shuffles of jobs that start in this block give each task at most ``ROWS_PER_TASK`` rows of ``table``.

    The session's own number of partitions is the least, and holds again after
    the block; without this, the share of each task would grow with the table.
    """
    conf, name = table.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, str(max(int(before), table.count() // ROWS_PER_TASK + 1)))
    try:
        yield
    finally:
        conf.set(name, before)


def frozen(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint, so that recomputation never changes it.

    Needed when later jobs depend on how rows were placed in partitions (a
    range partitioner samples its bounds each time it runs).
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


class SideOutputs:
    """Where a job writes the tables it produces besides its result.

    ``output_dir`` when given, else a new folder under the session's shared
    folder; on a cluster with neither, the constructor raises RuntimeError.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str):
        self.folder = output_dir.rstrip("/") if output_dir else new_folder(spark, job)

    def write(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write table ``name`` and return the written table."""
        return written(df, name, f"{self.folder}/{name}", partition_by)
