"""A keyed table kept up to date by micro-batches, on plain Parquet.

Each batch writes its changed rows into its own folder named by the batch ID, replacing
that folder if the batch is delivered again, so replays are idempotent. The current table
is the newest version of each key. A table format with ``MERGE`` (where available) does
the same in place.

:func:`compact` merges the versions so far into one beside the table. From then on readers take
that one and the batches after it, so the cost of a read follows the number of keys, not of
batches. A merge counts only once it is complete, so no reader sees half of one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as version ``batch_id`` of the table at ``path`` (replacing a previous
    delivery of the same batch)."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={int(batch_id)}")


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def last_batch(spark: SparkSession, path: str, complete: bool = False) -> int | None:
    """The newest version written at ``path``, also one without rows; None when there is none.
    With ``complete``, one that is still being written does not count."""
    jvm = spark.sparkContext._jvm
    versions = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{BATCH}=*{'/_SUCCESS' if complete else ''}")
    found = versions.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(versions)
    folders = [f.getPath().getParent() if complete else f.getPath() for f in found or []]
    return max((int(p.getName().split("=")[1]) for p in folders), default=None)


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write version ``batch_id`` unless an earlier delivery of the batch committed it.

    For outputs that another stream reads as files: rewriting a committed batch would
    give it new file names, which a downstream file source would read a second time."""
    target = f"{path.rstrip('/')}/{BATCH}={int(batch_id)}"
    if _committed(df.sparkSession, target):
        return
    df.write.mode("overwrite").parquet(target)


def _merged(path: str) -> str:
    return f"{path.rstrip('/')}_merged"


def read_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows with their batch ID: those of the newest merge, if any, and of the batches after it."""
    try:
        versions = spark.read.parquet(path)
    except AnalysisException:
        return None
    last = last_batch(spark, _merged(path), complete=True)
    if last is None:
        return versions
    merged = spark.read.schema(versions.drop(BATCH).schema).parquet(f"{_merged(path)}/{BATCH}={last}").withColumn(BATCH, F.lit(last))
    return merged.unionByName(versions.filter(F.col(BATCH) > last))


def compact(spark: SparkSession, path: str, current: Callable[[], DataFrame | None]) -> None:
    """Merge the versions at ``path`` up to the newest. ``current`` reads the current table in the
    columns of its batches. Run it between batches; the batches merged are left in place, and one
    of them that is delivered again changes nothing."""
    last = last_batch(spark, path, complete=True)
    if last is not None and last != last_batch(spark, _merged(path), complete=True):
        write_batch_once(current(), _merged(path), last)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """The current table: per key, the row of the newest batch."""
    versions = read_versions(spark, path)
    if versions is None:
        return None
    values = [c for c in versions.columns if c not in (*keys, BATCH)]
    packed = F.struct(*[F.col(c) for c in values])
    return versions.groupBy(*keys).agg(F.max_by(packed, F.col(BATCH)).alias("_v")).select(
        *keys, *[F.col("_v").getField(c).alias(c) for c in values]
    )


def read_all(spark: SparkSession, path: str) -> DataFrame | None:
    """Every row of every batch (for append-only outputs written per batch)."""
    versions = read_versions(spark, path)
    return None if versions is None else versions.drop(BATCH)
