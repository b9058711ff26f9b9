"""Order-dependent operators that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task, and
a window with no partition sends the whole table to one task. Here the ordered rows of a
key are cut into buckets of a column that grows with the order (an arrival time, an event
time or an offset). Each (key, bucket) is processed in its own window, and a small
per-bucket summary carries what crosses bucket boundaries: the running maximum of the
buckets before, or the last row of the previous non-empty bucket. The summary has one row
per non-empty (key, bucket), so its size is bounded by the bucket count, not by the rows
of a hot key.

The rows themselves are shuffled once, for the window. The summary is an aggregate per
(key, bucket); where it needs no window output, Catalyst builds it from a second,
column-pruned read of the input with partial aggregation, so only aggregated rows are
shuffled for it. The final join reuses the window's partitioning and sort, so only the
small summary moves again.
Keys that may be null are replaced by non-null stand-ins first, so the join stays a plain
equi-join on the window's own partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
SUB_BUCKET = "_sub_bucket"


def bucket_of(col: Column, width: int | float) -> Column:
    """Bucket number of a numeric ordering column: ``floor(col / width)``."""
    return F.floor(col / F.lit(width)).cast("long")


WIDTH = "_bucket_width"


def with_hot_key_widths(df: DataFrame, keys: Sequence[str], order_col: str, default_width: int, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``_bucket_width``: ``default_width`` for ordinary keys, and for a key holding more
    than ``rows_per_bucket`` rows a width that gives it about that many rows per bucket.

    Keys are counted by a 64-bit hash of their values (a partial aggregate that shuffles a
    few numbers per key, never the key values themselves, which may be whole message
    bodies). There are at most rows / ``rows_per_bucket`` hot hashes, so their table is
    small by construction and is broadcast to the rows without a shuffle. A hash shared by
    two keys only gives both the finer width. Use ``bucket_of(order, F.col(WIDTH))`` as the
    bucket; the width is constant per key, so buckets still follow the order."""
    key_hash = F.xxhash64(*[F.col(k) for k in keys])
    stats = df.select(key_hash.alias("_kh"), F.col(order_col).alias("_o")).groupBy("_kh").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_o").alias("_lo"), F.max("_o").alias("_hi")
    )
    span = F.col("_hi").cast("double") - F.col("_lo").cast("double") + F.lit(1.0)
    width = F.least(F.floor(span * F.lit(float(rows_per_bucket)) / F.col("_n")), F.lit(float(default_width)))
    hot = stats.filter(F.col("_n") > rows_per_bucket).select(
        F.col("_kh").alias("_hot_kh"), F.greatest(width, F.lit(1.0)).cast("long").alias("_hot_width")
    )
    joined = df.withColumn("_kh", key_hash).join(F.broadcast(hot), F.col("_kh") == F.col("_hot_kh"), "left")
    return joined.withColumn(
        WIDTH, F.least(F.coalesce(F.col("_hot_width"), F.lit(default_width).cast("long")), F.lit(default_width).cast("long"))
    ).drop("_hot_width", "_hot_kh", "_kh")


def _surrogates(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Non-null stand-ins for the key columns: each key's value (or a default of its type
    when null) and a null flag. Windows, summaries and the join all use the stand-ins, so
    they share one hash partitioning and a plain equi-join keeps null keys apart from
    every other key."""
    types = dict(df.dtypes)
    out, names = df, []
    for i, k in enumerate(keys):
        t = types[k]
        if t == "string":
            default = F.lit("")
        elif t == "binary":
            default = F.lit(b"")
        elif t == "boolean":
            default = F.lit(False)
        else:
            default = F.lit(0).cast(t)
        out = out.withColumn(f"_kv{i}", F.coalesce(F.col(k), default)).withColumn(f"_kn{i}", F.col(k).isNull())
        names += [f"_kv{i}", f"_kn{i}"]
    return out, names


def running_max(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    bucket: Column,
    keys: Sequence[str] = (),
    out: str = "running_max",
    inclusive: bool = False,
    sub_bucket: Column | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same ``keys`` that come before
    this row in ``order`` (and the row itself when ``inclusive``); null when none.

    ``bucket`` must not decrease when ``order`` increases. With ``sub_bucket`` (which must
    not decrease with ``order`` inside a bucket) a bucket holding a large share of the rows
    is cut further: prefixes over sub-buckets are taken per bucket, in parallel, and a
    small prefix over buckets is added on top."""
    staged = df.withColumn(BUCKET, bucket)
    if sub_bucket is not None:
        staged = staged.withColumn(SUB_BUCKET, sub_bucket)
    staged, sk = _surrogates(staged, keys)
    parts = [*sk, BUCKET] + ([SUB_BUCKET] if sub_bucket is not None else [])
    order_cols = [F.col(c) for c in order]
    upper = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*parts).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upper)
    local = staged.withColumn("_local_max", F.max(value).over(local_w))
    piece_max = local.groupBy(*parts).agg(F.max(value).alias("_piece_max"))
    if sub_bucket is None:
        summary_w = Window.partitionBy(*sk).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        summary = piece_max.select(*parts, F.max("_piece_max").over(summary_w).alias("_prior_max"))
    else:
        within_w = Window.partitionBy(*sk, BUCKET).orderBy(SUB_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        within = piece_max.select(*parts, "_piece_max", F.max("_piece_max").over(within_w).alias("_prior_in_bucket"))
        across_w = Window.partitionBy(*sk).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        across = (
            piece_max.groupBy(*sk, BUCKET)
            .agg(F.max("_piece_max").alias("_bucket_max"))
            .select(*sk, BUCKET, F.max("_bucket_max").over(across_w).alias("_prior_buckets"))
        )
        summary = within.join(across, [*sk, BUCKET], "left").select(
            *parts, F.greatest(F.col("_prior_in_bucket"), F.col("_prior_buckets")).alias("_prior_max")
        )
    joined = local.join(summary, parts, "left")
    drop = ["_local_max", "_prior_max", BUCKET, *sk] + ([SUB_BUCKET] if sub_bucket is not None else [])
    return joined.withColumn(out, F.greatest(F.col("_local_max"), F.col("_prior_max"))).drop(*drop)


def running_sum(df: DataFrame, value: str, order: Sequence[str], bucket: Column, keys: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` up to and including
    this one. ``order`` must be unique within a key, and ``bucket`` must not decrease with it."""
    staged, sk = _surrogates(df.withColumn(BUCKET, bucket), keys)
    parts = [*sk, BUCKET]
    so_far = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_local_sum", F.sum(value).over(so_far))
    earlier = Window.partitionBy(*sk).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    sums = local.groupBy(*parts).agg(F.sum(value).alias("_sum")).select(*parts, F.sum("_sum").over(earlier).alias("_prior_sum"))
    total = F.col("_local_sum") + F.coalesce("_prior_sum", F.lit(0))
    return local.join(sums, parts, "left").withColumn(out, total).drop("_local_sum", "_prior_sum", BUCKET, *sk)


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
    sub_bucket: Column | None = None,
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value of the row right before this one
    among rows of the same ``keys`` in ``order``, and ``prefix + 'exists'``. Ties in
    ``order`` should be broken by the caller so the order is total.

    With ``sub_bucket`` (non-decreasing with ``order`` inside a bucket) a dense bucket is
    cut further; the last row of the previous piece is looked up inside the bucket first,
    then in the buckets before."""
    order = list(order)
    values = list(values)
    order_cols = [F.col(c) for c in order]
    staged = df.withColumn(BUCKET, bucket)
    if sub_bucket is not None:
        staged = staged.withColumn(SUB_BUCKET, sub_bucket)
    staged, sk = _surrogates(staged, keys)
    parts = [*sk, BUCKET] + ([SUB_BUCKET] if sub_bucket is not None else [])
    local_w = Window.partitionBy(*parts).orderBy(*order_cols)
    local = staged.select(
        "*",
        F.lag(F.lit(True)).over(local_w).alias("_has_local"),
        *[F.lag(F.col(v)).over(local_w).alias(f"_local_{v}") for v in values],
    )
    carried = list(dict.fromkeys(order + values))
    last = F.max(F.struct(*[F.col(c).alias(c) for c in carried]))
    pieces = local.groupBy(*parts).agg(last.alias("_last"))
    by_bucket = Window.partitionBy(*sk).orderBy(BUCKET)
    if sub_bucket is None:
        summary = pieces.select(*parts, F.lag("_last").over(by_bucket).alias("_prev_bucket_last"))
    else:
        within = pieces.select(
            *parts, F.lag("_last").over(Window.partitionBy(*sk, BUCKET).orderBy(SUB_BUCKET)).alias("_prev_in_bucket")
        )
        across = (
            pieces.groupBy(*sk, BUCKET)
            .agg(F.max("_last").alias("_bucket_last"))
            .select(*sk, BUCKET, F.lag("_bucket_last").over(by_bucket).alias("_prev_of_bucket"))
        )
        summary = within.join(across, [*sk, BUCKET], "left").select(
            *parts, F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_of_bucket")).alias("_prev_bucket_last")
        )
    joined = local.join(summary, parts, "left")
    has_local = F.col("_has_local").isNotNull()
    cols = [
        (has_local | F.col("_prev_bucket_last").isNotNull()).alias(prefix + "exists"),
        *[
            F.when(has_local, F.col(f"_local_{v}")).otherwise(F.col("_prev_bucket_last").getField(v)).alias(prefix + v)
            for v in values
        ],
    ]
    drop = ["_has_local", "_prev_bucket_last", BUCKET, *sk, *[f"_local_{v}" for v in values]]
    if sub_bucket is not None:
        drop.append(SUB_BUCKET)
    return joined.select("*", *cols).drop(*drop)


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int | float,
    bucket: Column,
    tiebreak: Sequence[str] = (),
    out: str = "session_start",
) -> DataFrame:
    """Add ``out``: the start time of the row's session, where per key rows sorted by
    ``time_col`` start a new session when the time exceeds the previous one by more than
    ``gap``. Rows exactly ``gap`` apart stay together.

    One pass: inside each (key, bucket) a window finds the session starts after the
    bucket's first row; a summary of each bucket (first and last time, latest inner start)
    decides whether the first row starts a session and carries the latest start of the
    buckets before. ``bucket`` must not decrease when the time increases."""
    order_cols = [F.col(c) for c in (time_col, *tiebreak)]
    t = F.col(time_col)
    staged, sk = _surrogates(df.withColumn(BUCKET, bucket), keys)
    w = Window.partitionBy(*sk, BUCKET).orderBy(*order_cols)
    local = staged.withColumn("_prev_t", F.lag(time_col).over(w))
    local = local.withColumn(
        "_inner_start", F.when(F.col("_prev_t").isNotNull() & (F.try_subtract(t, F.col("_prev_t")) > F.lit(gap)), t)
    ).withColumn("_local_start", F.max("_inner_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    by_bucket = Window.partitionBy(*sk).orderBy(BUCKET)
    prev_last = F.lag("_last_t").over(by_bucket)
    summary = (
        local.groupBy(*sk, BUCKET)
        .agg(F.min(time_col).alias("_first_t"), F.max(time_col).alias("_last_t"), F.max("_inner_start").alias("_inner"))
        .withColumn(
            "_first_start",
            F.when(prev_last.isNull() | (F.try_subtract(F.col("_first_t"), prev_last) > F.lit(gap)), F.col("_first_t")),
        )
        .withColumn("_bucket_start", F.coalesce(F.col("_inner"), F.col("_first_start")))
        .withColumn("_carry", F.max("_bucket_start").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
        .select(*sk, BUCKET, "_first_start", "_carry")
    )
    joined = local.join(summary, [*sk, BUCKET], "left")
    start = F.greatest(F.col("_local_start"), F.col("_first_start"), F.col("_carry"))
    return joined.withColumn(out, start).drop("_prev_t", "_inner_start", "_local_start", "_first_start", "_carry", BUCKET, *sk)


def dense_index(df: DataFrame, order: str | Sequence[str], bucket: Column, out: str = "index", keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` among rows of the same
    ``keys`` (the whole table when there are none).

    Rows are numbered inside their (key, bucket), and each bucket is offset by the row
    count of the key's buckets before it, taken from a per-bucket count table; no task sees
    more than one bucket of one key. ``order`` must be unique within a key."""
    order = [order] if isinstance(order, str) else list(order)
    staged, sk = _surrogates(df.withColumn(BUCKET, bucket), keys)
    local_w = Window.partitionBy(*sk, BUCKET).orderBy(*order)
    local = staged.withColumn("_local_idx", F.row_number().over(local_w) - 1)
    prior_w = Window.partitionBy(*sk).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        local.groupBy(*sk, BUCKET)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*sk, BUCKET, F.coalesce(F.sum("_n").over(prior_w), F.lit(0)).alias("_prior"))
    )
    joined = local.join(counts, [*sk, BUCKET], "left")
    return joined.withColumn(out, (F.col("_prior") + F.col("_local_idx")).cast("long")).drop(
        "_prior", "_local_idx", BUCKET, *sk
    )
