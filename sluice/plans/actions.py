"""User action jobs over the action topic: flatten, quarantine, counts, funnels, sessions,
transitions and lateness.

Most reports count byte-equal bodies once: the bodies are deduplicated before parsing,
which hashes the shuffle on the whole body and so spreads a hot user's messages evenly.
Jobs that follow the stream (lateness, the per-minute stream, the flatten) keep retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.actions import ACTIONS, utime_text
from sluice.functions.actions import accepted_actions
from sluice.functions.timefmt import floor_to, utc_day
from sluice.operators.components import connected_components
from sluice.operators.quantiles import nearest_rank_quantiles
from sluice.operators.latest import last_by
from sluice.operators.sequence import WIDTH, bucket_of, gap_sessions, previous_row, running_max, with_hot_key_widths
from sluice.operators.topk import top_k, top_k_per_group
from sluice.plans import common
from sluice.session import checkpoint_root, stored
from sluice.sources.topics import next_positions, start_from, text_value

WATERMARK_DELAY_MS = 3000
SESSION_GAP_S = 30 * 60
DEDUP_HORIZON_S = 10 * 60
#: Bucket width (seconds) of message time for arrival-ordered work.
ARRIVAL_BUCKET_S = 60
#: Bucket width (seconds) of event time for per-user ordered work.
EVENT_BUCKET_S = 60
#: Item pairs that one task lists and counts, about.
PAIRS_PER_TASK = 1 << 20

STORE_COLUMNS = ("userid", "name", "age", "gender", "items", "action", "ctime", "utime")
#: Types of the text columns while a batch waits to be copied into the table.
STORE_TYPES = "userid VARCHAR(4000), name VARCHAR(4000), items VARCHAR(4000), action VARCHAR(4000), utime VARCHAR(40)"


def _clock(clock_epoch_s: int | None):
    return F.unix_seconds(F.current_timestamp()) if clock_epoch_s is None else F.lit(clock_epoch_s).cast("long")


def user_action_flatten(spark: SparkSession, root: str, clock_epoch_s: int | None = None) -> DataFrame:
    """Typed user action rows of every accepted message, with position and a fixed clock."""
    return common.actions(spark, root).select(
        *common.MESSAGE_POSITION, "userid", "name", "age", "gender", "items", "action", "ctime",
        utime_text(_clock(clock_epoch_s)).alias("utime"),
    )


def user_action_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: each message that fails the rule, with the first failing check."""
    return (
        common.parsed_actions(spark, root)
        .filter(F.col("reject_reason").isNotNull())
        .select(*common.MESSAGE_POSITION, text_value().alias("value"), F.col("reject_reason").alias("reason"))
    )


def user_actions_to_store(spark: SparkSession, root: str, clock_epoch_s: int | None = None) -> DataFrame:
    """Rows for the analytics table, in the table's column order."""
    return common.actions(spark, root).select(
        "userid", "name", "age", "gender", "items", "action", "ctime", utime_text(_clock(clock_epoch_s)).alias("utime")
    )


def action_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct actions and users per event hour and action type."""
    a = common.distinct_actions(spark, root)
    return a.groupBy(floor_to(F.col("event_time"), 3600).alias("hour_start"), "action").agg(
        F.count(F.lit(1)).alias("actions"), F.countDistinct("userid").alias("users")
    )


def _exploded_items(a: DataFrame) -> DataFrame:
    return a.select("*", F.explode("item_list").alias("item"))


def item_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per item, distinct users at each funnel step (view, click, cart, fav, buy)."""
    # copies of a message cannot change a count of distinct users, so bodies are not compared
    names = {"view": "viewers", "click": "clickers", "cart": "carters", "fav": "favers", "buy": "buyers"}
    pairs = _exploded_items(common.actions(spark, root)).select("item", "action", "userid").distinct()
    return pairs.groupBy("item").agg(*[F.count_if(F.col("action") == a).alias(names[a]) for a in ACTIONS])


def _buyers(spark: SparkSession, root: str) -> DataFrame:
    buys = _exploded_items(common.actions(spark, root).filter(F.col("action") == "buy"))
    return buys.select("item", "userid").distinct().groupBy("item").agg(F.count(F.lit(1)).alias("buyers"))


def top_items_by_buyers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k items with the most distinct buyers, ties by item text."""
    out = top_k(_buyers(spark, root), k, [F.col("buyers").desc(), F.col("item").asc()])
    return out.select("rank", "item", "buyers")


def user_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user and UTC day: actions, distinct items, buys and first and last action time."""
    a = common.distinct_actions(spark, root).withColumn("day", utc_day(F.col("ctime")))
    per_day = a.groupBy("userid", "day").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count(F.when(F.col("action") == "buy", 1)).alias("buys"),
        F.min("ctime").alias("first_ctime"),
        F.max("ctime").alias("last_ctime"),
    )
    items = (
        _exploded_items(a).select("userid", "day", "item").distinct().groupBy("userid", "day")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    return per_day.join(items, ["userid", "day"], "left").select(
        "userid", "day", "actions", F.coalesce("items", F.lit(0)).alias("items"), "buys", "first_ctime", "last_ctime"
    )


def user_sessions(spark: SparkSession, root: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Per user, sessions of actions closed by more than ``gap_s`` of inactivity."""
    a = common.distinct_actions(spark, root).select("userid", "ctime", "action", "value")
    a = with_hot_key_widths(a, ["userid"], "ctime", EVENT_BUCKET_S * 1000)
    gap_ms = gap_s * 1000
    s = gap_sessions(a, ["userid"], "ctime", gap_ms, bucket_of(F.col("ctime"), F.col(WIDTH)), tiebreak=["value"])
    return s.groupBy("userid", "session_start").agg(
        F.max("ctime").alias("_last"),
        F.count(F.lit(1)).alias("actions"),
        F.count(F.when(F.col("action") == "buy", 1)).alias("buys"),
    ).select(
        "userid",
        F.timestamp_millis("session_start").alias("session_start"),
        F.timestamp_millis(F.col("_last") + gap_ms).alias("session_end"),
        "actions",
        "buys",
    )


def _buys_with_previous(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted buy of a single item (a JSON string), with the item the same user bought right before."""
    buys = (
        common.distinct_actions(spark, root)
        .filter((F.col("action") == "buy") & F.col("item_is_text"))
        .select("userid", "ctime", F.col("items").alias("item"))
    )
    buys = with_hot_key_widths(buys, ["userid"], "ctime", EVENT_BUCKET_S * 1000)
    return previous_row(buys, ["userid"], ["ctime", "item"], ["item"], bucket_of(F.col("ctime"), F.col(WIDTH)))


def _transitions(steps: DataFrame) -> DataFrame:
    return steps.filter(F.col("prev_exists") & (F.col("prev_item") != F.col("item"))).select(
        "userid", F.col("prev_item").alias("from_item"), F.col("item").alias("to_item")
    )


def _buy_transitions(spark: SparkSession, root: str) -> DataFrame:
    steps = _buys_with_previous(spark, root)
    return steps.select("item"), _transitions(steps)


def item_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts and distinct users of consecutive different buys (from_item, to_item)."""
    _, t = _buy_transitions(spark, root)
    return t.groupBy("from_item", "to_item").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("userid").alias("users")
    )


def item_transition_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the item graph whose edges are consecutive buys."""
    # nodes and edges both come from one pass over the buys, kept in the checkpoint folder
    checkpoint_root(spark)
    steps = _buys_with_previous(spark, root).select("userid", "item", "prev_exists", "prev_item").checkpoint()
    nodes = steps.select(F.col("item").alias("node")).distinct()
    edges = _transitions(steps).select(F.col("from_item").alias("src"), F.col("to_item").alias("dst"))
    cc = connected_components(spark, edges, nodes)
    return cc.select(F.col("node").alias("item"), "component", "component_size")


def user_action_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per user: counts per action type, other actions and the share of buys."""
    a = common.distinct_actions(spark, root)
    counts = [F.count(F.when(F.col("action") == x, 1)).alias(x + "s") for x in ACTIONS]
    other = F.count(F.when(~F.col("action").isin(*ACTIONS), 1)).alias("other_actions")
    out = a.groupBy("userid").agg(*counts, other, F.count(F.lit(1)).alias("_all"))
    return out.select(
        "userid", "views", "clicks", "carts", "favs", "buys", "other_actions", (F.col("buys") / F.col("_all")).alias("buy_share")
    )


def approx_distinct_users_per_item(spark: SparkSession, root: str, log_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct users per item and action. A sketch grows to at most
    2 to the power of ``log_size`` registers and is a short list while its users are few."""
    e = _exploded_items(common.actions(spark, root))
    sketch = F.hll_sketch_agg("userid", F.lit(log_size))
    return e.groupBy("item", "action").agg(F.hll_sketch_estimate(sketch).alias("users_approx"))


def item_buys_sliding_hour(spark: SparkSession, root: str, pane_s: int = 600, panes: int = 6) -> DataFrame:
    """Buys and buyers per item in windows of ``panes`` times ``pane_s`` seconds that start every
    ``pane_s`` seconds: one hour every 10 minutes.

    Buys are counted once per pane, and only these counts are copied into windows. A buyer counts
    in a window with the first of its panes in it, so a pane adds the buyer to the windows
    that begin after the buyer's pane before it."""
    buys = _exploded_items(common.distinct_actions(spark, root).filter(F.col("action") == "buy"))
    pane = F.floor(F.col("ctime") / (pane_s * 1000))
    per_buyer = buys.groupBy("item", "userid", pane.alias("pane")).agg(F.count(F.lit(1)).alias("buys"))
    earlier = F.lag("pane").over(Window.partitionBy("item", "userid").orderBy("pane"))
    new_in = F.least(F.col("pane") - F.coalesce(earlier, F.col("pane") - panes), F.lit(panes))
    per_pane = per_buyer.withColumn("new_in", new_in).groupBy("item", "pane", "new_in").agg(F.sum("buys").alias("buys"), F.count(F.lit(1)).alias("buyers"))
    copies = per_pane.select("*", F.explode(F.sequence(F.lit(0), F.lit(panes - 1))).alias("back"))
    windows = copies.groupBy((F.col("pane") - F.col("back")).alias("window"), "item").agg(
        F.sum("buys").alias("buys"), F.sum(F.when(F.col("back") < F.col("new_in"), F.col("buyers")).otherwise(0)).alias("buyers")
    )
    return windows.select(F.timestamp_seconds(F.col("window") * pane_s).alias("window_start"), "item", "buys", "buyers")


def latest_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the profile of the accepted action with the latest event time (ties by
    arrival)."""
    a = common.actions(spark, root)
    order = F.struct("ctime", "timestamp", "partition", "offset")
    out = last_by(a, ["userid"], order, ["name", "age", "gender", "ctime"])
    return out.select("userid", "name", "age", "gender", F.col("ctime").alias("last_ctime"))


def _arrival_bucket():
    return bucket_of(F.unix_micros(F.col("timestamp")), ARRIVAL_BUCKET_S * 1_000_000)


def _arrival_sub_bucket():
    """Seconds inside a minute of message time: many messages each, so that the summary of the
    slices stays far smaller than the messages."""
    return bucket_of(F.unix_micros(F.col("timestamp")), 1_000_000)


def actions_behind_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Accepted actions (retries included) in arrival order with ``watermark_ms``, the
    largest earlier event time minus the delay, and ``late``."""
    a = common.actions(spark, root).select("timestamp", "partition", "offset", "ctime", "action", "event_time")
    m = running_max(a, "ctime", ["timestamp", "partition", "offset"], _arrival_bucket(), out="_m", sub_bucket=_arrival_sub_bucket())
    wm = F.col("_m") - F.lit(WATERMARK_DELAY_MS)
    return m.withColumn("watermark_ms", wm).withColumn("late", F.coalesce(F.col("ctime") < wm, F.lit(False))).drop("_m")


def action_lateness_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per event hour: actions, those behind a 3 s watermark, and the largest shortfall."""
    a = actions_behind_watermark(spark, root)
    behind = F.col("watermark_ms") - F.col("ctime")
    return a.groupBy(floor_to(F.col("event_time"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.coalesce(F.max(F.when(F.col("late"), behind)), F.lit(0)).cast("long").alias("max_behind_ms"),
    )


def action_counts_per_minute_stream(spark: SparkSession, root: str) -> DataFrame:
    """Final result of the per-minute stream: kept actions per 1 min window and action,
    a row being dropped when its window ends at or before the watermark on arrival."""
    a = actions_behind_watermark(spark, root)
    start_ms = F.floor(F.col("ctime") / 60000) * 60000
    dropped = F.coalesce(start_ms + 60000 <= F.col("watermark_ms"), F.lit(False))
    return (
        a.filter(~dropped)
        .groupBy(F.timestamp_millis(start_ms.cast("long")).alias("window_start"), "action")
        .agg(F.count(F.lit(1)).alias("actions"))
    )


def action_ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of message time: distinct accepted bodies and the nearest-rank median,
    99th percentile and maximum of message time minus event time."""
    msgs = common.action_messages(spark, root).filter(F.col("value").isNotNull())
    first = msgs.groupBy("value").agg(F.min("timestamp").alias("timestamp"))

    a = accepted_actions(first, keep=("timestamp",))
    lag = a.select(
        floor_to(F.col("timestamp"), 3600).alias("hour_start"),
        (F.unix_millis(F.col("timestamp")) - F.col("ctime")).alias("lag_ms"),
    )
    q = nearest_rank_quantiles(
        lag, "hour_start", "lag_ms", [50, 99, 100], ["p50_lag_ms", "p99_lag_ms", "max_lag_ms"], value_range=F.shiftright(F.col("lag_ms"), 16)
    )
    return q.select("hour_start", F.col("readings").alias("messages"), "p50_lag_ms", "p99_lag_ms", "max_lag_ms")


def action_message_dedup(spark: SparkSession, root: str, horizon_s: int = DEDUP_HORIZON_S) -> DataFrame:
    """Messages that are not producer retries: no earlier message with the same key and
    value at most ``horizon_s`` older."""
    m = common.action_messages(spark, root).select("key", "value", "topic", "partition", "offset", "timestamp")
    m = m.withColumn("_ts", F.unix_micros("timestamp"))
    m = with_hot_key_widths(m, ["key", "value"], "_ts", 60 * 1_000_000)
    with_prev = previous_row(m, ["key", "value"], ["_ts", "partition", "offset"], ["_ts"], bucket_of(F.col("_ts"), F.col(WIDTH)))
    copy = F.col("prev_exists") & (F.col("_ts") - F.col("prev__ts") <= F.lit(horizon_s * 1_000_000))
    return with_prev.filter(~copy).select("topic", "partition", "offset", text_value().alias("value"))


POSITIONS_SCHEMA = "topic string, partition int, offset bigint"


def topic_resume_after_stop(spark: SparkSession, root: str, committed: DataFrame | None = None) -> DataFrame:
    """Messages at or after each partition's committed position (earliest when none)."""
    msgs = common.action_messages(spark, root)
    if committed is None:
        committed = spark.createDataFrame([], POSITIONS_SCHEMA)
    return start_from(msgs, committed).select(*common.MESSAGE_POSITION, text_value().alias("value"))


def committed_after(delivered: DataFrame) -> DataFrame:
    return next_positions(delivered)


def next_item_recommendations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each buyer, the ``k`` items that most buys of all users lead to from the item this
    buyer bought last. Buyers of an item that leads nowhere get no row."""
    buys = common.distinct_actions(spark, root).filter((F.col("action") == "buy") & F.col("item_is_text"))
    buys = stored(buys.select("userid", "ctime", F.col("items").alias("item")))
    widths = with_hot_key_widths(buys, ["userid"], "ctime", EVENT_BUCKET_S * 1000)
    steps = previous_row(widths, ["userid"], ["ctime", "item"], ["item"], bucket_of(F.col("ctime"), F.col(WIDTH)))
    counts = _transitions(steps).groupBy("from_item", "to_item").agg(F.count(F.lit(1)).alias("transitions"))
    best = top_k_per_group(counts, ["from_item"], k, [F.desc("transitions"), F.col("to_item")])
    last = buys.groupBy("userid").agg(F.max(F.struct("ctime", "item"))["item"].alias("last_item"))
    return last.join(best, last["last_item"] == best["from_item"]).select(
        "userid", "rank", "last_item", F.col("to_item").alias("item"), "transitions"
    )


def text_items(a: DataFrame, *keep: str) -> DataFrame:
    """(userid, item) of string items and of each string in an item array, with the columns ``keep``."""
    array = F.from_json(F.col("value").cast("string"), "item array<variant>")["item"]
    texts = F.transform(F.filter(array, lambda v: F.schema_of_variant(v) == "STRING"), lambda v: v.cast("string"))
    return a.select("userid", *keep, F.explode(F.when(F.col("item_is_array"), texts).when(F.col("item_is_text"), F.col("item_list"))).alias("item"))


def pairs_bought_together(bought: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """(item, other, common_buyers, all_buyers) of item pairs, ``item`` before ``other``, from rows of
    (userid, item, buyers, heaviest). ``all_buyers`` adds up both items' ``buyers``.

    A user's pairs of items that both name this user as ``heaviest`` are not listed but counted
    from the items alone; a pair with no other buyer is therefore missing. What is listed is dealt
    to tasks of about ``pairs_per_task`` pairs: a user with many items is cut into a grid of cells,
    each a block of items against another."""
    spark = bought.sparkSession
    listed = ~F.col("userid").eqNullSafe(F.col("heaviest"))
    n_pairs = F.col("n") * F.col("n_listed")
    users = stored(bought.groupBy("userid").agg(F.count(F.lit(1)).alias("n"), F.count_if(listed).alias("n_listed")).filter("n_listed > 0").select(
        "userid", n_pairs.alias("n_pairs"), F.ceil(F.sqrt(n_pairs * 4 / pairs_per_task)).alias("blocks")
    ))
    tasks = max((users.agg(F.sum("n_pairs")).first()[0] or 0) // pairs_per_task + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = bought.join(users, "userid").select("*", listed.alias("listed"), F.pmod(F.xxhash64("item"), "blocks").alias("own"))
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    left = rows.withColumn("cell", F.col("own") * F.col("blocks") + F.col("met")).select("userid", "cell", "item", "buyers", "heaviest", "listed")
    right = rows.filter("listed").select(
        "userid", (F.col("met") * F.col("blocks") + F.col("own")).alias("cell"),
        F.col("item").alias("other"), F.col("buyers").alias("other_buyers"), F.col("heaviest").alias("other_heaviest"),
    )
    met = left.repartition(tasks, "userid", "cell").join(right.repartition(tasks, "userid", "cell").hint("merge"), ["userid", "cell"])
    pairs = met.filter(~F.col("listed") | (F.col("item") < F.col("other"))).select(
        F.least("item", "other").alias("item"), F.greatest("item", "other").alias("other"), (F.col("buyers") + F.col("other_buyers")).alias("all_buyers"),
        F.coalesce(F.col("heaviest") == F.col("other_heaviest"), F.lit(False)).cast("int").alias("unlisted"),
    )
    counts = pairs.repartition(tasks, "item", "other").groupBy("item", "other", "all_buyers", "unlisted").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("item", "other", (F.col("n") + F.col("unlisted")).alias("common_buyers"), "all_buyers")


def similar_items(spark: SparkSession, root: str, k: int = 10, least_common: int = 2) -> DataFrame:
    """Per item, the ``k`` items whose buyers overlap most with its own: those who bought both
    over those who bought either, where at least ``least_common`` users bought both.

    Copies of a message change nothing, so bodies are not compared. Items with fewer buyers than
    that cannot have a similar item and are left out before items are paired. Nor can a pair with
    one buyer count, so the buyer with the most items need not list the pairs of its own."""
    pairs = stored(text_items(common.actions(spark, root).filter(F.col("action") == "buy")).distinct())
    sizes = pairs.groupBy("userid").agg(F.count(F.lit(1)).alias("n"))
    heaviest = F.max(F.struct("n", "userid"))["userid"] if least_common > 1 else F.lit(None).cast("string")
    buyers = pairs.join(sizes, "userid").groupBy("item").agg(F.count(F.lit(1)).alias("buyers"), heaviest.alias("heaviest")).filter(F.col("buyers") >= least_common)
    both = pairs_bought_together(stored(pairs.join(buyers, "item"))).filter(F.col("common_buyers") >= least_common)
    similarity = F.col("common_buyers") / (F.col("all_buyers") - F.col("common_buyers"))
    ways = F.array(*[F.struct(F.col(a).alias("item"), F.col(b).alias("similar_item")) for a, b in (("item", "other"), ("other", "item"))])
    rows = both.select("common_buyers", similarity.alias("similarity"), F.inline(ways))
    ranked = top_k_per_group(rows, ["item"], k, [F.desc("similarity"), F.col("similar_item")])
    return ranked.select("item", "rank", "similar_item", "common_buyers", "similarity")


def write_lookup(rows: DataFrame, key: str, path: str) -> None:
    """Write ``rows`` as a new table in which a reader finds one key in one file: files hold ranges of
    the key, in order, so the others are skipped by their statistics."""
    rows.repartitionByRange(key).sortWithinPartitions(key, "rank").write.parquet(path)
