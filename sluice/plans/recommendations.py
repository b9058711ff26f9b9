"""Ten items for every user that this user has not bought yet, learnt from what all users buy next.

An item that somebody acted on is followed by that person's next buy. For every item of a user, the
next buy is estimated from these steps, smoothed by how many people buy each item at all; an item's
score is the mean of these estimates. Users with a short or unusual history so get the popular items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.sequence import WIDTH, bucket_of, dense_index, previous_row, with_hot_key_widths
from sluice.operators.topk import top_k_per_group
from sluice.plans import common
from sluice.plans.actions import EVENT_BUCKET_S, text_items
from sluice.session import stored

#: 2024-05-06 18:00 UTC: actions from here on are not learnt from.
LEARN_UNTIL_S = 1_715_018_400
#: Ties of popular items are numbered in this many parts, as most items have few buyers.
TIE_PARTS = 256
#: So many of the most popular items are sent to every task; most users' lists need no others.
HEAD_ITEMS = 1_000


def _by_popularity(pairs: DataFrame) -> DataFrame:
    """(item, buyers, place): all items, numbered from 0 by falling number of buyers."""
    items = pairs.groupBy("item").agg(F.count_if("bought").alias("buyers"))
    items = items.withColumns({"_few": -F.col("buyers"), "_part": F.pmod(F.xxhash64("item"), F.lit(TIE_PARTS))})
    return dense_index(items, ["_few", "_part", "item"], F.col("_few") * TIE_PARTS + F.col("_part"), "place").select("item", "buyers", "place")


def _next_buys(seen: DataFrame, catalogue: DataFrame, successors: int) -> DataFrame:
    """(item, steps, next): how many buys of another item follow an action on ``item``, and the
    ``successors`` items most often bought then, with their count."""
    rows = with_hot_key_widths(seen, ["userid"], "ctime", EVENT_BUCKET_S * 1000)
    rows = previous_row(rows, ["userid"], ["ctime", "item", "action"], ["item"], bucket_of(F.col("ctime"), F.col(WIDTH)))
    steps = rows.filter("action = 'buy' and prev_exists and prev_item != item")
    counts = stored(steps.groupBy(F.col("prev_item").alias("from_item"), "item").agg(F.count(F.lit(1)).alias("steps")))
    best = top_k_per_group(counts, ["from_item"], successors, [F.desc("steps"), F.col("item")]).join(catalogue, "item")
    lists = best.groupBy("from_item").agg(F.collect_list(F.struct("item", "buyers", "place", "steps")).alias("next"))
    return counts.groupBy("from_item").agg(F.sum("steps").alias("steps")).join(lists, "from_item", "left").withColumnRenamed("from_item", "item")


def _popular_unbought(users: DataFrame, pairs: DataFrame, catalogue: DataFrame, k: int) -> DataFrame:
    """(userid, item, buyers, place): each user's ``k`` most popular items among those not bought.
    They are among the first k + b places, where b is the number of items that the user bought."""
    places = users.select("userid", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_bought") + (k - 1))).alias("place"))
    taken = pairs.filter("bought").join(catalogue, "item").select("userid", "place")
    free = top_k_per_group(places.join(taken, ["userid", "place"], "left_anti"), ["userid"], k, [F.col("place")]).drop("rank")
    head = F.col("place") < HEAD_ITEMS
    listed = free.filter(head).join(F.broadcast(catalogue.filter(head)), "place")
    return listed.unionByName(free.filter(~head).join(catalogue.filter(~head), "place")).select("userid", "item", "buyers", "place")


def personal_recommendations(
    spark: SparkSession, root: str, k: int = 10, until_s: int = LEARN_UNTIL_S, prior: float = 20.0, successors: int = 20
) -> DataFrame:
    """For every user with an item before ``until_s``, the ``k`` best items seen before then that the
    user had not bought; fewer only where items run out.

    ``prior`` is how many steps the popularity of items weighs against the steps counted for one
    item, and ``successors`` how many next items are learnt for each; with 0 the lists are those
    of the most popular items. ``score`` is the estimated chance that the item is the next one
    bought; among equal ones the more popular item comes first."""
    seen = text_items(common.actions(spark, root).filter(F.col("ctime") < until_s * 1000), "action", "ctime")
    seen = stored(seen.distinct())
    pairs = stored(seen.groupBy("userid", "item").agg(F.bool_or(F.col("action") == "buy").alias("bought")))
    catalogue = stored(_by_popularity(pairs))
    known = stored(pairs.join(_next_buys(seen, catalogue, successors), "item", "left").select(
        "userid", "bought", (1 / (F.coalesce("steps", F.lit(0)) + prior)).alias("weight"), "next"
    ))
    users = known.groupBy("userid").agg(
        F.count_if("bought").alias("n_bought"), F.count(F.lit(1)).alias("n_items"), F.sum(F.col("weight") * prior).alias("popular")
    )
    following = known.select("userid", "weight", F.inline("next")).select("userid", "item", "buyers", "place", (F.col("weight") * F.col("steps")).alias("chance"))
    following = following.join(pairs.filter("bought"), ["userid", "item"], "left_anti")
    popular = _popular_unbought(users, pairs, catalogue, k).withColumn("chance", F.lit(0.0))
    # an item outside both tables scores no more than any of the k popular ones
    listed = following.unionByName(popular).groupBy("userid", "item", "buyers", "place").agg(F.sum("chance").alias("chance"))
    all_buyers = catalogue.select(F.sum("buyers")).scalar()
    share = F.coalesce(F.try_divide(F.col("buyers"), all_buyers), F.lit(0.0))
    score = F.round((F.col("chance") + F.col("popular") * share) / F.col("n_items"), 12)
    scored = listed.join(users, "userid").select("userid", "item", "place", score.alias("score"))
    return top_k_per_group(scored, ["userid"], k, [F.desc("score"), F.col("place")]).select("userid", "rank", "item", "score")


def recommendation_hits(spark: SparkSession, root: str, listed: DataFrame, from_s: int = LEARN_UNTIL_S) -> int:
    """How many of the ``listed`` items (userid, item) their users buy from ``from_s`` on."""
    later = common.actions(spark, root).filter((F.col("action") == "buy") & (F.col("ctime") >= from_s * 1000))
    return listed.join(text_items(later).distinct(), ["userid", "item"], "left_semi").count()
