"""Keyed tables give the same rows before and after a merge, and reads leave merged batches alone."""

from pyspark.sql import functions as F

from sluice.sinks.keyed import write_batch
from sluice.streaming import upserts, words


def batches(spark, path, ddl, rows):
    for batch_id, batch in rows.items():
        write_batch(spark.createDataFrame(batch, ddl), path, batch_id)


def test_counts(spark, tmp_path):
    table, ddl = str(tmp_path / "counts"), "word string, count long"
    words.compact_counts(spark, table)
    batches(spark, table, ddl, {i: [("a", i + 1), (f"w{i}", 1)] for i in range(11)})

    def current():
        return {r.word: r["count"] for r in words.current_counts(spark, table).collect()}

    want = current()
    assert want["a"] == 11 and len(want) == 12
    words.compact_counts(spark, table)
    assert current() == want
    read = words.current_counts(spark, table)
    assert read.filter(F.col("word") == "a").count() == 1
    # a merged batch comes again, and a new one follows
    batches(spark, table, ddl, {3: [("a", 4), ("w3", 1)], 11: [("a", 12)]})
    assert current() == want | {"a": 12}
    # an unfinished merge does not count
    (tmp_path / "counts_merged" / "batch_id=11").mkdir()
    assert current() == want | {"a": 12}
    words.compact_counts(spark, table)
    assert current() == want | {"a": 12}


def test_last_wins_with_counts(spark, tmp_path):
    table, ddl = str(tmp_path / "state"), "id string, at long, value string, n long"

    def current():
        return sorted(tuple(r[c] for c in ("id", "at", "value", "n")) for r in upserts.read_last_wins(spark, table, ["id"], ["at"], "n").collect())

    batches(spark, table, ddl, {0: [("a", 5, "new", 2)], 1: [("a", 3, "old", 1), ("b", 1, None, 1)]})
    assert current() == [("a", 5, "new", 3), ("b", 1, None, 1)]
    upserts.compact_last_wins(spark, table, ["id"], ["at"], "n")
    assert current() == [("a", 5, "new", 3), ("b", 1, None, 1)]
    batches(spark, table, ddl, {2: [("a", 4, "late", 1), ("b", 2, "x", 1)]})
    assert current() == [("a", 5, "new", 4), ("b", 2, "x", 2)]
