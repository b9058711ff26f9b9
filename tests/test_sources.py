"""Start positions of topic reads: earliest, given offsets, a start time, committed positions."""

import json

from pyspark.sql import functions as F

from sluice.sources.topics import offsets_at_time, offsets_json, start_from
from tests import landing


def _log(spark, tmp_path):
    # a made-up log: two partitions whose message times are not ordered by offset
    rows = [
        landing.message("a", 5, 100, partition=0), landing.message("b", 6, 300, partition=0),
        landing.message("c", 7, 200, partition=0), landing.message("d", 10, 150, partition=3),
        landing.message("e", 11, 90, partition=3),
    ]
    landing.write_chunks(str(tmp_path / "log"), [rows], landing.MESSAGE_ARROW)
    return spark.read.parquet(str(tmp_path / "log"))


def test_start_from_offsets(spark, tmp_path):
    m = _log(spark, tmp_path)
    starts = spark.createDataFrame([("t", 0, 6)], "topic string, partition int, offset bigint")
    assert sorted(r.offset for r in start_from(m, starts).collect()) == [6, 7, 10, 11]
    assert sorted(r.offset for r in start_from(m, starts, default_earliest=False).collect()) == [6, 7]
    beyond = spark.createDataFrame([("t", 0, 99)], "topic string, partition int, offset bigint")
    assert sorted(r.offset for r in start_from(m, beyond).collect()) == [10, 11]


def test_start_at_time_is_a_position_not_a_filter(spark, tmp_path):
    m = _log(spark, tmp_path)
    starts = offsets_at_time(m, F.timestamp_seconds(F.lit(150)))
    got = sorted((r.partition, r.offset) for r in start_from(m, starts, default_earliest=False).collect())
    # partition 0 starts at offset 6 (time 300), so offset 7 (time 200) is kept as well
    assert got == [(0, 6), (0, 7), (3, 10), (3, 11)]


def test_offsets_json():
    assert json.loads(offsets_json([("a", 0, 5), ("a", 2, 7), ("b", 1, 0)])) == {"a": {"0": 5, "2": 7}, "b": {"1": 0}}
