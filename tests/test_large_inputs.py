"""Rules that must hold for extreme but legal input: long lines, large times, quotes inside
fields, odd number texts, and topics read without start positions."""

import time

import pytest
from pyspark.sql import functions as F

from sluice.functions.devices import device_fields
from sluice.functions.orders import parse_orders
from sluice.functions.text import tokens
from sluice.operators.windows import tumbling_start
from sluice.plans.app_events import topic_start_at_offsets
from sluice.sources.landing import csv_field_count
from tests import tables


def test_long_runs_of_separators_parse_in_linear_time(spark):
    n = 100_000
    df = spark.createDataFrame([("a" + "," * n + "b", "a" + " " * n + "b")], "d string, w string")
    begin = time.perf_counter()
    got = df.select(F.size(device_fields(F.col("d"))), F.size(tokens(F.col("w")))).first()
    assert tuple(got) == (n + 1, n + 1) and time.perf_counter() - begin < 20


def test_token_edges(spark):
    lines = ["", " ", "   ", "a  b ", " a", "a\t"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(tokens(F.col("line"))).collect()]
    assert got == [[""], [], [], ["a", "", "b"], ["", "a"], ["a\t"]]


@pytest.mark.parametrize(
    ("line", "fields"),
    [('d1,5" tablet,1.0,7" web,true,production', 6), ('"a,b",c', 2), ('a,"x ""y"", z",c', 3), ('a,"' + "x" * 100_000 + ',",c', 3), ('a,"' + '""' * 50_000 + '",c', 3)],
)
def test_csv_quotes_open_only_at_a_field_start(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(csv_field_count(F.col("line"))).first()[0] == fields


def test_windows_of_large_and_negative_times(spark):
    times = [2**60, 2**60 + 1, 2**53 + 1, -1, -3, -4, 0, 5]
    got = spark.createDataFrame([(t,) for t in times], "t long").select("t", tumbling_start(F.col("t"), 3).alias("s")).collect()
    assert [r["s"] for r in got] == [3 * (r["t"] // 3) for r in got]


def test_money_takes_numbers_only(spark):
    bodies = ["1.5", '"2.5"', '"12d"', '"0x1p3"', '"NaN"', '" 3 "', "null"]
    df = spark.createDataFrame([(i, f'{{"money":{b}}}'.encode()) for i, b in enumerate(bodies)], "i int, value binary")
    got = {r["i"]: r["money"] for r in parse_orders(df, keep=("i",)).collect()}
    assert [got[i] for i in range(len(bodies))] == [1.5, 2.5, None, None, None, 3.0, None]


def test_topic_without_start_positions_is_read_whole(spark, tmp_path):
    rows = [(None, "{}", "app-events", p, o, 0) for p in (0, 3) for o in range(5, 15)]
    tables.messages(spark, str(tmp_path), "app_event_messages", rows)
    assert topic_start_at_offsets(spark, str(tmp_path)).count() == 20
    starts = spark.createDataFrame([("app-events", 3, 12)], "topic string, partition int, offset long")
    assert topic_start_at_offsets(spark, str(tmp_path), starts).count() == 13
