"""Typed tables round-trip: what is written reads back as the jobs' rows, and each input
row lands in exactly one of the typed table and its quarantine."""

import os

from pyspark.sql import functions as F

from sluice.plans import actions, common, devices, ingest, readings
from sluice.testing.compare import compare_rows


def test_ingest_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "typed")
    ingest.ingest_all(spark, odd, out)
    back = spark.read.parquet(os.path.join(out, "devices"))
    assert compare_rows([tuple(r) for r in back.collect()], [tuple(r) for r in devices.device_file_ingest(spark, odd).collect()]) is None
    rej = spark.read.parquet(os.path.join(out, "device_line_rejects"))
    total = common.device_lines(spark, odd).count()
    assert back.count() + rej.count() == total
    assert back.select("line_id").intersect(rej.select("line_id")).count() == 0
    r = spark.read.parquet(os.path.join(out, "readings"))
    assert r.count() + spark.read.parquet(os.path.join(out, "reading_rejects")).count() == common.reading_lines(spark, odd).count()
    assert any(d.startswith("day=") for d in os.listdir(os.path.join(out, "readings")))
    a = spark.read.parquet(os.path.join(out, "actions"))
    assert a.count() + spark.read.parquet(os.path.join(out, "action_rejects")).count() == common.action_messages(spark, odd).count()
    one_day = a.filter(F.col("day") == F.lit("2024-05-06").cast("date"))
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().executedPlan().toString()
    assert one_day.count() == actions.user_action_flatten(spark, odd, clock_epoch_s=0).filter(
        F.col("ctime").between(1714953600000, 1715039999999)
    ).count()


def test_write_reports(spark, small, tmp_path):
    from sluice.plans.catalog import REPORTS, write_reports

    out = str(tmp_path / "reports")
    names = ["word_count_top", "reading_window_min_last", "order_money_by_zone"]
    assert write_reports(spark, small, out, names) == names
    for n in names:
        assert spark.read.parquet(os.path.join(out, n)).count() == REPORTS[n](spark, small).count()


def test_ingest_device_text_files(spark, small, tmp_path):
    land = tmp_path / "landing"
    land.mkdir()
    lines = [r.line for r in spark.read.parquet(os.path.join(small, "device_lines.parquet")).orderBy("line_id").collect()]
    half = len(lines) // 2
    # the stored lines written out as two landing text files
    for i, chunk in enumerate((lines[:half], lines[half:])):
        (land / f"devices-{i}.txt").write_text("".join(line + "\n" for line in chunk), encoding="utf-8")
    out = str(tmp_path / "typed")
    ingest.ingest_device_text_files(spark, str(land), out)
    typed = spark.read.parquet(os.path.join(out, "devices_from_files"))
    rejects = spark.read.parquet(os.path.join(out, "device_file_rejects"))
    want = devices.device_file_ingest(spark, small)
    assert typed.count() == want.count()
    assert typed.count() + rejects.count() == len(lines)
    assert sorted(tuple(r)[1:] for r in typed.collect()) == sorted(tuple(r)[1:] for r in want.collect())
