"""The journal that a stream keeps in a SQL table, on payments made up for the test."""

import json
import random

import pytest

from sluice.plans import orders
from sluice.sinks import jdbc
from sluice.streaming.journal import journal_tables, start_payment_journal
from tests import landing

T0 = 1_714_953_600


def made_up_messages(rng):
    bodies, second = [], 0
    for i in range(60):
        money = rng.choice([1, "2.50", 3.005, 1e3, "x", None])
        bodies.append(json.dumps({"orderNo": f"o{i}", "type": rng.choice(["pay", "refund", "create"]), "money": money, "zoneCode": rng.choice(["a", "none", None])}))
    bodies += rng.choices(bodies, k=20)
    rows = []
    for i, body in enumerate([*bodies, None, "{"]):
        second += rng.choice([0, 1, 4000])
        rows.append(landing.message(body, i, T0 + second, topic="orders"))
    return rows


def journal(spark, url):
    return sorted((str(r.ZONECODE), r.POSTING, r.ORDERNO, r.TYPE, r.POSTED_AT, r.AMOUNT, r.BALANCE) for r in spark.read.jdbc(url, "journal").collect())


def test_every_payment_is_posted_once(spark, tmp_path):
    rows = made_up_messages(random.Random(4))
    log, base, url = str(tmp_path / "log"), str(tmp_path / "job"), f"jdbc:derby:{tmp_path}/db;create=true"
    for statement in journal_tables("journal"):
        jdbc.execute(spark.range(1), url, statement)

    landing.write_chunks(log, [rows[:7], rows[7:30]], landing.MESSAGE_ARROW)
    start_payment_journal(spark, log, url, "journal", base, max_files_per_trigger=1).awaitTermination()
    landing.write_chunks(log, [rows[30:50]], landing.MESSAGE_ARROW, start=2)
    start_payment_journal(spark, log, url, "journal", base).awaitTermination()
    # a successor with a checkpoint of its own takes over
    landing.write_chunks(log, [rows[50:]], landing.MESSAGE_ARROW, start=3)
    start_payment_journal(spark, log, url, "journal", base, job="successor").awaitTermination()

    spark.read.parquet(log).write.parquet(str(tmp_path / "order_messages.parquet"))
    report = sorted((str(r[0]), *r[1:]) for r in orders.order_payment_journal(spark, str(tmp_path)).collect())
    assert journal(spark, url) == report and len(report) > 15
    rejects = spark.read.parquet(f"{base}/rejects")
    assert {r.job for r in rejects.select("job").collect()} == {"payment_journal", "successor"}
    assert {r.value for r in rejects.collect()} == {r.value for r in orders.payment_rejects(spark, str(tmp_path)).collect()}

    # a job that knows nothing of the others reads the topic anew and posts nothing twice
    start_payment_journal(spark, log, url, "journal", str(tmp_path / "other"), job="anew").awaitTermination()
    assert journal(spark, url) == report


def test_a_failed_batch_comes_again(spark, tmp_path, monkeypatch):
    rows = made_up_messages(random.Random(5))[:20]
    log, base, url = str(tmp_path / "log"), str(tmp_path / "job"), f"jdbc:derby:{tmp_path}/db;create=true"
    for statement in journal_tables("journal"):
        jdbc.execute(spark.range(1), url, statement)
    landing.write_chunks(log, [rows], landing.MESSAGE_ARROW)
    with monkeypatch.context() as broken:
        # the postings are in the table, but the job stops before it notes how far it has read
        broken.setattr("sluice.sources.positions.commit", lambda *a: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            start_payment_journal(spark, log, url, "journal", base).awaitTermination()
    posted = journal(spark, url)
    start_payment_journal(spark, log, url, "journal", base).awaitTermination()
    assert journal(spark, url) == posted and posted
