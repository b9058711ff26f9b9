"""Devices online, event fields, similar items and trending windows against plain Python
statements, on messages made up for these tests."""

import json
import random
from collections import Counter, defaultdict

import pytest

from sluice.plans import actions, app_events
from tests import tables

HOUR = 3_600_000


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path)


def log(spark, root, name, topic, bodies):
    tables.messages(spark, root, name, [(None, b, topic, 0, i, i) for i, b in enumerate(bodies)])


def test_online_peak(spark, root):
    rng = random.Random(5)
    minute = 60_000
    seen = [(rng.choice("pq"), f"d{rng.randrange(6)}", rng.randrange(0, 8 * 60) * minute) for _ in range(250)]
    seen += [("r", "alone", t * minute) for t in range(58, 200, 5)] + [("s", "edge", HOUR - 5 * minute), ("s", "edge", 6 * HOUR)]
    bodies = [json.dumps({"project": p, "distinct_id": d, "time": t}) for p, d, t in [*seen, *seen[:50]]]
    bodies += ['{"project":"p","distinct_id":"x","time":"5"}', '{"project":"p","distinct_id":7,"time":5}', "[]", None,
               '{"project":"p","distinct_id":"x","time":-1}', '{"project":"p","distinct_id":"x","time":4102444800000}']
    log(spark, root, "app_event_messages", "app-events", bodies)
    want = {}
    for p in "pqrs":
        # counts change on whole minutes only
        for t in range(0, 9 * HOUR, minute):
            n = len({d for q, d, at in seen if q == p and at <= t < at + 5 * minute})
            if n > want.get((p, t // HOUR), (0, 0))[0]:
                want[p, t // HOUR] = (n, t)
    got = {(r.project, int(r.hour_start.timestamp() * 1000) // HOUR): (r.peak_devices, int(r.peak_at.timestamp() * 1000)) for r in app_events.app_online_peak(spark, root).collect()}
    assert got == want


def test_field_profile(spark, root):
    bodies = [
        '{"a":1,"a":"x","b":{"c/d":{"~":null}},"e":[{"f":1}]}', '{"a":true,"b":{}}', '{"a":1e999,"":' + "9" * 5000 + "}", "{}",
        "[1]", '{"a":NaN}', '{"a":1', None, '{"a":"x"} x',
    ]
    log(spark, root, "app_event_messages", "app-events", bodies)
    got = {(r.path, r.type): (r.messages, r.share, r.first_seen.timestamp(), r.last_seen.timestamp()) for r in app_events.app_event_field_profile(spark, root).collect()}
    assert got == {
        ("/a", "string"): (1, 0.25, 0, 0), ("/a", "boolean"): (1, 0.25, 1, 1), ("/a", "number"): (1, 0.25, 2, 2), ("/", "number"): (1, 0.25, 2, 2),
        ("/b", "object"): (2, 0.5, 0, 1), ("/b/c~1d", "object"): (1, 0.25, 0, 0), ("/b/c~1d/~0", "null"): (1, 0.25, 0, 0), ("/e", "array"): (1, 0.25, 0, 0),
    }


def action(user, item, minute=0, kind="buy"):
    times = f"2024-05-06 {minute // 60:02}:{minute % 60:02}:00"
    return json.dumps({"userid": user, "item": item, "action": kind, "times": times, "userinfo": {"name": "n", "age": 1, "gender": 1}})


def test_similar_items(spark, root):
    rng = random.Random(8)
    buys = [(f"u{rng.randrange(12)}", f"i{rng.randrange(20)}") for _ in range(160)]
    bodies = [action(u, i) for u, i in buys] + [action("u1", ["x", 1, None, "y"]), action("u2", ["y", 1, "x"]), action("u3", 1), action("u4", {"x": 1}), action("u5", "x", kind="view")]
    log(spark, root, "action_messages", "userinfo", bodies)
    buyers = defaultdict(set)
    for u, i in [*buys, ("u1", "x"), ("u1", "y"), ("u2", "x"), ("u2", "y")]:
        buyers[i].add(u)
    want = set()
    for a in buyers:
        near = [(-len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b]), b) for b in buyers if a != b and len(buyers[a] & buyers[b]) > 1]
        want |= {(a, rank, b, len(buyers[a] & buyers[b]), -s) for rank, (s, b) in enumerate(sorted(near)[:10], 1)}
    similar = actions.similar_items(spark, root)
    assert {tuple(r) for r in similar.collect()} == want
    actions.write_lookup(similar, "item", f"{root}/lookup")
    assert spark.read.parquet(f"{root}/lookup").filter("item = 'x'").count() == sum(w[0] == "x" for w in want)


def test_pairs_of_heavy_buyers(spark):
    # one user bought everything, another most of it: few pairs are listed, none is lost
    rng = random.Random(10)
    bought = {("all", f"i{i}") for i in range(60)} | {("most", f"i{i}") for i in range(45)} | {(f"u{rng.randrange(9)}", f"i{rng.randrange(60)}") for _ in range(90)}
    buyers = defaultdict(set)
    for u, i in bought:
        buyers[i].add(u)
    rows = spark.createDataFrame([(u, i, len(buyers[i]), "all") for u, i in bought], "userid string, item string, buyers long, heaviest string")
    got = actions.pairs_bought_together(rows, pairs_per_task=50)
    want = {(a, b, len(buyers[a] & buyers[b]), len(buyers[a]) + len(buyers[b])) for a in buyers for b in buyers if a < b and len(buyers[a] & buyers[b]) > 1}
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert got.rdd.getNumPartitions() > 8


def test_trending_windows(spark, root):
    rng = random.Random(9)
    buys = list({(f"u{rng.randrange(4)}", f"i{rng.randrange(3)}", rng.randrange(600)) for _ in range(150)})
    log(spark, root, "action_messages", "userinfo", [action(*b) for b in buys])
    n, users = Counter(), defaultdict(set)
    for u, i, minute in buys:
        for back in range(6):
            n[minute // 10 - back, i] += 1
            users[minute // 10 - back, i].add(u)
    day = 1_714_953_600
    got = {((int(r.window_start.timestamp()) - day) // 600, r.item): (r.buys, r.buyers) for r in actions.item_buys_sliding_hour(spark, root).collect()}
    assert got == {k: (n[k], len(users[k])) for k in n}
