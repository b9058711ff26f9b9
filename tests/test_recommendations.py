"""Personal recommendations against a plain Python statement of the score, on actions made up for the test."""

import json
import random
from collections import Counter, defaultdict

import pytest

from sluice.plans import recommendations
from tests import tables

DAY = 1_714_953_600


def action(user, item, second, kind):
    times = f"2024-05-06 {second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}"
    return json.dumps({"userid": user, "item": item, "action": kind, "times": times, "userinfo": {"name": "n", "age": 1, "gender": 1}})


def scores(seen, successors, prior):
    """Per user, the score of every item that the user has not bought."""
    steps, buyers, own = defaultdict(Counter), defaultdict(set), defaultdict(set)
    per_user = defaultdict(list)
    for u, i, t, a in seen:
        per_user[u].append((t, i, a))
        own[u].add(i)
        buyers[i] |= {u} if a == "buy" else set()
    for rows in per_user.values():
        rows.sort()
        for (_, before, _), (_, item, kind) in zip(rows, rows[1:]):
            if kind == "buy" and before != item:
                steps[before][item] += 1
    best = {i: dict(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:successors]) for i, c in steps.items()}
    total = sum(map(len, buyers.values()))

    def chance(j, i):
        return (best.get(j, {}).get(i, 0) + prior * (len(buyers[i]) / total if total else 0)) / (sum(steps[j].values()) + prior)

    return {u: {i: sum(chance(j, i) for j in own[u]) / len(own[u]) for i in buyers if u not in buyers[i]} for u in own}


def made_up_actions():
    rng = random.Random(3)
    rows = [(f"u{rng.randrange(9)}", f"i{min(rng.randrange(14), rng.randrange(14))}", rng.randrange(60_000), rng.choice(["buy", "view"])) for _ in range(150)]
    # one user bought nearly everything, one only looked, and one comes after the learning time
    return [*rows, *[("all", f"i{i}", i, "buy") for i in range(13)], ("looks", "i3", 5, "view"), ("later", "i1", 70_000, "buy")]


@pytest.mark.parametrize("successors", [2, 0])
def test_lists_hold_the_best_unbought_items(spark, tmp_path, successors):
    rows = made_up_actions()
    bodies = [action(*r) for r in [*rows, *rows[:20]]] + [action("u1", ["x", 1, None], 7, "view"), action("u2", 5, 7, "buy"), "[]", None]
    tables.messages(spark, str(tmp_path), "action_messages", [(None, b, "userinfo", 0, i, i) for i, b in enumerate(bodies)])
    want = scores({r for r in rows if r[2] < 64_800} | {("u1", "x", 7, "view")}, successors, 4.0)
    listed = recommendations.personal_recommendations(spark, str(tmp_path), k=5, prior=4.0, successors=successors)
    got = defaultdict(list)
    for r in sorted(listed.collect(), key=lambda r: (r.userid, r.rank)):
        assert r.score == pytest.approx(want[r.userid][r.item], abs=1e-9)
        got[r.userid].append((r.rank, r.item, r.score))
    assert set(got) == set(want) and len(got["all"]) < 5
    for user, rows_of_user in got.items():
        best = sorted(want[user].values(), reverse=True)[:5]
        assert [s for _, _, s in rows_of_user] == pytest.approx(best, abs=1e-9)
        assert [r for r, _, _ in rows_of_user] == list(range(1, len(best) + 1)) and len({i for _, i, _ in rows_of_user}) == len(best)


def test_nobody_bought_and_nobody_came(spark, tmp_path):
    tables.messages(spark, str(tmp_path), "action_messages", [(None, action("u", "a", 1, "view"), "userinfo", 0, 0, 0)])
    got = recommendations.personal_recommendations(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("u", 1, "a", 0.0)]
    tables.messages(spark, str(tmp_path), "action_messages", [(None, None, "userinfo", 0, 0, 0)])
    assert recommendations.personal_recommendations(spark, str(tmp_path)).isEmpty()


def test_lists_hit_later_buys_as_often_as_popular_items(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    hits = [recommendations.recommendation_hits(spark, root, recommendations.personal_recommendations(spark, root, successors=n)) for n in (20, 0)]
    assert hits[0] >= 0.9 * hits[1] > 0
