"""JSON values keep their type and their text: hand-written bodies, made up for the test."""

import pytest

from sluice.plans import actions, app_events
from tests import tables

INFO = '{"name":"Du","age":"66","gender":1}'


def action(item, user=1, info=INFO, at="2024-05-06 02:10:48", kind="buy"):
    return f'{{"userid":{user},"item":{item},"action":"{kind}","times":"{at}","userinfo":{info}}}'


def store(spark, root, name, bodies):
    tables.messages(spark, root, name, [(None, b, "app-events", 0, i, 1_714_961_448 + i) for i, b in enumerate(bodies)])


@pytest.mark.parametrize(
    ("item", "items"),
    [
        ('"i1"', "i1"), ('["a", "b"]', "[a,b]"), (r'"[new] 5\" pad"', '[new] 5" pad'), ('["a",null,3.10]', "[a,null,3.10]"),
        ("12.50", "12.50"), ('"x~"', "x~"), ('""', ""), ('"~1"', "~1"),
    ],
)
def test_items_keep_their_text(spark, tmp_path, item, items):
    store(spark, str(tmp_path), "action_messages", [action(item)])
    assert [r["items"] for r in actions.user_action_flatten(spark, str(tmp_path), 0).collect()] == [items]


def test_reject_reasons_follow_json_types(spark, tmp_path):
    quoted = '"{\\"name\\":\\"a\\",\\"age\\":1,\\"gender\\":1}"'
    bodies = [
        action('"i"', info=quoted), action("null"), action('"i"', info='{"name":"a","age":1.0,"gender":1}'), action("01"),
        action('"i"') + "}", "[1]", action('"i"', at="2024-02-30 00:00:00"), action('"i"'),
    ]
    store(spark, str(tmp_path), "action_messages", bodies)
    got = {r.offset: r.reason for r in actions.user_action_rejects(spark, str(tmp_path)).collect()}
    assert got == {0: "missing_field", 1: "missing_field", 2: "bad_number", 3: "not_json", 4: "not_json", 5: "not_json", 6: "bad_time"}


def test_item_reports_on_odd_items(spark, tmp_path):
    root = str(tmp_path)
    store(spark, root, "action_messages", [
        action('"[a]"', at="2024-05-06 02:00:00"), action('"b"', at="2024-05-06 02:00:01"), action('"b"', at="2024-05-06 02:00:01"),
        action('["c",null]', at="2024-05-06 02:00:02"), action('"d"', user=2, kind="view"), action('"d"', user=2, kind="share"), action('"e"', kind="share"),
    ])
    funnel = {r["item"]: (r.viewers, r.buyers) for r in actions.item_funnel(spark, root).collect()}
    assert funnel == {"[a]": (0, 1), "b": (0, 1), "c": (0, 1), None: (0, 1), "d": (1, 0), "e": (0, 0)}
    assert [tuple(r) for r in actions.item_transitions(spark, root).collect()] == [("[a]", "b", 1, 1)]
    users = {(r["item"], r.action): r.users_approx for r in actions.approx_distinct_users_per_item(spark, root).collect()}
    assert users["b", "buy"] == 1 and users["d", "view"] == 1
    lag = actions.action_ingest_lag(spark, root).collect()
    assert [(r.messages, r.max_lag_ms) for r in lag] == [(6, 649_000)]  # the pair [c, null]: 02:00:02, sent at 02:10:51


def test_app_event_values_as_written(spark, tmp_path):
    store(spark, str(tmp_path), "app_event_messages", [
        '{"event":1.10,"properties":{"$app_version":1e3},"project":["a", "b"],"projects":[1.10, {"x":-0.50}, "c\\"~1\\"", true]}',
        '{"event":null,"properties":null,"project":null,"project":"x"}',
        '{"event":"网页","properties":{"$app_version":"1.1.0"},"project":"production"}',
        '{1:2,"properties":1,"project":1}', '{"event":1,"project":1}', '{"properties":"{}"}',
    ])
    got = {r.offset: (r.event, r.app_version, r.project, r.projects) for r in app_events.app_event_fields(spark, str(tmp_path)).collect()}
    assert got == {
        0: ("1.10", "1e3", "[a,b]", '[1.10,{"x":-0.50},"c\\"~1\\"",true]'),
        1: ("null", None, "x", None),
        2: ('"网页"', '"1.1.0"', "production", None),
    }
    reasons = {r.offset: r.reason for r in app_events.app_event_rejects(spark, str(tmp_path)).collect()}
    assert reasons == {3: "not_json", 4: "missing_properties", 5: "missing_project"}
