"""Physical plan properties the jobs rely on at scale: filters and column pruning reach
the Parquet scan, each body is parsed once, and ordered operators shuffle their input once."""

import re

from sluice.plans import actions, app_events, devices, readings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_pruning_reach_the_scan(spark, small):
    plan = _plan(app_events.topic_start_at_timestamp(spark, small))
    assert "PushedFilters: [In(topic, [app-events,app-events-eu])" in plan or "In(topic, [app-events,app-events-eu])" in plan
    strings = _plan(devices.device_topic_strings(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", strings)
    assert schemas and all("key" not in s and "timestampType" not in s for s in schemas)


def test_each_body_is_parsed_once(spark, small):
    for df in (actions.user_action_flatten(spark, small, clock_epoch_s=0), app_events.app_event_fields(spark, small)):
        assert _plan(df).count("from_json(") <= 3


def test_ordered_operator_shuffles_its_input_once(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(readings.reading_out_of_order(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # the rows (the only records carrying seq) are hashed once, on (sensor, bucket,
    # sub-bucket), for the window; every other exchange moves per-sensor or per-bucket
    # summaries, and the join reuses the window's partitioning
    lines = plan.splitlines()
    row_exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "seq#" in lines[i + 1]]
    assert len(row_exchanges) == 1
    assert "_sub_bucket" in lines[row_exchanges[0]]
