"""Every DuckDB statement of a job's result, by job name."""

from __future__ import annotations


def all_sql() -> dict[str, str]:
    from sluice.plans import actions_sql, app_events_sql, devices_sql, orders_sql, readings_sql, topics_sql, words_sql

    out: dict[str, str] = {}
    for mod in (devices_sql, readings_sql, actions_sql, app_events_sql, orders_sql, words_sql, topics_sql):
        out.update(mod.SQL)
    return out
