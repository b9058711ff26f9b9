"""The batch reports by name, and a job that writes them as tables.

Each report is a function of (spark, root) over the stored input tables. ``write_reports``
runs any subset and writes each result as Parquet under one output folder, one report at
a time, so a scheduler can rerun a failed report on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import actions, app_events, devices, orders, readings, recommendations, topics, words

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    # device lines and the device topic
    "app_version_adoption": devices.app_version_adoption,
    "devices_by_project_platform": devices.devices_by_project_platform,
    "approx_distinct_devices_per_app": devices.approx_distinct_devices_per_app,
    "device_file_ingest": devices.device_file_ingest,
    "device_line_rejects": devices.device_line_rejects,
    "device_fan_out": devices.device_fan_out,
    "device_lines_to_files": devices.device_lines_to_files,
    "device_seed_replay": devices.device_seed_replay,
    "device_state_history": devices.device_state_history,
    "device_sql_lookup": devices.device_sql_lookup,
    "production_devices_table": devices.production_devices_table,
    "production_devices_sql": devices.production_devices_sql,
    "device_csv_table": devices.device_csv_table,
    "device_csv_rejects": devices.device_csv_rejects,
    "device_topic_ingest": devices.device_topic_ingest,
    "device_topic_rejects": devices.device_topic_rejects,
    "device_topic_strings": devices.device_topic_strings,
    "device_topic_relay": devices.device_topic_relay,
    "device_index_append": devices.device_index_documents,
    "platform_temp_upsert": devices.platform_temp_upsert,
    "platform_hash_write": devices.platform_hash_write,
    "device_latest_state": devices.device_latest_state,
    "new_devices_hourly": devices.new_devices_hourly,
    "device_stream_table_append": devices.device_stream_table_append,
    # readings
    "reading_line_parse": readings.reading_line_parse,
    "reading_line_rejects": readings.reading_line_rejects,
    "reading_hourly_stats": readings.reading_hourly_stats,
    "reading_sensor_quantiles": readings.reading_sensor_quantiles,
    "approx_reading_quantiles": readings.approx_reading_quantiles,
    "reading_sensor_gaps": readings.reading_sensor_gaps,
    "reading_out_of_order": readings.reading_out_of_order,
    "reading_latest_per_sensor": readings.reading_latest_per_sensor,
    "reading_window_all_rows": readings.reading_window_all_rows,
    "reading_late_status": readings.reading_late_status,
    "reading_too_late_rows": readings.reading_too_late_rows,
    "reading_window_first_firing": readings.reading_window_first_firing,
    "reading_window_min_last": readings.reading_window_min_last,
    "reading_sliding_window": readings.reading_sliding_window,
    "reading_session_window": readings.reading_session_window,
    "reading_session_window_stream": readings.reading_session_window_stream,
    "reading_jump_alerts": readings.reading_jump_alerts,
    "reading_regular_series": readings.reading_regular_series,
    # user actions
    "user_action_flatten": actions.user_action_flatten,
    "user_action_rejects": actions.user_action_rejects,
    "user_actions_to_store": actions.user_actions_to_store,
    "action_counts_hourly": actions.action_counts_hourly,
    "action_counts_per_minute_stream": actions.action_counts_per_minute_stream,
    "action_ingest_lag": actions.action_ingest_lag,
    "action_lateness_hourly": actions.action_lateness_hourly,
    "action_message_dedup": actions.action_message_dedup,
    "item_funnel": actions.item_funnel,
    "next_item_recommendations": actions.next_item_recommendations,
    "personal_recommendations": recommendations.personal_recommendations,
    "similar_items": actions.similar_items,
    "top_items_by_buyers": actions.top_items_by_buyers,
    "user_daily_activity": actions.user_daily_activity,
    "user_sessions": actions.user_sessions,
    "item_transitions": actions.item_transitions,
    "item_transition_components": actions.item_transition_components,
    "user_action_pivot": actions.user_action_pivot,
    "approx_distinct_users_per_item": actions.approx_distinct_users_per_item,
    "item_buys_sliding_hour": actions.item_buys_sliding_hour,
    "latest_user_profile": actions.latest_user_profile,
    "topic_resume_after_stop": actions.topic_resume_after_stop,
    # app events
    "app_event_fields": app_events.app_event_fields,
    "app_event_funnel": app_events.app_event_funnel,
    "app_device_retention": app_events.app_device_retention,
    "app_online_peak": app_events.app_online_peak,
    "app_event_field_profile": app_events.app_event_field_profile,
    "production_event_relay": app_events.production_event_relay,
    "app_event_rejects": app_events.app_event_rejects,
    "app_events_to_files": app_events.app_events_to_files,
    "app_event_counts": app_events.app_event_counts,
    "app_event_daily_devices": app_events.app_event_daily_devices,
    "topics_json_union": app_events.topics_json_union,
    "topic_start_at_timestamp": app_events.topic_start_at_timestamp,
    "topic_start_at_offsets": app_events.topic_start_at_offsets,
    # orders
    "order_money_by_zone": orders.order_money_by_zone,
    "order_latest_state": orders.order_latest_state,
    "order_payment_timeouts": orders.order_payment_timeouts,
    "order_search_documents": orders.order_search_documents,
    "order_payment_journal": orders.order_payment_journal,
    "order_status_funnel": orders.order_status_funnel,
    "product_revenue_rank": orders.product_revenue_rank,
    "order_table_typed": orders.order_table_typed,
    "order_table_rejects": orders.order_table_rejects,
    "score_topic_table": orders.score_topic_table,
    # words
    "word_count_batch": words.word_count_batch,
    "word_count_running": words.word_count_running,
    "word_count_history": words.word_count_history,
    "word_count_by_file": words.word_count_by_file,
    "word_count_top": words.word_count_top,
    "text_tokens": words.text_tokens,
    "approx_top_words": words.approx_top_words,
    # topic logs
    "partition_offset_summary": topics.partition_offset_summary,
    "duplicate_message_report": topics.duplicate_message_report,
}


def write_reports(spark: SparkSession, root: str, out: str, names: Iterable[str] | None = None, mode: str = "overwrite") -> list[str]:
    """Write the named reports (all by default) as Parquet tables ``out/<name>``."""
    done = []
    for name in names if names is not None else REPORTS:
        REPORTS[name](spark, root).write.mode(mode).parquet(f"{out.rstrip('/')}/{name}")
        done.append(name)
    return done
