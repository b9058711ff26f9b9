"""Jobs whose result has no exact SQL statement: approximate answers within their bounds,
connected components against a plain union-find, and the seed replay laws."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sluice.plans import actions, devices, readings, words


def test_approx_distinct_devices(spark, odd):
    exact = {r.app_id: r.n for r in devices.device_file_ingest(spark, odd).groupBy("app_id").agg(F.countDistinct("device_id").alias("n")).collect()}
    approx = {r.app_id: r.devices_approx for r in devices.approx_distinct_devices_per_app(spark, odd).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_distinct_users(spark, odd):
    approx = {(r.item, r.action): r.users_approx for r in actions.approx_distinct_users_per_item(spark, odd).collect()}
    funnel = actions.item_funnel(spark, odd).collect()
    assert all((r.item, "buy") in approx for r in funnel if r.buyers > 0)
    for r in funnel:
        if r.buyers:
            assert abs(approx[(r.item, "buy")] - r.buyers) <= 0.05 * r.buyers


def test_approx_quantiles(spark, odd):
    values = defaultdict(list)
    for r in readings.reading_line_parse(spark, odd).collect():
        if not math.isnan(r.temperature):
            values[r.sensor_id].append(r.temperature)
    for r in readings.approx_reading_quantiles(spark, odd).collect():
        v = values[r.sensor_id]
        n = len(v)
        assert r.readings == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            assert got in v
            assert abs(sum(1 for x in v if x <= got) - q * n) <= 0.01 * n + 1 + v.count(got)


def test_approx_top_words(spark, odd):
    exact = {r.word: r["count"] for r in words.word_count_running(spark, odd).collect()}
    n = sum(exact.values())
    got = {r.word: r.count_approx for r in words.approx_top_words(spark, odd).collect()}
    assert len(got) == 20
    assert all(abs(c - exact[w]) <= 0.001 * n for w, c in got.items())
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert all(w in got for w, c in exact.items() if c > twentieth + 0.002 * n)


def test_item_components_match_union_find(spark, odd):
    got = {r.item: (r.component, r.component_size) for r in actions.item_transition_components(spark, odd).collect()}
    nodes = {r.item for r in actions._buy_transitions(spark, odd)[0].select("item").distinct().collect()}
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in actions.item_transitions(spark, odd).collect():
        a, b = find(r.from_item), find(r.to_item)
        if a != b:
            parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    groups = defaultdict(list)
    for x in nodes:
        groups[find(x)].append(x)
    want = {}
    for members in groups.values():
        name = min(members, key=lambda s: s.encode())
        for m in members:
            want[m] = (name, len(members))
    assert got == want


def test_seed_replay_laws(spark, odd):
    seed = devices.device_file_ingest(spark, odd)
    k = seed.count()
    out = devices.device_seed_replay(spark, odd, n=2 * k + 5)
    rows = out.collect()
    assert sorted(r.counter for r in rows) == list(range(2 * k + 5))
    per_line = Counter(r.line_id for r in rows)
    assert set(per_line.values()) <= {2, 3}
    order = sorted(r.line_id for r in seed.collect())
    assert all(r.line_id == order[r.counter % k] for r in rows)


def _csv_rows(lines):
    """Standard CSV quoting by Python's csv module, keeping carriage returns as text."""
    import csv

    out = {}
    for line_id, line in lines:
        fields = next(csv.reader([line.replace("\r", "\x00")]), [])
        fields = [f.replace("\x00", "\r") for f in fields]
        if line == "":
            fields = [""]
        if len(fields) >= 6 and fields[4].lower() in ("true", "false"):
            out[line_id] = (*fields[:4], fields[4].lower() == "true", fields[5])
    return out


def test_device_csv_table_matches_python_csv(spark, odd, small):
    for root in (small, odd):
        lines = [(r.line_id, r.line) for r in spark.read.parquet(f"{root}/device_lines.parquet").collect()]
        want = {k: v for k, v in _csv_rows(lines).items() if v[5] == "production"}
        got = {r.line_id: tuple(r)[1:] for r in devices.device_csv_table(spark, root).collect()}
        assert got == want


def test_declared_csv_files_match_the_table_job(spark, small, tmp_path):
    lines = [r.line for r in spark.read.parquet(f"{small}/device_lines.parquet").orderBy("line_id").collect()]
    land = tmp_path / "csv"
    land.mkdir()
    # the stored lines written out as a landing CSV file
    (land / "devices.csv").write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    devices.device_csv_files(spark, str(land))
    got = sorted(tuple(r) for r in spark.sql("SELECT device_id, app_id, app_version, platform_name, is_first_day, project FROM device_csv WHERE project = 'production'").collect())
    want = sorted(tuple(r)[1:] for r in devices.device_csv_table(spark, small).collect())
    assert got == want
