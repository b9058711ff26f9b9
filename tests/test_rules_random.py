"""The line rules against plain Python statements of the same rules, on many random lines
made up for the test from an alphabet of separators, quotes, spaces and boolean words."""

import math
import random
import re

from sluice.functions.devices import parse_devices
from sluice.functions.readings import parse_readings
from sluice.functions.text import explode_tokens

PIECES = ["a", "B", "中", ",", ",", ",", '"', " ", "  ", "\t", "\r", "true", "FALSE", "True", "yes", "", "1", "-2", "3.5", "NaN", "+Infinity", "x"]


def _random_lines(seed, n=600):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 14))) for _ in range(n)]


def _device_rule(line):
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 6 or fields[4].lower() not in ("true", "false"):
        return None
    return (*fields[:4], fields[4].lower() == "true", fields[5])


def test_device_rule_matches_python(spark):
    lines = _random_lines(1) + ["d,a,v,p,true,prod", "d,a,,p,TRUE,prod,extra,", "d,a,v,p,true,"]
    df = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    got = {r.id: (r.device_id, r.app_id, r.app_version, r.platform_name, r.is_first_day, r.project) if r.reject_reason is None else None
           for r in parse_devices(df, "line", keep=("id",)).collect()}
    assert got == {i: _device_rule(line) for i, line in enumerate(lines)}


def _reading_rule(line):
    fields = line.split(",")
    if len(fields) < 3:
        return None
    t, temp = fields[1].strip(" "), fields[2].strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t) or not -(2**63) <= int(t) < 2**63:
        return None
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)", temp):
        return None
    return (fields[0], int(t), float(temp.replace("Infinity", "inf")))


def test_reading_rule_matches_python(spark):
    rnd = random.Random(2)
    parts = ["s1", "s 2", "", " 17 ", "18", "1.5", "x", "NaN", "-Infinity", " +3 ", "2e3", "7."]
    lines = [",".join(rnd.choice(parts) for _ in range(rnd.randint(1, 5))) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = {}
    for r in parse_readings(df, "line", keep=("seq",)).collect():
        got[r.seq] = None if r.reject_reason is not None else (r.sensor_id, r.timestamp_s, r.temperature)
    want = {i: _reading_rule(line) for i, line in enumerate(lines)}
    assert set(got) == set(want)
    for i, w in want.items():
        g = got[i]
        if w is None or g is None:
            assert g == w, (lines[i], g, w)
        else:
            assert g[:2] == w[:2] and (g[2] == w[2] or (math.isnan(g[2]) and math.isnan(w[2]))), (lines[i], g, w)


def _tokens(line):
    if line and set(line) == {" "}:
        return []
    return line.rstrip(" ").split(" ")


def test_tokens_match_python(spark):
    lines = _random_lines(3)
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {}
    for r in explode_tokens(df, keep=("line_id",), with_pos=True).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.token))
    want = {i: list(enumerate(_tokens(line))) for i, line in enumerate(lines) if _tokens(line)}
    assert {k: sorted(v) for k, v in got.items()} == want


def _python_is_object(body):
    import json

    def reject(_):
        raise ValueError("not standard JSON")

    try:
        return isinstance(json.loads(body, parse_constant=reject), dict)
    except ValueError:
        return False


def test_json_object_check_matches_python(spark):
    from pyspark.sql import functions as F

    from sluice.functions.jsontext import is_object, parse_object

    rnd = random.Random(4)
    base = [
        '{"userid":"u1","item":["a","b"],"times":" 2024-05-06 00:00:01 ","userinfo":{"name":"N","age":"3","gender":1}}',
        '{"event":"登录","properties":{"$app_version":2.0},"project":null}',
        '{"a":[1,2,{"b":"c\\\\"d"}],"e":-0.5e3}',
    ]
    bodies = []
    for _ in range(400):
        b = rnd.choice(base)
        op = rnd.randrange(5)
        if op == 0:
            b = b[: rnd.randrange(len(b) + 1)]
        elif op == 1:
            b = b + rnd.choice([" ", "\n", "x", "}", ",", " {}"])
        elif op == 2:
            i = rnd.randrange(len(b))
            b = b[:i] + rnd.choice(["'", '"', "\t", "NaN", "", ":"]) + b[i + 1:]
        elif op == 3:
            b = rnd.choice([" ", "\n", "[", ""]) + b
        bodies.append(b)
    df = spark.createDataFrame(list(enumerate(bodies)), "id long, body string")
    got = {r.id: r.ok for r in df.select("id", is_object(F.col("body"), parse_object(F.col("body"), "a string")).alias("ok")).collect()}
    want = {i: _python_is_object(b) for i, b in enumerate(bodies)}
    diffs = [(bodies[i], got[i], want[i]) for i in want if got[i] != want[i]]
    assert not diffs, diffs[:5]
