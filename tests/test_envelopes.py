"""Envelope parsing: edge cases and a whole-table check against the model."""

import json

import pytest
from pyspark.sql import functions as F

import line_rules as R
from kerf.functions.envelope import flatten_declared_fields, parse_envelopes
from kerf.functions.text import numeric_text_above
from kerf.operators import envelopes as E

# Hand-written envelope lines covering every rule; made up for the tests.
CASES = [
    ('{"MachineID":"M1","CutID":"C1","RowsData":[{"Program":"P1","ItemValue":"1.5","CompleteRate":"10"},'
     '{"Program":"P1","ItemValue":"2.5","CompleteRate":"100"}]}', "good", "header"),
    ('{"RowsData":[{"Program":"P2","ItemValue":"3.0","CompleteRate":"20"}],"MachineID":"M2","CutID":"C2"}',
     "good", "trailer"),
    ('{"MachineID":"M3","RowsData":[{"Program":"P3","ItemValue":"4.0","CompleteRate":"20.5"}],"CutID":"C3"}',
     "good", "both"),
    ('{"RowsData":[{"a":"1"}]}', "good", "none"),
    ('{"m":"A","RowsData":[]}', "good", "header"),
    ('{"m":"A"}', "good", "header"),
    ('{"m":"A","RowsData":null,"z":"1"}', "good", "header"),
    ('{"m":"A","RowsData":[{"a":"1","b":"2"},{"b":"4","a":"3"}]}', "good", "header"),
    ('{"m":"A","RowsData":[{"a":"1"},{"a":"2","b":"3"}]}', "good", "header"),
    ('{"m":"A","RowsData":[{"x y":"1"}]}', "good", "header"),
    ('{"m":"A","RowsData":[{"m":"B"}]}', "good", "header"),
    ('{"m":"A","RowsData":[{"a":"x,y"}]}', "good", "header"),
    ('{"m":"A","RowsData":[{"a":1.50,"b":true,"c":null,"d":{"q":[1,2.50]},"e":609.0}]}', "good", "header"),
    ('  {"m" : "A" ,  "RowsData" : [ {"a" : "}] [{ \\"q\\"" } ] }  ', "good", "header"),
    ('{"m":"caf\\u00e9 ☕","RowsData":[{"Alarm Text":"압력"}]}', "good", "header"),
    ('{"m":"A","RowsData":[{"a":', "bad", "bad"),
    ('{"m":"A","RowsData":"oops"}', "bad", "bad"),
    ('{"m":"A","RowsData":"[{\\"a\\":\\"1\\"}]"}', "bad", "bad"),
    ('{"m":"A","m":"B","RowsData":[{"a":"1"}]}', "bad", "bad"),
    ('{"m":"A","RowsData":[{"a":"1","a":"2"}]}', "bad", "bad"),
    ('{"m":"A","RowsData":[{"a":{"z":1,"z":2}}]}', "bad", "bad"),
    ('{"m":"A","RowsData":[1]}', "bad", "bad"),
    ('{"m":"A","RowsData":[null]}', "bad", "bad"),
    ('{"m":"A","RowsData":[{"a":"1"},"x"]}', "bad", "bad"),
    ('{"m":"A"} trailing', "bad", "bad"),
    ('{"m":"A"}]', "bad", "bad"),
    ('{"m":"A"},{"n":"B"}', "bad", "bad"),
    ("{'m':'A'}", "bad", "bad"),
    ("{m:1}", "bad", "bad"),
    ('[{"m":"A"}]', "bad", "bad"),
    ('"text"', "bad", "bad"),
    ("null", "bad", "bad"),
    ("junk", "bad", "bad"),
    ("{}", "good", "header"),
    ('{"RowsData":null}', "good", "none"),
    ('{"m":NaN}', "bad", "bad"),
    ("", "blank", None),
    ("   \t ", "blank", None),
]


@pytest.fixture(scope="module")
def parsed_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "i int, value string")
    return {r.i: r for r in parse_envelopes(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case_kind_and_layout(parsed_cases, i):
    value, kind, layout = CASES[i]
    r = parsed_cases[i]
    got = "blank" if r.blank else ("good" if r.good else "bad")
    assert got == kind, (value, r.reason)
    assert r.layout == layout
    assert (r.reason is not None) == (kind == "bad")
    assert R.parse_line(value)[0] == kind


@pytest.mark.parametrize("i", [i for i, c in enumerate(CASES) if c[1] == "good"])
def test_case_matches_model(parsed_cases, i):
    value = CASES[i][0]
    r = parsed_cases[i]
    _, p = R.parse_line(value)
    assert list(r.keys) == p["keys"]
    assert dict(r.envelope) == p["envelope"]
    assert [dict(m) for m in r.items] == [dict(it) for it in p["items"]]
    assert list(r.header_keys) == p["header"]
    assert list(r.trailer_keys) == p["trailer"]


def test_value_text_rules(parsed_cases):
    r = parsed_cases[12]
    item = dict(r.items[0])
    assert item == {"a": "1.5", "b": "true", "c": None, "d": '{"q":[1,2.5]}', "e": "609.0"}


def test_name_clash_and_space_kept(parsed_cases):
    assert dict(parsed_cases[10].items[0]) == {"m": "B"}
    assert dict(parsed_cases[10].envelope) == {"m": "A"}
    assert list(parsed_cases[9].items[0].keys()) == ["x y"]


def test_whole_odd_table_matches_model(spark, odd):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet").dropDuplicates(["path", "line_no"])
    rows = parse_envelopes(lines).collect()
    assert rows
    for r in rows:
        kind, p = R.parse_line(r.value)
        assert ("blank" if r.blank else "good" if r.good else "bad") == kind, r.value
        if kind != "good":
            continue
        assert list(r.keys) == p["keys"]
        assert dict(r.envelope) == p["envelope"]
        assert [dict(m) for m in r.items] == [dict(it) for it in p["items"]]
        assert r.layout == p["layout"]
        assert list(r.header_keys) == p["header"] and list(r.trailer_keys) == p["trailer"]


def test_fast_flatten_equals_general_flatten(spark, odd):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet").dropDuplicates(["path", "line_no"])
    env, items = ["MachineID", "CutID", "Status"], ["Program", "CompleteRate", "MachineID"]
    fast = flatten_declared_fields(lines, env, items, keep=["path", "line_no"])
    fast = fast.toDF("path", "line_no", "item_pos", "e_MachineID", "CutID", "Status", "Program",
                     "CompleteRate", "i_MachineID")
    g = parse_envelopes(lines).where("good").select("path", "line_no", "envelope",
                                                     F.posexplode("items").alias("item_pos", "it"))
    general = g.select("path", "line_no", F.col("item_pos").cast("int"),
                       F.col("envelope")["MachineID"], F.col("envelope")["CutID"], F.col("envelope")["Status"],
                       F.col("it")["Program"], F.col("it")["CompleteRate"], F.col("it")["MachineID"])
    assert sorted(fast.collect()) == sorted(general.collect())


# Threshold test values: kept and dropped at "> 20", and the ItemValue rule.
KEPT = ["21", "100", "20.5", " 30 ", "3e1", "+25", "20.000000001", "1e2", "21."]
DROPPED = ["20", "020", "9", "", "abc", "NaN", "Infinity", "-Infinity", "45%", "1e400", " ", "0x20", "2 1",
           "20.0", "-30", "1d", None]


def test_threshold_text(spark):
    vals = KEPT + DROPPED
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v string")
    got = {r.i: r.ok for r in df.select("i", numeric_text_above(F.col("v"), 20).alias("ok")).collect()}
    for i, v in enumerate(vals):
        assert got[i] == (v in KEPT), v
        assert R.above(v, 20) == (v in KEPT), v


def test_quarantine_and_flat_account_for_every_line(spark, odd):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    bad = E.quarantine_bad_lines(lines).select("path", "line_no")
    good = E.good_lines(lines).select("path", "line_no")
    distinct = lines.where(~F.col("value").rlike(r"^\s*$")).select("path", "line_no").distinct()
    assert bad.join(good, ["path", "line_no"]).count() == 0
    assert bad.union(good).distinct().count() == distinct.count()
    assert bad.where(F.col("reason").isNull() | (F.length("reason") == 0)).count() == 0


def test_segments_keep_types_and_order(spark):
    v = '{"MachineID":"M3","n":1.50,"RowsData":[{"b":true,"a":2}],"CutID":"C3"}'
    df = spark.createDataFrame([("p", 1, v)], "path string, line_no long, value string")
    rows = E.envelope_segments(df.withColumn("dt", F.current_date())).orderBy("seg_pos").collect()
    assert [r.seg_pos for r in rows] == [0, 1, 2]
    assert json.loads(rows[0].seg) == {"MachineID": "M3", "n": 1.5}
    assert list(json.loads(rows[0].seg)) == ["MachineID", "n"]
    assert json.loads(rows[1].seg) == {"CutID": "C3"}
    assert list(json.loads(rows[2].seg)) == ["b", "a"] and json.loads(rows[2].seg) == {"b": True, "a": 2}


def test_typed_parse_classifies_like_text_parse(spark, odd):
    cases = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "i int, value string")
    lines = spark.read.parquet(f"{odd}/log_lines.parquet").select(F.col("line_no").alias("i"), "value")
    for df in (cases, lines):
        cols = ["i", "value", "blank", "good", "layout", "keys", "header_keys", "trailer_keys", "n_items"]
        text = sorted(tuple(r) for r in parse_envelopes(df).select(*cols).collect())
        typed = sorted(tuple(r) for r in parse_envelopes(df, typed=True).select(*cols).collect())
        assert text == typed


def test_segments_of_null_array_line(spark):
    v = '{"MachineID":"M1","RowsData":null,"Status":"OK"}'
    df = spark.createDataFrame([("p", 1, v)], "path string, line_no long, value string")
    rows = E.envelope_segments(df).orderBy("seg_pos").collect()
    assert [json.loads(r.seg) for r in rows] == [{"MachineID": "M1", "Status": "OK"}, {}]


def test_declared_envelopes_are_the_good_lines(spark, odd):
    from kerf.functions.envelope import declared_envelopes
    lines = spark.read.parquet(f"{odd}/log_lines.parquet").dropDuplicates(["path", "line_no"])
    cases = spark.createDataFrame([("case", i, v) for i, (v, _, _) in enumerate(CASES)],
                                  "path string, line_no long, value string")
    for df in (lines, cases):
        fast = sorted(tuple(r) for r in declared_envelopes(df, ["MachineID", "m"], keep=["path", "line_no"]).collect())
        g = parse_envelopes(df).where("good")
        slow = sorted(tuple(r) for r in g.select("path", "line_no", F.col("envelope")["MachineID"],
                                                 F.col("envelope")["m"]).collect())
        assert fast == slow


def test_item_rows_on_edge_cases(spark):
    cases = spark.createDataFrame([("case", i, v) for i, (v, _, _) in enumerate(CASES)],
                                  "path string, line_no long, value string")
    fast = sorted((r.line_no, r.item_pos, sorted(r.item.items())) for r in E.item_rows(cases).collect())
    g = parse_envelopes(cases).where("good").select("line_no", F.posexplode("items").alias("item_pos", "item"))
    slow = sorted((r.line_no, r.item_pos, sorted(r.item.items())) for r in g.collect())
    assert fast == slow and fast


def test_bad_lines_match_general_parse(spark, odd):
    from kerf.functions.envelope import bad_lines
    lines = spark.read.parquet(f"{odd}/log_lines.parquet").dropDuplicates(["path", "line_no"])
    cases = spark.createDataFrame([("case", i, v) for i, (v, _, _) in enumerate(CASES)],
                                  "path string, line_no long, value string")
    for df in (lines, cases):
        fast = sorted((r.path, r.line_no, r.reason) for r in bad_lines(df).collect())
        slow = sorted((r.path, r.line_no, r.reason)
                      for r in parse_envelopes(df).where("not blank and not good").collect())
        assert fast == slow and fast


def test_line_shape_matches_general_parse(spark, odd):
    from kerf.functions.envelope import line_shape
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    cases = spark.createDataFrame([("case", i, v) for i, (v, _, _) in enumerate(CASES)],
                                  "path string, line_no long, value string")
    for df in (lines, cases):
        cols = ["path", "line_no", "value", "blank", "good", "n_items"]
        fast = sorted(tuple(r) for r in line_shape(df).select(*cols).collect())
        slow = sorted(tuple(r) for r in parse_envelopes(df).select(*cols).collect())
        assert fast == slow


def test_envelope_first_flatten_matches_general_parse(spark, odd):
    from kerf.functions.envelope import flatten_envelope_first
    names = ["MachineID", "CutID", "m", "a", "Program", "x y"]
    lines = spark.read.parquet(f"{odd}/log_lines.parquet").dropDuplicates(["path", "line_no"])
    cases = spark.createDataFrame([("case", i, v) for i, (v, _, _) in enumerate(CASES)] +
                                  [("case", 100, '{"m":null,"RowsData":[{"m":"item","a":"1"}]}')],
                                  "path string, line_no long, value string")
    for df in (lines, cases):
        fast = sorted(tuple(r) for r in flatten_envelope_first(df, names, keep=["path", "line_no"]).collect())
        g = parse_envelopes(df).where("good").select("path", "line_no", "envelope",
                                                      F.posexplode("items").alias("item_pos", "it"))
        cols = [F.when(F.map_contains_key("envelope", F.lit(n)), F.col("envelope")[n]).otherwise(F.col("it")[n])
                for n in names]
        slow = sorted(tuple(r) for r in g.select("path", "line_no", F.col("item_pos").cast("int"), *cols).collect())
        assert fast == slow and fast


def test_line_layouts_match_general_parse(spark, odd):
    from kerf.functions.envelope import line_layouts
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    cases = spark.createDataFrame([("case", i, v) for i, (v, _, _) in enumerate(CASES)] +
                                  [("case", 100, '{"a":1,"RowsData":null}'), ("case", 101, '{"RowsData":[],"a":1}')],
                                  "path string, line_no long, value string")
    for df in (lines, cases):
        cols = ["path", "line_no", "value", "blank", "good", "layout"]
        fast = sorted(tuple(r) for r in line_layouts(df).select(*cols).collect())
        slow = sorted(tuple(r) for r in parse_envelopes(df).select(*cols).collect())
        assert fast == slow


def test_text_that_closes_the_array_is_bad(spark):
    # Malformed lines made up for the test: each ends early and goes on.
    ends = ["0] junk", "false] junk", '"0"] x', "0.4]"]
    rows = [(i, '{"m":"A","RowsData":[{"a":"1"}]},' + end) for i, end in enumerate(ends)]
    rows.append((9, '{"m":[{"b":1},0],"RowsData":[{"a":"1"}]}'))
    lines = spark.createDataFrame(rows, "line_no long, value string").selectExpr("'f' AS path", "date'2026-03-01' AS dt", "*")
    assert {r.line_no for r in E.quarantine_bad_lines(lines).collect()} == {0, 1, 2, 3}
