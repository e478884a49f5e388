"""Log-table jobs checked against a brute-force Python model on the odd tables."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

import line_rules as R
from kerf.plans import loads, logs

ENV = ["MachineID", "CutID", "StartTime", "EndTime", "Status", "Operator"]
ITEM = ["Program", "ItemValue", "CompleteRate", "ParamNo"]


@pytest.fixture(scope="module")
def model(spark, odd):
    """Distinct lines of the odd log table parsed by the model."""
    rows = spark.read.parquet(f"{odd}/log_lines.parquet").collect()
    stored = Counter((r.path, r.line_no) for r in rows)
    lines = {}
    for r in rows:
        lines[(r.path, r.line_no)] = r
    parsed = {k: (r.dt, r.value, *R.parse_line(r.value)) for k, r in lines.items()}
    return {"stored": stored, "lines": parsed}


def flat_rows(model, env=ENV, item=ITEM):
    out = []
    for (path, line_no), (_, _, kind, p) in model["lines"].items():
        if kind != "good":
            continue
        for pos, it in enumerate(p["items"]):
            d = dict(it)
            out.append((path, line_no, pos, *[p["envelope"].get(n) for n in env], *[d.get(n) for n in item]))
    return out


def collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_flat_table(spark, odd, model):
    assert collect(logs.flat_table(spark, odd)) == sorted(flat_rows(model))


def test_cut_params_above_20(spark, odd, model):
    want = [r for r in flat_rows(model, ["MachineID", "CutID"], ["Program", "ItemValue", "CompleteRate"])
            if R.above(r[7], 20)]
    got = logs.cut_params_above_20(spark, odd)
    assert got.columns == ["path", "line_no", "item_pos", "MachineID", "CutID", "Program", "ItemValue",
                           "CompleteRate"]
    assert collect(got) == sorted(want)


def test_sql_over_view_runs_the_same_query(spark, odd):
    assert collect(logs.sql_over_view(spark, odd)) == collect(logs.cut_params_above_20(spark, odd))


def test_threshold_filter(spark, odd, model):
    want = [(r[0], r[1], r[2], r[3], r[10]) for r in flat_rows(model) if R.above(r[10], 500)]
    assert collect(logs.threshold_filter(spark, odd)) == sorted(want)


def test_items_above_20_by_machine(spark, odd, model):
    agg = defaultdict(lambda: [0, 0])
    for r in flat_rows(model):
        agg[r[3]][0] += 1
        agg[r[3]][1] += R.above(r[11], 20)
    got = {r.MachineID: (r.n_items, r.n_above) for r in logs.items_above_20_by_machine(spark, odd).collect()}
    assert got == {k: tuple(v) for k, v in agg.items()}
    assert None in got


def test_counts_and_histogram(spark, odd, model):
    good = [p for (_, _, k, p) in model["lines"].values() if k == "good"]
    assert logs.count_flat_rows(spark, odd).first().n_rows == sum(len(p["items"]) for p in good)
    hist = Counter(len(p["items"]) for p in good)
    assert {r.n_items: r.n_lines for r in logs.item_count_histogram(spark, odd).collect()} == dict(hist)


def test_layout_profiles(spark, odd, model):
    want = Counter(p["layout"] if k == "good" else "bad" for (_, _, k, p) in model["lines"].values() if k != "blank")
    assert {r.layout: r.n_lines for r in logs.layout_profile(spark, odd).collect()} == dict(want)
    per_file = Counter()
    for (path, _), (_, _, k, p) in model["lines"].items():
        per_file[(path, p["layout"] if k == "good" else k)] += 1
    got = {(r.path, r.layout): r.n_lines for r in logs.layout_profile_by_file(spark, odd).collect()}
    assert got == dict(per_file)


def test_lines_per_day(spark, odd, model):
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (path, line_no), (dt, _, k, p) in model["lines"].items():
        w = want[dt]
        w[0] += model["stored"][(path, line_no)]
        w[1] += 1
        w[2] += k == "blank"
        w[3] += k == "bad"
        w[4] += len(p["items"]) if k == "good" else 0
    got = {r.dt: [r.n_rows, r.n_lines, r.n_blank, r.n_bad, r.n_items] for r in logs.lines_per_day(spark, odd).collect()}
    assert got == dict(want)


def test_column_drift_by_day(spark, odd, model):
    want = Counter()
    for (dt, _, k, p) in model["lines"].values():
        if k != "good":
            continue
        for n in {k2 for k2 in p["keys"] if k2 != "RowsData"}:
            want[(dt, "envelope", n)] += 1
        for n in {k2 for it in p["items"] for k2, _ in it}:
            want[(dt, "item", n)] += 1
    got = {(r.dt, r.source, r.name): r.n_lines for r in logs.column_drift_by_day(spark, odd).collect()}
    assert got == dict(want)


def expected_columns(model):
    hdr, trl, itm = {}, {}, {}
    for (_, _, k, p) in model["lines"].values():
        if k != "good":
            continue
        for i, n in enumerate(p["header"]):
            hdr[n] = min(hdr.get(n, i), i)
        for i, n in enumerate(p["trailer"]):
            trl[n] = min(trl.get(n, i), i)
        for it in p["items"]:
            for i, (n, _) in enumerate(it):
                itm[n] = min(itm.get(n, i), i)
    env_names = set(hdr) | set(trl)
    order = sorted(hdr, key=lambda n: (hdr[n], n)) + sorted(set(trl) - set(hdr), key=lambda n: (trl[n], n))
    out = [(n, "envelope", n) for n in order]
    out += [("item_" + n if n in env_names else n, "item", n) for n in sorted(itm, key=lambda n: (itm[n], n))]
    return [(i + 1, *c) for i, c in enumerate(out)]


def test_discover_columns(spark, odd, model):
    got = sorted(tuple(r) for r in logs.discover_columns(spark, odd).collect())
    assert got == expected_columns(model)


def test_flatten_discovered(spark, odd, model):
    cols = expected_columns(model)
    df = logs.flatten_discovered(spark, odd)
    assert df.columns == ["path", "line_no", "item_pos", *[c[1] for c in cols]]
    want = []
    for (path, line_no), (_, _, k, p) in model["lines"].items():
        if k != "good":
            continue
        for pos, it in enumerate(p["items"]):
            d = dict(it)
            want.append((path, line_no, pos, *[p["envelope"].get(n) if s == "envelope" else d.get(n)
                                               for _, _, s, n in cols]))
    assert collect(df) == sorted(want)


def test_flatten_declared(spark, odd, model):
    names = ["MachineID", "CutID", "Program", "ItemValue", "CompleteRate"]
    want = []
    for (path, line_no), (_, _, k, p) in model["lines"].items():
        if k != "good":
            continue
        for pos, it in enumerate(p["items"]):
            d = dict(it)
            want.append((path, line_no, pos,
                         *[p["envelope"][n] if n in p["envelope"] else d.get(n) for n in names]))
    assert collect(logs.flatten_declared(spark, odd)) == sorted(want)


def test_headers_trailers_pairs(spark, odd, model):
    hdr, trl, pairs, merged, items = [], [], [], {}, []
    for (path, line_no), (_, _, k, p) in model["lines"].items():
        if k != "good":
            continue
        env = p["envelope"]
        hdr += [(path, line_no, i, n, env[n]) for i, n in enumerate(p["header"])]
        trl += [(path, line_no, i, n, env[n]) for i, n in enumerate(p["trailer"])]
        pairs += [(path, line_no, "header", -1, i, n, env[n]) for i, n in enumerate(p["header"])]
        pairs += [(path, line_no, "trailer", -1, i, n, env[n]) for i, n in enumerate(p["trailer"])]
        for j, it in enumerate(p["items"]):
            pairs += [(path, line_no, "item", j, i, n, v) for i, (n, v) in enumerate(it)]
            items.append((path, line_no, j, dict(it)))
        if env:
            merged[(path, line_no)] = (p["layout"], env)
    assert collect(logs.envelope_headers(spark, odd)) == sorted(hdr)
    assert collect(logs.envelope_trailers(spark, odd)) == sorted(trl)
    assert sorted(tuple(r) for r in logs.field_pairs(spark, odd).collect()) == sorted(pairs, key=lambda x: x)
    got = {(r.path, r.line_no): (r.layout, dict(r.fields)) for r in logs.merge_header_trailer(spark, odd).collect()}
    assert got == merged
    got_items = sorted((r.path, r.line_no, r.item_pos, dict(r.item)) for r in logs.item_rows(spark, odd).collect())
    assert [g[:3] for g in got_items] == sorted(i[:3] for i in items)
    assert got_items == sorted(items, key=lambda x: x[:3])


def test_parse_envelopes_and_join(spark, odd, model):
    got = {(r.path, r.line_no): (dict(r.envelope), [dict(m) for m in r.items], r.n_items)
           for r in logs.parse_envelopes(spark, odd).collect()}
    want = {k: (p["envelope"], [dict(i) for i in p["items"]], len(p["items"]))
            for k, (_, _, kind, p) in model["lines"].items() if kind == "good"}
    assert got == want
    joined = collect(logs.join_envelopes_items(spark, odd))
    want_j = []
    for (path, line_no), (_, _, kind, p) in model["lines"].items():
        if kind == "good":
            for j, it in enumerate(p["items"]):
                d = dict(it)
                e = p["envelope"]
                want_j.append((path, line_no, j, e.get("MachineID"), e.get("CutID"), e.get("Status"),
                               d.get("Program"), d.get("CompleteRate")))
    assert joined == sorted(want_j)


def test_segments(spark, odd, model):
    got = defaultdict(dict)
    for r in logs.envelope_segments(spark, odd).collect():
        got[(r.path, r.line_no)][r.seg_pos] = json.loads(r.seg)
    for key, (_, _, kind, p) in model["lines"].items():
        if kind != "good":
            assert key not in got
            continue
        obj = dict(p["obj"])
        segs = got[key]
        assert segs[0] == {n: R.plain(obj[n]) for n in p["header"]}
        assert segs[1] == {n: R.plain(obj[n]) for n in p["trailer"]}
        assert [segs[i] for i in range(2, len(segs))] == [R.plain(it) for it in p["raw_items"]]


def test_quarantine(spark, odd, model):
    got = {(r.path, r.line_no) for r in logs.quarantine_bad_lines(spark, odd).collect()}
    assert got == {k for k, v in model["lines"].items() if v[2] == "bad"}


def test_dedupe_and_numbering(spark, odd, model):
    assert logs.dedupe_relanded_lines(spark, odd).count() == len(model["lines"])
    by_path = defaultdict(list)
    for path, line_no in model["lines"]:
        by_path[path].append(line_no)
    want = {(p, n): i for p, ns in by_path.items() for i, n in enumerate(sorted(ns))}
    assert {(r.path, r.line_no): r.record_no for r in logs.number_records(spark, odd).collect()} == want


def test_number_records_across_blocks(spark):
    from kerf.operators.lines import number_records
    rows = [("a", n, "x") for n in [1, 2, 3, 5, 8, 13, 21, 34, 34]] + [("b", n, "y") for n in [7, 3, 100]]
    df = spark.createDataFrame(rows, "path string, line_no long, value string")
    got = {(r.path, r.line_no): r.record_no for r in number_records(df, block=4).collect()}
    assert got == {("a", 1): 0, ("a", 2): 1, ("a", 3): 2, ("a", 5): 3, ("a", 8): 4, ("a", 13): 5,
                   ("a", 21): 6, ("a", 34): 7, ("b", 3): 0, ("b", 7): 1, ("b", 100): 2}


def test_resent_envelopes(spark, odd, model):
    by_text = defaultdict(list)
    for (path, line_no), (_, value, kind, _) in model["lines"].items():
        if kind != "blank":
            by_text[value].append((path, line_no))
    want = sorted((*min(v), t, len(v)) for t, v in by_text.items())
    assert collect(logs.dedupe_resent_envelopes(spark, odd)) == want
    assert any(len(v) > 1 for v in by_text.values())


def test_source_order_and_first_rows(spark, odd, model):
    want = sorted((r[0], r[1], r[2], r[3], r[4], r[11]) for r in flat_rows(model))
    got = sorted(tuple(r) for r in logs.rows_in_source_order(spark, odd).collect())
    assert [g[0] for g in got] == list(range(len(want)))
    assert [g[1:] for g in got] == want
    first = sorted(tuple(r) for r in logs.first_rows(spark, odd).collect())
    assert first == [(i, *w) for i, w in enumerate(want[:20])]


def test_scan_window(spark, odd):
    rows = logs.scan_log_lines(spark, odd).collect()
    import datetime as dt
    assert rows and all(dt.date(2026, 3, 5) <= r.dt <= dt.date(2026, 3, 11) for r in rows)
    assert all(r.path.rsplit("/", 1)[-1].startswith("cutparam-") and r.path.endswith(".log") for r in rows)


def test_csv_round_trip_and_refusal(spark, odd, scratch):
    target = f"{scratch}/csv"
    back = logs.export_flat_csv(spark, odd, target)
    assert collect(back) == collect(logs.flat_table(spark, odd))
    with pytest.raises(AnalysisException):
        logs.export_flat_csv(spark, odd, target)


def test_managed_table_and_refusal(spark, odd):
    name = "kerf_test_flat"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    back = logs.save_flat_table(spark, odd, name)
    n = back.count()
    assert collect(back) == collect(logs.flat_table(spark, odd))
    with pytest.raises(AnalysisException):
        logs.save_flat_table(spark, odd, name)
    assert spark.table(name).count() == n
    spark.sql(f"DROP TABLE {name}")


def test_rows_to_documents(spark, odd):
    docs = {(r.path, r.line_no, r.item_pos): json.loads(r.doc) for r in logs.rows_to_documents(spark, odd).collect()}
    rows = logs.cut_params_above_20(spark, odd).collect()
    assert len(docs) == len(rows)
    for r in rows:
        assert docs[(r.path, r.line_no, r.item_pos)] == {k: v for k, v in r.asDict().items() if v is not None}


def test_logs_to_table_and_daily_load(spark, odd, model, scratch):
    want = sorted(flat_rows(model))
    table = loads.logs_to_table(spark, odd, table="kerf_test_load", out_dir=f"{scratch}/load")
    assert collect(table) == want
    spark.sql("DROP TABLE kerf_test_load")
    root = f"{scratch}/daily"
    days = sorted({v[0] for v in model["lines"].values()})[:3]
    loads.daily_log_load(spark, odd, root=root, days=days)
    again = loads.daily_log_load(spark, odd, root=root, days=days[1:2])
    got = sorted(tuple(r)[:-1] for r in again.collect())
    want_days = sorted(r for r in want if model["lines"][(r[0], r[1])][0] in days)
    assert got == want_days
    assert sorted(loads.loaded_days(spark, f"{root}/loaded")) == days


def test_daily_load_follows_corrected_and_removed_days(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    days = [r.dt for r in lines.select("dt").distinct().orderBy("dt").limit(3).collect()]
    first = lines.where(F.col("dt").isin(days))
    corrected = first.where(F.col("dt") != days[2]).withColumn("value", F.when(F.col("dt") == days[0], F.replace("value", F.lit("MachineID\":\"L"), F.lit("MachineID\":\"K"))).otherwise(F.col("value")))
    spark.read.parquet(f"{odd}/field_lists.parquet").write.parquet(f"{scratch}/a/field_lists.parquet")
    spark.read.parquet(f"{odd}/field_lists.parquet").write.parquet(f"{scratch}/b/field_lists.parquet")
    first.write.parquet(f"{scratch}/a/log_lines.parquet")
    corrected.union(corrected.limit(50)).write.parquet(f"{scratch}/b/log_lines.parquet")
    before = loads.daily_log_load(spark, f"{scratch}/a", root=f"{scratch}/daily").count()
    after = collect(loads.daily_log_load(spark, f"{scratch}/b", root=f"{scratch}/daily").drop("dt"))
    whole = loads.logs_to_table(spark, f"{scratch}/b", table="kerf_test_corrected", out_dir=f"{scratch}/load")
    assert after == collect(whole) and len(after) < before and any("K" in (r[3] or "") for r in after)
    spark.sql("DROP TABLE kerf_test_corrected")


def test_merge_of_separately_stored_parts(spark, odd):
    from kerf.operators import envelopes as E
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    merged = E.merge_parts(E.envelope_headers(lines), E.envelope_trailers(lines))
    got = {(r.path, r.line_no): (r.layout, dict(r.fields)) for r in merged.collect()}
    want = {(r.path, r.line_no): (r.layout, dict(r.fields)) for r in E.merge_header_trailer(lines).collect()}
    assert got == want and got
