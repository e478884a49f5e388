"""Physical-plan checks: shuffles, pushdown, pruning and single parses."""

import re

from kerf.plans import logs, topics


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    qe = df._jdf.queryExecution()
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return qe.explainString(mode)


def no_python(plan: str) -> bool:
    return not any(k in plan for k in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"))


def test_flagship_plan(spark, odd):
    df = logs.cut_params_above_20(spark, odd)
    plan = physical(df)
    assert plan.count("Exchange ") == 1
    assert "SortAggregate" not in plan and "Sort " not in plan
    assert no_python(plan)
    assert plan.count("from_json(") == 1 and plan.count("parseJson(") == 2
    schema = re.findall(r"ReadSchema: (struct<[^\n]*>)", formatted(df))
    assert schema == ["struct<path:string,dt:date,line_no:bigint,value:string>"]


def test_general_parse_parses_each_way_once(spark, odd):
    df = logs.parse_envelopes(spark, odd)
    plan = physical(df)
    gen = [ln for ln in plan.split("\n") if "Generate inline" in ln]
    assert len(gen) == 1
    assert gen[0].count("from_json(") == 2 and gen[0].count("parseJson(") == 2
    assert no_python(plan)


def test_day_range_reaches_the_scan(spark, odd):
    text = formatted(logs.scan_log_lines(spark, odd))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)[0]
    assert "GreaterThanOrEqual(dt,2026-03-05)" in pushed and "LessThanOrEqual(dt,2026-03-11)" in pushed
    assert "Exchange" not in physical(logs.scan_log_lines(spark, odd))


def test_profiles_shuffle_facts_not_text(spark, odd):
    for job in (logs.layout_profile, logs.item_count_histogram, logs.lines_per_day, logs.count_flat_rows):
        text = formatted(job(spark, odd))
        blocks = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", text)
        assert blocks, job.__name__
        for block in blocks:
            assert "value#" not in block, job.__name__


def test_no_cross_joins_or_sort_dedupe(spark, odd):
    for job in (logs.flatten_declared, logs.layout_profile, logs.number_records, logs.item_rows,
                logs.items_above_20_by_machine, topics.parse_documents, topics.message_counts_by_partition):
        plan = physical(job(spark, odd))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
        assert "SortAggregate" not in plan, job.__name__
        assert no_python(plan), job.__name__


def test_library_defines_no_python_udfs():
    import pathlib

    import kerf
    root = pathlib.Path(kerf.__file__).parent
    for path in root.rglob("*.py"):
        text = path.read_text()
        for marker in ("F.udf(", "@udf", "pandas_udf", "mapInPandas", "applyInPandas", ".rdd."):
            assert marker not in text, f"{path.name}: {marker}"


def test_parts_of_envelopes_are_joined_without_a_broadcast(spark, odd):
    plan = physical(logs.join_envelopes_items(spark, odd))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
