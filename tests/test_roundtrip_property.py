"""Property: nesting rows into envelopes and flattening them gives the rows back.

Envelopes are generated with random field names and text (quotes, commas,
``}]``, ``[{``, escapes, non-ASCII), random key order and layout, then
written as JSON lines; the flat table must reproduce every item exactly.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kerf.operators.flat import flatten, flatten_declared
from kerf.sinks.files import read_csv, write_csv

TRICKY = st.sampled_from(['"', ",", "}]", "[{", "\\", "é", "☕", "압력", " ", "\t", "{", ":", "\n", "RowsData"])
TEXT = st.lists(st.one_of(TRICKY, st.text(max_size=4)), max_size=6).map("".join)
VALUE = st.one_of(TEXT, st.none())
ENV = ["MachineID", "CutID", "Status"]
ITEM = ["Program", "CompleteRate", "Alarm Text"]


@st.composite
def envelope(draw):
    env = {n: draw(VALUE) for n in ENV if draw(st.booleans())}
    items = []
    for _ in range(draw(st.integers(0, 4))):
        names = draw(st.permutations(ITEM))
        items.append({n: draw(VALUE) for n in names if draw(st.booleans())})
    keys = list(env)
    pos = draw(st.integers(0, len(keys)))
    ordered = keys[:pos] + ["RowsData"] + keys[pos:]
    body = {k: (items if k == "RowsData" else env[k]) for k in ordered}
    sep = draw(st.sampled_from([(",", ":"), (", ", ": ")]))
    return env, items, json.dumps(body, ensure_ascii=draw(st.booleans()), separators=sep)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.too_slow])
@given(st.lists(envelope(), min_size=1, max_size=40))
def test_nest_then_flatten_round_trip(spark, envs):
    lines = [("p", i + 1, text) for i, (_, _, text) in enumerate(envs)]
    df = spark.createDataFrame(lines, "path string, line_no long, value string")
    got = sorted(tuple(r) for r in flatten(df, ENV, ITEM).collect())
    want = sorted(
        ("p", i + 1, j, *[env.get(n) for n in ENV], *[it.get(n) for n in ITEM])
        for i, (env, items, _) in enumerate(envs) for j, it in enumerate(items))
    assert got == want
    declared = sorted(tuple(r) for r in flatten_declared(df, ENV + ITEM).collect())
    want_declared = sorted(
        ("p", i + 1, j, *[env[n] if n in env else it.get(n) for n in ENV], *[it.get(n) for n in ITEM])
        for i, (env, items, _) in enumerate(envs) for j, it in enumerate(items))
    assert declared == want_declared


def test_line_ends_and_nul_inside_values_survive(spark, tmp_path):
    df = spark.createDataFrame([("a\rb", "c\r\nd"), ("\0", "\r"), (None, "")], "x string, y string")
    write_csv(df, f"{tmp_path}/out")
    assert set(read_csv(spark, f"{tmp_path}/out", df.schema).collect()) == set(df.collect())
