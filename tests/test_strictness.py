"""Edge cases of validity tests, pivots and readings, with rows written by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlens.functions.jsonx import is_json_container, is_json_object, top_level_keys
from leadlens.functions.times import is_instant_text
from leadlens.operators import profiling, readings, staging
from leadlens.operators.leads import handoff_response

import pytest


def test_only_valid_json_counts(spark):
    # deliberately broken payloads among valid ones, made up for the test
    cases = {
        '{"a": 1}': (True, True),
        '\t\n {"a": {"b": [1, null]}} ': (True, True),
        '{"a": 1, "a": 2}': (True, True),
        "{}": (True, True),
        "[]": (False, True),
        '[{"a": 1}]': (False, True),
        "{'a': 1}": (False, False),
        '{"a": 1} xyz': (False, False),
        '{"a": 1}, {"b": 2}': (False, False),
        '{"a": ': (False, False),
        "7": (False, False),
        "null": (False, False),
        "": (False, False),
    }
    rows = spark.createDataFrame([(text,) for text in cases], "v string")
    found = rows.select("v", is_json_object(F.col("v")).alias("o"), is_json_container(F.col("v")).alias("c")).collect()
    assert {r.v: (r.o, r.c) for r in found} == cases


def test_instants_must_exist(spark):
    rows = spark.createDataFrame([("2025-10-01T00:30:00Z",), ("2025-13-45T10:00:00Z",), ("soon",), (None,)], "v string")
    assert [r[0] for r in rows.select(is_instant_text(F.col("v"))).collect()] == [True, False, False, False]


def test_pivot_has_a_column_for_each_of_many_keys(spark):
    attributes = spark.range(700).selectExpr("id % 3 as contact_id", "concat('k', id) as key", "string(id) as value")
    keys = staging.attribute_keys(attributes)
    assert len(keys) == 700 and len(staging.eav_pivot(attributes, keys).columns) == 701


def test_small_sets_are_counted_exactly_by_sketches(spark):
    wide = spark.range(3_000).select(*[F.pmod(F.xxhash64("id", F.lit(k)) , F.lit(10**12)).alias(f"w{k}") for k in range(2)], *[(F.col("id") % 99 * 7919 + k).alias(f"c{k}") for k in range(12)])
    found = profiling.approx_distinct_profile({"t": wide}, exact_below_rows=0).collect()
    assert all(r.approx_distinct == 99 for r in found if r.column_name.startswith("c"))


def test_instants_of_a_repeated_hour_stay_apart(spark):
    # clocks in Santiago go back at 03:00 UTC on 2025-04-06
    rows = spark.createDataFrame([("2025-04-06T02:30:00Z",), ("2025-04-06T03:30:00Z",)], "t string").selectExpr("timestamp(t) as at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
        assert profiling.multi_distinct({"t": rows}).first().n_distinct == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_worst_step_of_a_short_path_has_no_row(spark):
    path = spark.createDataFrame([], "step int, label string, value long, drop_pct double, lost long")
    assert readings.worst_step(path).count() == 0


def test_answers_of_a_lead_with_most_messages(spark):
    calls = spark.createDataFrame([(1, "transferir_a_humano", "2025-05-01T10:00:00Z"), (2, "otro", "2025-05-01T10:00:00Z")], "contact_id long, tool string, t string")
    calls = calls.select("contact_id", "tool", F.col("t").cast("timestamp").alias("executed_at"))
    messages = spark.range(5_000).selectExpr(
        "id", "1L as contact_id", "'vendedor' as sender_kind", "timestamp('2025-05-01T09:00:00Z') + make_interval(0,0,0,0,0,id) as sent_at"
    )
    found = handoff_response(calls, messages).collect()
    assert [(r.contact_id, round(r.hours_to_answer * 60)) for r in found] == [(1, 1)]


def test_nothing_may_follow_a_json_value(spark):
    # made-up texts in which a bracket or brace closes too early, or a second value follows
    bad = ['{"a": 1}] xyz', '{"a": 1}} xyz', '{"a": 1},{"b": 2}', '{"a": 1},"b": 2', '[1]] xyz', "[1],[2]", '{"a": 1}]', "[1]}", "{", "["]
    good = ['{"a": 1}', ' {"a": [1, {"b": null}]}\n', "{}", "[]", "[1, [2]]", '{"a": 1, "a": 2}', '[{"a": "]"}]']
    rows = spark.createDataFrame([(v, v in good) for v in bad + good], "v string, good boolean")
    found = rows.select("v", "good", is_json_container(F.col("v")).alias("c"), top_level_keys(F.col("v")).alias("k")).collect()
    assert [r.v for r in found if r.c != r.good] == []
    assert {r.v: r.k for r in found if r.k is not None} == {v: ["a"] if '"a"' in v else [] for v in good if v.strip()[0] == "{"}
