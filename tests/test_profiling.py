"""Profiling rules on small tables built here, including empty and all-null columns."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from leadlens.operators import profiling


def _tables(spark):
    # made up for the test: a change log where some fields hold one placeholder
    rows = []
    for i in range(400):
        field = ["a", "b", "c", "stage"][i % 4]
        value = "(hidden)" if field != "stage" else str(i % 7)
        rows.append((i, field, value, "x", None, float(i % 5), float(i % 4) * 10.0))
    log = spark.createDataFrame(rows, "id long, field string, value string, const string, empty string, noise double, decided double")
    docs = [('{"k": 1, "z": 2}',)] * 199 + [('{"k": 3, "rare": 1}',), ("[]",), ("{bad",)]
    payloads = spark.createDataFrame(docs, "payload string")
    empty = spark.createDataFrame([], "id long, name string")
    return {"log": log, "docs": payloads, "empty": empty}


def test_json_detection(spark):
    found = {(r.table_name, r.column_name): r for r in profiling.json_column_detect(_tables(spark)).collect()}
    assert found[("docs", "payload")].is_json and found[("docs", "payload")].parsed == 201
    assert not found[("log", "value")].is_json
    assert found[("log", "empty")].non_null == 0 and not found[("log", "empty")].is_json


def test_rule_a_constant_and_filler(spark):
    t = _tables(spark)
    constant = {r.target for r in profiling.rule_a_global(t).collect()}
    assert "log.const" in constant and "log.empty" not in constant
    filler = {(r.target, r.partition): r.rows for r in profiling.rule_a_filler(t).collect()}
    assert filler[("log.value", "field=a")] == 100
    assert ("log.value", "field=stage") not in filler


def test_rule_b_eta2(spark):
    t = _tables(spark)
    b = {(r.target, r.partition): r for r in profiling.rule_b_eta2(t).collect()}
    assert b[("log.decided", "vs field")].verdict == "redundante"
    assert b[("log.noise", "vs field")].verdict == "sin_informacion"


def test_rule_c_keys(spark):
    keys = {r.json_key: r for r in profiling.rule_c_json_keys(_tables(spark)).collect()}
    assert keys["k"].docs == 200 and keys["k"].kept
    assert keys["rare"].share == pytest.approx(1 / 202) and not keys["rare"].kept


def test_keys_and_distincts(spark):
    t = _tables(spark)
    assert {r.target for r in profiling.profile_keys(t).collect()} == {"log.id"}
    stats = {(r.table_name, r.column_name): r for r in profiling.multi_distinct(t).collect()}
    assert stats[("log", "field")].n_distinct == 4
    assert stats[("empty", "id")].n_rows == 0


def test_bernoulli_sample_is_whole_when_small(spark):
    df = _tables(spark)["log"]
    s = profiling.bernoulli_sample(df, 7)
    assert s.count() == df.count() and s.select("scale").distinct().first()[0] == 1.0


def test_approx_distinct_within_bounds(spark):
    from leadlens.plans import jobs

    from .conftest import folder

    f = folder("sf0.01")
    approx = {(r.table_name, r.column_name): r for r in jobs.approx_distinct_profile(spark, f).collect()}
    exact = {(r.table_name, r.column_name): r.n_distinct for r in jobs.multi_distinct(spark, f).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        if v < 100:
            assert approx[k].approx_distinct == v
        else:
            assert abs(approx[k].approx_distinct - v) <= 0.05 * v


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_filler_sends_groups_and_not_rows_to_every_task(spark):
    kind = F.col("id") % 4
    value = F.when(kind < 3, "-").otherwise(F.col("id").cast("string"))
    found = profiling.rule_a_filler({"t": spark.range(1000).select(kind.cast("string").alias("kind"), value.alias("value"))})
    assert "BuildRight" in _plan(found) and "BuildLeft" not in _plan(found)
    assert {(r.target, r.partition, r.rows) for r in found.collect()} == {("t.value", f"kind={k}", 250) for k in range(3)}


def test_key_values_are_not_sent_to_every_task(spark):
    refs = [(F.col("id") % 80 + shift).alias(name) for name, shift in (("ref", 0), ("stray", 50))]
    tables = {"parents": spark.range(100).toDF("key"), "children": spark.range(900).select(*refs)}
    found = profiling.profile_fk_inference(tables)
    assert [(r.child, r.parent, r.overlap) for r in found.collect()] == [("children.ref", "parents.key", 0.8)]
    assert "SortMergeJoin [v" in _plan(found) and "BroadcastHashJoin [v" not in _plan(found)


def test_report_plan_does_not_grow_with_the_tables(spark):
    kind = F.col("id") % 4
    value = F.when(kind < 3, "-").otherwise(F.col("id").cast("string"))
    table = spark.range(1000).select(kind.cast("string").alias("kind"), value.alias("value"), (kind * 2.0).alias("metric"))
    reports = [profiling.profile_report({f"t{k}": table for k in range(n)}) for n in (1, 3)]
    one, three = (_plan(report).count("Exchange") for report in reports)
    assert one == three
    assert reports[1].count() == 3 * reports[0].count() == 3 * 4
