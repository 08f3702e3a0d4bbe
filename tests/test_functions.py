"""Column helpers: instants, local months, rounding ties and exact percentiles."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.functions.ratios import pct_of, rate
from leadlens.functions.stats import exact_percentile, round_half_away
from leadlens.functions.times import elapsed_days, local_month, parse_instant


def test_instants_and_local_month(spark):
    df = spark.createDataFrame(
        [("2025-09-30 21:30:00-03:00",), ("2025-10-01T00:30:00Z",), ("2025-10-01",), ("garbage",), (None,)], "t string"
    )
    rows = df.select(
        F.unix_micros(parse_instant(F.col("t"))).alias("u"), local_month(parse_instant(F.col("t")), "America/Santiago").alias("m")
    ).collect()
    assert rows[0].u == rows[1].u
    assert rows[0].m == rows[1].m == "2025-09"
    assert rows[2].u is None and rows[3].u is None and rows[4].u is None


def test_elapsed_days_across_daylight_saving(spark):
    df = spark.createDataFrame([("2025-03-20 12:00:00-03:00", "2025-04-19 12:00:00-04:00")], "a string, b string")
    d = df.select(elapsed_days(parse_instant(F.col("a")), parse_instant(F.col("b")))).first()[0]
    assert d == pytest.approx(30.04)


def test_rate_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 800), (1, 0), (2, 3), (1, 20000)], "a long, b long")
    got = [r[0] for r in df.select(rate(F.col("a"), F.col("b"))).collect()]
    assert got == [12.5, 0.13, None, 66.67, 0.01]
    assert [r[0] for r in df.select(pct_of(F.col("a"), F.col("b"))).collect()][2] == 0.0


@pytest.mark.parametrize("fraction", [0.5, 0.75, 0.9])
def test_exact_percentile_matches_numpy(spark, fraction):
    rng = np.random.default_rng(3)
    values = [(int(g), float(v)) for g, v in zip(rng.integers(0, 4, 500), np.round(rng.normal(20, 8, 500), 2))]
    values += [(9, 12.2), (9, 12.3), (7, None)]
    df = spark.createDataFrame(values, "g long, v double")
    got = {r.g: float(r.p) for r in exact_percentile(df, ["g"], "v", fraction, "p").collect()}
    for g in {g for g, _ in values}:
        xs = [v for gg, v in values if gg == g and v is not None]
        if not xs:
            assert g not in got
            continue
        assert got[g] == pytest.approx(float(np.quantile(xs, fraction)), abs=1e-9)
    median_tie = exact_percentile(df.where("g = 9"), [], "v", 0.5, "p").select(round_half_away(F.col("p"), 1)).first()[0]
    assert median_tie == 12.3


def test_bucketed_numbers_equal_a_single_window(spark):
    from pyspark.sql import Window

    from leadlens.functions.ranking import bucketed_row_number

    # one hot key with most rows, spread over many hours, plus null instants and ties
    rows = [(1, i, 1_700_000_000 + (i // 3) * 1800) for i in range(3000)]
    rows += [(2, i, 1_700_000_000 + i) for i in range(5)] + [(2, 99, None), (1, 5000, None)]
    df = spark.createDataFrame(rows, "k long, id long, s long").withColumn("ts", F.col("s").cast("timestamp"))
    order = [F.col("ts").asc_nulls_last(), F.col("id").asc()]
    got = bucketed_row_number(df, "k", "ts", order, "n", total="t")
    expected = df.withColumn("e", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    joined = got.join(expected, ["k", "id"])
    assert joined.where(F.col("n") != F.col("e")).count() == 0
    assert got.count() == len(rows)
    assert {r.k: r.t for r in got.select("k", "t").distinct().collect()} == {1: 3001, 2: 6}
