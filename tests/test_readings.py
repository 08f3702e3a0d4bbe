"""Derived readings on small section frames, checked against plain Python."""

from __future__ import annotations

import pytest

from leadlens.operators import readings


def test_funnel_path_and_worst_step(spark):
    funnel = spark.createDataFrame(
        [("Nuevo", 1, 100), ("Contactado", 2, 60), ("Otra", 2, 0), ("Calificado", 3, 30)], "stage string, stage_order long, reached long"
    )
    won = spark.createDataFrame([(15,)], "won long")
    rows = readings.funnel_path(funnel, won).orderBy("step").collect()
    assert [r.label for r in rows] == ["Nuevo", "Contactado", "Calificado", "Venta"]
    assert rows[0].drop_pct is None and rows[0].prev_share == 100.0
    assert rows[1].drop_pct == pytest.approx(40.0) and rows[3].share == pytest.approx(15.0)
    worst = readings.worst_step(readings.funnel_path(funnel, won)).first()
    assert (worst.from_label, worst.to_label) == ("Contactado", "Calificado")


def test_funnel_path_empty_has_no_rows(spark):
    funnel = spark.createDataFrame([("Nuevo", 1, 0)], "stage string, stage_order long, reached long")
    assert readings.funnel_path(funnel, spark.createDataFrame([(3,)], "won long")).count() == 0


def test_channel_gap_mix_and_rank(spark):
    ch = spark.createDataFrame(
        [("ad", 100, 5, 5.0), ("organico", 50, 10, 20.0), ("form", 50, 10, 20.0), ("web", 0, 0, None)],
        "channel string, leads long, won long, conversion_rate double",
    )
    gap = readings.channel_gap(ch).first()
    assert (gap.best_channel, gap.leader_channel, gap.times) == ("form", "ad", 4.0)
    summary = spark.createDataFrame([(200, 25, 10)], "leads long, won long, open long")
    mix = {r.channel: r for r in readings.channel_mix(ch, summary).collect()}
    assert mix["ad"].is_leader and mix["form"].is_engine and not mix["organico"].is_engine
    rank = {r.channel: r for r in readings.rank_channels(ch).collect()}
    assert rank["web"].rate_rank == 4 and rank["form"].sales_rank == 1


def test_matrix_is_dense(spark):
    cm = spark.createDataFrame(
        [("2025-01", "ad", 3, 10.0), ("2025-02", "form", 5, None)], "month string, channel string, leads long, window_rate double"
    )
    m = readings.channel_month_matrix(cm).collect()
    assert len(m) == 4
    assert {(r.month, r.channel): r.leads for r in m}[("2025-01", "form")] == 0


def test_sellers_total_recomputes_rates(spark):
    rows = spark.createDataFrame(
        [(1, "A", 10, 1, 4, 1, 2, 1, 5, 2), (2, "B", 30, 9, 6, 0, 8, 2, 10, 3)],
        "seller_id long, name string, leads long, won long, paid_leads long, paid_won long, escalated long, unanswered long, open long, stalled long",
    )
    total = [r for r in readings.sellers_with_total(rows).collect() if r.name == "Total"][0]
    assert total.leads == 40 and total.raw_rate == 25.0 and total.paid_rate == 10.0 and total.unanswered_rate == 30.0


def test_per_seller_paths_equal_single_filter_runs(spark):
    from leadlens.operators.kpis import Filters
    from leadlens.plans import jobs

    from .conftest import folder

    f = folder("sf0.001")
    by_seller = jobs.funnel_dropoff_by_seller(spark, f).collect()
    sellers = sorted({r.seller_id for r in by_seller})[:3]
    for s in sellers:
        alone = sorted((r.step, r.label, r.value, r.lost) for r in jobs.funnel_dropoff(spark, f, Filters(seller_id=(s,))).collect())
        together = sorted((r.step, r.label, r.value, r.lost) for r in by_seller if r.seller_id == s)
        assert alone == together


def test_period_over_period_from_its_sections(spark):
    from leadlens.plans import jobs

    from .conftest import folder

    f = folder("sf0.01")
    pop = {r.measure: r for r in jobs.period_over_period(spark, f).collect()}
    cohorts = sorted(jobs.kpi_cohorts(spark, f).collect(), key=lambda r: r.month)
    cutoff_month = jobs.kpi_context(spark, f).first().cutoff.strftime("%Y-%m")
    measurable = [r for r in cohorts if r.measurable and r.window_rate is not None][-2:]
    assert (pop["conversion"].month_from, pop["conversion"].month_to) == (measurable[0].month, measurable[1].month)
    complete = [r for r in cohorts if r.month != cutoff_month][-2:]
    sales = {r.month: r.sales for r in jobs.kpi_sales_by_month(spark, f).collect()}
    assert pop["leads"].value_to == complete[1].leads
    assert pop["sales"].value_from == sales.get(complete[0].month, 0)


def test_portfolio_risks_and_findings_agree_with_sections(spark):
    from leadlens.plans import jobs

    from .conftest import folder

    f = folder("sf0.01")
    summary = jobs.kpi_summary(spark, f).first()
    stalled = jobs.kpi_stalled(spark, f).collect()
    stale = sum(r.d90_plus for r in stalled)
    live = jobs.live_portfolio(spark, f).first()
    assert (live.open, live.stalled_90, live.live) == (summary.open, stale, summary.open - stale)
    risks = {r.risk: r for r in jobs.risk_rules(spark, f).collect()}
    assert risks["handoff"].value == summary.unanswered_handoffs
    assert risks["stale"].share == pytest.approx(100.0 * stale / summary.open)
    findings = {(r.finding, r.metric): r for r in jobs.finding_rules(spark, f).collect()}
    worst_stage = max(stalled, key=lambda r: (r.d90_plus, -(r.stage_order or 0)))
    assert findings[("portfolio", "stale")].num == stale
    assert findings[("portfolio", "worst_stage_stale")].num == worst_stage.d90_plus
