"""The row-level snapshot and the long-form panel, against the facts they come from."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlens.functions.times import local_month
from leadlens.operators import kpis
from leadlens.plans import jobs

from .conftest import folder


def test_snapshot_readings_follow_the_facts(spark):
    f = folder("sf0.001")
    snap = {r.contact_id: r for r in jobs.lead_snapshot(spark, f).collect()}
    stays = jobs.fct_stays(spark, f).withColumn("m", local_month(F.col("entered_at"), "America/Santiago")).collect()
    leads = {r.contact_id: r for r in jobs.fct_leads(spark, f).collect()}
    assert set(snap) == set(leads)
    for cid, lead in leads.items():
        s = snap[cid]
        assert s.won_in_window == bool(lead.is_won and lead.days_to_won is not None and lead.days_to_won <= 30)
        if not lead.transferred:
            assert s.sla_bucket == "no transferido"
        elif not lead.answered_by_human:
            assert s.sla_bucket == "sin respuesta"
        at_current = sorted((r.entered_at, r.m) for r in stays if r.contact_id == cid and r.stage == lead.current_stage and r.entered_at)
        expected_month = at_current[0][1] if lead.is_won and at_current else None
        assert s.won_month == expected_month
        open_days = [r.days for r in stays if r.contact_id == cid and r.is_current]
        assert s.current_stay_days == (max(open_days) if open_days else None)
        assert sum(s.tool_fails.values()) <= sum(s.tool_calls.values())


def test_panel_is_the_sections_in_long_form(spark):
    f = folder("sf0.001")
    panel = {(r.section, r.row_key, r.metric): r.value for r in jobs.kpi_panel(spark, f).collect()}
    summary = jobs.kpi_summary(spark, f).first()
    assert panel[("kpi_summary", "", "leads")] == summary.leads
    assert panel[("kpi_summary", "", "conversion_rate")] == summary.conversion_rate
    for r in jobs.kpi_channels(spark, f).collect():
        assert panel[("kpi_channels", r.channel, "won")] == r.won
    assert {k[0] for k in panel} == set(kpis.SECTION_KEYS)
    sellers = jobs.kpi_sellers(spark, f).collect()
    for r in sellers:
        assert panel[("kpi_sellers", str(r.seller_id), "above_team")] == (None if r.above_team is None else float(r.above_team))
