"""Contracts against DuckDB counts on the table copy with repeats, and filter laws."""

from __future__ import annotations

from leadlens.operators.kpis import Filters
from leadlens.plans import jobs

from .conftest import duck, folder


def test_contract_counts_match_sql(spark):
    f = folder("odd")
    con = duck(f)
    uniq = {(r.table_name, r.key_columns): r for r in jobs.contract_unique(spark, f).collect()}
    n = con.execute("SELECT count(*) FROM (SELECT contact_id FROM appointments GROUP BY contact_id HAVING count(*) > 1)").fetchone()[0]
    assert sum(1 for k in uniq if k == ("appointments", "contact_id")) <= 1
    assert len([r for r in jobs.contract_unique(spark, f).collect() if r.table_name == "appointments"]) == n
    dense = {r.contact_id: r.rows for r in jobs.contract_exact_count(spark, f).collect()}
    sql = dict(con.execute("SELECT contact_id, count(*) FROM contact_attributes GROUP BY 1 HAVING count(*) <> 6").fetchall())
    assert dense == sql


def test_orphans_match_sql(spark):
    f = folder("odd")
    con = duck(f)
    got = {(r.child, r.parent): (r.orphan_values, r.orphan_rows) for r in jobs.anti_orphans(spark, f).collect()}
    v, n = con.execute(
        "SELECT count(DISTINCT sender_id), count(*) FROM messages WHERE sender_id IS NOT NULL "
        "AND sender_id NOT IN (SELECT member_id FROM team_members)"
    ).fetchone()
    assert got[("messages.sender_id", "team_members.member_id")] == (v, n)
    assert len(got) == 14


def test_quarantine_keeps_one_row_per_raw_row_and_rule(spark):
    q = jobs.quarantine_bad_rows(spark, folder("odd"))
    assert q.count() == q.distinct().count()
    rules = {r.rule for r in q.select("rule").distinct().collect()}
    assert {"bad_json", "unknown_stage"} <= rules


def test_filter_laws(spark):
    f = folder("sf0.01")

    def ids(flt: Filters) -> set[int]:
        return {r.contact_id for r in jobs.filter_population(spark, f, flt).collect()}

    ad = ids(Filters(channel=("ad",)))
    ad_form = ids(Filters(channel=("ad", "form")))
    ad_seminuevos = ids(Filters(channel=("ad",), funnel=("Seminuevos",)))
    assert ad <= ad_form and ad_seminuevos <= ad
    assert ids(Filters(channel=("nothing",))) == set()
    assert ids(Filters(month_from="2026-01", month_to="2025-01")) == set()
    assert ids(Filters(city=("valdoria",))) != ids(Filters(city=("Valdoria",)))
