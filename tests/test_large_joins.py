"""Tables with a row per lead are never sent to every task, however small Spark takes them for."""

from __future__ import annotations

import pytest

from leadlens.operators import leads, timeline

SCHEMAS = {
    "contacts": "contact_id long, funnel_id long, current_stage_id long, created_at string",
    "funnels": "funnel_id long, name string",
    "stages": "stage_id long, funnel_id long, name string, stage_order long, is_terminal boolean",
    "moves": "contact_id long, from_stage string, to_stage string, occurred_at timestamp, move_number int",
    "messages": "id long, contact_id long, sender_kind string, sent_at timestamp",
    "calls": "contact_id long, tool string, success boolean, executed_at timestamp",
    "team": "member_id long, name string, role string",
    "appointments": "contact_id long, branch string, kind string, is_no_show boolean",
    "stays": "contact_id long, stage string, stage_order long, is_terminal boolean, is_current boolean, days double, "
    "entered_at timestamp",
    "leads": "contact_id long, seller_id long, created_at timestamp, month string, current_stage string, is_terminal boolean, "
    "is_won boolean, days_in_funnel double, days_to_won double, channel string, source_detail string, campaign string, "
    "objective string, platform string, n_messages long, transferred boolean, answered_by_human boolean, "
    "hours_to_answer double, test_drive boolean, no_show boolean",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("large_joins")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}")
    return {name: spark.read.parquet(f"{root}/{name}") for name in SCHEMAS}


def sent_by_lead(df, capsys) -> list[str]:
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "BroadcastHashJoin" in line and "contact_id" in line]


def test_stays_and_handoffs(tables, capsys):
    t = tables
    assert sent_by_lead(timeline.stays(t["contacts"], t["stages"], t["funnels"], t["moves"]), capsys) == []
    assert sent_by_lead(leads.handoff_response(t["calls"], t["messages"]), capsys) == []
