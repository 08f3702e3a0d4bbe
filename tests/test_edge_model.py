"""Model semantics on a hand-made extract: ties, missing origins, DST, negative stays."""

from __future__ import annotations

import tempfile

import pytest

from leadlens.operators.contracts import quarantine_bad_rows
from leadlens.operators.leads import side_by_side
from leadlens.oracle import ORACLE_SQL
from leadlens.plans import jobs
from leadlens.plans.model import FunnelModel

from . import edge_data
from .conftest import duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def edge_folder():
    return edge_data.write(tempfile.mkdtemp(prefix="edge-", dir="/tmp"))


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_same_instant_moves_read_forward(spark, edge_folder):
    t = [r for r in jobs.fct_transitions(spark, edge_folder).collect() if r.contact_id == 1]
    assert [(r.move_number, r.from_stage, r.to_stage) for r in sorted(t, key=lambda r: r.move_number)] == [
        (1, "Nuevo", "Contactado"),
        (2, "Contactado", "Ganado"),
    ]


def test_stays_cover_first_current_and_negative(spark, edge_folder):
    stays = jobs.fct_stays(spark, edge_folder).collect()
    by_lead = {}
    for r in stays:
        by_lead.setdefault(r.contact_id, []).append(r)
    # never moved: one open stay at the current stage
    assert [(r.stay_number, r.stage, r.is_current) for r in by_lead[2]] == [(0, "Nuevo", True)]
    # created after the cut-off: the open stay is negative
    assert by_lead[3][0].days < 0
    # unknown origin: the first stay takes the current stage name
    first4 = [r for r in by_lead[4] if r.stay_number == 0][0]
    assert first4.stage == "Contactado"
    # a move to no stage is not a move
    assert len(by_lead[5]) == 3


def test_days_to_won_is_real_time_and_keeps_later_exits(spark, edge_folder):
    won = rows_by(jobs.days_to_won(spark, edge_folder), "contact_id")
    assert won[6].days_to_won == pytest.approx(30.04)
    assert 5 in won
    leads = rows_by(jobs.fct_leads(spark, edge_folder), "contact_id")
    assert leads[5].is_won is False and leads[5].days_to_won is not None


def test_sale_month_is_local(spark, edge_folder):
    months = {r.month: r.sales for r in jobs.kpi_sales_by_month(spark, edge_folder).collect()}
    assert months.get("2025-09") == 1
    assert "2025-10" not in months


def test_attribution_rules(spark, edge_folder):
    a = rows_by(jobs.lead_attribution(spark, edge_folder), "contact_id")
    assert (a[1].channel, a[1].ad_id, a[1].source_detail) == ("ad", "0123", "0123")
    assert a[4].channel == "form" and a[4].source_detail == "agenda"
    # the earliest touch is an array payload without content, so no cascade channel
    assert a[5].raw_channel == "sin_atribucion" and a[5].first_contact_at is not None
    # invalid JSON has no content: falls back to the CRM source
    assert (a[2].raw_channel, a[2].channel, a[2].channel_from_crm) == ("crm:meta_ads", "outbound", True)
    assert a[3].raw_channel == "crm:a_base"
    assert a[8].raw_channel == "sin_atribucion"
    assert a[9].channel == "web" and a[9].source_detail == "https://example.test/0"


def test_touch_numbering_and_campaign_text_ids(spark, edge_folder):
    t = jobs.fct_touchpoints(spark, edge_folder).collect()
    five = sorted([r for r in t if r.contact_id == 5], key=lambda r: r.touch_number)
    assert [r.id for r in five] == [1006, 1005]
    assert five[0].channel == "outbound" and five[0].is_first and five[1].is_last
    # an empty entry point is content
    assert (five[1].channel, five[1].source_detail) == ("organico", "")
    one = [r for r in t if r.contact_id == 1]
    assert len(one) == 1 and one[0].campaign == "Camp A"


def test_message_stats_and_handoff(spark, edge_folder):
    s = rows_by(jobs.lead_message_stats(spark, edge_folder), "contact_id")
    assert s[8].conversation_channel == "instagram"
    assert s[1].n_messages == 2
    h = rows_by(jobs.handoff_response(spark, edge_folder), "contact_id")
    # escalated at 13:30, the 13:10 answer is before it, the 14:00 one counts
    assert h[8].hours_to_answer == pytest.approx(0.5)


def test_tools_weighted_two_ways(spark, edge_folder):
    tools = rows_by(jobs.kpi_tools(spark, edge_folder), "tool")
    assert tools["transferir_a_humano"].calls == 2 and tools["transferir_a_humano"].leads_touched == 1
    assert tools["transferir_a_humano"].fail_rate == 50.0


def test_deepest_stage_with_shared_order(spark, edge_folder):
    d = rows_by(jobs.deepest_stage(spark, edge_folder), "contact_id")
    assert d[8].deepest_stage == "Otra"


def test_mart_has_one_row_per_lead(spark, edge_folder):
    leads = jobs.fct_leads(spark, edge_folder)
    assert leads.count() == leads.select("contact_id").distinct().count() == 9


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_edge_matches_sql(spark, edge_folder, name):
    df = getattr(jobs, name)(spark, edge_folder)
    # pivot columns follow the keys and tools found in the data, so compare the shared ones
    names, _ = duck_rows(duck(edge_folder), f"SELECT * FROM ({ORACLE_SQL[name]}) LIMIT 0")
    shared = [n for n in names if n in df.columns]
    cols = ", ".join(f'"{n}"' for n in shared)
    _, expected = duck_rows(duck(edge_folder), f"SELECT {cols} FROM ({ORACLE_SQL[name]})")
    got = spark_rows(df, shared)
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_quarantine_reasons(spark, edge_folder):
    q = {(r.table_name, r.rule, r.row_ref) for r in jobs.quarantine_bad_rows(spark, edge_folder).collect()}
    # the truncated payload and the array payload are not JSON objects
    assert ("messages", "bad_json", "1003") in q and ("messages", "bad_json", "1006") in q
    # a move to a stage id that does not exist
    assert ("stage_changes", "unknown_stage", "5|2025-04-21 09:00:00-04:00") in q
    # too few rows here for profiling to call the note field filler, so its placeholder is
    # an unknown stage like any other value that names no stage
    assert ("stage_changes", "unknown_stage", "1|2025-03-05 13:00:00-03:00") in q
    counts = {(r.table_name, r.rule): r.rows for r in jobs.contracts.quarantine_counts(jobs.quarantine_bad_rows(spark, edge_folder)).collect()}
    assert counts[("messages", "bad_json")] == 2


def test_facts_that_others_need_are_stored_once_per_extract(spark, edge_folder):
    first, second = (FunnelModel.from_folder(spark, edge_folder) for _ in range(2))
    for name in ("clean_messages", "fct_tool_calls", "transitions_all", "stays_all", "cascade"):
        files = set(getattr(first, name).inputFiles())
        assert files and not any(file.startswith(f"file://{edge_folder}") for file in files)
        assert files == set(getattr(second, name).inputFiles())


def test_larger_parts_of_the_mart_are_read_from_files_of_their_own(spark, edge_folder):
    m = FunnelModel.from_folder(spark, edge_folder)
    for name in ("lead_attribution", "deepest_stage", "days_to_won", "lead_message_stats", "handoff_response"):
        files = getattr(m, name).inputFiles()
        assert files and all(f"/{name}/" in file for file in files)


def _joined_columns(df):
    """Names of all columns that the joins of a frame's plan give out."""
    todo, found = [df._jdf.queryExecution().optimizedPlan()], set()
    while todo:
        node = todo.pop()
        todo += [node.children().apply(k) for k in range(node.children().size())]
        if node.nodeName() == "Join":
            found |= {node.output().apply(k).name() for k in range(node.output().size())}
    return found


def test_inputs_of_a_lead_meet_without_joins(spark):
    counts = spark.createDataFrame([(1, 5), (2, 0)], "contact_id long, n long")
    names = spark.createDataFrame([(2, "b"), (3, None)], "contact_id long, `first.name` string")
    found = side_by_side({"counts": counts, "names": names})
    assert {r.contact_id: (r.counts, r.names) for r in found.collect()} == {1: ((5,), None), 2: ((0,), ("b",)), 3: (None, (None,))}
    assert not _joined_columns(found)


def test_quarantine_joins_rows_without_their_long_texts(spark, edge_folder):
    raw = FunnelModel.from_folder(spark, edge_folder).raw
    joined = _joined_columns(quarantine_bad_rows(raw.tables, []))
    assert "sent_at" in joined and not joined & {"content", "payload", "arguments", "result"}
