"""The dashboard from stored datasets, and readings of the stages' moves."""

from __future__ import annotations

import tempfile

import pytest

from leadlens.operators import readings
from leadlens.operators.kpis import Filters
from leadlens.plans import jobs, pipeline

from .conftest import folder


def test_stored_panel_equals_the_one_from_raw_tables(spark):
    store, src = tempfile.mkdtemp(prefix="store-", dir="/tmp"), folder("sf0.001")
    rows = lambda df: sorted((r.section, r.row_key, r.metric, r.value if r.value is None else round(r.value, 6)) for r in df.collect())
    assert rows(jobs.dataset_panel(spark, src, store=store)) == rows(jobs.kpi_panel(spark, src))
    st = pipeline.DatasetStore(spark, store)
    first = pipeline.newest_ready(st)
    assert first.startswith("sf0.001-")
    jobs.load_dataset(spark, src, "later", store)  # loaded, but neither profiled nor modelled
    assert pipeline.newest_ready(st) == first
    assert {r.dataset_id for r in st.read_all("raw", "funnels").select("dataset_id").distinct().collect()} == {first, "later"}
    ads = Filters(channel=("ad",))
    assert rows(jobs.dataset_panel(spark, "no such folder", first, store, ads)) == rows(jobs.kpi_panel(spark, src, ads))
    demand = jobs.dataset_kpi(spark, "no such folder", "kpi_demand", first, store, ads).drop("dataset_id")
    assert sorted(demand.collect(), key=str) == sorted(jobs.kpi_demand(spark, src, ads).collect(), key=str)
    assert jobs.dataset_kpi(spark, src, "filter_options", first, store).count() == jobs.filter_options(spark, src).count()
    with pytest.raises(pipeline.PipelineError):
        jobs.dataset_panel(spark, src, "later", store)


def test_the_folders_own_store_is_filled_when_a_load_alone_was_logged(spark, monkeypatch):
    monkeypatch.setattr(pipeline, "default_store", lambda spark, root=tempfile.mkdtemp(prefix="store-", dir="/tmp"): root)
    src = folder("sf0.001")
    jobs.load_dataset(spark, src)
    jobs.load_dataset(spark, src, store=f"{pipeline.default_store(spark)}/panels/{jobs._dataset_id(src)}")
    assert jobs.dataset_panel(spark, src).count() == jobs.kpi_panel(spark, src).count()


STAYS = "funnel string, stage string, left_to string, is_current boolean, is_terminal boolean, days double"


def test_moves_between_stages(spark):
    moves = [("f", "a", "b"), ("f", "a", "b"), ("f", "a", "c"), ("f", "b", "a"), ("g", "a", "a")]
    rows = [(*m, False, False, 1.0) for m in moves] + [("f", "c", None, True, False, 1.0)]
    found = readings.stage_transition_matrix(spark.createDataFrame(rows, STAYS)).collect()
    assert sorted((r.funnel, r.from_stage, r.to_stage, r.moves, round(r.share, 4)) for r in found) == [
        ("f", "a", "b", 2, 0.6667),
        ("f", "a", "c", 1, 0.3333),
        ("f", "b", "a", 1, 1.0),
        ("g", "a", "a", 1, 1.0),
    ]


def test_forecast_leaves_out_stalled_leads(spark):
    rows = [("f", "a", None, True, False, d) for d in (-1.0, 90.0, 90.5)] + [("f", "b", None, True, False, 95.0), ("f", "won", None, True, True, 1.0)]
    chances = spark.createDataFrame([("f", "a", 0.25)], "funnel string, stage string, p_win double")
    found = readings.sales_forecast(spark.createDataFrame(rows, STAYS), chances).collect()
    assert sorted((r.stage, r.live_leads, r.stalled_leads, r.expected_sales) for r in found) == [("a", 2, 1, 0.5), ("b", 0, 1, None)]
