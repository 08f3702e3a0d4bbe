"""Stored pipeline phases and the streaming jobs, on small extracts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from leadlens.operators import attribution as attr
from leadlens.plans import jobs, pipeline
from leadlens.plans.model import FunnelModel
from leadlens.streaming import jobs as streaming

from .conftest import folder


@pytest.fixture(scope="module")
def store():
    return tempfile.mkdtemp(prefix="store-", dir="/tmp")


def test_load_is_idempotent_and_refuses_new_columns(spark, store):
    src = folder("sf0.001")
    first = {r.table_name: r.rows for r in jobs.load_dataset(spark, src, "d1", store).collect()}
    second = {r.table_name: r.rows for r in jobs.load_dataset(spark, src, "d1", store).collect()}
    assert first == second and first["contacts"] == 241
    changed = tempfile.mkdtemp(prefix="changed-", dir="/tmp")
    for name in os.listdir(src):
        shutil.copyfile(os.path.join(src, name), os.path.join(changed, name))
    table = pq.read_table(os.path.join(src, "funnels.parquet"))
    pq.write_table(table.select(["name", "funnel_id"]), os.path.join(changed, "funnels.parquet"))
    st = pipeline.DatasetStore(spark, store)
    with pytest.raises(pipeline.PipelineError):
        pipeline.load_dataset(spark, changed, "d2", st, names=("funnels",))


def test_model_phase_needs_a_stored_profile(spark, store):
    st = pipeline.DatasetStore(spark, store)
    with pytest.raises(pipeline.PipelineError):
        pipeline.rerun_from_phase(spark, folder("sf0.001"), "model", "d1", st)


def test_rerun_from_profile_matches_a_full_build(spark, store):
    out = {r.output: r.rows for r in jobs.rerun_from_phase(spark, folder("sf0.001"), "profile", "d1", store).collect()}
    assert out["fct_leads"] == 241
    st = pipeline.DatasetStore(spark, store)
    stored = st.read("model", "fct_leads", "d1")
    built = jobs.fct_leads(spark, folder("sf0.001"))
    assert stored.exceptAll(built.select(*stored.columns)).count() == 0


def _split_messages(src: str, parts: int) -> str:
    # the message table cut into several files, shuffled so that some rows arrive late
    out = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    for name in os.listdir(src):
        if name != "messages.parquet":
            shutil.copy(os.path.join(src, name), out)
    table = pq.read_table(os.path.join(src, "messages.parquet"))
    n = table.num_rows
    order = list(range(n))
    order = order[1::2] + order[0::2]
    table = table.take(order)
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"messages-{i:03d}.parquet"))
    return out


def test_stream_touchpoints_equal_batch_after_restart(spark):
    src = folder("sf0.001")
    split = _split_messages(src, 4)
    store = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    m = FunnelModel.from_folder(spark, src)
    streaming.stream_touchpoints(spark, split, store, m.kept_keys, m.dim_ads, m.cfg, max_files=1)
    # a second start resumes from the checkpoint and changes nothing
    streaming.stream_touchpoints(spark, split, store, m.kept_keys, m.dim_ads, m.cfg, max_files=1)
    got = streaming.stored_touchpoints(spark, store)
    expected = attr.touchpoints(attr.attribution_cascade(m.raw["messages"], m.kept_keys), m.dim_ads)
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0


def test_stream_current_stage_equals_last_move(spark):
    src = folder("sf0.001")
    store = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    m = FunnelModel.from_folder(spark, src)
    streaming.stream_current_stage(spark, src, store, m.filler_fields, m.dim_stages, m.cfg)
    got = {r.contact_id: (r.stage, r.n_moves) for r in streaming.stored_current_stage(spark, store).collect()}
    moves = m.fct_transitions.collect()
    last = {}
    for r in moves:
        if r.contact_id not in last or r.move_number > last[r.contact_id][0]:
            last[r.contact_id] = (r.move_number, r.to_stage)
    assert got == {k: (v[1], v[0]) for k, v in last.items()}


def test_stream_daily_messages_counts_every_id_once(spark):
    src = folder("sf0.001")
    split = _split_messages(src, 3)
    store = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    streaming.stream_daily_messages(spark, split, store, max_files=1)
    out = streaming.stored_daily_messages(spark, store).collect()
    ids = spark.read.parquet(os.path.join(src, "messages.parquet")).select("id").distinct()
    accepted = spark.read.parquet(os.path.join(store, "accepted_log")).select("id")
    dropped = spark.read.parquet(os.path.join(store, "dropped_log")).select("id")
    # every distinct id is either accepted or dropped, and accepted ids are counted once
    assert accepted.count() == accepted.distinct().count()
    assert ids.exceptAll(accepted.unionByName(dropped).distinct()).count() == 0
    assert sum(r.messages for r in out) == accepted.count()
    assert dropped.count() > 0


def test_streams_resume_when_more_files_arrive(spark):
    src = folder("sf0.001")
    split = _split_messages(src, 4)
    arriving = tempfile.mkdtemp(prefix="stream-arrive-", dir="/tmp")
    files = sorted(n for n in os.listdir(split) if n.startswith("messages-"))
    for name in os.listdir(split):
        if not name.startswith("messages-") or name in files[:2]:
            shutil.copy(os.path.join(split, name), arriving)
    store = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    m = FunnelModel.from_folder(spark, src)
    streaming.stream_touchpoints(spark, arriving, store, m.kept_keys, m.dim_ads, m.cfg, max_files=1)
    partial = streaming.stored_touchpoints(spark, store).count()
    for name in files[2:]:
        shutil.copy(os.path.join(split, name), arriving)
    streaming.stream_touchpoints(spark, arriving, store, m.kept_keys, m.dim_ads, m.cfg, max_files=1)
    got = streaming.stored_touchpoints(spark, store)
    expected = attr.touchpoints(attr.attribution_cascade(m.raw["messages"], m.kept_keys), m.dim_ads)
    assert partial < expected.count()
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0


def _with(src: str, **tables) -> str:
    """A copy of an extract with some tables replaced by Arrow tables."""
    out = tempfile.mkdtemp(prefix="extract-", dir="/tmp")
    for name in os.listdir(src):
        shutil.copyfile(os.path.join(src, name), os.path.join(out, name))
    for name, table in tables.items():
        pq.write_table(table, os.path.join(out, f"{name}.parquet"))
    return out


def test_store_keeps_ids_apart_and_replaces_rows_by_none(spark, store):
    src = folder("sf0.001")
    st = pipeline.DatasetStore(spark, store)
    for dataset_id, n in (("1", 3), ("01", 4), ("a:b/c", 5)):
        st.write(spark.range(n), "raw", "numbers", dataset_id)
    assert [st.read("raw", "numbers", d).count() for d in ("1", "01", "a:b/c")] == [3, 4, 5]
    assert st.has_dataset("raw", "numbers", "a:b/c") and not st.has_dataset("raw", "numbers", "a")
    full = pq.read_table(os.path.join(src, "crm_sync.parquet"))
    jobs.load_dataset(spark, src, "d", store)
    emptied = _with(src, crm_sync=full.slice(0, 0))
    assert {r.table_name: r.rows for r in jobs.load_dataset(spark, emptied, "d", store).collect()}["crm_sync"] == 0
    assert st.read("raw", "crm_sync", "d").count() == 0


def test_named_phase_never_loads_raw_tables(spark, store):
    with pytest.raises(pipeline.PipelineError):
        jobs.rerun_from_phase(spark, folder("sf0.001"), "model", "never loaded", store)
    assert pipeline.DatasetStore(spark, store).names("raw", "never loaded") == []


def test_stream_rebuilds_what_a_stop_left_out(spark, monkeypatch):
    src = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    spark.read.parquet(os.path.join(folder("sf0.001"), "messages.parquet")).repartition(2).write.parquet(
        os.path.join(src, "messages.parquet")
    )
    m = FunnelModel.from_folder(spark, folder("sf0.001"))
    store = tempfile.mkdtemp(prefix="stream-", dir="/tmp")

    def stop(*args):
        raise RuntimeError("stopped between the two writes")

    with monkeypatch.context() as broken, pytest.raises(Exception, match="stopped between"):
        broken.setattr(streaming, "rebuild_buckets", stop)
        streaming.stream_touchpoints(spark, src, store, m.kept_keys, m.dim_ads, m.cfg)
    streaming.stream_touchpoints(spark, src, store, m.kept_keys, m.dim_ads, m.cfg)
    got = streaming.stored_touchpoints(spark, store)
    assert got.count() == m.fct_touchpoints.count() > 0
    assert got.exceptAll(m.fct_touchpoints.select(*got.columns)).count() == 0
