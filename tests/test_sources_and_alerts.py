"""Tables found at run time, declared metrics, panel comparison and alerts from two streams."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadlens.operators import profiling
from leadlens.plans import jobs, pipeline
from leadlens.streaming import jobs as streaming

from .conftest import folder


def _scratch(name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


def test_unknown_tables_are_found_typed_and_stored(spark, monkeypatch):
    source, store = _scratch("source"), _scratch("store")
    # made-up table with odd column names
    odd = {
        "a.b `c`": pa.array([1, None, 3], pa.int16()),
        "mostly json": ['{"a": 1}', None, "[2]"],
        "text": ['{"a": 1}', "x", "y"],
        "empty": pa.array([None] * 3, pa.string()),
        "raw": [b"1", b"2", b"2"],
        "share": pa.array([0.5, 1.5, None], pa.float32()),
        "tags": [["x"], [], None],
    }
    pq.write_table(pa.table(odd), f"{source}/odd one.parquet")
    rows = lambda: {tuple(r) for r in jobs.ingest_any_source(spark, source, "first", store).collect()}
    before = rows()
    kinds = ["bigint", "json", "text", "text", "binary", "double", "other"]
    assert before == {("odd one", k + 1, name, kind, 3) for k, (name, kind) in enumerate(zip(odd, kinds, strict=True))}
    os.mkdir(f"{source}/more.parquet")
    for part in range(2):
        pq.write_table(pa.table({"k": pa.array([], pa.int64()) if part else [7, 7]}), f"{source}/more.parquet/part-{part}.parquet")
    pq.write_table(pa.table({"k": pa.array([], pa.string())}), f"{source}/none.parquet")
    assert rows() == before | {("more", 1, "k", "bigint", 2), ("none", 1, "k", "text", 0)}
    st = pipeline.DatasetStore(spark, store)
    assert sorted(r.k for r in st.read("raw", "more", "first").collect()) == [7, 7]
    assert st.read("raw", "odd one", "first").columns == list(odd)
    monkeypatch.setattr(pipeline.DatasetStore, "read", lambda self, *key: spark.read.parquet(self.path(*key)).limit(1))
    with pytest.raises(pipeline.PipelineError):
        rows()


def test_declared_metrics_are_judged_by_their_groups(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["a", "b", None]), draw.random() if k % 9 else None, k % 2, 5.0) for k in range(400)]
    rows = [(g, x, y + 3 * (g == "a") if g else None, z) for g, x, y, z in rows]
    frame = spark.createDataFrame(rows, "g string, x double, y long, same double")
    tables = {"t": frame, "moved": frame.selectExpr("g", "-3 * x + 100 as x")}
    pairs = [("t", "x", "g"), ("t", "y", "g"), ("t", "same", "g"), ("moved", "x", "g"), ("t", "y", "y"), ("t", "x", "g")]
    found = {(r.target, r.grouper): r for r in profiling.declared_metric_signal(tables, pairs).collect()}
    assert set(found) == {("t.x", "g"), ("t.y", "g"), ("moved.x", "g"), ("t.y", "y")}
    for k, name in ((1, "t.x"), (2, "t.y")):
        values = [(r[0], r[k]) for r in rows if r[k] is not None]
        mean = np.mean([v for _, v in values])
        groups = [[v for g, v in values if g == name_] for name_ in {g for g, _ in values}]
        eta2 = sum(len(g) * (np.mean(g) - mean) ** 2 for g in groups) / sum((v - mean) ** 2 for _, v in values)
        assert found[name, "g"].eta2 == pytest.approx(eta2, abs=2e-8)
    assert found["t.x", "g"].eta2 == pytest.approx(found["moved.x", "g"].eta2, abs=2e-8)
    assert (found["t.y", "y"].verdict, found["t.x", "g"].verdict, found["t.y", "g"].verdict) == ("redundante", "sin_informacion", "informativa")


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_don_t_depend_on_arrival_or_restarts(spark, seed):
    source, store, draw = folder("sf0.001"), _scratch("alerts"), random.Random(seed)
    landing = _scratch("landing")
    parts = []
    for name in ("tool_calls", "messages"):
        os.mkdir(f"{landing}/{name}.parquet")
        table = pq.read_table(f"{source}/{name}.parquet")
        order = np.array(draw.sample(range(len(table)), len(table)))
        slices = np.array_split(order, 3)
        slices.append(slices[0][:50])  # delivered again
        parts += [(name, k, table.take(pa.array(rows))) for k, rows in enumerate(slices)]
    draw.shuffle(parts)
    for some in (parts[:3], parts[3:6], parts[6:]):
        for name, k, table in some:
            pq.write_table(table, f"{landing}/{name}.parquet/part-{k}.parquet")
        streaming.stream_unanswered_handoffs(spark, landing, store, buckets=4, max_files=2)  # stops once all is read
    found = streaming.unanswered_handoffs(spark, store)
    latest = jobs.clean_messages(spark, source).agg({"sent_at": "max"}).first()[0]
    expected = {
        (r.contact_id, r.escalated_at, r.answered_at)
        for r in jobs.handoff_response(spark, source).where("hours_to_answer is null or hours_to_answer >= 24").collect()
        if (latest - r.escalated_at).total_seconds() >= 24 * 3600
    }
    rows = found.collect()
    assert len(rows) == len(expected) > 0 and {(r.contact_id, r.escalated_at, r.answered_at) for r in rows} == expected
    assert all((r.due_at - r.escalated_at).total_seconds() == 24 * 3600 for r in rows)
