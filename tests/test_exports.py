"""Dictionary codes, the lead snapshot and the newest campaign, against plain Python."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from leadlens.operators.exports import upsert_stored_leads
from leadlens.operators import exports
from leadlens.plans import jobs

from .conftest import folder


def test_dictionary_codes_follow_first_seen_order(spark):
    leads = jobs.fct_leads(spark, folder("sf0.001"))
    rows = leads.select("contact_id", *exports.ENCODED_COLUMNS).collect()
    expected = {}
    for c in exports.ENCODED_COLUMNS:
        first = {}
        for r in sorted(rows, key=lambda r: r.contact_id):
            v = r[c]
            if v is not None and str(v) not in first:
                first[str(v)] = len(first)
        expected.update({(c, v): code for v, code in first.items()})
    got = {(r.column_name, r.value): r.code for r in exports.dictionary_encode(leads, id_range=7).collect()}
    assert got == expected


def test_encoded_export_round_trips(spark):
    leads = jobs.fct_leads(spark, folder("sf0.001"))
    d = exports.dictionary_encode(leads)
    enc = exports.encode_columns(leads, d)
    back = enc.join(d.where("column_name = 'city'").select(F.col("code").alias("city"), F.col("value").alias("city_text")), "city", "left")
    original = {r.contact_id: r.city for r in leads.select("contact_id", "city").collect()}
    decoded = {r.contact_id: r.city_text for r in back.select("contact_id", "city_text").collect()}
    assert decoded == original


def test_latest_campaign_per_lead(spark):
    raw = spark.read.parquet(folder("odd") + "/campaign_contacts.parquet")
    got = {r.contact_id: (r.campaign_code, r.n_campaigns) for r in exports.latest_campaign_per_lead(raw).collect()}
    pairs = {}
    for r in raw.collect():
        pairs.setdefault(r.contact_id, set()).add((r.sent_at, r.campaign_code))
    for k, ps in pairs.items():
        newest = max(p[0] for p in ps)
        code = min(c for t, c in ps if t == newest)
        assert got[k] == (code, len(ps))


def test_a_broken_write_leaves_the_stored_leads(spark):
    path = tempfile.mkdtemp(prefix="mart-", dir="/tmp")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "contact_id long, city string")
    upsert_stored_leads(spark, path, first, "A")
    os.mkdir(os.path.join(path, "version-00000002"))  # what a stop during the next write leaves
    merged = upsert_stored_leads(spark, path, spark.createDataFrame([(2, "c")], first.schema), "B").collect()
    assert sorted(tuple(r) for r in merged) == [(1, "a", "A"), (2, "c", "B")]
