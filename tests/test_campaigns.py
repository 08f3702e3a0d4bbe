"""Campaign readings against plain Python versions on small made-up leads."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leadlens.operators import campaigns

START = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
WINDOW = dt.timedelta(days=30)


def test_lift_equals_a_comparison_of_all_leads(spark):
    draw = random.Random(5)
    at = lambda low, high: START + dt.timedelta(hours=draw.randrange(low * 24, high * 24, 12))
    leads, stays, sent = [], [], []
    for k in range(300):
        created = at(0, 60) if k else None
        leads.append((k, draw.choice("FG"), draw.choice(["ad", "web", None]), created))
        stays.append((k, "Nuevo", False, created))
        if draw.random() < 0.5:
            closed = at(-2, 130)
            stays += [(k, draw.choice(["Ganado", "Ganado", "Perdido"]), True, closed), (k, "Ganado", True, closed + dt.timedelta(days=9))]
        sent += [(k, draw.choice("abc"), at(-5, 120)) for _ in range(draw.choice((0, 0, 1, 2)))]
    leads.append((300, "solo", "ad", START))  # nobody is like this one
    sent += [(300, "a", START), (300, "b", START), (999, "c", START)]
    cut = START + dt.timedelta(days=140)
    found = campaigns.campaign_lift(
        spark.createDataFrame(leads, "contact_id long, funnel string, channel string, created_at timestamp"),
        spark.createDataFrame(stays, "contact_id long, stage string, is_terminal boolean, entered_at timestamp"),
        spark.createDataFrame(sent, "contact_id long, campaign_code string, sent_at timestamp"),
        F.lit(cut),
    )

    ages = {}
    for k, funnel, channel, created in leads:
        if created is None:
            continue
        age = lambda times: min((t - created for t in times), default=None)
        first = min(((t, code) for c, code, t in sent if c == k), default=(None, None))
        closed = age([t for c, _, end, t in stays if c == k and end])
        won = age([t for c, stage, _, t in stays if c == k and stage == "Ganado"])
        ages[k] = ((funnel, channel), first[1], first[0] and first[0] - created, closed, won, cut - created)
    sold = lambda won, since: won is not None and since < won <= since + WINDOW
    expected = defaultdict(lambda: [0, 0, 0, 0.0])
    for k, (kind, code, a, closed, won, seen) in ages.items():
        if a is None or a < dt.timedelta(0) or closed is not None and closed <= a or seen < a + WINDOW:
            continue
        alike = [
            sold(other[4], a)
            for j, other in ages.items()
            if j != k and other[0] == kind and all(t is None or t > a for t in (other[2], other[3])) and other[5] >= a + WINDOW
        ]
        row = expected[code]
        row[0] += 1
        if alike:
            row[1] += 1
            row[2] += sold(won, a)
            row[3] += sum(alike) / len(alike)
    assert sum(row[2] for row in expected.values()) > 3
    rows = {r.campaign_code: r for r in found.collect()}
    assert set(rows) == set(expected)
    for code, (recipients, compared, sales, share) in expected.items():
        r = rows[code]
        assert (r.recipients, r.compared, r.sales) == (recipients, compared, sales)
        assert r.expected_sales == pytest.approx(share)


def test_no_spend_is_lost_or_counted_twice(spark):
    ads = [("01", "fb", "Camp"), ("01", "ig", "Camp"), ("1", "fb", "camp "), ("2", None, None), (None, "fb", "none")]
    spend = [(dt.date(2025, 3, 1), "01", 10.0), (dt.date(2025, 3, 31), "01", 0.01), (dt.date(2025, 4, 1), "1", 5.0)]
    spend += [(dt.date(2025, 3, 2), ad, 1.0) for ad in ("2", "unknown", None)] + [(dt.date(2025, 3, 2), "01", None)]
    leads = [("2025-03", "fb", "Camp", "ad", k == 0) for k in range(3)] + [("2025-05", None, None, "ad", True)]
    leads.append(("2025-03", "fb", "Camp", "web", True))
    found = campaigns.cost_per_sale(
        spark.createDataFrame(spend, "day date, ad_id string, amount double"),
        spark.createDataFrame(leads, "month string, platform string, campaign string, channel string, is_won boolean"),
        spark.createDataFrame(ads, "ad_id string, platform string, campaign_name string"),
        spark.createDataFrame([("2025-03", True), ("2025-05", False)], "month string, measurable boolean"),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("2025-03", "fb", "Camp", 10.01, 3, 1, 3.34, 10.01, True),
        ("2025-03", None, None, 3.0, 0, 0, None, None, True),
        ("2025-04", "fb", "camp ", 5.0, 0, 0, None, None, None),
        ("2025-05", None, None, 0.0, 1, 1, 0.0, 0.0, False),
    }
