"""Readings of leads over time against plain Python versions on small made-up logs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations
from zoneinfo import ZoneInfo

import numpy as np
from pyspark.sql import functions as F

from leadlens.operators import journeys

UTC, ZONE = dt.timezone.utc, ZoneInfo("America/Santiago")
START = dt.datetime(2025, 3, 1, 12, tzinfo=UTC)


def _half_up(x, digits):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def _instant(draw, days=90):
    # few distinct instants, so that ties are common
    return START + dt.timedelta(hours=draw.randrange(0, days * 24, 5), minutes=draw.choice((0, 0, 17)))


def _micros(frame, *columns):
    """Instants as numbers, so that the session's zone doesn't matter."""
    return frame.select("*", *(F.unix_micros(c).alias(f"{c}_us") for c in columns)).drop(*columns)


def _us(at):
    return None if at is None else round(at.timestamp() * 1_000_000)


def test_timeline_equals_one_sort_per_lead(spark):
    draw = random.Random(1)
    text = lambda at: None if at is None else at.strftime("%Y-%m-%d %H:%M:%S+00:00")
    contacts = [(k, text(_instant(draw)) if k else None) for k in range(6)] * 2  # delivered twice
    at = lambda: _instant(draw) if draw.random() < 0.9 else None
    messages = [(k, draw.randrange(8), at(), draw.choice(["cliente", "vendedor", None])) for k in range(150)]
    calls = [(k, draw.randrange(8), at(), draw.choice("ab")) for k in range(40)]
    appointments = [(k, draw.randrange(8), at(), "visita") for k in range(20)]
    campaigns = [(draw.randrange(8), draw.choice(["B", "a", "é"]), _instant(draw, 3)) for _ in range(40)]
    moves = [(k % 8, k // 8 + 1, at(), draw.choice("xy")) for k in range(40)]
    found = journeys.lead_timeline(
        spark.createDataFrame(contacts, "contact_id long, created_at string"),
        spark.createDataFrame(campaigns, "contact_id long, campaign_code string, sent_at timestamp"),
        spark.createDataFrame(messages, "id long, contact_id long, sent_at timestamp, sender_kind string"),
        spark.createDataFrame(calls, "call_id long, contact_id long, executed_at timestamp, tool string"),
        spark.createDataFrame(appointments, "appointment_id long, contact_id long, created_at timestamp, kind string"),
        spark.createDataFrame(moves, "contact_id long, move_number int, occurred_at timestamp, to_stage string"),
    )
    read = lambda value: None if value is None else dt.datetime.fromisoformat(value)
    events = [(c, 0, read(at), None, None) for c, at in set(contacts)]
    events += [(c, 1, at, None, code) for c, code, at in set(campaigns)]
    events += [(c, 2, at, k, kind) for k, c, at, kind in messages] + [(c, 3, at, k, tool) for k, c, at, tool in calls]
    events += [(c, 4, at, k, kind) for k, c, at, kind in appointments] + [(c, 5, at, k, stage) for c, k, at, stage in moves]
    kinds = ["created", "campaign", "message", "tool_call", "appointment", "stage_move"]
    last = lambda value: (value is None, value or 0)
    expected = []
    for lead in range(6):
        mine = sorted((e for e in events if e[0] == lead), key=lambda e: (last(_us(e[2])), e[1], last(e[3]), (e[4] is None, e[4] or "")))
        for k, (_, kind, at_, event_id, detail) in enumerate(mine):
            before = mine[k - 1][2] if k else None
            hours = None if None in (before, at_) else _half_up((at_ - before).total_seconds() / 3600, 2)
            expected.append((lead, k + 1, kinds[kind], event_id, detail, hours, _us(at_)))
    assert sorted(map(tuple, _micros(found, "occurred_at").collect())) == expected


def test_conversion_by_age_equals_the_plain_estimate(spark):
    draw = random.Random(2)
    cut = START + dt.timedelta(days=300)
    leads = []
    for k in range(300):
        created = START + dt.timedelta(days=draw.randrange(0, 320), hours=draw.randrange(24)) if k % 50 else None
        days = draw.choice([30.0, 60.0, -1.5, draw.randrange(0, 12000) / 100]) if draw.random() < 0.4 else None
        leads.append((draw.choice("abc") if k > 1 else "young", created, days))
    frame = spark.createDataFrame(leads, "channel string, created_at timestamp, days_to_won double")
    found = {(r.channel, r.age_days): r for r in journeys.conversion_by_lead_age(frame, F.lit(cut)).collect()}
    times = defaultdict(list)
    for channel, created, days in leads:
        if created is not None:
            times[channel].append((days if days is not None else _half_up((cut - created).total_seconds() / 86400, 2), days is not None))
    assert set(found) == {(c, age) for c, mine in times.items() for age in range(30, int(max(t for t, _ in mine)) + 1, 30)}
    for (channel, age), row in found.items():
        mine = times[channel]
        left = 1.0
        for t in {t for t, sale in mine if sale and t <= age}:
            left *= 1 - sum(sale and x == t for x, sale in mine) / sum(x >= t for x, _ in mine)
        assert row.watched == sum(t >= age for t, _ in mine) and row.sold == sum(sale and t <= age for t, sale in mine)
        assert math.isclose(row.sold_share, 1 - left, abs_tol=1e-12)
    shares = [row.sold_share for (c, _), row in sorted(found.items()) if c == "a"]
    assert shares == sorted(shares) and 0 <= shares[0] and shares[-1] <= 1


def test_stage_load_equals_a_count_for_each_day(spark):
    draw = random.Random(3)
    stays = []
    for _ in range(120):
        begun = _instant(draw, 150) if draw.random() < 0.95 else None
        ended = None if begun is None or draw.random() < 0.3 else begun + dt.timedelta(hours=draw.randrange(-30, 4000))
        stays.append((draw.choice("fg"), draw.choice("stu"), begun, ended))
    last = START + dt.timedelta(days=170)
    frame = spark.createDataFrame(stays, "funnel string, stage string, entered_at timestamp, left_at timestamp")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in journeys.stage_load_by_day(frame, F.lit(last)).collect()}
    day_of = lambda at: None if at is None else at.astimezone(ZONE).date()
    known = [(f, s, day_of(a), day_of(b)) for f, s, a, b in stays if a is not None and (b is None or b >= a)]
    day, expected = min(a for _, _, a, _ in known), {}
    while day <= day_of(last):
        for key in {(f, s) for f, s, _, _ in known}:
            mine = [(a, b) for f, s, a, b in known if (f, s) == key]
            there = [a for a, b in mine if a <= day and (b is None or b > day)]
            row = (len(there), sum(a == day for a, _ in mine), sum(b == day for _, b in mine), sum((day - a).days > 90 for a in there))
            if any(row):
                expected[day, *key] = row
        day += dt.timedelta(days=1)
    assert found == expected
    assert journeys.stage_load_by_day(frame, F.lit(None).cast("timestamp")).count() == 0


def test_reply_times_equal_a_walk_through_each_chat(spark):
    draw = random.Random(4)
    rows = [(k, draw.randrange(12), _instant(draw, 20), draw.choice(["cliente", "cliente", "asistente", "vendedor"])) for k in range(900)]
    found = journeys.reply_times(spark.createDataFrame(rows, "id long, contact_id long, sent_at timestamp, sender_kind string"))
    waits, asked = defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for lead in range(12):
        chat = sorted(((at, k, kind) for k, contact, at, kind in rows if contact == lead))
        for k, (at, _, kind) in enumerate(chat):
            if kind != "cliente" or k and chat[k - 1][2] == "cliente":
                continue
            local = at.astimezone(ZONE)
            hour = (local.isoweekday(), local.hour)
            answer = next(((t, by) for t, _, by in chat[k:] if by != "cliente"), None)
            asked[hour][0] += 1
            if answer:
                asked[hour][1] += 1
                asked[hour][2] += answer[1] == "vendedor"
                waits[hour].append((answer[0] - at).total_seconds() / 60)
    got = {(r.weekday, r.hour): r for r in found.collect()}
    assert {key: [r.questions, r.answered, r.by_seller] for key, r in got.items()} == dict(asked)
    for key, row in got.items():
        for value, fraction in ((row.median_wait, 50), (row.p90_wait, 90)):
            assert value is None if not waits[key] else math.isclose(value, np.percentile(waits[key], fraction), abs_tol=1e-6)


def test_reply_times_send_no_messages_to_every_task(spark):
    sent_at = F.timestamp_seconds(1_750_000_000 + F.col("id") * 600)
    kind = F.when(F.col("id") % 2 == 0, "cliente").otherwise("vendedor")
    chat = spark.range(100).select("id", F.lit(1).cast("long").alias("contact_id"), sent_at.alias("sent_at"), kind.alias("sender_kind"))
    found = journeys.reply_times(chat)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.median_wait, r.p90_wait) for r in found.collect()} == {(10.0, 10.0)}


def test_phrases_compare_exactly(spark):
    draw = random.Random(5)
    texts = ["hola", "Hola", "hola ", "", "é", "é", None, "x" * 5000]
    messages = [(k, draw.randrange(30), draw.choice(texts)) for k in range(400)]
    leads = {k: (bool(k % 3), draw.randrange(50)) for k in range(25)}
    frame = spark.createDataFrame(messages + messages[:100], "id long, contact_id long, content string")
    mart = spark.createDataFrame([(k, *v) for k, v in leads.items()], "contact_id long, is_won boolean, n_messages long")
    expected = {}
    for text in {t for _, c, t in messages if t is not None and c in leads}:
        sent = [c for _, c, t in messages if t == text and c in leads]
        who = sorted(set(sent))
        won = sum(leads[c][0] for c in who)
        mean = Decimal(sum(leads[c][1] for c in who)) / len(who)
        expected[text] = (len(sent), len(who), won, _half_up(100 * won / len(who), 2), float(mean.quantize(Decimal("0.1"), ROUND_HALF_UP)))
    assert {r.content: tuple(r)[1:] for r in journeys.phrase_conversion(frame, mart).collect()} == expected


def test_channel_credit_equals_all_orders(spark):
    draw = random.Random(6)
    leads = [(k, draw.choice("abcd"), draw.random() < 0.3) for k in range(200)]
    touches = [(draw.randrange(150), draw.choice("abcd")) for _ in range(300)]
    sets = {k: frozenset(c for lead, c in touches if lead == k) or frozenset([channel]) for k, channel, _ in leads}
    groups = defaultdict(list)
    for k, _, won in leads:
        groups[sets[k]].append(won)
    rate = lambda s: sum(groups[s]) / len(groups[s]) if s in groups else 0.0
    credit = defaultdict(float)
    for touched, members in list(groups.items()):
        orders = list(permutations(sorted(touched)))
        for order in orders:
            for k, channel in enumerate(order):
                credit[channel] += len(members) * (rate(frozenset(order[: k + 1])) - rate(frozenset(order[:k]))) / len(orders)
    found = journeys.channel_credit(
        spark.createDataFrame(leads, "contact_id long, channel string, is_won boolean"),
        spark.createDataFrame(touches, "contact_id long, channel string"),
    ).collect()
    assert {r.channel for r in found} == set(credit)
    for r in found:
        assert math.isclose(r.credit, credit[r.channel], abs_tol=1e-9)
        assert r.leads == sum(r.channel in s for s in sets.values())
        assert r.won == sum(won and r.channel in sets[k] for k, _, won in leads)
        assert r.first_touch_won == sum(won and channel == r.channel for _, channel, won in leads)
    assert math.isclose(sum(r.credit for r in found), sum(won for *_, won in leads), abs_tol=1e-9)
