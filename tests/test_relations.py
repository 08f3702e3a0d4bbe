"""Keys and references of undescribed tables against a comparison of all columns."""

from __future__ import annotations

import random
from itertools import combinations, permutations

from leadlens.operators.relations import Columns, _placed, _sketches, relation_map


def _expected(tables):
    """Every key and reference, by trying all columns and pairs of them. Tables are name: columns of values."""
    size = lambda t: len(next(iter(tables[t].values())))
    values = lambda t, cs: {v for v in zip(*(tables[t][c] for c in cs), strict=True) if None not in v}
    kind = lambda t, c: next((type(v) for v in tables[t][c] if v is not None), str)
    keys, loose = {}, {}
    for t, columns in tables.items():
        alone = [(c,) for c in columns if len(values(t, (c,))) >= 0.95 * size(t)]
        loose[t] = [c for c in columns if (c,) not in alone]
        keys |= {(t, cs): values(t, cs) for cs in [*alone, *combinations(loose[t], 2)] if len(values(t, cs)) >= 0.95 * size(t)}
    found = {("key", t, ",".join(cs), None, None, round(len(v) / size(t), 6)) for (t, cs), v in keys.items()}
    for (parent, parent_columns), all_ in keys.items():
        for t in tables:
            for cs in permutations(loose[t], len(parent_columns)):
                mine = values(t, cs)
                same = [kind(t, c) for c in cs] == [kind(parent, c) for c in parent_columns]
                if t != parent and same and mine and mine <= all_ and len(mine) >= len(all_) / 2:
                    found.add(("reference", t, ",".join(cs), parent, ",".join(parent_columns), round(len(mine) / len(all_), 6)))
    return found


def test_map_equals_a_comparison_of_all_columns(spark):
    draw = random.Random(1)
    ads = [f"0{k}" for k in range(60)]
    slots = [(d, h) for d in range(12) for h in range(8)]
    tables = {
        "ads": {"ad": ads, "platform": [draw.choice("fi") for _ in ads]},
        "slots": {"day": [d for d, _ in slots], "hour": [h for _, h in slots], "open": [draw.choice("yn") for _ in slots]},
        "visits": {"hour of visit": [], "id": [], "day": [], "ad": []},
    }
    for k in range(400):
        day, hour = draw.choice(slots)
        row = {"hour of visit": hour, "id": k, "day": day, "ad": draw.choice(ads) if k % 5 else None}
        for name, value in row.items():
            tables["visits"][name].append(value)
    frames = {}
    for name, columns in tables.items():
        kinds = ", ".join(f"`{c}` {'string' if any(isinstance(v, str) for v in vs) else 'long'}" for c, vs in columns.items())
        frames[name] = spark.createDataFrame(list(zip(*columns.values(), strict=True)), kinds)
    frames["nothing"] = frames["ads"].limit(0)
    found = {(*tuple(r)[:5], round(r.share, 6)) for r in relation_map(frames).collect()}
    assert found == _expected(tables)
    assert ("reference", "visits", "day,hour of visit", "slots", "day,hour") in {row[:5] for row in found}
    stated = relation_map(frames, [("slots", ["open"], "ads", ["platform"])]).where("table_name = 'slots' and kind = 'reference'").collect()
    assert [tuple(r)[1:5] for r in stated] == [("slots", "open", "ads", "platform")]


def test_each_text_is_hashed_once_for_all_its_pairs(spark):
    table = spark.range(9).selectExpr("id", *(f"cast(id % {k} as string) c{k}" for k in range(2, 7)))
    pairs = [Columns("t", pair) for pair in combinations(range(6), 2)]
    plan = _sketches({"t": _placed(table, range(6))}, pairs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64(0, ") == 6
