"""The map of a source that nobody described: keys of one or two columns, and what refers to them.

Trying every pair of columns against every other exactly would take a join each. Instead one pass
per table makes a distinct-count sketch of every column and pair of columns. Sketches rule out most
candidates, by their own size or by the size of their union with the key's; only what is left is
compared value by value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.config import DEFAULT, Settings
from leadlens.sources.catalog import profile_columns
from leadlens.sources.storage import materialize

#: Sketches of 2^14 registers are off by less than this share, five standard deviations.
SKETCH_REGISTERS, SKETCH_ERROR = 14, 0.04


class Columns(NamedTuple):
    """One or two columns of a table, by their places."""

    table: str
    places: tuple[int, ...]


def _placed(table: DataFrame, places: Sequence[int]) -> DataFrame:
    """Two 64-bit hashes of some columns' texts, by place: each text is read once, however many pairs it is in."""
    rows = table.toDF(*(f"c{k}" for k in range(len(table.columns))))
    hashed = lambda k, seed: F.when(F.col(f"c{k}").isNotNull(), F.xxhash64(F.lit(seed), F.col(f"c{k}").cast("string")))
    return rows.select(*[hashed(k, seed).alias(f"h{seed}_{k}") for k in places for seed in (0, 1)])


def _digest(group: Columns, seed: int) -> Column:
    """64 bits of the values' texts; null if any is null."""
    parts = [F.col(f"h{seed}_{place}") for place in group.places]
    known = reduce(Column.__and__, [part.isNotNull() for part in parts])
    return F.when(known, F.xxhash64(*parts)) if len(parts) > 1 else parts[0]


def _sketches(tables: Mapping[str, DataFrame], groups: Sequence[Columns]) -> DataFrame:
    """A distinct-count sketch of each group of columns: `g` (its number) and `sketch`."""
    frames = []
    for name in sorted({group.table for group in groups}):
        mine = [(g, group) for g, group in enumerate(groups) if group.table == name]
        made = [F.struct(F.lit(g).alias("g"), F.hll_sketch_agg(_digest(group, 0), SKETCH_REGISTERS).alias("sketch")) for g, group in mine]
        row = tables[name].agg(*[column.alias(f"s{k}") for k, column in enumerate(made)])
        frames.append(row.select(F.inline(F.array(*[f"s{k}" for k in range(len(made))]))))
    return reduce(DataFrame.unionByName, frames)


def _values(tables: Mapping[str, DataFrame], groups: Sequence[Columns], wanted: Sequence[int]) -> DataFrame:
    """The distinct values of some groups as 128-bit digests: `g`, `a`, `b`."""
    frames = []
    for name in sorted({groups[g].table for g in wanted}):
        mine = [g for g in wanted if groups[g].table == name]
        pairs = [F.struct(F.lit(g).alias("g"), _digest(groups[g], 0).alias("a"), _digest(groups[g], 1).alias("b")) for g in mine]
        frames.append(tables[name].select(F.inline(F.array(*pairs))).where("a is not null"))
    return reduce(DataFrame.unionByName, frames).distinct()


def relation_map(
    tables: Mapping[str, DataFrame],
    declared: Sequence[tuple[str, Sequence[str], str, Sequence[str]]] = (),
    cfg: Settings = DEFAULT,
) -> DataFrame:
    """Keys and references of all tables, over whole numbers and text that isn't JSON.

    A key is a column, or two that aren't keys alone, whose distinct values number nearly all rows. A
    reference is a column of another table, or two, none a key alone, whose values all occur in a key
    and cover at least half of it. `declared` adds references by name (table, columns, parent
    table, parent columns) whether or not the data bears them out.
    """
    described = profile_columns(dict(tables), cfg).where("rows > 0 and kind in ('bigint', 'text')").collect()
    rows = {r.table_name: r.rows for r in described}
    kinds = {(r.table_name, r.position - 1): r.kind for r in described}
    placed = {name: _placed(tables[name], range(len(tables[name].columns))) for name in rows}
    names = lambda group: ",".join(tables[group.table].columns[k] for k in group.places)
    spark = next(iter(tables.values())).sparkSession
    schema = "kind string, table_name string, column_names string, parent_table string, parent_columns string, share double"
    if not rows:
        return spark.createDataFrame([], schema)

    def count(groups: list[Columns], least: float) -> dict[Columns, int]:
        """Exact distinct values of the groups whose sketch doesn't rule out that share of the rows."""
        if not groups:
            return {}
        estimates = _sketches(placed, groups).select("g", F.hll_sketch_estimate("sketch").alias("n")).collect()
        able = [r.g for r in estimates if r.n >= least * (1 - SKETCH_ERROR) * rows[groups[r.g].table]]
        exact = _values(placed, groups, able).groupBy("g").count().collect() if able else []
        return {groups[r.g]: r["count"] for r in exact if r["count"] >= least * rows[groups[r.g].table]}

    single = [Columns(table, (place,)) for table, place in sorted(kinds)]
    keys = count(single, cfg.key_ratio)
    loose = [group for group in single if group not in keys]
    pairs = [Columns(a.table, a.places + b.places) for a, b in combinations(loose, 2) if a.table == b.table]
    pair_keys = count(pairs, cfg.key_ratio)
    keys |= pair_keys
    # a pair can refer to a pair key in either order
    turned = [Columns(pair.table, pair.places[::-1]) for pair in pairs] if pair_keys else []
    groups = [*keys, *(group for group in [*loose, *(pairs if pair_keys else []), *turned] if group not in keys)]
    sketches = materialize(_sketches(placed, groups))
    of_kind = [(g, group.table, ",".join(kinds[group.table, k] for k in group.places)) for g, group in enumerate(groups)]
    sides = spark.createDataFrame(of_kind, "g int, t string, kinds string").join(sketches, "g")
    sides = sides.withColumn("n", F.hll_sketch_estimate("sketch"))
    key = sides.where(F.col("g") < len(keys)).select(*[F.col(c).alias(f"key_{c}") for c in ("g", "t", "kinds", "sketch", "n")])
    child = sides.where((F.col("g") >= len(keys)) | F.col("kinds").contains(","))
    met = child.join(key, (F.col("kinds") == F.col("key_kinds")) & (F.col("t") != F.col("key_t")))
    union = F.hll_sketch_estimate(F.hll_union("sketch", "key_sketch"))
    likely = met.where((F.col("n") >= cfg.fk_overlap * (1 - 2 * SKETCH_ERROR) * F.col("key_n")) & (union <= (1 + 2 * SKETCH_ERROR) * F.col("key_n")))
    likely = [(r.g, r.key_g) for r in likely.select("g", "key_g").collect()]
    found = [("key", group.table, names(group), None, None, n / rows[group.table]) for group, n in keys.items()]
    numbers = {group: g for g, group in enumerate(groups)}
    stated = {}
    for table, columns, parent, parent_columns in declared:
        ends = [Columns(t, tuple(tables[t].columns.index(c) for c in cs)) for t, cs in ((table, columns), (parent, parent_columns))]
        for end in ends:
            if end not in numbers:
                numbers[end] = len(groups)
                groups.append(end)
        stated[numbers[ends[0]], numbers[ends[1]]] = True
    wanted = sorted({*likely, *stated})
    if wanted:
        values = materialize(_values(placed, groups, sorted({g for pair in wanted for g in pair})))
        tried = values.join(spark.createDataFrame(wanted, "g int, key_g int"), "g")
        parents = values.select(F.col("g").alias("key_g"), "a", "b", F.lit(True).alias("known"))
        tested = tried.join(parents, ["key_g", "a", "b"], "left").groupBy("g", "key_g")
        sizes = {r.g: r["count"] for r in values.groupBy("g").count().collect()}
        for r in tested.agg(F.count(F.lit(1)).alias("n"), F.count("known").alias("common")).collect():
            share = r.n / sizes[r.key_g] if r.key_g in sizes else 0.0
            if (r.g, r.key_g) in stated or r.n == r.common and share >= cfg.fk_overlap:
                ends = groups[r.g], groups[r.key_g]
                found.append(("reference", ends[0].table, names(ends[0]), ends[1].table, names(ends[1]), share))
    return spark.createDataFrame(found, schema)
