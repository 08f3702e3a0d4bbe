"""Profiling rules that find noise without naming any column.

The rules look at the content of every raw table and report findings in one schema:
(target 'table.column', partition, metric, verdict, rows).

* rule A global  – a text column where one value covers more than 99 % of non-null rows;
* rule A filler  – partitions of a text column (by a low-cardinality grouper) that hold a
                   single placeholder while other partitions vary;
* rule B eta²    – a numeric metric that does not vary between groups (no information) or
                   is fully decided by them (redundant);
* rule C         – top-level JSON keys present in fewer than 1 % of documents (injected noise).

Supporting detectors find JSON columns by content, surrogate keys, undeclared foreign keys
and the discriminator columns used as groupers. Only per-column metadata (one row per
column) is brought to the driver to choose what the next rule reads; the data itself stays
in Spark aggregations with map-side combining.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.config import DEFAULT, Settings
from leadlens.functions.jsonx import is_json_container, top_level_keys
from leadlens.functions.stats import eta_squared

INTEGER_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
NUMERIC_TYPES = INTEGER_TYPES + (T.DoubleType, T.FloatType, T.DecimalType)

STATS_SCHEMA = "table_name string, column_name string, n_rows bigint, n_non_null bigint, n_distinct bigint"
FINDING_SCHEMA = "target string, partition string, metric double, verdict string, rows bigint"


def _columns_of(df: DataFrame, kinds: tuple) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def string_columns(df: DataFrame) -> list[str]:
    return _columns_of(df, (T.StringType,))


def integer_columns(df: DataFrame) -> list[str]:
    return _columns_of(df, INTEGER_TYPES)


def numeric_columns(df: DataFrame) -> list[str]:
    return _columns_of(df, NUMERIC_TYPES)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _union(frames: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    if not frames:
        return _empty(spark, schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


def _spark(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def _gathered(frames: Iterable[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    """The few rows of all frames, each computed by itself.

    Spark's driver keeps a plan for as long as it runs, and one over all tables at once takes it
    far more memory than the plans of single tables.
    """
    return spark.createDataFrame([row for frame in frames for row in frame.collect()], schema)


# ---------------------------------------------------------------------------------------
# Unpivot and per-column counts
# ---------------------------------------------------------------------------------------


def unpivot_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (input row, text column): column_name, value (nulls kept), in one scan."""
    cols = columns if columns is not None else string_columns(df)
    if not cols:
        return _empty(df.sparkSession, "column_name string, value string")
    return df.unpivot([], cols, "column_name", "value")


def _as_text(df: DataFrame, column: str) -> Column:
    """A column as text that tells all its values apart; instants don't depend on the session zone."""
    value = F.col(f"`{column}`")
    return (F.unix_micros(value) if df.schema[column].dataType == T.TimestampType() else value).cast("string")


def _unpivot_digests(df: DataFrame, columns: list[str]) -> DataFrame:
    """A 128-bit digest of every non-null value, so that long texts are never shuffled."""
    value = lambda c: _as_text(df, c)
    digests = [
        F.struct(F.lit(c).alias("column_name"), F.xxhash64(value(c)).alias("a"), F.xxhash64(F.lit(c), value(c)).alias("b"), value(c).isNotNull().alias("known"))
        for c in columns
    ]
    return df.select(F.inline(F.array(*digests))).where("known").drop("known")


def table_column_stats(table: str, df: DataFrame) -> DataFrame:
    """Rows, non-null values and exact distinct non-null values of every column of one table."""
    return _value_counts(table, df).drop("n_most")


def _value_counts(table: str, df: DataFrame) -> DataFrame:
    """The same with `n_most`, the rows that hold a column's most frequent value."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)],
    )
    per_col = counts.select(
        "n_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"nn_{i}").alias("n_non_null")) for i, c in enumerate(cols)])
        ).alias("_c"),
    ).select("n_rows", "_c.column_name", "_c.n_non_null")
    distinct = (
        _unpivot_digests(df, cols)
        .groupBy("column_name", "a", "b")
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_distinct"), F.max("k").alias("n_most"))
    )
    return per_col.join(distinct, "column_name", "left").select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_non_null").cast("long").alias("n_non_null"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        F.coalesce(F.col("n_most"), F.lit(0)).cast("long").alias("n_most"),
    )


def _known_counts(t: str, df: DataFrame, columns: list[str], stats: DataFrame | None) -> DataFrame:
    """Value counts of some columns of a table, taken from `stats` if that is given."""
    if stats is None:
        return _value_counts(t, df.select(*columns))
    return stats.where((F.col("table_name") == t) & F.col("column_name").isin(columns))


def multi_distinct(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, non-null and exact distinct counts of every column of every table."""
    spark = _spark(tables)
    frames = [table_column_stats(t, df) for t, df in tables.items() if df.columns]
    return _union(frames, spark, STATS_SCHEMA)


def approx_distinct_profile(tables: Mapping[str, DataFrame], exact_below_rows: int = 10_000, registers: int = 14) -> DataFrame:
    """HyperLogLog distinct estimates of every column in one pass per table.

    Tables of at most `exact_below_rows` rows get exact counts. A sketch keeps one binary
    value per column, so tables may be very wide. With 2^14 registers the estimates stay well
    inside 5 %, and small sets are counted exactly.
    """
    spark = _spark(tables)
    frames = []
    for t, df in tables.items():
        cols = df.columns
        if not cols:
            continue
        agg = df.agg(
            F.count(F.lit(1)).alias("_n"),
            *[
                F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_as_text(df, c), registers)), F.lit(0)).alias(f"a_{i}")
                for i, c in enumerate(cols)
            ],
        )
        approx = agg.select(
            "_n",
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"a_{i}").alias("approx")) for i, c in enumerate(cols)])
            ).alias("_c"),
        ).select(F.lit(t).alias("table_name"), "_n", "_c.column_name", "_c.approx")
        # the row count comes from one cheap aggregate; only small tables pay for exact counts
        n_rows = df.count()
        if n_rows <= exact_below_rows:
            exact = table_column_stats(t, df).select(
                "column_name", F.col("n_distinct").cast("double").alias("approx_distinct")
            )
        else:
            exact = approx.select("column_name", F.col("approx").cast("double").alias("approx_distinct"))
        frames.append(
            exact.select(
                F.lit(t).alias("table_name"),
                "column_name",
                "approx_distinct",
                F.lit(n_rows <= exact_below_rows).alias("exact_small"),
            )
        )
    return _union(frames, spark, "table_name string, column_name string, approx_distinct double, exact_small boolean")


# ---------------------------------------------------------------------------------------
# JSON columns and discriminators
# ---------------------------------------------------------------------------------------


def json_column_detect(tables: Mapping[str, DataFrame], cfg: Settings = DEFAULT) -> DataFrame:
    """Per text column: non-null values, values parsing as a JSON object/array, is_json.

    One aggregate per table counts every text column at once.
    """
    spark = _spark(tables)
    frames = []
    for t, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue

        def parsed(c: str):
            return F.when(is_json_container(F.col(c)), F.lit(1))

        agg = df.agg(
            *[F.count(F.col(c)).alias(f"n_{i}") for i, c in enumerate(cols)],
            *[F.count(parsed(c)).alias(f"p_{i}") for i, c in enumerate(cols)],
        )
        frames.append(
            agg.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(c).alias("column_name"),
                                F.col(f"n_{i}").cast("long").alias("non_null"),
                                F.col(f"p_{i}").cast("long").alias("parsed"),
                            )
                            for i, c in enumerate(cols)
                        ]
                    )
                ).alias("_c")
            ).select(F.lit(t).alias("table_name"), "_c.column_name", "_c.non_null", "_c.parsed")
        )
    out = _union(frames, spark, "table_name string, column_name string, non_null bigint, parsed bigint")
    return out.withColumn(
        "is_json", (F.col("non_null") > 0) & (F.col("parsed") / F.col("non_null") >= F.lit(cfg.json_parse_share))
    )


def json_columns(tables: Mapping[str, DataFrame], cfg: Settings = DEFAULT) -> set[tuple[str, str]]:
    """(table, column) pairs holding JSON documents; a handful of rows reach the driver."""
    rows = json_column_detect(tables, cfg).where("is_json").select("table_name", "column_name").collect()
    return {(r.table_name, r.column_name) for r in rows}


def profile_discriminators(
    tables: Mapping[str, DataFrame],
    cfg: Settings = DEFAULT,
    json_cols: set[tuple[str, str]] | None = None,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Low-cardinality text columns: 2 <= distinct <= 50 and distinct/rows <= 0.05."""
    spark = _spark(tables)
    jc = json_cols if json_cols is not None else json_columns(tables, cfg)
    frames = []
    for t, df in tables.items():
        cols = [c for c in string_columns(df) if (t, c) not in jc]
        if not cols:
            continue
        known = _known_counts(t, df, cols, stats).where(F.col("n_rows") > 0)
        frames.append(known.select("table_name", "column_name", "n_distinct", "n_rows"))
    out = _union(frames, spark, "table_name string, column_name string, n_distinct bigint, n_rows bigint")
    return out.withColumn(
        "is_discriminator",
        (F.col("n_distinct") >= cfg.discriminator_min)
        & (F.col("n_distinct") <= cfg.discriminator_max)
        & (F.col("n_distinct") / F.col("n_rows") <= F.lit(cfg.discriminator_ratio)),
    )


def _discriminator_map(disc: DataFrame) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for r in disc.where("is_discriminator").select("table_name", "column_name").collect():
        out.setdefault(r.table_name, []).append(r.column_name)
    return {k: sorted(v) for k, v in out.items()}


# ---------------------------------------------------------------------------------------
# Rule A
# ---------------------------------------------------------------------------------------


def rule_a_global(
    tables: Mapping[str, DataFrame],
    cfg: Settings = DEFAULT,
    json_cols: set[tuple[str, str]] | None = None,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Text columns whose most frequent non-null value covers more than the dominant share."""
    spark = _spark(tables)
    jc = json_cols if json_cols is not None else json_columns(tables, cfg)
    frames = []
    for t, df in tables.items():
        cols = [c for c in string_columns(df) if (t, c) not in jc]
        if not cols:
            continue
        known = _known_counts(t, df, cols, stats).where(F.col("n_non_null") > 0)
        share = known.select("column_name", (F.col("n_most") / F.col("n_non_null")).alias("share"))
        frames.append(
            share.where(F.col("share") > F.lit(cfg.dominant_share)).select(
                F.concat(F.lit(t + "."), F.col("column_name")).alias("target"),
                F.lit(None).cast("string").alias("partition"),
                F.round(F.col("share"), 6).alias("metric"),
                F.lit("constante").alias("verdict"),
                F.lit(None).cast("long").alias("rows"),
            )
        )
    return _union(frames, spark, FINDING_SCHEMA)


def _by_group(df: DataFrame, groupers: list[str], values: list[Column]) -> DataFrame:
    """Each row once per grouper, as `grp` and its value `gval`, with values `v0`, `v1`, …"""
    groups = F.array(*[F.struct(F.lit(g).alias("grp"), F.col(g).cast("string").alias("gval")) for g in groupers])
    return df.select(F.inline(groups), *[value.alias(f"v{i}") for i, value in enumerate(values)])


def _filler_for_table(
    t: str, df: DataFrame, columns: list[str], groupers: list[str], cfg: Settings
) -> DataFrame | None:
    if not any(c != g for c in columns for g in groupers):
        return None
    # values only need to be told apart, so their hashes stand for them
    rows = _by_group(df, groupers, [F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in columns])
    some = range(len(columns))
    extremes = rows.groupBy("grp", "gval").agg(
        *[F.struct(F.count(f"v{i}").alias("n"), F.min(f"v{i}").alias("mn"), F.max(f"v{i}").alias("mx")).alias(f"e{i}") for i in some]
    )
    # one row per value of a grouper: few enough for every task, unlike the table's rows
    extremes = F.broadcast(extremes.select(F.col("grp").alias("_grp"), F.col("gval").alias("_gval"), *[f"e{i}" for i in some]))
    met = rows.join(extremes, (F.col("grp") == F.col("_grp")) & F.col("gval").eqNullSafe(F.col("_gval")))
    # a value between the extremes is a third one
    found = met.groupBy("grp", "gval").agg(
        *[
            F.struct(
                F.struct(*[F.max(f"e{i}.{x}").alias(x) for x in ("n", "mn", "mx")]).alias("e"),
                F.max((F.col(f"v{i}") > F.col(f"e{i}.mn")) & (F.col(f"v{i}") < F.col(f"e{i}.mx"))).alias("third"),
            ).alias(f"f{i}")
            for i in some
        ]
    )
    per_column = F.array(*[F.struct(F.lit(c).alias("col"), F.col(f"f{i}.e").alias("e"), F.col(f"f{i}.third").alias("third")) for i, c in enumerate(columns)])
    distinct = F.when(F.col("e.mn") == F.col("e.mx"), 1).when(F.col("third"), 3).otherwise(2)
    classified = (
        found.select("grp", "gval", F.inline(per_column))
        .where((F.col("col") != F.col("grp")) & (F.col("e.n") > 0))
        .select("col", "grp", "gval", F.col("e.n").alias("n"), distinct.alias("d"))
    )
    pair = Window.partitionBy("col", "grp")
    total = lambda value: F.sum(value).over(pair)
    degenerate = F.when(F.col("d") == 1, F.col("n")).otherwise(F.lit(0))
    judged = classified.select(
        "*",
        total(F.lit(1)).alias("n_groups"),
        total((F.col("d") == 1).cast("int")).alias("n_degenerate"),
        total((F.col("d") > 2).cast("int")).alias("n_varied"),
        total(degenerate).alias("rows_degenerate"),
        total("n").alias("rows_all"),
    )
    qualifies = (
        (F.col("n_groups") >= 2)
        & (F.col("n_degenerate") >= cfg.filler_min_degenerate)
        & (F.col("n_varied") >= 1)
        & (F.col("rows_degenerate") >= F.lit(cfg.filler_min_share) * F.col("rows_all"))
    )
    return (
        judged.where(qualifies & (F.col("d") == 1))
        .select(
            F.concat(F.lit(t + "."), F.col("col")).alias("target"),
            F.concat(F.col("grp"), F.lit("="), F.coalesce(F.col("gval"), F.lit("None"))).alias("partition"),
            F.lit(1.0).alias("metric"),
            F.lit("relleno").alias("verdict"),
            F.col("n").cast("long").alias("rows"),
        )
    )


def rule_a_filler(
    tables: Mapping[str, DataFrame],
    cfg: Settings = DEFAULT,
    json_cols: set[tuple[str, str]] | None = None,
    only: Mapping[str, tuple[list[str] | None, list[str] | None]] | None = None,
    disc: dict[str, list[str]] | None = None,
    constant: set[str] | None = None,
) -> DataFrame:
    """Asymmetric filler: degenerate partitions of a text column under a discriminator.

    `only` optionally restricts a table to given columns and groupers (still subject to the
    rule's own conditions), which is how the model reads back a single target cheaply.
    `disc` and `constant` take discriminators and constant columns already computed.
    """
    spark = _spark(tables)
    jc = json_cols if json_cols is not None else json_columns(tables, cfg)
    if disc is None:
        disc = _discriminator_map(profile_discriminators(tables, cfg, jc))
    if constant is None:
        constant = {r.target for r in rule_a_global(tables, cfg, jc).select("target").collect()}
    frames = []
    for t, df in tables.items():
        cols = [c for c in string_columns(df) if (t, c) not in jc and f"{t}.{c}" not in constant]
        groupers = disc.get(t, [])
        if only is not None:
            if t not in only:
                continue
            want_cols, want_groupers = only[t]
            if want_cols is not None:
                cols = [c for c in cols if c in want_cols]
            if want_groupers is not None:
                groupers = [g for g in groupers if g in want_groupers]
        part = _filler_for_table(t, df, cols, groupers, cfg)
        if part is not None:
            frames.append(part)
    return _union(frames, spark, FINDING_SCHEMA)


# ---------------------------------------------------------------------------------------
# Keys, foreign keys and rule B
# ---------------------------------------------------------------------------------------


def profile_keys(tables: Mapping[str, DataFrame], cfg: Settings = DEFAULT, stats: DataFrame | None = None) -> DataFrame:
    """Integer columns whose distinct non-null values are at least 95 % of all rows."""
    spark = _spark(tables)
    frames = []
    for t, df in tables.items():
        cols = integer_columns(df)
        if not cols:
            continue
        known = _known_counts(t, df, cols, stats).where(F.col("n_rows") > 0)
        frames.append(
            known.select(
                F.concat(F.lit(t + "."), F.col("column_name")).alias("target"),
                (F.col("n_distinct") / F.col("n_rows")).alias("ratio"),
            )
        )
    out = _union(frames, spark, "target string, ratio double")
    return out.where(F.col("ratio") >= F.lit(cfg.key_ratio))


def profile_fk_inference(
    tables: Mapping[str, DataFrame], cfg: Settings = DEFAULT, keys: set[str] | None = None, stats: DataFrame | None = None
) -> DataFrame:
    """Undeclared foreign keys: child values all inside a parent key covering >= half of it."""
    spark = _spark(tables)
    if keys is None:
        keys = {r.target for r in profile_keys(tables, cfg, stats).collect()}
    known = [_known_counts(t, df, integer_columns(df), stats) for t, df in tables.items() if integer_columns(df)]
    distinct = {f"{r.table_name}.{r.column_name}": r.n_distinct for r in _union(known, spark, STATS_SCHEMA).collect()}
    parents = sorted(k for k in keys)
    children = sorted(k for k in distinct if k not in keys)
    candidates = []
    for c in children:
        for p in parents:
            if c.split(".")[0] == p.split(".")[0]:
                continue
            cd, pd_ = distinct[c], distinct.get(p, 0)
            if cd > 0 and pd_ > 0 and cd / pd_ >= cfg.fk_overlap:
                candidates.append((c, p, cd, pd_))
    schema = "child string, parent string, child_distinct bigint, parent_distinct bigint, overlap double"
    if not candidates:
        return _empty(spark, schema)

    def values(target: str) -> DataFrame:
        t, c = target.split(".", 1)
        return tables[t].select(F.lit(target).alias("name"), F.col(c).cast("long").alias("v")).where(F.col("v").isNotNull())

    cand = spark.createDataFrame(candidates, "child string, parent string, child_distinct bigint, parent_distinct bigint")
    child_vals = reduce(lambda a, b: a.unionByName(b), [values(c) for c in sorted({x[0] for x in candidates})]).distinct()
    parent_vals = reduce(lambda a, b: a.unionByName(b), [values(p) for p in sorted({x[1] for x in candidates})]).distinct()
    expanded = child_vals.join(F.broadcast(cand.select(F.col("child").alias("name"), "parent")), "name")
    # every value of every key: too many to be sent to each task, however small their files are
    missing = (
        expanded.join(parent_vals.withColumnRenamed("name", "parent").hint("merge"), ["parent", "v"], "left_anti")
        .groupBy(F.col("name").alias("child"), "parent")
        .agg(F.count(F.lit(1)).alias("missing"))
    )
    return (
        cand.join(missing, ["child", "parent"], "left_anti")
        .select(
            "child",
            "parent",
            "child_distinct",
            "parent_distinct",
            (F.col("child_distinct") / F.col("parent_distinct")).alias("overlap"),
        )
    )


def _eta2_by_group(df: DataFrame, metrics: list[str], groupers: list[str]) -> DataFrame:
    """Eta² of every metric by every grouper, from the moments of each group in one pass."""
    rows = _by_group(df, groupers, [F.col(m).cast("double") for m in metrics])
    moments = [
        F.struct(
            F.lit(m).alias("metric_col"),
            F.count(f"v{i}").alias("n"),
            F.avg(f"v{i}").alias("mean"),
            F.var_pop(f"v{i}").alias("var"),
            F.min(f"v{i}").alias("mn"),
            F.max(f"v{i}").alias("mx"),
        ).alias(f"m{i}")
        for i, m in enumerate(metrics)
    ]
    groups = rows.groupBy("grp", "gval").agg(*moments).select("grp", F.inline(F.array(*[f"m{i}" for i in range(len(metrics))])))
    whole = Window.partitionBy("metric_col", "grp")
    mean = F.sum(F.col("n") * F.col("mean")).over(whole) / F.sum("n").over(whole)
    sums = groups.where("n > 0").withColumn("off", F.col("mean") - mean).groupBy("metric_col", "grp").agg(
        F.sum(F.col("n") * F.col("off") * F.col("off")).alias("between"),
        F.sum(F.col("n") * F.col("var")).alias("within"),
        (F.min("mn") < F.max("mx")).alias("varies"),
    )
    return sums.where("varies").select("metric_col", "grp", (F.col("between") / (F.col("between") + F.col("within"))).alias("eta2"))


def _identifiers(tables: Mapping[str, DataFrame], cfg: Settings, stats: DataFrame | None = None) -> set[str]:
    """Keys and references, whose numbers measure nothing."""
    keys = {r.target for r in profile_keys(tables, cfg, stats).collect()}
    return keys | {r.child for r in profile_fk_inference(tables, cfg, keys, stats).collect()}


def rule_b_eta2(
    tables: Mapping[str, DataFrame],
    cfg: Settings = DEFAULT,
    json_cols: set[tuple[str, str]] | None = None,
    disc: dict[str, list[str]] | None = None,
    identifiers: set[str] | None = None,
) -> DataFrame:
    """Eta² of every numeric metric against every discriminator of its table."""
    spark = _spark(tables)
    jc = json_cols if json_cols is not None else json_columns(tables, cfg)
    if disc is None:
        disc = _discriminator_map(profile_discriminators(tables, cfg, jc))
    if identifiers is None:
        identifiers = _identifiers(tables, cfg)
    frames = []
    for t, df in tables.items():
        metrics = [c for c in numeric_columns(df) if f"{t}.{c}" not in identifiers]
        groupers = disc.get(t, [])
        if not metrics or not groupers:
            continue
        eta = _eta2_by_group(df, metrics, groupers)
        frames.append(
            eta.select(
                F.concat(F.lit(t + "."), F.col("metric_col")).alias("target"),
                F.concat(F.lit("vs "), F.col("grp")).alias("partition"),
                F.round(F.col("eta2"), 8).alias("metric"),
                F.when(F.col("eta2") < cfg.eta2_low, F.lit("sin_informacion"))
                .when(F.col("eta2") >= cfg.eta2_high, F.lit("redundante"))
                .otherwise(F.lit("informativa"))
                .alias("verdict"),
                F.lit(None).cast("long").alias("rows"),
            )
        )
    return _union(frames, spark, FINDING_SCHEMA)


# ---------------------------------------------------------------------------------------
# Rule C
# ---------------------------------------------------------------------------------------


def rule_c_json_keys(
    tables: Mapping[str, DataFrame],
    cfg: Settings = DEFAULT,
    json_cols: set[tuple[str, str]] | None = None,
    targets: set[str] | None = None,
) -> DataFrame:
    """Share of documents holding each top-level key of every JSON column (whole column)."""
    spark = _spark(tables)
    jc = json_cols if json_cols is not None else json_columns(tables, cfg)
    frames = []
    for t, c in sorted(jc):
        if t not in tables or (targets is not None and f"{t}.{c}" not in targets):
            continue
        docs = tables[t].select(F.col(c).alias("doc")).where(F.col("doc").isNotNull())
        total = docs.agg(F.count(F.lit(1)).alias("total"))
        per_key = (
            docs.select(F.explode(top_level_keys(F.col("doc"))).alias("json_key"))
            .groupBy("json_key")
            .agg(F.count(F.lit(1)).alias("docs"))
        )
        frames.append(
            per_key.crossJoin(F.broadcast(total)).select(
                F.lit(f"{t}.{c}").alias("target"),
                "json_key",
                F.col("docs").cast("long").alias("docs"),
                (F.col("docs") / F.col("total")).alias("share"),
            )
        )
    out = _union(frames, spark, "target string, json_key string, docs bigint, share double")
    return out.withColumn("kept", F.col("share") >= F.lit(cfg.json_key_share))


# ---------------------------------------------------------------------------------------
# Report and lookups
# ---------------------------------------------------------------------------------------

REPORT_SCHEMA = "rule string, target string, partition string, metric double, verdict string, rows bigint"


def profile_report(
    tables: Mapping[str, DataFrame],
    cfg: Settings = DEFAULT,
    json_cols: set[tuple[str, str]] | None = None,
    json_keys: DataFrame | None = None,
) -> DataFrame:
    """All findings of rules A, B and C over every table, in a stable order.

    `json_cols` and `json_keys` take JSON columns and the result of rule C already computed.
    """
    spark = _spark(tables)
    jc = json_cols if json_cols is not None else json_columns(tables, cfg)
    columns = {t: [c for c in string_columns(df) + integer_columns(df) if (t, c) not in jc] for t, df in tables.items()}
    counts = (_value_counts(t, tables[t].select(*found)) for t, found in columns.items() if found)
    stats = _gathered(counts, spark, STATS_SCHEMA + ", n_most bigint")
    disc = _discriminator_map(profile_discriminators(tables, cfg, jc, stats))
    constant_rows = rule_a_global(tables, cfg, jc, stats).collect()
    constant = {r.target for r in constant_rows}
    identifiers = _identifiers(tables, cfg, stats)
    filler = (rule_a_filler({t: df}, cfg, jc, disc=disc, constant=constant) for t, df in tables.items() if t in disc)
    eta2 = (rule_b_eta2({t: df}, cfg, jc, disc, identifiers) for t, df in tables.items() if t in disc)
    a_global = spark.createDataFrame(constant_rows, FINDING_SCHEMA).withColumn("rule", F.lit("A"))
    a_filler = _gathered(filler, spark, FINDING_SCHEMA).withColumn("rule", F.lit("A"))
    b = _gathered(eta2, spark, FINDING_SCHEMA).withColumn("rule", F.lit("B"))
    keys = json_keys if json_keys is not None else rule_c_json_keys(tables, cfg, jc)
    noise = F.col("share") < F.lit(cfg.json_key_share)
    c = keys.groupBy("target").agg(
        F.max(F.when(noise, F.col("share"))).alias("_m"),
        F.count(F.when(noise, F.lit(1))).alias("_k"),
    )
    # JSON columns without any parseable key still get a rule C row
    all_json = _spark(tables).createDataFrame([(f"{t}.{col}",) for t, col in sorted(jc)], "target string")
    c = all_json.join(c, "target", "left").select(
        F.lit("C").alias("rule"),
        "target",
        F.lit(None).cast("string").alias("partition"),
        F.round(F.col("_m"), 6).alias("metric"),
        F.when(F.coalesce(F.col("_k"), F.lit(0)) > 0, F.lit("claves_ruido")).otherwise(F.lit("sin_ruido")).alias("verdict"),
        F.coalesce(F.col("_k"), F.lit(0)).cast("long").alias("rows"),
    )
    cols = ["rule", "target", "partition", "metric", "verdict", "rows"]
    out = a_global.select(*cols).unionByName(a_filler.select(*cols)).unionByName(b.select(*cols)).unionByName(c.select(*cols))
    return out.orderBy("rule", "target", F.coalesce(F.col("partition"), F.lit("")))


def report_summary(findings: DataFrame) -> DataFrame:
    """One row of verdict counts over a findings table."""
    return findings.agg(
        F.count(F.when(F.col("verdict") == "constante", F.lit(1))).alias("constant_columns"),
        F.count_distinct(F.when(F.col("verdict") == "relleno", F.concat_ws("|", "target", "partition"))).alias(
            "filler_partitions"
        ),
        F.count(F.when(F.col("verdict") == "sin_informacion", F.lit(1))).alias("uninformative_metrics"),
        F.count(F.when(F.col("verdict") == "redundante", F.lit(1))).alias("redundant_metrics"),
        F.count(F.when(F.col("verdict") == "claves_ruido", F.lit(1))).alias("noisy_json_columns"),
    )


def profile_lookup(tables: Mapping[str, DataFrame], cfg: Settings = DEFAULT) -> DataFrame:
    """Kept payload keys and filler change-log fields, read back from the rules' findings."""
    msg_table, msg_col = cfg.payload_target.split(".", 1)
    change_table = "stage_changes"
    # every rule is column-wise, so reading only the columns behind the two targets gives
    # the same findings for them as a run over whole tables
    needed = {
        msg_table: tables[msg_table].select(msg_col),
        change_table: tables[change_table].select(cfg.change_field_column, cfg.change_value_column),
    }
    jc = json_columns(needed, cfg)
    kept = (
        rule_c_json_keys(needed, cfg, jc, targets={cfg.payload_target})
        .where("kept")
        .select(F.lit("kept_key").alias("kind"), F.col("json_key").alias("value"))
    )
    prefix = cfg.change_field_column + "="
    filler = (
        rule_a_filler(
            {change_table: needed[change_table]},
            cfg,
            jc,
            only={change_table: ([cfg.change_value_column], [cfg.change_field_column])},
        )
        .where(
            (F.col("target") == f"{change_table}.{cfg.change_value_column}")
            & F.col("partition").startswith(prefix)
        )
        .select(F.lit("filler_field").alias("kind"), F.expr(f"substring(partition, {len(prefix) + 1})").alias("value"))
    )
    return kept.unionByName(filler).distinct()


def lookup_lists(lookup: DataFrame) -> tuple[list[str], list[str]]:
    """(kept keys, filler fields) as small driver-side lists for building filters."""
    rows = lookup.collect()
    kept = sorted({r.value for r in rows if r.kind == "kept_key"})
    filler = sorted({r.value for r in rows if r.kind == "filler_field"})
    return kept, filler


# ---------------------------------------------------------------------------------------
# Sampling
# ---------------------------------------------------------------------------------------


def bernoulli_sample(df: DataFrame, seed: int, cfg: Settings = DEFAULT) -> DataFrame:
    """Reproducible Bernoulli sample with the scale factor back to the full count.

    Each row is kept when a hash of the seed and the row's content falls under the
    fraction, so exact repeats share the decision and the result does not depend on how
    the data is partitioned.
    """
    n = df.count()
    fraction = cfg.sample_target_rows / n if n > cfg.sample_above_rows else 1.0
    if fraction >= 1.0:
        return df.withColumn("scale", F.lit(1.0))
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(buckets))
    kept = df.where(h < F.lit(int(fraction * buckets)))
    n_kept = kept.agg(F.count(F.lit(1)).alias("k"))
    return kept.withColumn("scale", F.lit(float(n)) / n_kept.scalar())


def declared_metric_signal(
    tables: Mapping[str, DataFrame], metrics: Sequence[tuple[str, str, str]] | None = None, cfg: Settings = DEFAULT
) -> DataFrame:
    """How much each declared metric varies between the groups of its grouper, with a verdict.

    `metrics` lists (table, metric column, grouper column). Every pair is judged, whatever profiling
    takes its columns for; a metric without values or variation gives no row.
    """
    observed = []
    for table, metric, grouper in dict.fromkeys(metrics or cfg.declared_metrics):
        observed.append(
            tables[table].select(
                F.lit(f"{table}.{metric}").alias("target"),
                F.lit(grouper).alias("grouper"),
                F.col(grouper).cast("string").alias("group"),
                F.col(metric).cast("double").alias("value"),
            )
        )
    found = eta_squared(reduce(DataFrame.unionByName, observed), ["target", "grouper"], "group", "value").where("eta2 is not null")
    verdict = F.when(F.col("eta2") < cfg.eta2_low, "sin_informacion").when(F.col("eta2") >= cfg.eta2_high, "redundante")
    return found.select("target", "grouper", F.round("eta2", 8).alias("eta2"), verdict.otherwise("informativa").alias("verdict"))
