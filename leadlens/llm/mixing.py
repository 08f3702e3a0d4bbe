"""Mixing sources to target weights by Poisson replication.

Each source has a mean number of copies per document that brings it to its share of the mix.
How often one document comes is drawn from the Poisson distribution with that mean: a hash of
seed and document gives a number between 0 and 1, and the distribution is inverted at it. So
the draw needs no state, is the same each time, and documents don't depend on each other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import shuffle_width

#: So many sources are sent to every task; more are joined by salted keys.
BROADCAST_SOURCES = 100_000


def _uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11).cast("double") / F.lit(float(1 << 53))


def poisson_count(rate: Column, u: Column) -> Column:
    """The smallest k whose cumulated Poisson probability exceeds u.

    A rate over 500 is split, as exp(-rate) must stay above zero; the search ends far beyond
    any count that a double can tell from certainty.
    """
    most = (rate + 12 * F.sqrt(rate) + 40).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("total"), F.lit(0).alias("n"))
    step = lambda s, k: F.struct(
        (s["p"] * rate / k).alias("p"),
        (s["total"] + s["p"] * rate / k).alias("total"),
        (s["n"] + F.when(s["total"] <= u, 1).otherwise(0)).alias("n"),
    )
    return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda s: s["n"])


def tempered_weights(documents: DataFrame, exponent: float = 0.5, size: Column | None = None) -> DataFrame:
    """`source` and `weight`: sizes raised to a power below 1, so that large sources weigh less."""
    amount = F.sum(size) if size is not None else F.count("*")
    return documents.groupBy("source").agg(F.pow(amount, F.lit(exponent)).alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | Mapping[str, float],
    total: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat documents so that each source has its weight's share of the mix, in random order.

    `weights` gives a weight for each `source`; sources without one, or with one that isn't
    positive, are left out. `total` is the expected number of rows returned, the number of
    weighted documents by default. A null source is a source of its own and needs a null entry.

    Returns all columns with `copy` (from 1), which replaces a column of that name. Rows that repeat a doc_id with the same text are
    drawn alike. The order over all partitions is random, and the same for the same seed.
    """
    spark, documents = documents.sparkSession, documents.drop("copy")
    if isinstance(weights, Mapping):
        weights = spark.createDataFrame([*weights.items()], "source string, weight double")
    weights = weights.where("weight > 0").select(F.col("source").alias("name"), F.col("weight").cast("double").alias("weight"))
    rows = documents.select(F.struct("*").alias("row"), F.col("source").alias("own"), "doc_id", "text")
    sizes = documents.groupBy("source").agg(F.count("*").alias("size"))
    known = sizes.join(weights, F.col("source").eqNullSafe(F.col("name")))
    n_sources, n_rows, mass = known.agg(F.count("*"), F.sum("size"), F.sum("weight")).first()
    if not n_sources:
        return documents.withColumn("copy", F.lit(1)).limit(0)
    rate = F.col("weight") / mass * F.lit(float(total or n_rows)) / F.col("size")
    rates = known.select("source", rate.alias("rate"))
    document = (F.col("doc_id"), F.col("text"))
    same = F.col("own").eqNullSafe(F.col("source"))
    if n_sources <= BROADCAST_SOURCES:
        rated = rows.join(F.broadcast(rates), same)
    else:
        salts = shuffle_width(documents)
        salted = rates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        rated = rows.join(salted, same & (F.pmod(F.xxhash64(*document), F.lit(salts)) == F.col("salt")))
    # a sum of Poisson numbers is one too, so a very high rate is drawn in parts of at most 500
    parts = F.ceil(F.col("rate") / 500).cast("int")
    draw = lambda k: poisson_count(F.col("rate") / parts, _uniform(seed, k, *document))
    count = F.aggregate(F.transform(F.sequence(F.lit(1), parts), draw), F.lit(0), lambda a, b: a + b)
    repeated = rated.withColumn("n", count).where("n > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
    order = F.xxhash64(F.lit(seed + 1), "copy", *document)
    shuffled = repeated.select("row", "copy", order.alias("order")).repartitionByRange(shuffle_width(documents), "order")
    return shuffled.sortWithinPartitions("order").select("row.*", "copy")
