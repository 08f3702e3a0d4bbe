"""Near-duplicate vectors by cosine.

The vectors of a label are dealt over shards of bounded size, and every vector of the label is
compared with all of every shard, in double precision. Within a shard one matrix product costs
less than a search in an index, and it misses no link.

Equal vectors are compared once. Links aren't sent on one by one: a shard gives for each
vector the number of its links and one tie to the group that it belongs to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.components import connected_components
from leadlens.llm.tables import stored

#: Vectors in a shard and queries that meet it in one group, about; queries compared at once.
SHARD, QUERIES, TOGETHER = 4096, 16_384, 1024


def join_groups(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of linked members; `parent` ends up naming each one's group."""
    while True:
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])


def shard_links(vectors: np.ndarray, queries: np.ndarray, least: float):
    """Links (query, vector) between unit vectors, block by block of queries."""
    for start in range(0, len(queries), TOGETHER):
        a, b = np.nonzero(queries[start : start + TOGETHER] @ vectors.T >= least)
        yield a + start, b


def _compare(least: float):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["id", "links", "tie"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        sides = []
        for side in (left, right):
            rows = side["v"].combine_chunks()
            x = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            x = x / np.abs(x).max(axis=1, keepdims=True)  # lengths can't overflow then
            sides.append((side["id"].to_numpy(), x / np.sqrt(np.square(x).sum(axis=1, keepdims=True))))
        (query_ids, queries), (ids, vectors) = sides
        copies = right["copies"].to_numpy()
        members, place = np.unique(np.concatenate([query_ids, ids]), return_inverse=True)
        links, parent = np.zeros(len(members), np.int64), np.arange(len(members))
        for a, b in shard_links(vectors, queries, least):
            a, b, weight = place[a], place[len(query_ids) + b], copies[b]
            other = a != b
            np.add.at(links, a[other], weight[other])
            join_groups(parent, a[other], b[other])
        told = (links > 0) | (parent != np.arange(len(members)))
        return pa.table([pa.array(members[told]), pa.array(links[told]), pa.array(members[parent[told]])], names)

    return run


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal labels whose cosine is at least `least`, and group them.

    Takes `vec_id`, `embedding` and `label`. Returns one row for each input row: `vec_id`,
    `n_links` (other vectors linked directly), `component_id` (smallest vec_id reachable,
    itself included) and `kept` (vec_id = component_id).

    Vectors that are null, empty or zero, that hold a null, infinite or undefined component, or
    that have no label or vec_id, link with nothing. Only vectors of one length are compared.
    Rows that repeat a vec_id with the same vector count once.
    """
    values = F.col("embedding").cast("array<double>")
    sound = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
        & F.exists(values, lambda x: x != 0)
    )
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", values.alias("v"), sound.alias("sound"))
    distinct = rows.where("sound").select("vec_id", "label", "v").distinct()
    classes = distinct.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("n", F.size("v")), "vectors")
    sizes = classes.groupBy("label", "n").agg(
        F.ceil(F.count("*") / SHARD).cast("int").alias("shards"), F.ceil(F.count("*") / QUERIES).cast("int").alias("blocks")
    )
    sized = classes.join(sizes, ["label", "n"])
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    keys = ["label", "n", "block", "shard"]
    asked = sized.select("label", "n", deal("blocks").alias("block"), every("shards").alias("shard"), "id", "v")
    held = sized.select("label", "n", every("blocks").alias("block"), deal("shards").alias("shard"), "id", "v", "copies")
    held = held.toDF(*held.columns)  # columns of their own, as both sides come from one table
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(_compare(least), "id long, links long, tie long")
    found = stored(found, "ties")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(found.select("id", "tie")).groupBy("node").agg(F.min("component").alias("component"))
    named = classes.join(links, "id", "left").join(component.withColumnRenamed("node", "id"), "id", "left")
    named = named.select(
        "label",
        "v",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
        F.lit(True).alias("sound"),
    )
    out = rows.join(named, ["label", "v", "sound"], "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
