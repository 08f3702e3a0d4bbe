"""Near-duplicate documents by MinHash.

Every document is a set of word shingles. Many universal hash functions each keep their
minimum over the set; groups of minima (bands) make bucket keys, and documents that share a
bucket are candidates. Candidates are checked first on their signatures, then on their full
sets, so a link is never wrong. Connected components come from large-star and small-star
steps.

No group is expanded into all its pairs. Equal sets are one class from the start. Within a
bucket every class is first compared with one leader, and the links found join most classes
into few components. A pair inside one component needs no comparison, because it can't change
the result.

The rest are told apart by how many sets hold a shingle. Put the shingles of every set in one
order, rarest first: two similar sets have so much in common that they share a shingle near the
beginning of both. If that one is rare, they are found as two of its few holders. If not, all
that they share is frequent, so a set with too few frequent shingles leaves its buckets. New
leaders are taken until few pairs are left, or they join no more of them; those are compared
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.components import connected_components, partial_components
from leadlens.llm.tables import marked, stored
from leadlens.llm.text import LOWER, chunks, mix, string_bytes, window_hashes, words_of

#: With 24 bands of 5 minima, two sets of similarity 0.8 share no bucket once in 14,000
#: pairs, and two of similarity 0.85 once in a million.
BANDS, ROWS = 24, 5
#: A signature may understate the similarity by so much before a pair is left out: over five
#: standard deviations for 120 minima.
SLACK = 0.2
#: Pairs left are compared one by one once there are at most so many for each bucket member.
PAIRS_PER_MEMBER = 4
#: A shingle is rare if at most so many sets hold it. This bounds the pairs found by rare shingles.
RARE = 32


def hash_family(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and summands of n universal hash functions x -> (a x + b) >> 32."""
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return seeds[:n] | np.uint64(1), seeds[n:]


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, one after another, and their bounds.

    A document with fewer words than `size` has its whole sequence as its only shingle; one
    without words has none.
    """
    words = words_of(LOWER[data], bounds)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        found = window_hashes(words.hashes[a:b], min(size, b - a)) if b > a else words.hashes[:0]
        found.sort()
        if len(found) > 1:
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        sets.append(found)
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.concatenate(([0], np.cumsum(lengths)))


def minima(values: np.ndarray, bounds: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """MinHash signatures, one row for each set that isn't empty."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    short = values >> np.uint64(32)
    out = np.empty((len(starts), len(family[0])), np.uint32)
    for k, (a, b) in enumerate(zip(*family, strict=True)):
        out[:, k] = np.minimum.reduceat(short * a + b, starts) >> np.uint64(32)
    return out


def _packed(rows: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in np.ascontiguousarray(rows)]


def _signature_mapper(size: int, bands: int, rows: int):
    family = hash_family(bands * rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = string_bytes(batch.column(1))
            for i, j in chunks(bounds):
                part = data[bounds[i] : bounds[j]]
                values, ends = shingle_sets(part, bounds[i : j + 1] - bounds[i], size)
                n = np.diff(ends)
                full = n > 0
                keys = [None] * (j - i)
                signatures = list(keys)
                buckets = list(keys)
                if full.any():
                    starts = ends[:-1][full]
                    digest = np.stack([np.add.reduceat(values, starts), np.add.reduceat(mix(values), starts)], axis=1)
                    found = minima(values, ends, family)
                    grouped = found.reshape(len(found), bands, rows).astype(np.uint64)
                    found = found.astype(np.uint16)  # the low bits tell minima apart
                    band = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(found), bands)).copy()
                    for r in range(rows):
                        band = mix(band * np.uint64(0x100000001B3) + grouped[:, :, r])
                    at = np.flatnonzero(full).tolist()
                    for k, key, signature, bucket in zip(
                        at, _packed(digest), _packed(found), band.view(np.int64).tolist(), strict=True
                    ):
                        keys[k], signatures[k], buckets[k] = key, signature, bucket
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(i, j - i),
                        pa.array(n, pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(signatures, pa.binary()),
                        pa.array(buckets, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_key", "signature", "buckets"],
                )

    return run


def _set_mapper(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = string_bytes(batch.column(1))
            for i, j in chunks(bounds):
                values, ends = shingle_sets(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], size)
                packed = [values[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(packed, pa.binary())], ["id", "shingles"]
                )

    return run


def _agreement(kind: str):
    """Pairs whose signatures, or full sets, are similar enough."""

    def run(batches: Iterator[pa.RecordBatch], least: float, hundredths: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if kind == "signature":
                    keep.append(bool(np.mean(np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16)) >= least))
                else:
                    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                    if len(x) > len(y):
                        x, y = y, x
                    at = np.searchsorted(y, x)
                    common = int(np.count_nonzero(y[np.minimum(at, len(y) - 1)] == x)) if len(x) else 0
                    keep.append(common > 0 and 100 * common >= hundredths * (len(x) + len(y) - common))
            kept = batch.filter(pa.array(keep, pa.bool_()))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1)], ["u", "v"])

    return run


def _similar(pairs: DataFrame, values: DataFrame, name: str, hundredths: int) -> DataFrame:
    """The pairs (u, v) whose `name` values in (id, name) agree."""
    sides = pairs.join(values.select(F.col("id").alias("u"), F.col(name).alias("a")), "u")
    sides = sides.join(values.select(F.col("id").alias("v"), F.col(name).alias("b")), "v")
    check, least = _agreement(name), hundredths / 100 - SLACK
    return sides.select("u", "v", "a", "b").mapInArrow(lambda it: check(it, least, hundredths), pairs.schema)


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = string_bytes(batch.column(2).cast(pa.binary()))
        at = np.repeat(np.arange(len(batch)), np.diff(bounds) // 8)
        columns = [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), pa.array(data.view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "reach", "shingle"])


def _open(placed: DataFrame) -> DataFrame:
    """The members of buckets with more than one component, with the bucket's `pairs` still to be
    compared, its `largest` component and the `smallest` size of a set."""
    counts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.min("size").alias("size"))
    buckets = counts.groupBy("bucket").agg(
        ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"),
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        F.min("size").alias("smallest"),
    )
    return placed.join(stored(buckets.where("pairs > 0"), "open"), "bucket")


def _able(placed: DataFrame, part: float) -> DataFrame:
    """The members of open buckets whose common shingles could reach `part` of both sizes."""
    return _open(placed).where(F.col("common") >= part * (F.col("size") + F.col("smallest")) - 1e-6).select(placed.columns)


def _pairs_left(open_: DataFrame, part: float) -> int:
    """At most so many pairs are still to be compared: for each set outside the largest component of
    its bucket, the members that are small enough for the shingles it has in common."""
    greatest = F.floor(F.col("common") / part - F.col("size") + 1e-6).alias("at")
    none = F.lit(0).cast("long")
    members = open_.groupBy("bucket", F.col("size").cast("long").alias("at")).agg(F.count("*").alias("members"), none.alias("sets"))
    sets = open_.where("component != largest").groupBy("bucket", greatest).agg(none.alias("members"), F.count("*").alias("sets"))
    so_far = F.sum("members").over(Window.partitionBy("bucket").orderBy("at"))
    return members.union(sets).select((so_far * F.col("sets")).alias("n")).agg(F.sum("n")).first()[0] or 0


def _by_rarity(placed: DataFrame, sets: DataFrame, hundredths: int) -> tuple[DataFrame, DataFrame]:
    """The members with their number of frequent shingles as `common`, and the pairs (u, v) of
    different components that share a rare shingle near the beginning of both sets."""
    part = hundredths / (100 + hundredths)
    members = _open(placed).groupBy("id").agg(F.min("smallest").alias("smallest"), F.min("component").alias("component"))
    members = stored(members, "rarity-members")
    size = F.length("shingles") / 8
    partner = F.greatest("smallest", size * hundredths / 100)  # no similar set is smaller
    reach = (size - F.ceil(part * (size + partner) - 1e-6) + 1).cast("long")
    # sets of one repeated id are told apart by their hash
    key = F.struct("id", F.xxhash64("shingles").alias("set"))
    rows = sets.join(members, "id").select(key.alias("id"), reach.alias("reach"), "shingles")
    rows = stored(rows.mapInArrow(_shingle_rows, "id struct<id: long, set: long>, reach long, shingle long"), "shingle-rows")
    # written, so that a shingle that very many sets hold can be split in the join
    holders = stored(rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "holders")
    rows = stored(rows.join(holders, "shingle", "left").fillna(1, ["n"]), "rarity")
    frequent = rows.where(F.col("n") > RARE).groupBy("id.id").agg(F.count("*").alias("frequent"))
    rank = F.dense_rank().over(Window.partitionBy("id").orderBy("n", "shingle"))
    rare = rows.where(F.col("n") <= RARE).withColumn("rank", rank).where("rank <= reach and n > 1")
    rare = rare.select("id.id", "shingle").join(members.select("id", "component"), "id")
    other = rare.select("shingle", F.col("id").alias("v"), F.col("component").alias("v_component"))
    pairs = rare.join(other, "shingle").where("id > v and component != v_component").select(F.col("id").alias("u"), "v")
    placed = placed.drop("common").join(frequent.withColumnRenamed("frequent", "common"), "id")
    return placed, pairs


def near_copies(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity_percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group documents whose word shingles have at least the given Jaccard similarity.

    Takes `doc_id` and `text`; other columns are ignored. A-Z are lower-cased. Returns one row
    for each input row: `doc_id`, `n_shingles`, `component_id` (smallest doc_id reachable by
    links, itself included) and `kept` (doc_id = component_id).

    A null or blank text has no shingles and links with nothing. Rows that repeat a doc_id
    count as one document: what either text links with is reachable from both. A row without
    doc_id links with nothing; its `component_id` is null and it is kept.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(
        source.mapInArrow(
            _signature_mapper(shingle_words, bands, rows),
            "doc_id long, n_shingles long, set_key binary, signature binary, buckets array<long>",
        ),
        "signatures",
    )
    named = signed.where("doc_id is not null and set_key is not null")
    # written, so that a set that very many documents share can be split in the joins
    classes = stored(named.groupBy("set_key").agg(F.min("doc_id").alias("id")), "classes")
    in_bucket = named.select("doc_id", "set_key", F.explode("buckets").alias("bucket"))
    set_hash = F.xxhash64("set_key")
    shared = in_bucket.groupBy("bucket").agg(F.min(set_hash).alias("a"), F.max(set_hash).alias("b")).where("a != b")
    met = stored(in_bucket.join(stored(shared.select("bucket"), "shared"), "bucket"), "met")
    members = stored(met.join(classes, "set_key").select("id", "bucket").distinct(), "buckets")
    links = _links(source, signed, members, shingle_words, similarity_percent)
    # equal sets, and ids that repeat with different texts, which tie their classes together
    repeated = named.join(classes, "set_key").where("doc_id != id").select(F.col("doc_id").alias("u"), F.col("id").alias("v"))
    component = connected_components(links.union(repeated) if links is not None else repeated)
    found = signed.select("doc_id", "n_shingles").join(
        component.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left"
    )
    return found.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _links(
    source: DataFrame, signed: DataFrame, members: DataFrame, shingle_words: int, hundredths: int
) -> DataFrame | None:
    """Links that make the same components as all links between classes in a common bucket."""
    n_members = members.count()
    if not n_members:
        return None
    ids = stored(members.select("id").distinct(), "ids")
    signatures = signed.select(F.col("doc_id").alias("id"), "signature", F.col("n_shingles").alias("size"))
    signatures = stored(signatures.where("signature is not null").join(ids, "id"), "candidates")
    texts = marked(source.withColumnRenamed("doc_id", "id"), "id", ids).where("marked").drop("marked").join(ids, "id")
    sets = stored(texts.mapInArrow(_set_mapper(shingle_words), "id long, shingles binary").where("length(shingles) > 0"), "sets")
    # several sets of a repeated doc_id count with the smallest size and all their shingles
    sizes = signatures.groupBy("id").agg(F.min("size").alias("size"), F.sum("size").alias("common"))
    placed = stored(members.withColumn("component", F.col("id")).join(sizes, "id"), "placed")
    part = hundredths / (100 + hundredths)  # of their summed sizes, two similar sets have in common
    links, before = None, float("inf")
    for step in count():
        rare = None
        if step == 1:
            placed, rare = _by_rarity(placed, sets, hundredths)
        if step:
            placed = stored(_able(placed, part), "placed")
        open_ = stored(_open(placed), "open-members")
        if step:
            n_left = _pairs_left(open_, part)
        else:
            n_left = open_.select("bucket", "pairs").distinct().agg(F.sum("pairs")).first()[0] or 0
        if not n_left and rare is None:
            return links
        last = n_left <= PAIRS_PER_MEMBER * n_members or n_left > 0.8 * before
        if last:
            # the largest component meets the others, but not itself
            named = {name: f"v_{name}" for name in ("id", "component", "size", "common")}
            other = open_.select("bucket", *named).withColumnsRenamed(named)
            pairs = open_.where("component != largest").join(other, "bucket").where("component != v_component")
            pairs = pairs.where(F.least("common", "v_common") >= part * (F.col("size") + F.col("v_size")) - 1e-6)
            pairs = pairs.select(F.greatest("id", "v_id").alias("u"), F.least("id", "v_id").alias("v"))
        else:
            # the first leader is the smallest id, later ones have most of their shingles in common
            order = F.struct((F.col("common") - F.col("size")) * -1, F.xxhash64("id", F.lit(step)), "id")
            first = open_.groupBy("bucket").agg(F.min_by("id", order if step else "id").alias("v"))
            pairs = open_.join(stored(first, "leaders"), "bucket").where("id != v").select(F.col("id").alias("u"), "v")
        if rare is not None:
            pairs = pairs.union(rare)
        likely = _similar(pairs.distinct(), signatures, "signature", hundredths)
        found = stored(_similar(likely, sets, "shingles", hundredths), "links")
        links = found if links is None else links.union(found)
        if last:
            return links
        component = partial_components(links).withColumnRenamed("node", "id")
        placed = placed.drop("component").join(component, "id", "left")
        placed = stored(placed.withColumn("component", F.coalesce("component", "id")), "placed")
        before = n_left
