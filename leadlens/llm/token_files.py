"""Token ids of a corpus in entropy-coded files.

A file holds frames, each a row of a Parquet file: the documents' ids and token counts, one
frequency table, and blocks of tokens that share the table and can be decoded apart from each
other, by stretches if need be (see `entropy`). The documents lie in ascending order of
doc_id over all files. Spark writes the files, so a task that is run again replaces its own
output, and any file system that Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm import entropy
from leadlens.llm.tables import shuffle_width
from leadlens.llm.tokens import encoder, tokenizer_definition

#: A frame is closed once it holds so many tokens; a block has at most BLOCK_TOKENS.
FRAME_TOKENS, BLOCK_TOKENS = 1 << 22, 1 << 20

BLOCK_TYPE = pa.struct(
    [
        ("length", pa.int64()),
        ("lanes", pa.int32()),
        ("states", pa.binary()),
        ("offsets", pa.list_(pa.int64())),
        ("checksums", pa.list_(pa.int64())),
        ("payload", pa.binary()),
    ]
)
FRAME_TYPE = pa.schema(
    [
        ("part", pa.int32()),
        ("frame", pa.int32()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("frequencies", pa.binary()),
        ("blocks", pa.list_(BLOCK_TYPE)),
    ]
)
FRAME_SCHEMA = (
    "part int, frame int, n_tokens long, doc_ids array<long>, lengths array<long>, frequencies binary, "
    "blocks array<struct<length:long,lanes:int,states:binary,offsets:array<long>,checksums:array<long>,payload:binary>>"
)


def _frame(part: int, frame: int, ids: list, texts: list[bytes]) -> pa.RecordBatch:
    tokens = np.frombuffer(b"".join(texts), np.uint32)
    table = entropy.Table.of(tokens)
    blocks = [
        entropy.encode(tokens[a : a + BLOCK_TOKENS], table)._asdict() for a in range(0, len(tokens), BLOCK_TOKENS)
    ]
    row = {
        "part": part,
        "frame": frame,
        "n_tokens": len(tokens),
        "doc_ids": ids,
        "lengths": [len(x) // 4 for x in texts],
        "frequencies": table.frequencies.astype(np.uint32).tobytes(),
        "blocks": blocks,
    }
    return pa.RecordBatch.from_pylist([row], FRAME_TYPE)


def _frame_writer(definition: str, end_id: int):
    end = np.array([end_id], np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(definition), TaskContext.get().partitionId()
        ids, texts, size, frame = [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc_id.as_py())
                texts.append(encode(text.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= FRAME_TOKENS:
                    yield _frame(part, frame, ids, texts)
                    ids, texts, size, frame = [], [], 0, frame + 1
        if ids:
            yield _frame(part, frame, ids, texts)

    return run


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode whole texts and write their ids to a new folder in ascending doc_id order.

    Takes `doc_id` and `text`. Each document's ids end with `end_id`; a null or empty text is
    that id alone. Rows without doc_id come first; rows that repeat a doc_id are all kept.
    """
    docs = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64(F.col("text").cast("string")).alias("order"),
    )
    # the text's hash splits an id that very many rows repeat
    dealt = docs.repartitionByRange(shuffle_width(documents), "doc_id", "order").sortWithinPartitions("doc_id", "order")
    writer = _frame_writer(tokenizer_definition(tokenizer_path), end_id)
    dealt.select("doc_id", "text").mapInArrow(writer, FRAME_SCHEMA).write.parquet(path)


def frame_tokens(frame: dict) -> np.ndarray:
    """All token ids of a frame."""
    table = entropy.Table(np.frombuffer(frame["frequencies"], np.uint32))
    slots = table.symbols()
    return np.concatenate([entropy.decode(entropy.Block(**block), table, slots) for block in frame["blocks"]])


def _document_reader(digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                frame = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                tokens = frame_tokens(frame)
                lengths = np.array(frame["lengths"], np.int64)
                ends = np.cumsum(lengths)
                bounds = list(zip((ends - lengths).tolist(), ends.tolist(), strict=True))
                if digest:
                    values = pa.array([zlib.crc32(tokens[a:b]) for a, b in bounds], pa.int64())
                else:
                    values = pa.array([tokens[a:b].astype(np.int32) for a, b in bounds], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ends), frame["part"]), pa.int32()),
                        pa.array(np.full(len(ends), frame["frame"]), pa.int32()),
                        pa.array(frame["doc_ids"], pa.int64()),
                        pa.array(ends - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        values,
                    ],
                    ["part", "frame", "doc_id", "place", "n_tokens", "value"],
                )

    return run


def read_tokens(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """The documents in a folder of token files.

    Returns `doc_id`, `start` (tokens of all documents before), `n_tokens` and `ids`; with
    `digest`, `ids_crc32` (the crc32 of the ids as little-endian 32-bit integers) in place of
    the ids. A damaged stretch raises an error.
    """
    frames = spark.read.parquet(path)
    sizes = frames.select("part", "frame", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("base"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("frame").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.withColumn("inside", F.coalesce(inside, F.lit(0))).join(parts, "part")
    starts = starts.select("part", "frame", (F.col("base") + F.col("inside")).alias("start"))
    kind, name = ("long", "ids_crc32") if digest else ("array<int>", "ids")
    schema = f"part int, frame int, doc_id long, place long, n_tokens long, value {kind}"
    read = frames.mapInArrow(_document_reader(digest), schema).join(starts, ["part", "frame"])
    return read.select("doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", F.col("value").alias(name))
