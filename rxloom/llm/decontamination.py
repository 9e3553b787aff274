"""Finding benchmark items inside documents by their share of five-word shingles.

An item counts as contained when a document holds at least ``threshold`` of the
item's distinct shingles.  Items are searched by a min-hash sketch whose length
follows their size: of n shingles at most n - ceil(threshold * n) may be missing,
so a document with the item must hold one of that many plus one, here those with
the smallest hashes.  Sketching the items alone, not the documents, keeps the
search exact however short the item and long the document.  Documents that hold
a sketch shingle are then compared with the items shingle by shingle.

The scan of the documents tests shingles against two bit maps of fixed size, one
of the sketches and one of all item shingles, so what is broadcast does not grow
with either table; a false positive only costs a row in the exact join.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.llm.common import Memo, id_and_text, read, staged, typed_id

SHINGLE = 5
THRESHOLD = 0.8
#: Bits in each map (4 MB), and in a row of Spark's bit map aggregate.
MAP_BITS = 25
ROW_BITS = 15

_WORDS = re.compile(r"\w+")
_HASHES = Memo(lambda word: xxhash.xxh64_intdigest(word))


def words_of(text: str | None) -> list[str]:
    """Lower-case words of letters, digits and underscores."""
    return _WORDS.findall((text or "").lower())


def shingle_hashes(words: list[str], size: int = SHINGLE) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` words."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    mixed = np.zeros(n, np.uint64)
    for k in range(size):
        mixed = (mixed ^ each[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def item_shingles(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """Distinct shingles of each item: ``item_id``, ``item_key``, ``shingle``, ``bit``, ``in_sketch``, ``needed``, ``size``.

    Items with fewer words than a shingle have none.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for item_id, key, text in zip(rows["item_id"], rows["item_key"], rows["text"], strict=True):
                words = words_of(text)
                found = {" ".join(words[i:i + SHINGLE]): h for i, h in enumerate(shingle_hashes(words).tolist())}
                if not found:
                    continue
                needed = math.ceil(threshold * len(found) - 1e-9)
                order = sorted(found, key=lambda s, f=found: (f[s], s))
                yield pd.DataFrame({
                    "item_id": [item_id] * len(order), "item_key": key,
                    "shingle": order, "bit": [found[s] >> (64 - MAP_BITS) for s in order],
                    "in_sketch": [i <= len(order) - needed for i in range(len(order))],
                    "needed": needed, "size": len(order)})

    kind = items.schema[id_col].dataType
    found = items.select(F.col(id_col).cast("string").alias("item_id"), F.xxhash64(text_col).alias("item_key"),
                        F.col(text_col).alias("text")).distinct().mapInPandas(
        run, "item_id string, item_key long, shingle string, bit long, in_sketch boolean, needed long, size long")
    return found.withColumn("item_id", F.col("item_id").cast(kind))


def bit_map(shingles: DataFrame) -> np.ndarray:
    """The shingles' bits as an array of booleans; at most 2**MAP_BITS bits reach the driver."""
    rows = shingles.groupBy((F.col("bit") / (1 << ROW_BITS)).cast("int").alias("row")).agg(
        F.expr(f"bitmap_construct_agg(bit % {1 << ROW_BITS})").alias("bits")).collect()
    out = np.zeros(1 << MAP_BITS, bool)
    for row in rows:
        at = row["row"] << ROW_BITS
        out[at:at + (1 << ROW_BITS)] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    return out


def has_bit(packed: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each of the bits is set in a map packed into bytes."""
    return (packed[bits >> np.uint64(3)] << (bits & np.uint64(7)).astype(np.uint8)) & 128 != 0


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                    text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every (``doc_id``, ``item_id``) where the document contains the item, with its ``containment``.

    Null and short texts contain nothing and are contained in nothing.  Repeated
    rows count once; rows that share an id but not a text are compared each.
    """
    known = staged(item_shingles(items, item_id_col, item_text_col, threshold), "items")
    spark = docs.sparkSession
    maps = spark.sparkContext.broadcast((np.packbits(bit_map(known.where("in_sketch"))), np.packbits(bit_map(known))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketches, every = maps.value
        for rows in batches:
            hits: list[tuple] = []
            for doc_id, key, text in zip(rows["doc_id"], rows["doc_key"], rows["text"], strict=True):
                words = words_of(text)
                bits = shingle_hashes(words) >> np.uint64(64 - MAP_BITS)
                if has_bit(sketches, bits).any():
                    at = np.flatnonzero(has_bit(every, bits)).tolist()
                    hits += [(doc_id, key, s) for s in {" ".join(words[i:i + SHINGLE]) for i in at}]
            yield pd.DataFrame(hits, columns=["doc_id", "doc_key", "shingle"])

    hits = id_and_text(docs, id_col, text_col).withColumn("doc_key", F.xxhash64("text")).mapInPandas(
        run, "doc_id string, doc_key long, shingle string")
    counted = (typed_id(hits.distinct(), docs, id_col).join(known, "shingle")
               .groupBy("doc_id", "doc_key", "item_id", "item_key")
               .agg(F.count("*").alias("shared"), F.max("in_sketch").alias("found"), F.first("needed").alias("needed"),
                    F.first("size").alias("size")))
    return (counted.where("found and shared >= needed").groupBy("doc_id", "item_id")
            .agg(F.max(F.col("shared") / F.col("size")).alias("containment")))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold at least 80% of a benchmark item's five-word shingles, with the items."""
    return contained_items(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
