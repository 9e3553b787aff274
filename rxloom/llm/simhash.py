"""Near-duplicate documents by SimHash, with links found through a pigeonring filter.

A fingerprint has one bit per position, set where more than half of the
document's shingle hashes have it set.  Two fingerprints are linked when they
differ in at most ``max_bits`` positions; linked documents form components.

Candidate links come from the pigeonring principle.  Cut a fingerprint into m
segments that lie on a ring.  If two fingerprints differ in at most t bits in
all, then from some segment on, every chain of l consecutive segments differs
in at most l*t/m bits.  With eight segments and t = 3 this means: two
neighbouring segments are equal, and of the three that follow at most one
differs.  An equi-join on the segments that must be equal (32 of the 64 bits)
proposes the candidates, the full chain test prunes them, and the exact bit
distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.llm.common import id_and_text, read, staged, typed_id
from rxloom.llm.graph import components

SEGMENTS = 8
WIDTH = 64 // SEGMENTS
HASH_SEED = 42
BLOCK = 1 << 16


def shingle_hashes(text: str, words_per_shingle: int) -> np.ndarray:
    """XXH64 of every shingle of the text, repeats included, as unsigned 64-bit numbers.

    ASCII letters are lower-cased and words split at ASCII white space.  A text
    with fewer words than a shingle has one shingle, the whole; one without
    words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(words_per_shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], HASH_SEED)
                     for a, b in zip(starts[:len(words) - span].tolist(), ends[span:].tolist(), strict=True)],
                    np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The majority bits of the hashes as a signed 64-bit number; zero without hashes."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        part = hashes[at:at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            bits = [fingerprint(shingle_hashes(text, words_per_shingle)) for text in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "bits": pd.Series(bits, dtype="int64")})

    found = id_and_text(docs, id_col, text_col).mapInPandas(run, "doc_id string, bits long")
    return typed_id(found, docs, id_col)


def _segment(bits: Column, at: int) -> Column:
    return F.shiftrightunsigned(bits, WIDTH * (at % SEGMENTS)).bitwiseAND(F.lit((1 << WIDTH) - 1))


def _chain_fits(differing: Column, start: int, max_bits: int) -> Column:
    """Whether each chain from ``start`` on stays within its share of the budget."""
    test, total = F.lit(True), F.lit(0)
    for length in range(1, SEGMENTS + 1):
        total = total + F.bit_count(_segment(differing, start + length - 1))
        test = test & (total <= length * max_bits // SEGMENTS)
    return test


def _keys(bits: Column, max_bits: int) -> tuple[Column, list[int]]:
    """The join keys of a fingerprint, and for each key the segment its chain starts at.

    A key holds the segments of a chain that must be equal: all those before
    the budget reaches one bit, and all but one of those before it reaches two.
    """
    exact = (SEGMENTS - 1) // max_bits
    within_one = min(SEGMENTS, (2 * SEGMENTS - 1) // max_bits)
    keys, starts = [], []
    for start in range(SEGMENTS):
        for rest in combinations(range(exact, within_one), within_one - exact - 1):
            keys.append(F.xxhash64(F.lit(len(keys)), *[_segment(bits, start + k) for k in (*range(exact), *rest)]))
            starts.append(start)
    return F.array(*keys), starts


def links(bits: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct fingerprints in column ``bits`` that differ in at most ``max_bits``.

    ``max_bits`` lies between 1 and 7; beyond that no segment need be equal.
    """
    if not 1 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be between 1 and {SEGMENTS - 1}")
    keys, starts = _keys(F.col("bits"), max_bits)
    keyed = bits.select("bits", F.posexplode(keys).alias("slot", "key"))
    left = keyed.select(F.col("bits").alias("a"), "slot", "key")
    right = keyed.select(F.col("bits").alias("b"), F.col("key").alias("other"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    fits = F.lit(False)
    for start in range(SEGMENTS):
        slots = [i for i, s in enumerate(starts) if s == start]
        fits = fits | (F.col("slot").between(slots[0], slots[-1]) & _chain_fits(differing, start, max_bits))
    near = F.bit_count(differing) <= max_bits
    return left.join(right, (F.col("key") == F.col("other")) & (F.col("a") < F.col("b")) & near & fits).select(
        "a", "b").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``bits`` and ``component_id``, the smallest id of its component.

    Copies share a fingerprint, so links are sought between distinct
    fingerprints only, however large a group of copies is.  Null ids are kept
    but never name a component unless it has no other; an empty table gives an
    empty result.
    """
    prints = staged(fingerprints(docs, words_per_shingle, id_col, text_col), "simhash")
    groups = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    found = components(links(groups.select("bits"), max_bits))
    placed = groups.join(found, groups["bits"] == found["node"], "left").select(
        groups["bits"].alias("own"), "first_id", F.coalesce("root", groups["bits"]).alias("root"))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = placed.join(named, "root").select("own", "component_id")
    return prints.join(names, F.col("bits") == F.col("own"), "left").select("doc_id", "bits", "component_id")


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: 3-word shingles, at most 3 differing bits."""
    found = near_duplicates(read(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
