"""Aligning the tokens of two tokenizers on the same texts.

Where a token of each ends at the same byte, the text is cut; the two tokens
that end there are linked, and how often a pair of ids is linked in the whole
corpus tells how well the two vocabularies match.

Copies are found by shuffling on the full text, so that every distinct text is
tokenized and aligned once and counts as often as it occurs.  Aligned texts are
kept in blocks, each with a list of its distinct id pairs.  Only those lists meet
the corpus-wide counts; every block then gets the counts of its own pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxloom.llm.common import read, staged, tokenizer_file

#: Links after which a block of texts is closed.
BLOCK_LINKS = 1 << 21
#: How byte-level tokenizers part a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level entry stands for: printable ones themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(0x100) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(rest)}


class Aligner:
    """Tokens of a text from a byte-level tokenizer file (A) and a sentencepiece model (B), cut into groups."""

    def __init__(self, byte_level_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        # The file's ids follow its merges, so they rank them for the faster library.
        vocabulary, byte_of = Tokenizer.from_file(byte_level_path), byte_level_alphabet()
        special = {token.content for token in vocabulary.get_added_tokens_decoder().values()}
        ranks = {bytes(map(byte_of.__getitem__, entry)): i for entry, i in vocabulary.get_vocab().items() if entry not in special}
        self.encode_a = Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.b = SentencePieceProcessor(model_file=piece_path)
        self.a_bytes = [b""] * vocabulary.get_vocab_size()
        for entry, i in ranks.items():
            self.a_bytes[i] = entry
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]
        self.a_sizes, self.b_sizes = (np.array([*map(len, held)]) for held in (self.a_bytes, self.b_bytes))

    def groups(self, text: str) -> tuple[list[int], list[int], np.ndarray, np.ndarray]:
        """Ids of A and of B, and how many of each lie before the end of every group.

        All are empty if the tokens of either do not spell the text with a space before it.
        """
        nothing = [], [], np.empty(0, int), np.empty(0, int)
        if not text:
            return nothing
        wanted = f" {text}".encode()
        a, b = self.encode_a(f" {text}"), self.b.encode(text)
        if b"".join(map(self.a_bytes.__getitem__, a)) != wanted or b"".join(map(self.b_bytes.__getitem__, b)) != wanted:
            return nothing
        _, at_a, at_b = np.intersect1d(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]), True, return_indices=True)
        return a, b, at_a + 1, at_b + 1


def spell_groups(a: list[int], b: list[int], ends_a: np.ndarray, ends_b: np.ndarray) -> str:
    """Groups as text: ids joined by commas, A's and B's parted by a bar, groups by semicolons."""
    a, b = [*map(str, a)], [*map(str, b)]
    bounds = zip(pairwise([0, *ends_a.tolist()]), pairwise([0, *ends_b.tolist()]), strict=True)
    return ";".join([f"{','.join(a[i:j])}|{','.join(b[k:m])}" for (i, j), (k, m) in bounds])


@cache
def aligner_of(byte_level_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_level_path, piece_path)

ALIGNED = ("block long, text_key string, n_a long, n_b long, n_groups long, groups_sha256 string, links binary, "
           "pairs array<long>, weights array<long>")


def _aligned_blocks(texts: DataFrame, byte_level_path: str, piece_path: str, block_links: int) -> DataFrame:
    """Two kinds of rows for distinct (``text``, ``text_key``, ``copies``).

    One per text, whose ``links`` are places in its block's list of pairs; and one
    per block with that list (A's id in the upper half of a long, B's in the
    lower) and how often each pair is linked, copies included.
    """

    def block(number: int, rows: list[tuple], pairs: list[np.ndarray], copies: list[int]) -> pd.DataFrame:
        sizes = [*map(len, pairs)]
        distinct, places = np.unique(np.concatenate(pairs), return_inverse=True)
        weights = np.zeros(len(distinct), np.int64)
        np.add.at(weights, places, np.repeat(np.array(copies, np.int64), sizes))
        links = np.split(places.astype("<u4"), np.cumsum(sizes)[:-1])
        rows = [(number, *row, own.tobytes(), None, None) for row, own in zip(rows, links, strict=True)]
        return pd.DataFrame([*rows, (number, None, 0, 0, 0, None, None, distinct, weights)],
                            columns=[c.split()[0] for c in ALIGNED.split(", ")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, number = aligner_of(byte_level_path, piece_path), TaskContext.get().partitionId() << 32
        rows, pairs, copies, held = [], [], [], 0
        for batch in batches:
            for text, key, n in batch[["text", "text_key", "copies"]].itertuples(index=False):
                a, b, ends_a, ends_b = aligner.groups(text)
                if a:
                    rows.append((key, len(a), len(b), len(ends_a),
                                 hashlib.sha256(spell_groups(a, b, ends_a, ends_b).encode()).hexdigest()))
                    pairs.append(np.array(a, np.int64)[ends_a - 1] << 32 | np.array(b, np.int64)[ends_b - 1])
                    copies.append(n)
                    held += len(ends_a)
                if held >= block_links:
                    yield block(number, rows, pairs, copies)
                    rows, pairs, copies, held, number = [], [], [], 0, number + 1
        if rows:
            yield block(number, rows, pairs, copies)

    return texts.mapInPandas(run, ALIGNED)


def _sum_counts(texts: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
    """Links of each text of a block, those whose pair is its B id's commonest, and the sum of their counts."""
    counts, best = np.zeros((2, len(values)), np.int64)
    counts[values["place"]], best[values["place"]] = values["n"], values["best"]
    links = [np.frombuffer(own, "<u4") for own in texts["links"]]
    return texts.drop(columns=["links", "block"]).assign(
        n_links=[*map(len, links)], n_best=[int(best[own].sum()) for own in links],
        count_sum=[int(counts[own].sum()) for own in links])


def align_tokenizers(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id",
                     text_col: str = "text", block_links: int = BLOCK_LINKS) -> DataFrame:
    """How the tokens of two tokenizers align in each row's text.

    ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``; ``n_links``;
    ``n_best``, the links whose pair of ids is linked as often as any other with
    that B id in the corpus; ``count_sum``, the corpus-wide counts of all its
    links added up; and ``groups_sha256``, a digest of its groups.  Both files
    must be readable by every worker.  Texts that are null or empty, or that a
    tokenizer alters, have zeros and an empty digest.  Repeated rows each get a row.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.nullif(F.col(text_col), F.lit("")).alias("text"))
    distinct = (rows.where("text is not null").groupBy("text").agg(F.count("*").alias("copies"))
                .withColumn("text_key", F.sha2("text", 256)))
    aligned = staged(_aligned_blocks(distinct, byte_level_path, piece_path, block_links), "alignment")
    lists = aligned.where("pairs is not null")
    counts = (lists.select(F.explode(F.arrays_zip("pairs", "weights")).alias("x"))
              .groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.weights").alias("n")))
    per_piece = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    counts = counts.withColumn("best", (F.col("n") == F.max("n").over(per_piece)).cast("long"))
    values = lists.select(F.col("block").alias("values_of"), F.posexplode("pairs").alias("place", "pair")).join(counts, "pair").drop("pair")
    texts = aligned.where("text_key is not null").drop("pairs", "weights")
    measured = texts.groupBy("block").cogroup(values.groupBy("values_of")).applyInPandas(_sum_counts, (
        "text_key string, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, "
        "count_sum long"))
    return rows.select("doc_id", F.sha2("text", 256).alias("text_key")).join(measured, "text_key", "left").select(
        "doc_id", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in MEASURES],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How byte-level tokens and sentence pieces align in every document."""
    return align_tokenizers(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                            tokenizer_file("piece_bpe_32k.model"))
