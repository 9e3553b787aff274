"""Encoding texts into merge-type pieces and back, by a table of each prefix's last piece.

Merging neighbours by priority ends, for every prefix of a text, in one sequence
of pieces, and that of a longer prefix only adds to that of a shorter one.  So a
prefix is described by its last piece alone.  An automaton lists the pieces that
end at a character; the right one is the one that the last piece before it can
stand next to, which two pieces can if no merge across their border would have
come before the merges that made them.  The ids are then read from the end back.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache, cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.llm.common import Memo, id_and_text, read, tokenizer_file, typed_id

SPACE = "▁"
LATIN = "A-Za-zÀ-ɏ"
NEVER = float("inf")


class MergePieces:
    """Splits strings as merging neighbours by falling ``score`` does, the leftmost first among equals.

    A string's characters are its first pieces, whether or not ``scores`` has
    them; two neighbours merge if ``scores`` has what they spell.
    """

    def __init__(self, scores: dict[str, float]):
        self.cost = {piece: -score for piece, score in scores.items() if len(piece) > 1}
        self.parts: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(self.cost, key=len):
            if len(made := self._merged(piece)) == 2:
                self.parts[piece] = made
                if max(self.cost.get(part, -NEVER) for part in made) > self.cost[piece]:
                    raise ValueError(f"{piece!r} merges before one of its parts")
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.fits = Memo(lambda pair: self._fits(*pair))

    def _merged(self, piece: str) -> tuple[str, ...]:
        """The last two parts that merge into the piece, or more parts if merging its characters never gives it."""
        parts = list(piece)
        while len(parts) > 2:
            costs = [self.cost.get(a + b, NEVER) for a, b in pairwise(parts)]
            best = min(costs)
            if best == NEVER:
                break
            at = costs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def _spine(self, piece: str, side: int) -> list[str]:
        """What stands at one end of the piece while it grows, the whole piece last."""
        found = [piece]
        while found[-1] in self.parts:
            found.append(self.parts[found[-1]][side])
        return found[::-1]

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between two pieces alone.

        Both grow at the border in the order of their merges.  A merge across it
        comes first if it is cheaper than the next step on the left, whose place
        is further left, and no dearer than the next one on the right.
        """
        before, after = self._spine(left, 1), self._spine(right, 0)
        i = j = 0
        while True:
            grow_left = self.cost[before[i + 1]] if i + 1 < len(before) else NEVER
            grow_right = self.cost[after[j + 1]] if j + 1 < len(after) else NEVER
            across = self.cost.get(before[i] + after[j], NEVER)
            if across < grow_left and across <= grow_right:
                return False
            if grow_left == grow_right == NEVER:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def split(self, text: str) -> list[str]:
        """The pieces of the text; of those that end at a character only one can stand after the last one before it."""
        last: list[str] = list(text)
        fits = self.fits
        for end, piece in self.automaton.iter(text):
            start = end - len(piece)
            if start < 0 or fits[last[start], piece]:
                last[end] = piece
        found, at = [], len(text) - 1
        while at >= 0:
            found.append(last[at])
            at -= len(last[at])
        return found[::-1]


class PieceCodec:
    """Ids of a text and the text of ids, for a merge-type model of the sentencepiece library with byte fallback."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        every = range(model.get_piece_size())
        special = {i for i in every if model.is_control(i) or model.is_unknown(i)}
        byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in every if model.is_byte(i)}
        plain = {model.id_to_piece(i): i for i in every
                 if i not in special and not model.is_byte(i) and not model.is_unused(i)}
        if len(byte_ids) != 256 or model.normalize("Ａ ①  b ") != f"{SPACE}Ａ{SPACE}①{SPACE * 2}b{SPACE}":
            raise ValueError(f"{model_path} has no byte fallback or changes texts before it splits them")
        self.ids, self.byte_ids = plain, byte_ids
        self.scores = {piece: model.get_score(i) for piece, i in plain.items()}
        self.texts = [b""] * len(every)
        for piece, i in plain.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in byte_ids.items():
            self.texts[i] = bytes([byte])
        # Pieces end where Latin letters begin or end and before spaces, so texts part there and parts are remembered.
        if any(re.search(f"[{LATIN}][^{LATIN}]|[^{SPACE}{LATIN}][{SPACE}{LATIN}]", piece) for piece in plain):
            raise ValueError(f"{model_path} has pieces that run across the borders of words")
        self.parts = re.compile(f"{SPACE}*[{LATIN}]+|{SPACE}*[^{SPACE}{LATIN}]+|{SPACE}+").findall
        self.known = Memo(self._part_ids)

    @cached_property
    def pieces(self) -> MergePieces:
        """Built at the first text to encode: workers that only decode do without it."""
        return MergePieces(self.scores)

    def _part_ids(self, part: str) -> bytes:
        found = []
        for piece in self.pieces.split(part):
            known = self.ids.get(piece)
            found += [known] if known is not None else map(self.byte_ids.__getitem__, piece.encode())
        return array("i", found).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit numbers; an empty text has none, any other gets a space before it."""
        if not text:
            return b""
        return b"".join(map(self.known.__getitem__, self.parts(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids without the space before it; bytes that are no characters become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


@cache
def codec_of(model_path: str) -> PieceCodec:
    return PieceCodec(model_path)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row.

    ``model_path`` is a model file that every worker can read.  Null and empty
    texts have no ids; repeated rows each get a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec_of(model_path).encode
        for rows in batches:
            found = [encode(text.as_py()) for text in rows["text"]]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], ids], ["doc_id", "ids"])

    return typed_id(id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id string, ids array<int>"), docs, id_col)


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """The rows of :func:`encode_texts` with their ``text`` read back from ``ids``; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec_of(model_path).decode
        for rows in batches:
            texts = [decode(ids.values.to_numpy() if ids.is_valid else ()) for ids in rows["ids"]]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "text"])

    kept = encoded.select(F.col("doc_id").cast("string"), "ids")
    return typed_id(kept.mapInArrow(run, "doc_id string, ids array<int>, text string"), encoded, "doc_id")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    back = decode_ids(encode_texts(read(spark, base_dir, "documents"), model), model)
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
