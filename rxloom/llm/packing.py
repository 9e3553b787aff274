"""Packing tokenized documents into fixed-length training sequences with bounded memory.

Each task keeps a fixed number of open windows.  What is left of a document goes
to the open window that it fills best; if it fits none, the fullest window is
topped up with the head of it and emitted.  What is still open when the task
ends is small, and a second pass merges it across tasks.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.llm.common import Memo, id_and_text, read, staged, typed_id
from rxloom.llm.tokens import default_vocabulary

SEQUENCE = 4096
OPEN_WINDOWS = 16
END_OF_DOCUMENT = 2
#: A window with less room than this is emitted as it is, so that no document leaves a scrap in it.
SMALLEST_PIECE = 32
#: Tasks whose leftovers one merging task takes, and the tokens after which a task hands on its rows.
MERGED_TASKS = 64
FLUSH_TOKENS = 1 << 21
ID_BYTES = 4
PUNCTUATION = string.punctuation.encode()

_TOKENS: dict[str, Memo] = {}


def _token_ids(tokenizer_path: str) -> Memo:
    """Token ids of a chunk without white space as little-endian bytes, kept for the life of the worker.

    The tokenizer lower-cases, and parts letters from punctuation, so what
    differs only in that is looked up instead of tokenized.  Plain lower-case
    words go straight to its model, past the steps that would not change them.
    """
    if tokenizer_path not in _TOKENS:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer = Tokenizer.from_file(tokenizer_path)
        encode, model = tokenizer.encode, tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

        def ids(chunk: bytes) -> bytes:
            if chunk.isascii() and (low := chunk.lower()) != chunk and b"<|" not in chunk:
                return known[low]
            word = chunk.rstrip(PUNCTUATION)
            text = word.decode()
            if text.isalpha():
                if word != chunk:
                    return known[word] + known[chunk[len(word):]]
                if text.lower() == text and is_normalized("NFC", text):
                    letters = text if text.isascii() else as_bytes(text)[0][0]
                    return array("I", [token.id for token in model.tokenize(letters)]).tobytes()
            return array("I", encode(chunk.decode(), add_special_tokens=False).ids).tobytes()

        known = _TOKENS[tokenizer_path] = Memo(ids)
    return _TOKENS[tokenizer_path]


class Packer:
    """Places pieces of documents in at most ``windows`` open sequences of ``length`` tokens."""

    def __init__(self, first_id: int, length: int, windows: int):
        self.next_id, self.length, self.windows = first_id, length, windows
        self.open: list[tuple[int, int]] = []  # tokens held and sequence id
        self.rows: list[tuple] = []

    def _put(self, doc_id, ids: bytes, start: int, size: int, total: int, sequence: int, offset: int) -> None:
        self.rows.append((doc_id, start, size, ids[start * ID_BYTES:(start + size) * ID_BYTES], total, sequence, offset))

    def _new(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def add(self, doc_id, ids: bytes) -> None:
        total = len(ids) // ID_BYTES
        start = 0
        while total - start >= self.length:
            self._put(doc_id, ids, start, self.length, total, self._new(), 0)
            start += self.length
        while start < total:
            rest = total - start
            fitting = [w for w in self.open if w[0] + rest <= self.length]
            if fitting:
                held, sequence = window = max(fitting)
                size = rest
            elif len(self.open) < self.windows:
                held, sequence = window = (0, self._new())
                self.open.append(window)
                size = rest
            else:
                held, sequence = window = max(self.open)
                size = self.length - held if self.length - held >= SMALLEST_PIECE else 0
            self.open.remove(window)
            if size:
                self._put(doc_id, ids, start, size, total, sequence, held)
                start += size
            if fitting or size == rest:
                self.open += [(held + size, sequence)] * (held + size < self.length)


SCHEMA = "doc_id string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def _merge(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Lay leftover pieces end to end in new sequences; the last is cut into powers of two, which need no padding."""
    total = int(rows["length"].sum())
    bounds, at = [], 0
    while total - at >= length:
        bounds.append((at, at := at + length))
    while at < total:
        bounds.append((at, at := at + (1 << ((total - at).bit_length() - 1))))
    first = (1 << 62) | (int(rows["batch"].iloc[0]) << 32)
    out, current, at = [], 0, 0
    for row in rows.itertuples(index=False):
        done = 0
        while done < row.length:
            begin, end = bounds[current]
            size = min(row.length - done, end - at)
            out.append((row.doc_id, row.start + done, size, row.ids[done * ID_BYTES:(done + size) * ID_BYTES],
                        row.doc_tokens, first + current, at - begin))
            done, at = done + size, at + size
            current += at == end
    return pd.DataFrame(out, columns=COLUMNS)


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE, windows: int = OPEN_WINDOWS,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and lay every document's tokens into sequences of at most ``length`` (a power of two).

    One row per piece: ``doc_id``, ``start`` and ``length`` in the document, its
    ``ids`` as little-endian 32-bit numbers, the document's ``doc_tokens``, and
    ``sequence_id`` and ``offset`` of its place.  Every document ends with an
    end-of-document token, so null and empty texts hold just that; repeated rows
    are packed each.  ``tokenizer_path`` is a file that every worker can read.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = _token_ids(tokenizer_path), END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")
        task = TaskContext.get().partitionId()
        packer, waiting = Packer(task << 32, length, windows), []

        def flush(last: bool) -> pd.DataFrame:
            """Rows of sequences that are done; the rest waits, or is marked as left over at the end."""
            nonlocal waiting
            still_open = {sequence for _, sequence in packer.open}
            rows, waiting = waiting + packer.rows, []
            packer.rows = []
            if not last:
                waiting = [r for r in rows if r[5] in still_open]
                rows = [r for r in rows if r[5] not in still_open]
            frame = pd.DataFrame(rows, columns=COLUMNS)
            frame["batch"] = pd.Series([task // MERGED_TASKS if r[5] in still_open else None for r in rows], dtype="Int64")
            return frame

        held = 0
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                ids = b"".join(map(tokens.__getitem__, text.encode().split())) + end
                packer.add(doc_id, ids)
                held += len(ids) // ID_BYTES
                if held >= FLUSH_TOKENS:
                    yield flush(last=False)
                    held = 0
        yield flush(last=True)

    packed = staged(id_and_text(docs, id_col, text_col).mapInPandas(run, f"{SCHEMA}, batch long"), "packing")
    merged = packed.where("batch is not null").groupBy("batch").applyInPandas(
        lambda rows: _merge(rows, length), SCHEMA)
    return typed_id(packed.where("batch is null").drop("batch").union(merged), docs, id_col)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens, with a checksum of its token ids."""
    placed = pack(read(spark, base_dir, "documents"), default_vocabulary())
    return placed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
