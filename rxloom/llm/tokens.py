"""Token counts by greedy longest match, from an automaton that counts pieces without building them.

The vocabulary is a trie.  Where a word leaves the trie, a failure link leads to
the node that stands for what is left once the longest matches so far are taken
off, and the link knows how many pieces those were.  Every character is read
once, so a word takes time linear in its length.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from rxloom.llm.common import Memo, id_and_text, read, typed_id

WORD_END = "</w>"
END = "\n"
ROOT = 0


class LongestMatch:
    """Counts the pieces that greedy longest match cuts a word into.

    A piece may stand anywhere in a word; one that ends in ``word_end`` only at
    its end.  A word that the pieces cannot cover counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[str], word_end: str = WORD_END):
        self.children: list[dict[str, int]] = [{}]
        is_piece = [False]
        for piece in pieces:
            at = ROOT
            for char in piece.removesuffix(word_end) + END * piece.endswith(word_end):
                if char not in self.children[at]:
                    self.children[at][char] = len(self.children)
                    self.children.append({})
                    is_piece.append(False)
                at = self.children[at][char]
            is_piece[at] = at != ROOT
        self._link(is_piece)

    def _link(self, is_piece: list[bool]) -> None:
        """Failure link and popped pieces of each node, parents before children."""
        self.fail: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for char, node in self.children[parent].items():
                queue.append(node)
                if is_piece[node]:
                    self.fail[node], self.popped[node] = ROOT, 1
                    continue
                at, popped = self.fail[parent], self.popped[parent]
                while at is not None and char not in self.children[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                if at is not None:
                    self.fail[node], self.popped[node] = self.children[at][char], popped

    def count(self, word: str) -> int:
        at, pieces = ROOT, 0
        for char in word + END:
            while char not in self.children[at]:
                if char == END and at == ROOT:
                    return pieces
                if self.fail[at] is None:
                    return 1
                pieces += self.popped[at]
                at = self.fail[at]
            at = self.children[at][char]
        while at != ROOT:
            if self.fail[at] is None:
                return 1
            pieces += self.popped[at]
            at = self.fail[at]
        return pieces


def default_vocabulary() -> str:
    """The tokenizer file with whole-word pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` (longs) of every row.

    ``tokenizer_path`` is a tokenizer file that every worker can read; its own
    rules lower-case the text and split it into words, its vocabulary gives the
    pieces.  Null and empty texts have no tokens; repeated rows each get a row.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = _chunk_sizes(tokenizer_path)
        for rows in batches:
            words, tokens = [], []
            for text in rows["text"]:
                found = [sizes[chunk] for chunk in text.split()]
                words.append(sum(w for w, _ in found))
                tokens.append(sum(t for _, t in found))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_words": pd.Series(words, dtype="int64"),
                                "n_tokens": pd.Series(tokens, dtype="int64")})

    counted = id_and_text(docs, id_col, text_col).mapInPandas(run, "doc_id string, n_words long, n_tokens long")
    return typed_id(counted, docs, id_col)


_SIZES: dict[str, Memo] = {}


def _chunk_sizes(tokenizer_path: str) -> Memo:
    """Words and pieces in a chunk without white space, kept for the life of the worker."""
    if tokenizer_path not in _SIZES:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        matcher = LongestMatch(tokenizer.get_vocab(with_added_tokens=False))
        normalize, split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str

        def size(chunk: str) -> tuple[int, int]:
            words = split(normalize(chunk))
            return len(words), sum(matcher.count(word) for word, _ in words)

        _SIZES[tokenizer_path] = Memo(size)
    return _SIZES[tokenizer_path]


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_tokens(read(spark, base_dir, "documents"), default_vocabulary())
