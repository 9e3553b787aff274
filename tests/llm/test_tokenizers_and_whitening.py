"""Piece ids against the sentencepiece library, alignment against enumeration, whitening against plain linear algebra."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rxloom.llm.alignment import align_tokenizers, aligner_of, document_alignment
from rxloom.llm.common import tokenizer_file
from rxloom.llm.pieces import MergePieces, PieceCodec, decode_ids, document_pieces, encode_texts
from rxloom.llm.whitening import characteristic_polynomial, largest_roots, null_vectors, whiten, whitened_embeddings

MODEL = tokenizer_file("piece_bpe_32k.model")
BYTES = tokenizer_file("byte_bpe_50k.json")
TEXTS = [None, "", " ", "a", "the cat  sat\n\non the mat ", "Grüße, 世界 𝔘!", "a ▁ b", "<s> </s> <|endoftext|> <0x41>", "x" * 5000,
         " " * 37 + "y", "the cat  sat\n\non the mat ", "1234567 é"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def merged(text, scores):
    """Merging the best pair again and again, the leftmost first among equals."""
    parts = list(text)
    while pairs := [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]:
        i = min(pairs)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


def test_pieces_equal_those_of_merging_step_by_step():
    rng = random.Random(2)
    for _ in range(60):
        scores, made = {}, list("abc")
        for rank in range(rng.randrange(1, 14)):
            piece = rng.choice(made) + rng.choice(made)
            if piece not in scores:
                scores[piece] = -float(rank // 2)  # some are equal
                made.append(piece)
        pieces = MergePieces(scores)
        for _ in range(40):
            text = "".join(rng.choices("abcd", k=rng.randrange(0, 12)))
            assert pieces.split(text) == merged(text, scores)


def test_ids_and_texts_equal_the_library(library):
    codec, rng = PieceCodec(MODEL), random.Random(5)
    known = list(codec.ids)
    for _ in range(3000):
        parts = (rng.choice([rng.choice(known).replace("▁", " "), " " * rng.randrange(1, 30), chr(rng.randrange(1, 0x3000)), "▁"])
                 for _ in range(rng.randrange(1, 8)))
        text = "".join(parts)
        ids = library.encode(text)
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == ids and codec.decode(ids) == library.decode(ids)


def odd_docs(spark):
    rows = [(i, text, [1], "x") for i, text in enumerate(TEXTS)] + [(None, "no id", None, None), (3, "a", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids array<int>, pairs string").repartition(3)


def test_encoding_and_decoding_odd_rows(spark, library):
    encoded = encode_texts(odd_docs(spark), MODEL)
    rows = decode_ids(encoded, MODEL).collect()
    assert len(rows) == len(TEXTS) + 2
    for doc_id, ids, text in rows:
        given = "no id" if doc_id is None else TEXTS[doc_id] or ""
        assert ids == library.encode(given) and text == given.replace("▁", " ")
    assert encode_texts(odd_docs(spark).limit(0), MODEL).count() == 0


def test_document_pieces_carry_the_digests(spark, tiny, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {(i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))) for i, text in texts.items() for ids in [library.encode(text)]}
    assert {tuple(r) for r in document_pieces(spark, tiny).collect()} == want


def enumerated_alignment(texts):
    """Groups and links by walking over all byte offsets, then the counts of all links."""
    aligner, found, linked = aligner_of(BYTES, MODEL), [], Counter()
    byte_level = Tokenizer.from_file(BYTES)
    byte_level.encode_special_tokens = True
    for text in texts:
        a, b = (byte_level.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)) if text else ([], [])
        a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            found.append(None)
            continue
        groups, links, at_a, at_b, own_a, own_b = [], [], 0, 0, [], []
        a_left, b_left = list(zip(a, map(len, a_bytes))), list(zip(b, map(len, b_bytes)))
        while a_left or b_left:
            if at_a <= at_b:
                token, size = a_left.pop(0)
                own_a, at_a = [*own_a, token], at_a + size
            else:
                token, size = b_left.pop(0)
                own_b, at_b = [*own_b, token], at_b + size
            if at_a == at_b:
                groups.append(f"{','.join(map(str, own_a))}|{','.join(map(str, own_b))}")
                links.append((own_a[-1], own_b[-1]))
                own_a, own_b = [], []
        linked.update(links)
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = {}
    for (_, piece), n in linked.items():
        most[piece] = max(n, most.get(piece, 0))
    return [(0, 0, 0, 0, 0, 0, "") if row is None else (
        *row[:3], len(row[3]), sum(linked[x] == most[x[1]] for x in row[3]), sum(linked[x] for x in row[3]), row[4]) for row in found]


@pytest.mark.parametrize("block_links", [3, 1 << 21])
def test_alignment_equals_enumeration(spark, block_links):
    docs = odd_docs(spark)
    texts = [r["text"] for r in docs.collect()]
    ids = [r["doc_id"] for r in docs.collect()]
    want = Counter((i, *row) for i, row in zip(ids, enumerated_alignment(texts), strict=True))
    assert Counter(map(tuple, align_tokenizers(docs, BYTES, MODEL, block_links=block_links).collect())) == want
    assert align_tokenizers(docs.limit(0), BYTES, MODEL).count() == 0


def test_document_alignment_equals_enumeration(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    want = {(r["doc_id"], *row) for r, row in zip(docs, enumerated_alignment([r["text"] for r in docs]), strict=True)}
    assert {tuple(r) for r in document_alignment(spark, tiny).collect()} == want


def test_polynomial_roots_and_vectors_are_exact(spark):
    """Roots 0, 4, 4, 8 and 10, the double one included, of a matrix turned by whole numbers."""
    turn = np.array([[1, 1, 1, 1, 0], [1, -1, 1, -1, 0], [1, 1, -1, -1, 0], [1, -1, -1, 1, 0], [0, 0, 0, 0, 2]], dtype=object)
    matrix = turn @ np.diag([1, 1, 0, 2, 2]).astype(object) @ turn.T  # turn @ turn.T is 4 times the identity
    matrix[4, 4] = 10
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [int(round(c)) for c in np.poly([0, 4, 4, 8, 10])[::-1]]
    roots, shift = largest_roots(polynomial, 5)
    assert [round(root / (1 << shift), 12) for root in roots] == [10, 8, 4, 4]
    plain = matrix.astype(np.longdouble)
    vectors = null_vectors(plain, [np.longdouble(r) / np.longdouble(1 << shift) for r in roots])
    assert np.allclose((vectors @ vectors.T).astype(float), np.eye(4)) and np.allclose(
        (plain @ vectors.T).astype(float), (vectors.T * [10, 8, 4, 4]).astype(float))


def test_whitening_equals_plain_linear_algebra(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(300, vectors[7].tolist(), 1), (None, vectors[8].tolist(), 1)]
    odd = [(301, None, 1), (302, [1.0, None, 0.0, 0.0, 0.0], 1), (303, [float("nan")] * 5, 1), (304, [float("inf")] * 5, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, n int").repartition(4)
    got = whiten(table, "vec_id", "vector", components=3).orderBy("id", "component").toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows])) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    order = [n - 1, *range(n - 1)]  # the null id comes first
    white = (centred @ axes[:, :3] / np.sqrt(values[:3]))[order]
    assert len(got) == 3 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(-1, 3)), np.abs(white), atol=1e-9)
    assert np.allclose(got["explained"][:3], values[:3] / values.sum())
    assert got["deviation"][::3].tolist() == [int(d) for d in ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)[order]]


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [None], [[]]])
def test_vectors_without_variance_have_no_whitened_values(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<double>")
    assert whiten(table, "id", "vector").collect() == []


def test_huge_entries_stay_exact(spark):
    table = spark.createDataFrame([(0, [1e15, 0.0]), (1, [-1e15, 1.0]), (2, [0.0, 5.0])], "id long, vector array<double>")
    rows = whiten(table, "id", "vector").collect()
    assert len(rows) == 6 and {r["deviation"] for r in rows} == {None, (3 * 5 - 6) ** 2 * 64 ** 2} and rows[0]["identity_error"] < 1e-6


def test_embeddings_keep_every_finite_vector(spark, tiny):
    rows = whitened_embeddings(spark, tiny)
    assert rows.columns[0] == "vec_id" and rows.count() == 32 * spark.read.parquet(f"{tiny}/embeddings.parquet").count()
