"""The whole pipeline on invented documents: what it drops, masks and keeps."""

from __future__ import annotations

import random
from array import array

from tokenizers import Tokenizer

import corpus_pipeline
from rxloom.llm.packing import END_OF_DOCUMENT
from rxloom.llm.secrets import MASK
from rxloom.llm.tokens import default_vocabulary

SYLLABLES = "ra lo mi ten dor sa vel ki nu pa".split()


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(2, 5))) for _ in range(words))


def test_pipeline_keeps_clean_documents_and_their_texts(spark, tmp_path):
    """Toxic texts hold made-up abuse "grzbl"; a null id, an empty text, copies, a benchmark item and a made-up secret are among the rest."""
    rng = random.Random(8)
    texts = {i: prose(rng, 60) + (" grzbl" * 6 if i % 5 == 0 else "") for i in range(300)}
    item = prose(rng, 30)
    clean = {i for i in texts if i % 5}
    texts |= {1000: texts[1], 1001: f"{prose(rng, 40)} {item} {prose(rng, 40)}", 1002: f"{prose(rng, 40)} password = abcdefgh12345 end",
              1003: None, 1004: prose(rng, 50)}
    rows = [(i, text, "en", "made up", len(text or ""), i) for i, text in texts.items()] + [(None, prose(rng, 50), "en", "made up", 9, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, gone long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found: dict[int | None, list] = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        found.setdefault(row["doc_id"], []).append((row["start"], bytes(row["ids"])))
    # Of equal texts the smallest id stays; the null text is no copy of anything.
    assert set(found) == clean | {1002, 1003, 1004, None}
    tokenizer = Tokenizer.from_file(default_vocabulary())
    texts[1002] = texts[1002].replace("password = abcdefgh12345", MASK)
    for doc_id in (2, 1002, 1003):
        ids = array("I", b"".join(own for _, own in sorted(found[doc_id]))).tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, END_OF_DOCUMENT]
