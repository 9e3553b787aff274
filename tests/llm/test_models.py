"""Toxicity and quality on texts made for the tests: held-out accuracy, odd rows and missing labels."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from rxloom.llm.common import placed_texts
from rxloom.llm.quality import score_quality
from rxloom.llm.toxicity import count_runs, evidence, score_toxicity, text_evidence, write_places
from rxloom.session import new_run_dir

SYLLABLES = "ra lo mi ten dor sa vel ki nu pa".split()


def text(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented prose; toxic texts hold made-up abuse "grzbl" plus an ending, poor ones shout or repeat themselves."""
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        toxic, quality, body = int(i % 4 == 0), int(i % 3 > 0), text(rng, rng.randrange(20, 200))
        if toxic:
            body = f"{body} {' '.join('grzbl' + rng.choice(SYLLABLES) for _ in range(4))} {text(rng, 20)}"
        if not quality:
            body = body.upper().replace(" ", "!! ") if i % 2 else " ".join([body.split()[0]] * 60)
            toxic = 0
        rows.append((i, body, len(body), "x", 0.5))
        labels.append((i, quality, toxic))
    rows += [(None, "null id", 7, "x", 0.5), (1000, None, None, "x", 0.5), (1001, "", 0, "x", 0.5), (1001, "", 0, "x", 0.5)]
    labels += [(None, 1, 1), (1000, None, None), (5, 1, 0)]
    return (spark.createDataFrame(rows, "doc_id long, text string, n_chars long, words string, score double").repartition(3),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("score, label, least", [(score_toxicity, "toxic", 0.97), (score_quality, "quality", 0.97)])
def test_held_out_documents_are_told_apart(corpus, score, label, least):
    docs, labels = corpus
    rows = score(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    known = {r["doc_id"]: r[label] for r in labels.collect()}
    right = [(r["score"] >= 0.5) == bool(known[r["doc_id"]]) for r in rows if r["held_out"] and known.get(r["doc_id"]) is not None]
    assert len(right) > 80 and sum(right) / len(right) >= least


def test_held_out_labels_teach_nothing(spark, corpus):
    docs, labels = corpus
    flipped = labels.selectExpr("doc_id", "quality", "if(crc32(cast(doc_id as string)) % 5 = 0, 1 - toxic, toxic) as toxic")
    scores = lambda known: {(r["doc_id"], round(r["score"], 6)) for r in score_toxicity(docs, known).collect()}
    assert scores(labels) == scores(flipped)


def test_many_moderately_telling_words_add_up(spark):
    """Every invented text holds the made-up word "grzbl" eight times, toxic ones forty times: the strongest words are alike."""
    rng = random.Random(3)
    rows = [(i, text(rng, 160) + " grzbl" * (40 if i % 4 == 0 else 8), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = score_toxicity(docs, docs.select("doc_id", "toxic")).where("held_out").collect()
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in held]
    assert len(right) > 50 and sum(right) / len(right) >= 0.97


@pytest.mark.parametrize("score, none", [(score_toxicity, 0.0), (score_quality, 1.0)])
def test_without_labels_or_documents(corpus, score, none):
    docs, labels = corpus
    assert {r["score"] for r in score(docs.limit(5), labels.limit(0)).collect()} == {none}
    assert score(docs.limit(0), labels).count() == 0


def test_texts_without_words_have_a_score(spark):
    docs = spark.createDataFrame([(i, " " * (i % 2)) for i in range(60)], "doc_id long, text string")
    rows = score_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as toxic")).collect()
    assert len(rows) == 60 and all(0 <= r["score"] <= 1 for r in rows)


def test_scores_stay_graded_when_the_fifth_for_the_curve_has_no_toxic_text(spark):
    """Invented texts; only ones outside that fifth are labelled toxic, for the made-up word "grzbl"."""
    rng = random.Random(6)
    part = [zlib.crc32(str(i).encode()) % 5 for i in range(300)]
    rows = [(i, text(rng, 60) + " grzbl" * 5 * (part[i] == 2), int(part[i] == 2)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, docs.select("doc_id", "toxic")).collect()}
    assert min(scores[i] for i, *_, toxic in rows if toxic) > 0.5 > max(scores[i] for i, *_, toxic in rows if not toxic)


def test_evidence_favours_the_class_that_uses_a_run(spark):
    rows = spark.createDataFrame([("abba abba", 0), ("abba zuzu", 1), ("zuzu zuzu", 1)], "text string, toxic int")
    seen = {r["run"].strip("\x02\x03"): r["seen"] for r in evidence(count_runs(rows)).collect()}
    assert seen["zuzu"] > 0 > seen["abba"]


def test_labels_travel_to_the_texts_and_texts_are_not_shuffled(spark, corpus):
    docs, labels = corpus
    texts, folder = placed_texts(docs, "doc_id", "text"), new_run_dir(spark, "toxicity")
    known = labels.where("doc_id % 3 = 0").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    write_places(texts.select("place", "doc_id").join(known.withColumn("doc_id", F.col("doc_id").cast("string")), "doc_id"), folder)
    counted = count_runs(texts, folder)
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.index("Aggregate") < plan.index("MapInPandas")
    joined = count_runs(docs.join(known, "doc_id").where("text is not null").select("text", "toxic"))
    assert {*counted.collect()} == {*joined.collect()} != set()


def test_every_run_has_its_own_value(spark):
    """However many runs a model has, none takes the value of another."""
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(60_000)})
    seen = [rng.choice((-1.0, 1.0)) for _ in words]
    model = spark.createDataFrame([(w, w[:4], 1, x, 0.0) for w, x in zip(words, seen, strict=True)],
                                  "run string, context string, n long, seen double, unseen double")
    docs = spark.createDataFrame([(i, " ".join(words[i::50])) for i in range(50)], "doc_id long, text string")
    for row in text_evidence(docs, model, "doc_id", "text").collect():
        own = seen[row["doc_id"]::50]
        assert row["whole"] == pytest.approx(sum(own) / (6 * len(own)), abs=1e-9)
