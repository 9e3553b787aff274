"""Toxicity scores from two smoothed language models, one of toxic and one of ordinary text.

The models are Kneser-Ney models over the characters of a word, so that new
forms of an abusive word are recognised by what they share with known ones.
Each class has its own counts of five-character runs; shorter runs, to which
both fall back for rare ones, are counted over the two classes together.

A word's evidence is its toxic minus its ordinary log-likelihood, divided by its
length.  A document is judged by that of its whole text, to which many moderately
telling words add up, and by its strongest few words: abuse does not become
harmless by standing in a long text.  A logistic curve, fitted on labelled
documents that the models have not seen, turns both into a probability.

The models grow with the labelled text, so no worker holds them whole, and texts
are counted and scored where they lie.  A place is a stretch of rows of a file; its
labels, and later the values of the runs that occur in it, are written to the shared
folder, and the task that works on its rows reads just those.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxloom.llm.common import Memo, held_out, open_store, placed_texts, read, staged, typed_id
from rxloom.session import new_run_dir

ORDER = 5
DISCOUNT = 0.75
#: A word counts as at most exp(CAP) times likelier in toxic text when the ratios of a text's words are averaged.
CAP = 6.0
#: Beside its whole text, a document is judged by the mean evidence of so many of its strongest words.
STRONGEST = (1, 3, 8)

#: Memory for remembered chunks: most of those in one place fit, and few are shared between places.
CHUNK_BYTES = 128 << 20

FEATURES = ["whole", "share", *[f"top_{k}" for k in STRONGEST]]
_WORDS = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def count_words(texts: Iterable[str]) -> Counter:
    """How often each word occurs; what stands between white space is counted first, since much of it repeats."""
    chunks, words = Counter(), Counter()
    for text in texts:
        chunks.update(text.split())
    for chunk, n in chunks.items():
        for word in words_of(chunk):
            words[word] += n
    return words


def runs_of(word: str) -> list[str]:
    """The runs of ``ORDER`` characters that end at each character of the word and at its end."""
    padded = "\x02" * (ORDER - 1) + word + "\x03"
    return [padded[i:i + ORDER] for i in range(len(word) + 1)]


def _by_place(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    for batch in batches:
        for place, rows in batch.groupby("place", sort=False):
            yield int(place), rows


def write_places(rows: DataFrame, folder: str) -> None:
    """Write to ``folder`` one file for each ``place``, with the other columns of its rows."""

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        store, at = open_store(folder)
        store.create_dir(at, recursive=True)
        # A task that runs twice writes the same rows to the same file.
        table = pa.table({name: rows[name] for name in rows.columns if name != "place"})
        parquet.write_table(table, f"{at}/{rows['place'].iloc[0]}.parquet", filesystem=store)
        return pd.DataFrame({"rows": [len(rows)]})

    staged(rows.groupBy("place").applyInPandas(write, "rows long"), "toxicity")


def read_place(store: FileSystem, at: str, place: int, key: str, value: str) -> dict:
    """What :func:`write_places` wrote for a place, as a dictionary; a place without rows has no file."""
    path = f"{at}/{place}.parquet"
    if not store.get_file_info(path).is_file:
        return {}
    held = parquet.read_table(path, filesystem=store).to_pydict()
    return dict(zip(held[key], held[value], strict=True))


def _run_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        counts = (Counter(), Counter())
        for toxic in (0, 1):
            for word, n in count_words(rows["text"][rows["toxic"] == toxic]).items():
                for part in runs_of(word):
                    counts[toxic][part] += n
        if every := list(counts[0].keys() | counts[1].keys()):
            yield pd.DataFrame({"run": every, "ordinary": [counts[0][r] for r in every],
                                "toxic": [counts[1][r] for r in every]})


def count_runs(docs: DataFrame, labels_in: str | None = None) -> DataFrame:
    """``run`` with its count in ordinary and in toxic text, from (``text``, ``toxic``).

    Or from (``doc_id``, ``text``, ``place``) and a folder where :func:`write_places`
    wrote (``doc_id``, ``toxic``): then no text is shuffled to meet its label, and texts
    without one do not count.  Tasks add up their own counts, so the shuffle carries
    distinct runs, not words.
    """

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, at = open_store(labels_in)
        for place, rows in _by_place(batches):
            yield rows.assign(toxic=rows["doc_id"].map(read_place(store, at, place, "doc_id", "toxic")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _run_counts(labelled(batches) if labels_in else batches)

    counted = docs.mapInPandas(run, "run string, ordinary long, toxic long")
    return counted.groupBy("run").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _shared_backoff(runs: DataFrame) -> DataFrame:
    """Kneser-Ney probability ``p`` of the last character of every ``run`` one shorter than those given.

    A shorter run counts once for each longer one that it ends.
    """
    levels = []
    for size in range(ORDER - 1, 0, -1):
        runs = runs.groupBy(F.substring("run", 2, size).alias("run")).agg(F.count("*").alias("n"))
        levels.append(runs)
    total = Window.partitionBy("context")
    lower = None
    for size, level in enumerate(reversed(levels), 1):
        level = (level.withColumn("context", F.substring("run", 1, size - 1))
                 .withColumn("all", F.sum("n").over(total)).withColumn("kinds", F.count("*").over(total)))
        if lower is None:
            lower = level.select("run", (F.col("n") / F.col("all")).alias("p"))
            continue
        rest = lower.select(F.col("run").alias("ending"), F.col("p").alias("below"))
        lower = level.join(rest, F.substring("run", 2, size - 1) == F.col("ending")).select("run", (
            (F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("below")) / F.col("all")).alias("p"))
    return lower


def evidence(counts: DataFrame) -> DataFrame:
    """``run``, ``context``, their counts, and the log-ratios ``seen`` (of the run) and ``unseen`` (of other endings of its context)."""
    whole = Window.partitionBy("context")
    below = _shared_backoff(counts).select(F.col("run").alias("ending"), "p")
    known = (counts.withColumn("context", F.substring("run", 1, ORDER - 1))
             .join(below, F.substring("run", 2, ORDER - 1) == F.col("ending")))
    logs = {}
    for name in ("ordinary", "toxic"):
        total, kinds = F.sum(name).over(whole), F.count(F.when(F.col(name) > 0, 1)).over(whole)
        share = F.when(total > 0, DISCOUNT * kinds / total).otherwise(1.0)
        own = F.when(total > 0, F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / total).otherwise(0.0)
        logs[name] = (F.log(own + share * F.col("p")), F.log(share))
    return known.select("run", "context", (F.col("ordinary") + F.col("toxic")).alias("n"), (logs["toxic"][0] - logs["ordinary"][0]).alias("seen"),
                        (logs["toxic"][1] - logs["ordinary"][1]).alias("unseen"))


def word_evidence(known: dict[str, float]) -> Memo:
    """For a chunk without white space, the length-normalised log-likelihood difference and the size of each of its words.

    They follow each other in one tuple, and chunks are remembered; ``known`` has
    the values of runs and contexts.
    """
    get = known.get

    def values(chunk: str) -> tuple[float, ...]:
        found: list[float] = []
        for word in words_of(chunk):
            runs = runs_of(word)
            of_runs = [*map(get, runs)]
            if None in of_runs:
                of_runs = [get(run[:-1], 0.0) if x is None else x for run, x in zip(runs, of_runs, strict=True)]
            found += (sum(of_runs) / len(runs), len(runs))
        return tuple(found)

    return Memo(values, CHUNK_BYTES)


def write_values(texts: DataFrame, model: DataFrame, folder: str) -> None:
    """Write to ``folder`` one file for each place, with the values of the runs and contexts in its texts."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for place, rows in _by_place(batches):
            chunks = {chunk for text in rows["text"] for chunk in text.split()}
            words = set(chain.from_iterable(map(words_of, chunks)))
            if runs := set(chain.from_iterable(map(runs_of, words))):
                yield pd.DataFrame({"key": [*runs, *{part[:-1] for part in runs}]}).assign(place=place)

    # A context is one character shorter than a run, so the two never meet.
    values = model.select(F.col("run").alias("key"), F.col("seen").alias("value")).union(
        model.groupBy("context").agg(F.max("unseen")))
    # Dealt by key once, for both steps: the parts of a place that was read in two batches repeat keys.
    found = texts.select("place", "text").mapInPandas(keys, "key string, place long").repartition("key").distinct()
    write_places(found.join(values, "key"), folder)


def text_evidence(docs: DataFrame, model: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """:func:`placed_evidence` of any documents."""
    return typed_id(placed_evidence(placed_texts(docs, id_col, text_col), model), docs, id_col)


def placed_evidence(texts: DataFrame, model: DataFrame) -> DataFrame:
    """``doc_id``, ``whole``, ``share`` and ``top_1``, ``top_3``...: evidence of the text and of its strongest words, 0 without words.

    ``whole`` is the text's toxic minus its ordinary log-likelihood, divided by its
    length.  ``share`` is the logarithm of the mean likelihood ratio of its words:
    it grows with the share of telling words, which the many others hide in ``whole``.
    """
    folder = new_run_dir(texts.sparkSession, "toxicity")
    write_values(texts, model, folder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, at = open_store(folder)
        known_place, of_word = None, {}
        for place, rows in _by_place(batches):
            if place != known_place:
                known_place, of_word = place, word_evidence(read_place(store, at, place, "key", "value"))
            found = np.zeros((len(rows), len(FEATURES)))
            for i, text in enumerate(rows["text"]):
                pairs = chain.from_iterable(map(of_word.__getitem__, text.split()))
                values, sizes = np.fromiter(pairs, float).reshape(-1, 2).T
                most = STRONGEST[-1]
                top = np.sort(np.partition(values, -most)[-most:] if len(values) > most else values)[::-1]
                if len(top):
                    ratio = np.exp(np.minimum(values * sizes, CAP)).mean()
                    found[i] = [values @ sizes / sizes.sum(), np.log(ratio), *[top[:k].mean() for k in STRONGEST]]
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()} | dict(zip(FEATURES, found.T, strict=True)))

    schema = ", ".join(["doc_id string", *[f"{name} double" for name in FEATURES]])
    return texts.mapInPandas(run, schema)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (0 to 1) of every row, learnt from ``labels`` (doc_id, toxic).

    Documents held out teach nothing.  Of the others every labelled one counts:
    four fifths for the models, one fifth for the logistic curve, or all of them
    for the curve where that fifth lacks a class.  Null and empty texts have no
    evidence.  Without labels of both classes every score is that of the one
    class, or 0 when there are no labels.
    """
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")).where(~held_out())
             .withColumn("fits", F.crc32(F.col("doc_id").cast("string")) % 5 == 1).withColumnRenamed("doc_id", "labelled"))
    texts, labels_in = placed_texts(docs, id_col, text_col), new_run_dir(docs.sparkSession, "toxicity")
    ids = texts.select("place", "doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType).alias("id"))
    taught = ids.join(known.where("not fits"), F.col("id") == F.col("labelled"))
    write_places(taught.select("place", "doc_id", "toxic"), labels_in)
    model = staged(evidence(staged(count_runs(texts, labels_in), "toxicity")), "toxicity")
    found = staged(typed_id(placed_evidence(texts, model), docs, id_col), "toxicity")
    rows = found.join(known, F.col("doc_id") == F.col("labelled"))
    classes = rows.agg(F.collect_set("toxic")).first()[0]
    if rows.where("fits").agg(F.count_distinct("toxic")).first()[0] == 2:
        rows = rows.where("fits")
    if len(classes) < 2:
        return found.select("doc_id", held_out().alias("held_out"), F.lit(float(sum(classes))).alias("score"))
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    curve = LogisticRegression(labelCol="toxic", regParam=1e-3, maxIter=20).fit(features.transform(rows))
    return curve.transform(features.transform(found)).select(
        "doc_id", held_out().alias("held_out"), vector_to_array("probability")[1].alias("score"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    scored = score_toxicity(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
