"""Quality scores from a factorisation machine over words, text structure and metadata.

The machine weighs every feature and, through low-rank factors, every pair of
features, so that a word can mean one thing in running text and another in a
list.  Scoring takes time linear in a document's features: the pairwise sum
equals half the squared sum minus the sum of squares, factor by factor.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.llm.common import held_out, read, staged

WORD_BUCKETS = 1 << 10
FACTORS = 4
#: The machine is fitted on about so many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 12_000
STEPS = 60

STRUCTURE = ("upper", "digits", "symbols", "lines", "spaces", "distinct_words", "word_length", "text_length")


def _structure(n_words: Column) -> dict[str, Column]:
    """Shares and lengths that tell running text from lists, shouting, repetition and debris, each near 0 to 1."""
    size = F.greatest(F.char_length("text"), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)) / size

    return {
        "upper": share(r"\p{Lu}"), "digits": share(r"\p{N}"), "symbols": share(r"[^\p{L}\p{N}\s]"),
        "lines": 10 * share(r"\n"), "spaces": share(r" "),
        "distinct_words": F.size(F.array_distinct("words")) / F.greatest(n_words, F.lit(1)),
        "word_length": F.least(size / F.greatest(n_words, F.lit(1)) / 20, F.lit(1.0)),
        "text_length": F.log1p(F.char_length("text")) / 20,
    }


def with_features(docs: DataFrame, text_col: str, metadata: tuple[str, ...] = ()) -> DataFrame:
    """The input plus ``words`` and one column per structure statistic and metadata column.

    Metadata are numbers; their logarithm counts, null as 0.
    """
    texts = docs.withColumn("text", F.coalesce(F.col(text_col), F.lit("")))
    texts = texts.withColumn("words", F.filter(F.split(F.lower("text"), r"\s+"), lambda w: w != ""))
    extra = {f"meta_{m}": F.log1p(F.greatest(F.coalesce(F.col(m).cast("double"), F.lit(0.0)), F.lit(0.0))) / 20
             for m in metadata}
    return texts.withColumns(_structure(F.size("words")) | extra)


def fit_quality(rows: DataFrame, metadata: tuple[str, ...] = ()) -> PipelineModel:
    """Fit the machine on rows of :func:`with_features` with a ``label`` of 0 or 1."""
    stats = [*STRUCTURE, *[f"meta_{m}" for m in metadata]]
    features = Pipeline(stages=[
        HashingTF(numFeatures=WORD_BUCKETS, inputCol="words", outputCol="counts"),
        Normalizer(inputCol="counts", outputCol="frequencies"),
        VectorAssembler(inputCols=["frequencies", *stats], outputCol="features"),
    ]).fit(rows)
    table = staged(features.transform(rows).select("features", "label"), "quality")
    machine = FMClassifier(featuresCol="features", labelCol="label", factorSize=FACTORS, maxIter=STEPS, stepSize=0.1,
                           regParam=1e-4, seed=7).fit(table)
    return PipelineModel([*features.stages, machine])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  metadata: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (0 to 1, higher is better) of every row.

    Learns from ``labels`` (doc_id, quality) of documents that are not held out,
    about ``TRAINING_ROWS`` of them.  Null and empty texts are scored by their
    structure alone.  Without labels of both classes every score is that class,
    or 1 when there are no labels at all.
    """
    known = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
             .agg(F.max("quality").cast("double").alias("label")).where(~held_out()))
    total, classes = known.agg(F.count("*"), F.collect_set("label")).first()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *metadata)
    if len(classes) < 2:
        return texts.select("doc_id", held_out().alias("held_out"), F.lit(classes[0] if classes else 1.0).alias("score"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, TRAINING_ROWS / total))
    chosen = known.where(part).select(F.col("doc_id").alias("labelled"), "label")
    taught = texts.where(part).join(chosen.hint("shuffle_hash"), F.col("doc_id") == F.col("labelled"))
    model = fit_quality(with_features(taught, "text", metadata), metadata)
    scored = model.transform(with_features(texts, "text", metadata))
    return scored.select("doc_id", held_out().alias("held_out"), vector_to_array("probability")[1].alias("score"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from labelled ones that are not held out; text length as metadata."""
    scored = score_quality(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"), metadata=("n_chars",))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
