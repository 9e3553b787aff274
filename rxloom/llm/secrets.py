"""Finding secrets in documents with a trigram index, in DataFrame functions only.

Each rule is a regular expression, from which a Boolean query on trigrams is
derived.  The inverted index lists, per trigram of the queries, the texts that
hold it; intersecting the lists gives the texts that a rule can match at all, and
the regular expression runs on those.  A rule without mandatory trigrams runs on
every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from rxloom.llm.common import read
from rxloom.llm.trigrams import trigram_query

MASK = "<redacted>"
#: Matches that one inner fold takes.
STRETCH = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``min_length`` is the least length of ``group`` in a match that counts."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0

    @cached_property
    def query(self) -> list[list[list[str]]]:
        """Groups of alternative lists of trigrams: a text needs all of one list in each group."""
        return trigram_query(self.pattern)


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
)


def _full_pattern(rule: Rule) -> str:
    """For rules that take one run of characters, only runs long enough; other matches are filtered later."""
    plain = rule.group == 0 and rule.pattern.endswith("]+") and rule.pattern.count("+") == 1
    fixed = rule.pattern.index("[") if plain else 0
    return f"{rule.pattern[:-1]}{{{rule.min_length - fixed},}}" if plain else rule.pattern


def trigram_postings(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The inverted index: ``trigram`` and ``text_key`` for each trigram of the rules' queries that a text holds, from (``text_key``, ``text``)."""
    grams = sorted({g for rule in rules for group in rule.query for needed in group for g in needed})
    low = texts.select("text_key", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams])).cast("array<string>")
    return low.select("text_key", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``text_key`` and ``kinds``, the rules whose trigram query the text's postings satisfy.

    The lists are intersected by gathering a text's trigrams, at most one of
    each, and testing every group of alternatives on them.
    """
    held = postings.groupBy("text_key").agg(F.collect_set("trigram").alias("held"))
    kinds = []
    for rule in rules:
        met = F.lit(bool(rule.query))
        for group in rule.query:
            met = met & reduce(or_, [F.size(F.array_intersect("held", F.array(*map(F.lit, needed)))) == len(needed)
                                     for needed in group])
        kinds.append(F.when(met, F.lit(rule.kind)))
    return held.select("text_key", F.array_compact(F.array(*kinds)).cast("array<string>").alias("kinds")).where(F.size("kinds") > 0)


def _may_match(rule: Rule) -> Column:
    scan = F.lit(True) if not rule.query else F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
    return scan & F.col("text").rlike(_full_pattern(rule))


def _pieces(rule: Rule) -> Column:
    """The text before each match, the match, and whether it is long enough; last, the text after all matches."""
    pattern = F.lit(_full_pattern(rule))
    between, matches, counted = (F.split("text", _full_pattern(rule), -1), F.regexp_extract_all("text", pattern, F.lit(0)),
                                 F.regexp_extract_all("text", pattern, F.lit(rule.group)))
    return F.transform(F.arrays_zip(between.alias("gap"), matches.alias("match"), counted.alias("counted")), lambda x: F.struct(
        x["gap"].alias("gap"), x["match"].alias("match"), (F.char_length(x["counted"]) >= rule.min_length).alias("good")))


def _spans(rule: Rule, order: int) -> Column:
    """The rule's matches as structs (start, kind_order, end, kind), counted in code points.

    A fold adds up the lengths of what lies before a match.  It runs over stretches
    of matches, since every span that it adds copies those gathered before.
    """
    kind = "struct<start:bigint,kind_order:int,end:bigint,kind:string>"

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["good"], F.concat(acc["found"], F.array(span))).otherwise(acc["found"]).alias("found")
                        ).cast(f"struct<at:bigint,found:array<{kind}>>")

    def fold(steps: Column, at: Column) -> Column:
        return F.aggregate(steps, F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("found")).cast(
            f"struct<at:bigint,found:array<{kind}>>"), step)

    def stretch(acc: Column, steps: Column) -> Column:
        # A list of one binds the inner fold's result, which is used twice.
        return F.get(F.transform(F.array(fold(steps, acc["at"])), lambda own: F.struct(
            own["at"].alias("at"), F.concat(acc["found"], F.array(own["found"])).alias("found")).cast(
            f"struct<at:bigint,found:array<array<{kind}>>>")), F.lit(0))

    def walk(steps: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(steps), F.lit(STRETCH))
        return F.flatten(F.aggregate(F.transform(starts, lambda i: F.slice(steps, i, F.lit(STRETCH))), F.struct(
            F.lit(0).alias("at"), F.array().alias("found")).cast(f"struct<at:bigint,found:array<array<{kind}>>>"),
            stretch, lambda acc: acc["found"]))

    return F.when(_may_match(rule), F.get(F.transform(F.array(_pieces(rule)), walk), F.lit(0))).otherwise(
        F.array().cast(f"array<{kind}>"))


def _masked_text(rule: Rule) -> Column:
    """The text with a mask in place of each match that counts."""
    return F.array_join(F.transform(_pieces(rule), lambda x: F.concat(
        x["gap"], F.when(x["good"], F.lit(MASK)).otherwise(F.coalesce(x["match"], F.lit(""))))), "")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _with_candidates(docs: DataFrame, text_col: str, rules: tuple[Rule, ...]) -> DataFrame:
    """The input's columns in a struct ``row``, with ``text`` (empty for null) and the candidate ``kinds``.

    Rows are keyed by all their plain columns, so copies of a text under different ids spread over tasks.
    """
    plain = [f"`{f.name}`" for f in docs.schema if isinstance(f.dataType, AtomicType)]
    texts = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.xxhash64(*plain).alias("text_key"))
    found = candidates(trigram_postings(texts, rules), rules).withColumnRenamed("text_key", "key")
    return texts.join(found, F.col("text_key") == F.col("key"), "left")


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each input row as struct ``row`` with ``spans``: its secrets by start, then in the order of the rules.

    Matches are leftmost and non-overlapping per kind; those of different kinds
    may overlap.  Start and end count code points, end exclusive.  A null or
    empty text has no spans; repeated rows each keep theirs.
    """
    spans = F.array_sort(F.flatten(F.array(*[_spans(rule, i) for i, rule in enumerate(rules)])))
    return _with_candidates(docs, text_col, rules).select("row", spans.alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The input with every secret in ``text_col`` replaced by a mask; all other text and columns stay.

    Kinds are masked in the order of the rules, each in the text that the ones
    before have left.
    """
    masked = _with_candidates(docs, text_col, rules)
    for rule in rules:
        masked = masked.withColumn("text", F.when(_may_match(rule), _masked_text(rule)).otherwise(F.col("text")))
    text = F.when(F.col(f"row.`{text_col}`").isNotNull(), F.col("text"))
    return masked.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, the spans as text and a digest of them."""
    found = find_secrets(read(spark, base_dir, "documents"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [_count(rule.kind).alias(f"n_{rule.kind}") for rule in RULES]
    return found.select(F.col("row.doc_id").alias("doc_id"), *counts, F.sha2(listed, 256).alias("base_sha256"),
                        listed.alias("spans"))
