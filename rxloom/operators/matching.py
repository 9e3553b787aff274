"""Matching rows of two tables by time, and names by their words.

Time matches split every key into stretches of days, so a key that holds a large
part of all rows is spread over as many tasks as its rows span stretches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH_DAYS = 31


def _stretch(day: Column | str, days: int) -> Column:
    return F.floor(F.unix_date(day) / days)


def next_match(left: DataFrame, right: DataFrame, keys: Sequence[str], day: str, other_day: str,
               values: Sequence[str] = (), stretch_days: int = STRETCH_DAYS) -> DataFrame:
    """Adds ``match`` to each left row: the first right row of its keys on or after its ``day``.

    ``match`` is a struct of ``other_day`` and ``values``; of equal days the
    smallest values count.  It is NULL where nothing follows and for NULL keys or
    days.  Right rows are first reduced to one per stretch; those show what
    follows each stretch, so a running minimum never has to leave one.
    """
    key = F.struct(*keys).alias("_key")
    known = right.where(" and ".join(f"`{c}` is not null" for c in [*keys, other_day]))
    matches = known.select(key, _stretch(other_day, stretch_days).alias("_stretch"),
                           F.struct(other_day, *values).alias("_match")).distinct()
    rows = left.select(key, _stretch(day, stretch_days).alias("_stretch"), F.col(day).alias("_day"), F.struct("*").alias("_row"))

    firsts = matches.groupBy("_key", "_stretch").agg(F.min("_match").alias("_first"))
    asked = rows.select("_key", "_stretch").distinct().withColumn("_first", F.lit(None).cast(firsts.schema["_first"].dataType))
    later = Window.partitionBy("_key").orderBy(F.desc("_stretch")).rowsBetween(Window.unboundedPreceding, -1)
    following = (firsts.union(asked).groupBy("_key", "_stretch").agg(F.min("_first").alias("_first"))
                 .withColumn("_match", F.min("_first").over(later)).where("_match is not null")
                 .select("_key", "_stretch", "_match"))
    no_row = F.lit(None).cast(rows.schema["_row"].dataType)
    pool = matches.union(following).select("_key", "_stretch", F.col(f"_match.{other_day}").alias("_day"), no_row.alias("_row"), "_match")
    own = rows.withColumn("_match", F.lit(None).cast(matches.schema["_match"].dataType))
    # Rows of the same day are peers in a range frame, so a match on the day itself counts.
    since = Window.partitionBy("_key", "_stretch").orderBy(F.desc("_day"))
    return (own.unionByName(pool).withColumn("match", F.min("_match").over(since))
            .where("_row is not null and _day is not null").select("_row.*", "match")
            .unionByName(left.where(F.col(day).isNull()).withColumn("match", F.lit(None).cast(matches.schema["_match"].dataType))))


def within_periods(events: DataFrame, periods: DataFrame, keys: Sequence[str], day: str, start: str, end: str,
                   stretch_days: int = STRETCH_DAYS) -> DataFrame:
    """Each pair of an event and a period of the same keys that holds its ``day``, both ends included.

    A period is listed under every stretch that it touches, so the join is one on
    equal keys and stretches, and the dates then decide.  Returns the periods'
    columns and the events' other ones.
    """
    listed = periods.where(F.col(start) <= F.col(end)).withColumn(
        "_stretch", F.explode(F.sequence(_stretch(start, stretch_days), _stretch(end, stretch_days))))
    dated = events.withColumn("_stretch", _stretch(day, stretch_days))
    return listed.join(dated, [*keys, "_stretch"]).where(F.col(day).between(F.col(start), F.col(end))).drop("_stretch")


def words_of_name(name: Column | str) -> Column:
    """The distinct runs of letters and digits of a name, upper-cased."""
    return F.array_distinct(F.regexp_extract_all(F.upper(name), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def similar_names(left: DataFrame, right: DataFrame, block: str, least: float = 0.5) -> DataFrame:
    """The most similar right word sets of each left one: ``left_words``, ``right_words``, ``similarity``.

    Both tables hold ``block`` and ``words``; only rows of equal blocks compare.
    Similarity is the shared part of the words of both.  Two sets that reach
    ``least`` share a word among the rarest few of each, whose number follows from
    the set's size, so sets meet on those words only and are then compared in full.
    """
    sides = {name: df.select(block, F.array_sort("words").alias("words")).where("size(words) > 0").distinct()
             for name, df in (("left", left), ("right", right))}
    each = {name: df.select(block, "words", F.explode("words").alias("word")) for name, df in sides.items()}
    common = each["left"].union(each["right"]).groupBy("word").agg(F.count("*").alias("uses"))

    def rarest(name: str) -> DataFrame:
        kept = F.size("words") - F.ceil(F.size("words") * F.lit(least)) + 1
        ranked = (each[name].join(common, "word").groupBy(block, "words")
                  .agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("ranked")))
        return ranked.select(block, F.col("words").alias(f"{name}_words"),
                             F.explode(F.slice("ranked", F.lit(1), kept.cast("int"))["word"]).alias("word"))

    pairs = rarest("left").join(rarest("right"), [block, "word"]).select(block, "left_words", "right_words").distinct()
    shared = F.size(F.array_intersect("left_words", "right_words"))
    scored = pairs.withColumn("similarity", shared / (F.size("left_words") + F.size("right_words") - shared))
    best = Window.partitionBy(block, "left_words")
    return (scored.where(F.col("similarity") >= least).withColumn("_best", F.max("similarity").over(best))
            .where("similarity = _best").drop("_best"))


def _runs_of_characters(part: Column, size: int | Column) -> Column:
    """All stretches of ``size`` characters in ``part``."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(part) - size + 1, F.lit(1)))
    return F.filter(F.transform(starts, lambda i: part.substr(i, size)), lambda run: F.char_length(run) == size)


def fitting_patterns(texts: DataFrame, patterns: DataFrame, text: str, pattern: str, anchor_size: int = 3) -> DataFrame:
    """Each distinct ``text`` with every distinct SQL wildcard ``pattern`` that it fits, in upper or lower case.

    A text can only fit a pattern whose fixed characters it holds.  So each
    pattern is looked up by one short stretch of them, the one that the fewest
    texts hold, and tested on the texts found there.  Patterns with less fixed text
    than ``anchor_size`` use what they have; those with none are tested on all
    texts.  A backslash takes the next character as it is.  NULL fits nothing.
    """
    fixed = F.split(F.regexp_replace(F.lower(pattern), r"(?s)\\.", "%"), "[%_]")
    size = F.least(F.array_max(F.transform("_fixed", F.char_length)), F.lit(anchor_size))
    asked = (patterns.where(F.col(pattern).isNotNull()).select(pattern).distinct().withColumn("_fixed", fixed).withColumn("_size", size)
             .select(pattern, F.explode(F.array_distinct(F.flatten(F.transform(
                 "_fixed", lambda part: _runs_of_characters(part, F.col("_size")))))).alias("_anchor")))
    runs = [_runs_of_characters(F.lower(text), n) for n in range(anchor_size + 1)]
    held = (texts.where(F.col(text).isNotNull()).select(text).distinct()
            .select(text, F.explode(F.array_distinct(F.concat(*runs))).alias("_anchor"))
            .join(asked.select("_anchor").distinct(), "_anchor", "left_semi"))
    counts = held.groupBy("_anchor").agg(F.count("*").alias("_texts"))
    # An anchor that no text holds is the rarest, and rightly leaves the pattern without a text.
    rarest = asked.join(counts, "_anchor", "left").groupBy(pattern).agg(
        F.min(F.struct(F.coalesce("_texts", F.lit(0)), "_anchor"))["_anchor"].alias("_anchor"))
    return held.join(rarest, "_anchor").where(F.ilike(text, F.col(pattern))).select(text, pattern)


def event_patterns(events: DataFrame, key: str, day: str, patterns: dict[str, Sequence[Column]]) -> DataFrame:
    """How far each key's events follow each pattern, a list of conditions that its steps meet.

    The first step is reached on the first day with a fitting event, each further
    one on the first such day from there on.  One row per ``pattern`` and key that
    reaches the first step: ``steps_reached``, ``completed``, ``first_date`` and
    ``last_date``.  Only a key's distinct days per step are gathered, and a fold
    over the steps then walks along them.
    """
    steps = {str(step): step for pattern in patterns.values() for step in pattern}
    names = {text: f"_step_{i}" for i, text in enumerate(steps)}
    days = events.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.collect_set(F.when(step, F.col(day))).alias(names[text]) for text, step in steps.items()])
    state = "struct<reached:int,stuck:boolean,first:date,last:date>"
    start = F.struct(F.lit(0).alias("reached"), F.lit(False).alias("stuck"), F.lit(None).cast("date").alias("first"),
                     F.lit(None).cast("date").alias("last")).cast(state)

    def walk(at: Column, own: Column) -> Column:
        found = F.array_min(F.filter(own, lambda d: at["last"].isNull() | (d >= at["last"])))
        goes = ~at["stuck"] & found.isNotNull()
        return F.struct((at["reached"] + goes.cast("int")).alias("reached"), (~goes).alias("stuck"),
                        F.coalesce(at["first"], found).alias("first"), F.when(goes, found).otherwise(at["last"]).alias("last")).cast(state)

    walked = F.array(*[F.struct(F.lit(name).alias("pattern"), F.lit(len(pattern)).alias("steps"),
                                F.aggregate(F.array(*[names[str(step)] for step in pattern]), start, walk).alias("at"))
                       for name, pattern in patterns.items()])
    return (days.select(key, F.explode(walked).alias("x")).where("x.at.reached > 0")
            .select("x.pattern", key, F.col("x.at.reached").alias("steps_reached"),
                    (F.col("x.at.reached") == F.col("x.steps")).cast("int").alias("completed"),
                    F.col("x.at.first").alias("first_date"), F.col("x.at.last").alias("last_date")))
