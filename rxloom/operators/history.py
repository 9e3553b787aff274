"""Versioned sales history: fingerprints, version profiles and restatement flags.

A history holds every arrival of a business key (``src_id``) with a globally
unique, rising arrival id (``history_id``).  Content is compared by a SHA-256
fingerprint of the payload, so the wide payload is read once and every later
shuffle moves only (key, id, fingerprint).

Plan shape: fingerprint -> aggregate to (key, fingerprint) with first and last
arrival (partial aggregation before the shuffle) -> per-key latest content and
content count -> per-fingerprint earliest arrival across keys -> join.  The
wide row is fetched once at the end by an equi-join on the arrival id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.fingerprint import row_digest
from rxloom.operators.numbering import global_row_number
from rxloom.session import ensure_checkpoint_dir
from rxloom.sources.tables import SALES_PAYLOAD_COLUMNS

KEY, VERSION = "src_id", "history_id"


def fingerprint(history: DataFrame, payload: Sequence[str] = SALES_PAYLOAD_COLUMNS,
                separator: str = "") -> DataFrame:
    """(history_id, src_id, fingerprint) of every arrival; the fingerprint is the 32-byte
    SHA-256 digest of the content, compact for the shuffles that group by it."""
    return history.select(VERSION, KEY, row_digest(payload, separator).alias("fingerprint"))


def content_versions(fp: DataFrame) -> DataFrame:
    """One row per (key, content): first and last arrival ids and the number of arrivals."""
    return fp.groupBy(KEY, "fingerprint").agg(
        F.min(VERSION).alias("first_id"), F.max(VERSION).alias("last_id"),
        F.count(F.lit(1)).alias("arrivals"))


def key_profile(versions: DataFrame) -> DataFrame:
    """Per key: latest arrival id, its content and the number of distinct contents."""
    return versions.groupBy(KEY).agg(
        F.max("last_id").alias("latest_history_id"),
        F.max_by("fingerprint", "last_id").alias("latest_fingerprint"),
        F.count(F.lit(1)).alias("contents_per_key"))


def content_origin(versions: DataFrame) -> DataFrame:
    """Per content: its earliest arrival under any key, and that arrival's key."""
    return versions.groupBy("fingerprint").agg(
        F.min("first_id").alias("origin_history_id"),
        F.min_by(KEY, "first_id").alias("origin_src_id"))


def first_arrival_of_latest(fp: DataFrame | None, versions: DataFrame | None = None) -> DataFrame:
    """Per key: its latest content's earliest arrival across all keys; ``kept`` when that
    arrival belongs to the key itself.  ``versions`` may pass in a precomputed
    :func:`content_versions` so the fingerprints are aggregated once."""
    versions = content_versions(fp) if versions is None else versions
    prof = key_profile(versions)
    origin = content_origin(versions).withColumnRenamed("fingerprint", "latest_fingerprint")
    return (prof.join(origin, "latest_fingerprint")
            .withColumn("kept", (F.col("origin_src_id") == F.col(KEY)).cast("int")))


def restatement_flags(fp: DataFrame | None, scope: str = "global", versions: DataFrame | None = None) -> DataFrame:
    """Chosen current arrival and Y/N restatement flag per key.

    ``scope='global'`` looks for the first arrival of the latest content under
    any key, and a key whose content first came under another key yields no
    row; ``scope='key'`` looks within the key only, so every key yields a row
    and one aggregation over the key's contents suffices.
    """
    flag = F.when(F.col("contents_per_key") > 1, "Y").otherwise("N").alias("is_restatement")
    versions = content_versions(fp) if versions is None else versions
    if scope == "global":
        fa = first_arrival_of_latest(fp, versions).filter(F.col("kept") == 1)
        return fa.select(KEY, F.col("origin_history_id").alias(VERSION), flag)
    if scope == "key":
        per_key = versions.groupBy(KEY).agg(
            F.max_by("first_id", "last_id").alias(VERSION), F.count(F.lit(1)).alias("contents_per_key"))
        return per_key.select(KEY, VERSION, flag)
    raise ValueError(f"unknown scope {scope!r}")


def override_keys(history: DataFrame, overrides: DataFrame) -> DataFrame:
    """Arrivals named by an override through (src_id, ref_history_id), with the override count."""
    named = (overrides.groupBy(KEY, F.col("ref_history_id").alias(VERSION))
             .agg(F.count(F.lit(1)).alias("overrides")))
    return history.select(VERSION, KEY).join(named, [KEY, VERSION]).select(VERSION, KEY, "overrides")


def current_keys(history: DataFrame, overrides: DataFrame, scope: str = "global",
                 payload: Sequence[str] = SALES_PAYLOAD_COLUMNS, versions: DataFrame | None = None,
                 separator: str = "") -> DataFrame:
    """Distinct (history_id, src_id, is_restatement) of the restatement view.

    ``separator`` joins payload columns in the content string; the default ''
    lets shifted boundaries ('ab','c' / 'a','bc') compare equal.
    """
    flags = restatement_flags(fingerprint(history, payload, separator), scope, versions).select(
        VERSION, KEY, "is_restatement")
    kept = override_keys(history, overrides).select(VERSION, KEY, F.lit("N").alias("is_restatement"))
    return flags.unionByName(kept).distinct()


def restatement_view(history: DataFrame, overrides: DataFrame, scope: str = "global",
                     payload: Sequence[str] = SALES_PAYLOAD_COLUMNS, versions: DataFrame | None = None,
                     separator: str = "") -> DataFrame:
    """Current version of every key flagged Y if ever restated, plus override rows flagged N.

    The distinct union is taken on (history_id, flag) before the wide row is
    joined back, so the payload is never part of a dedupe shuffle.  The narrow
    keys are hashed and the wide rows stream past them: a merge join would sort
    the whole history, and write it to disk once more for that.
    """
    keys = current_keys(history, overrides, scope, payload, versions, separator).drop(KEY).hint("shuffle_hash")
    return history.join(keys, VERSION).select(*history.columns, "is_restatement")


def _hashed_once(fp: DataFrame) -> DataFrame:
    """The narrow digest rows, checkpointed: numbering samples its input first and would hash the payload twice."""
    ensure_checkpoint_dir(fp.sparkSession)
    return fp.checkpoint()


def version_profile(fp: DataFrame) -> DataFrame:
    """Per arrival: recency rank among same-content arrivals of its key, and the key's
    number of distinct contents.

    Ranks come from one global numbering in (key, content, newest first) order:
    an arrival's rank is its number minus the first number of its group, plus
    one.  The group starts are a grouped minimum, so no window ever holds a
    whole (key, content) group, however many copies it has.
    """
    numbered = global_row_number(_hashed_once(fp).withColumn("_newest_first", -F.col(VERSION)), [KEY, "fingerprint"],
                                 ["_newest_first"], name="_n")
    # both lookups read the checkpointed numbering, not the wide history again
    starts = numbered.groupBy(KEY, "fingerprint").agg(F.min("_n").alias("_start"))
    per_key = numbered.groupBy(KEY).agg(F.countDistinct("fingerprint").alias("contents_per_key"))
    return (numbered.join(starts, [KEY, "fingerprint"]).join(per_key, KEY)
            .select(VERSION, KEY, (F.col("_n") - F.col("_start") + 1).cast("int").alias("content_rank"),
                    "contents_per_key"))


def latest_arrival_per_key(fp: DataFrame) -> DataFrame:
    """Per key: latest and first arrival ids, arrival count and whether the latest content
    differs from the first."""
    return fp.groupBy(KEY).agg(
        F.max(VERSION).alias("latest_history_id"), F.min(VERSION).alias("first_history_id"),
        F.count(F.lit(1)).alias("arrivals"),
        (F.max_by("fingerprint", VERSION) != F.min_by("fingerprint", VERSION)).cast("int")
        .alias("changed_since_first"))


def arrival_kinds(history: DataFrame, payload: Sequence[str] = SALES_PAYLOAD_COLUMNS) -> DataFrame:
    """Each arrival classified against the key's previous arrival: new, resend or restated.

    Arrivals are numbered globally in (key, arrival id) order; the previous
    arrival of a key is the row numbered one less when it has the same key.
    That is an equi-join on unique numbers, so a key with very many arrivals
    is never processed in one task.
    """
    fp = history.select(VERSION, KEY, "loaded_at", row_digest(payload).alias("fingerprint"))
    numbered = global_row_number(_hashed_once(fp), [KEY], [VERSION], name="_n")
    prev = numbered.select((F.col("_n") + 1).alias("_n"), F.col(KEY).alias("_prev_key"),
                           F.col("fingerprint").alias("_prev"))
    joined = numbered.join(prev, "_n", "left")
    same_key = F.col("_prev_key") == F.col(KEY)
    return joined.withColumn(
        "kind", F.when(~F.coalesce(same_key, F.lit(False)), "new")
        .when(F.col("_prev") == F.col("fingerprint"), "resend").otherwise("restated")).drop(
        "_n", "_prev_key", "_prev")
