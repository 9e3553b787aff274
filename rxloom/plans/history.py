"""Restatement-aware sales history jobs over ``sales_history`` and ``history_overrides``."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.functions.fingerprint import digest_hex, row_digest
from rxloom.functions.times import arrival_date
from rxloom.operators import history as H
from rxloom.session import ensure_checkpoint_dir
from rxloom.sources.sinks import run_refresh
from rxloom.sources.tables import SALES_PAYLOAD_COLUMNS, read_table


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sales_history")


def _overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "history_overrides")


def history_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """SHA-256 content fingerprint of every arrival, as lower-case hex."""
    return H.fingerprint(_history(spark, base_dir)).withColumn("fingerprint", digest_hex("fingerprint"))


def history_version_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency rank within same-content arrivals of a key, and the key's content count."""
    return H.version_profile(H.fingerprint(_history(spark, base_dir)))


def latest_arrival_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest and first arrival per key and whether the content changed between them."""
    return H.latest_arrival_per_key(H.fingerprint(_history(spark, base_dir)))


def _versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The (key, content) aggregate, checkpointed: both the per-key profile and the
    per-content origin read it, so the wide payload is read and hashed once."""
    ensure_checkpoint_dir(spark)
    return H.content_versions(H.fingerprint(_history(spark, base_dir))).checkpoint()


def first_arrival_of_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest arrival, under any key, of each key's current content."""
    return H.first_arrival_of_latest(None, _versions(spark, base_dir)).select(
        "src_id", "latest_history_id", "origin_history_id", "origin_src_id", "kept")


def restatement_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current arrival and restatement flag per key, before overrides."""
    return H.restatement_flags(None, versions=_versions(spark, base_dir))


def override_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows named by overrides, with how many overrides name them."""
    return H.override_keys(_history(spark, base_dir), _overrides(spark, base_dir)).withColumn(
        "is_restatement", F.lit("N"))


def restatement_view_key_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restatement view keys when the first arrival is sought within the key only."""
    return H.current_keys(_history(spark, base_dir), _overrides(spark, base_dir), scope="key")


def restatement_view(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Full refresh of the restatement view table, also published as view ``restatement_view``.

    The (key, content) aggregate feeds both the per-key profile and the
    per-content origin; it is persisted for the duration of the refresh so the
    wide payload is read and fingerprinted once.
    """
    history = _history(spark, base_dir)
    versions = H.content_versions(H.fingerprint(history)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return run_refresh(
            spark, "restatement_view",
            lambda: H.restatement_view(history, _overrides(spark, base_dir), versions=versions),
            table_dir, view="restatement_view")
    finally:
        versions.unpersist()


def restatement_activity_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals per load day that are new keys, unchanged resends or restatements."""
    kinds = H.arrival_kinds(_history(spark, base_dir))
    return (kinds.groupBy(arrival_date("loaded_at").alias("load_date"), "kind")
            .agg(F.count(F.lit(1)).alias("arrivals"), F.countDistinct("src_id").alias("keys")))


def restated_share_by_point_of_care(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys and restated keys per ship-to point of care of each key's latest arrival."""
    h = _history(spark, base_dir).select(
        "src_id", "history_id", "ship_to_poc_id",
        row_digest(SALES_PAYLOAD_COLUMNS).alias("fp"))
    per_key = h.groupBy("src_id").agg(
        F.max_by("ship_to_poc_id", "history_id").alias("ship_to_poc_id"),
        F.countDistinct("fp").alias("contents"))
    return (per_key.groupBy("ship_to_poc_id")
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.sum(F.when(F.col("contents") > 1, 1).otherwise(0)).cast("bigint").alias("restated_keys"))
            .withColumn("restated_share", F.col("restated_keys") / F.col("keys")))


# ---------------------------------------------------------------- oracle SQL

# Content string of a history row, as the fingerprint defines it.
CONTENT_SQL = "upper(concat_ws('', " + ", ".join(SALES_PAYLOAD_COLUMNS) + "))"

HISTORY_CONTENT_CTE = f"""
h AS (SELECT history_id, src_id, loaded_at, ship_to_poc_id, {CONTENT_SQL} AS content FROM sales_history),
latest AS (
  SELECT src_id, history_id AS latest_history_id, content FROM (
    SELECT src_id, history_id, content,
           row_number() OVER (PARTITION BY src_id ORDER BY history_id DESC) AS rn FROM h) WHERE rn = 1),
ncont AS (SELECT src_id, count(DISTINCT content) AS contents_per_key FROM h GROUP BY src_id),
origin AS (
  SELECT l.src_id, l.latest_history_id,
         (SELECT min(x.history_id) FROM h x WHERE x.content = l.content) AS origin_history_id
  FROM latest l),
flags AS (
  SELECT o.src_id, o.origin_history_id AS history_id,
         CASE WHEN n.contents_per_key > 1 THEN 'Y' ELSE 'N' END AS is_restatement
  FROM origin o JOIN ncont n USING (src_id) JOIN h ON h.history_id = o.origin_history_id
  WHERE h.src_id = o.src_id),
ovr AS (
  SELECT h.history_id, h.src_id, count(*) AS overrides
  FROM h JOIN history_overrides v ON v.src_id = h.src_id AND v.ref_history_id = h.history_id
  GROUP BY h.history_id, h.src_id)
"""

HISTORY_FINGERPRINTS_SQL = f"SELECT history_id, src_id, sha256({CONTENT_SQL}) AS fingerprint FROM sales_history"

HISTORY_VERSION_PROFILE_SQL = "WITH" + HISTORY_CONTENT_CTE + """
SELECT h.history_id, h.src_id,
       CAST((SELECT count(*) FROM h y WHERE y.src_id = h.src_id AND y.content = h.content
               AND y.history_id >= h.history_id) AS INTEGER) AS content_rank,
       n.contents_per_key
FROM h JOIN ncont n USING (src_id)
"""

LATEST_ARRIVAL_PER_KEY_SQL = "WITH" + HISTORY_CONTENT_CTE + """
SELECT k.src_id, k.latest_history_id, k.first_history_id, k.arrivals,
       CASE WHEN hl.content <> hf.content THEN 1 ELSE 0 END AS changed_since_first
FROM (SELECT src_id, max(history_id) AS latest_history_id, min(history_id) AS first_history_id,
             count(*) AS arrivals FROM h GROUP BY src_id) k
JOIN h hl ON hl.history_id = k.latest_history_id
JOIN h hf ON hf.history_id = k.first_history_id
"""

FIRST_ARRIVAL_OF_LATEST_SQL = "WITH" + HISTORY_CONTENT_CTE + """
SELECT o.src_id, o.latest_history_id, o.origin_history_id, h.src_id AS origin_src_id,
       CASE WHEN h.src_id = o.src_id THEN 1 ELSE 0 END AS kept
FROM origin o JOIN h ON h.history_id = o.origin_history_id
"""

RESTATEMENT_FLAGS_SQL = "WITH" + HISTORY_CONTENT_CTE + """
SELECT src_id, history_id, is_restatement FROM flags
"""

OVERRIDE_ROWS_SQL = "WITH" + HISTORY_CONTENT_CTE + """
SELECT history_id, src_id, overrides, 'N' AS is_restatement FROM ovr
"""

RESTATEMENT_VIEW_KEY_SCOPE_SQL = "WITH" + HISTORY_CONTENT_CTE + """,
kflags AS (
  SELECT l.src_id,
         (SELECT min(x.history_id) FROM h x WHERE x.src_id = l.src_id AND x.content = l.content) AS history_id,
         CASE WHEN n.contents_per_key > 1 THEN 'Y' ELSE 'N' END AS is_restatement
  FROM latest l JOIN ncont n USING (src_id))
SELECT history_id, src_id, is_restatement FROM kflags
UNION
SELECT history_id, src_id, 'N' FROM ovr
"""

RESTATEMENT_VIEW_SQL = "WITH" + HISTORY_CONTENT_CTE + """,
picked AS (SELECT history_id, is_restatement FROM flags UNION SELECT history_id, 'N' FROM ovr)
SELECT s.*, p.is_restatement FROM sales_history s JOIN picked p USING (history_id)
"""

RESTATEMENT_ACTIVITY_BY_DAY_SQL = "WITH" + HISTORY_CONTENT_CTE + """,
k AS (
  SELECT history_id, src_id, CAST(loaded_at AS DATE) AS load_date,
         CASE WHEN lag(content) OVER w IS NULL THEN 'new'
              WHEN lag(content) OVER w = content THEN 'resend' ELSE 'restated' END AS kind
  FROM h WINDOW w AS (PARTITION BY src_id ORDER BY history_id))
SELECT load_date, kind, count(*) AS arrivals, count(DISTINCT src_id) AS keys FROM k GROUP BY 1, 2
"""

RESTATED_SHARE_BY_POINT_OF_CARE_SQL = "WITH" + HISTORY_CONTENT_CTE + """,
k AS (
  SELECT n.src_id, h.ship_to_poc_id, n.contents_per_key
  FROM ncont n JOIN latest l USING (src_id) JOIN h ON h.history_id = l.latest_history_id)
SELECT ship_to_poc_id, count(*) AS keys,
       CAST(sum(CASE WHEN contents_per_key > 1 THEN 1 ELSE 0 END) AS BIGINT) AS restated_keys,
       sum(CASE WHEN contents_per_key > 1 THEN 1 ELSE 0 END) / count(*) AS restated_share
FROM k GROUP BY ship_to_poc_id
"""


def restatement_quantity_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much restatements moved reported units, by month of the current sale date.

    Per key: units of its first and of its latest arrival (sum867_qty_sold_pu),
    and whether the latest content differs from the first.  Per month of the
    latest arrival's day_date: keys, changed keys, first and latest units of
    the changed keys, and their net change.  One aggregation per key, then per
    month.
    """
    h = _history(spark, base_dir)
    units = F.trim(F.col("sum867_qty_sold_pu")).try_cast("decimal(38,6)")
    per_key = h.select("src_id", "history_id", "day_date", units.alias("units"),
                       row_digest(SALES_PAYLOAD_COLUMNS)
                       .alias("fp")).groupBy("src_id").agg(
        F.max_by(F.struct("day_date", "units", "fp"), "history_id").alias("last"),
        F.min_by(F.struct("units", "fp"), "history_id").alias("first"))
    changed = F.col("last.fp") != F.col("first.fp")
    month = F.trunc(F.try_to_date(F.col("last.day_date"), "yyyy-MM-dd"), "month")
    return (per_key.groupBy(month.alias("month_start"))
            .agg(F.count(F.lit(1)).alias("keys"), F.sum(changed.cast("int")).cast("bigint").alias("changed_keys"),
                 F.sum(F.when(changed, F.col("first.units"))).alias("first_units"),
                 F.sum(F.when(changed, F.col("last.units"))).alias("latest_units"))
            .withColumn("net_change", F.col("latest_units") - F.col("first_units")))


RESTATEMENT_QUANTITY_IMPACT_SQL = f"""
WITH h AS (
  SELECT src_id, history_id, day_date, TRY_CAST(trim(sum867_qty_sold_pu) AS DECIMAL(38, 6)) AS units,
         {CONTENT_SQL} AS content
  FROM sales_history),
k AS (
  SELECT src_id, arg_max_null(day_date, history_id) AS day_date, arg_max_null(units, history_id) AS last_units,
         arg_max_null(content, history_id) AS last_content, arg_min_null(units, history_id) AS first_units,
         arg_min_null(content, history_id) AS first_content
  FROM h GROUP BY src_id)
SELECT CAST(date_trunc('month', TRY_CAST(day_date AS DATE)) AS DATE) AS month_start, count(*) AS keys,
       CAST(sum(CASE WHEN last_content <> first_content THEN 1 ELSE 0 END) AS BIGINT) AS changed_keys,
       sum(CASE WHEN last_content <> first_content THEN first_units END) AS first_units,
       sum(CASE WHEN last_content <> first_content THEN last_units END) AS latest_units,
       sum(CASE WHEN last_content <> first_content THEN last_units END)
         - sum(CASE WHEN last_content <> first_content THEN first_units END) AS net_change
FROM k GROUP BY 1
"""


def history_cross_key_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contents sent under more than one sales line key, a load-quality check.

    Per content: how many keys and arrivals carry it, and its first arrival and
    key.  Those other keys lose their row in the restatement view when this is
    their current content.  One aggregation to (key, content), one to content.
    """
    versions = H.content_versions(H.fingerprint(_history(spark, base_dir)))
    per_content = versions.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("arrivals").alias("arrivals"),
        F.min("first_id").alias("first_history_id"), F.min_by("src_id", "first_id").alias("first_src_id"))
    return per_content.filter(F.col("keys") > 1).withColumn("fingerprint", digest_hex("fingerprint"))


HISTORY_CROSS_KEY_COPIES_SQL = f"""
WITH h AS (SELECT history_id, src_id, sha256({CONTENT_SQL}) AS fingerprint FROM sales_history)
SELECT fingerprint, count(DISTINCT src_id) AS keys, count(*) AS arrivals, min(history_id) AS first_history_id,
       arg_min(src_id, history_id) AS first_src_id
FROM h GROUP BY fingerprint HAVING count(DISTINCT src_id) > 1
"""
