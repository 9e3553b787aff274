"""Sales fact jobs: staged sales, the DDD outlet feeds, crosswalks and organisations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxloom.functions.codes import SPLIT_CONFIDENCE_RULES, classify_by_pattern
from rxloom.functions.keys import ndc11, pad_key, pad_width
from rxloom.functions.numbers import decimal_text
from rxloom.operators import hierarchy as H
from rxloom.operators import sales as S
from rxloom.plans.feeds import COMPETITOR_FACTORED_FEED_SQL, competitor_rows
from rxloom.sources.sinks import run_refresh
from rxloom.sources.tables import Tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def _legacy(t: Tables, feed: int = S.LEGACY_FEED) -> DataFrame:
    return S.legacy_feed(t.ddd_outlet_sales, t.products, t.outlet_ids, t.hco_hierarchy, t.hco_master, feed)


def _indication(t: Tables) -> DataFrame:
    return S.indication_feed(t.ddd_indication_sales, t.products, t.outlet_ids, t.hco_hierarchy, t.hco_master)


def tagged_staged_sales(spark: SparkSession, base_dir: str,
                        feeds: Mapping[str, int] = S.MARKET_FEEDS) -> DataFrame:
    """Market code of every staged sale."""
    return S.tag_market(_t(spark, base_dir).staged_transactions, feeds).select(
        "row_id", "datafeed_id", "product_id", "mkt_cd")


def masked_relabelled_sales(spark: SparkSession, base_dir: str, masked_feeds: Iterable[int] = S.MASKED_FEEDS,
                            feed_labels: Mapping[int, str] | None = None) -> DataFrame:
    """Staged sales with protected source ids hidden and display feed labels."""
    return S.mask_and_relabel(_t(spark, base_dir).staged_transactions, masked_feeds, feed_labels).select(
        "row_id", "datafeed_id", "source_transaction_id", "feed_label")


def product_key_padding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Padded form of every product key seen in the product master or the legacy feed."""
    t = _t(spark, base_dir)
    w = pad_width(t.products, "product_key")
    keys = (t.products.select(F.col("product_key").alias("key_value"))
            .union(t.ddd_outlet_sales.select(F.col("product_group").alias("key_value"))).distinct())
    return keys.select("key_value", pad_key("key_value", w).alias("padded_key"), w.cast("int").alias("pad_width"))


def ndc_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """11-digit form of every drug code in the product master or the indication feed."""
    t = _t(spark, base_dir)
    codes = (t.products.select("ndc", F.lit(1).alias("p"), F.lit(0).alias("i"))
             .union(t.ddd_indication_sales.select("ndc", F.lit(0), F.lit(1))))
    return (codes.groupBy("ndc").agg(F.max("p").alias("p"), F.max("i").alias("i"))
            .select("ndc", ndc11("ndc").alias("ndc11"),
                    F.when((F.col("p") == 1) & (F.col("i") == 1), "both")
                    .when(F.col("p") == 1, "products").otherwise("indication").alias("source")))


def market_products(spark: SparkSession, base_dir: str, brands: Sequence[str] = S.MARKET_BRANDS) -> DataFrame:
    """Distinct products of the market brands with padded keys."""
    return S.market_products(_t(spark, base_dir).products, brands)


def outlet_resolution(spark: SparkSession, base_dir: str, crosswalk_feed: int = S.LEGACY_CROSSWALK_FEED) -> DataFrame:
    """Legacy outlet numbers resolved to outlet entities."""
    t = _t(spark, base_dir)
    return S.resolve_legacy_outlets(t.ddd_outlet_sales, t.outlet_ids, crosswalk_feed)


def parent_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each outlet rolled one level up to a known parent organisation."""
    t = _t(spark, base_dir)
    return S.parent_rollup(t.outlet_ids, t.hco_hierarchy, t.hco_master)


def split_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confidence level of each indication split methodology."""
    ind = _t(spark, base_dir).ddd_indication_sales
    return (ind.groupBy("split_methodology").agg(F.count(F.lit(1)).alias("rows"))
            .select("split_methodology",
                    classify_by_pattern("split_methodology", SPLIT_CONFIDENCE_RULES).alias("confidence"), "rows"))


def legacy_feed(spark: SparkSession, base_dir: str, feed: int = S.LEGACY_FEED) -> DataFrame:
    """Legacy weekly DDD rows resolved to products, outlets and parents."""
    return _legacy(_t(spark, base_dir), feed).select(
        "import_row_id", "product_id", "product_key", "transaction_date", "qty", "entity_id", "mkt_cd",
        "org_type_desc", "outlet_subcat_code")


def exclusion_scores(spark: SparkSession, base_dir: str, excluded_product: int = S.EXCLUDED_PRODUCT,
                     included_subcats: Iterable[tuple[str, str]] = S.INCLUDED_SUBCATS,
                     account_inclusion: Mapping[str, str] = S.ACCOUNT_INCLUSION) -> DataFrame:
    """Exclusion score of each legacy feed row."""
    return S.exclusion_score(_legacy(_t(spark, base_dir)), excluded_product, included_subcats,
                             account_inclusion).select(
        "import_row_id", "product_id", "entity_id", "mkt_cd", "outlet_subcat_code", "org_type_desc",
        "is_excluded")


def organization_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organisation, parent and grandparent of each staged sale."""
    t = _t(spark, base_dir)
    return S.resolve_organization(t.staged_transactions, t.hco_hierarchy, t.hco_master).select(
        "row_id", "entity_id", "entity_type_id", "organization_id", "parent_org_id", "grandparent_org_id")


def indication_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly DDD indication units resolved to EC products and parents, as fact rows."""
    return S.conform(_indication(_t(spark, base_dir)), {**S.DDD_CONSTANTS, "datafeed_id": S.INDICATION_FEED,
                                                        "is_excluded": 1})


def conformed_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged sales and the three DDD branches on one 26-column schema."""
    t = _t(spark, base_dir)
    return S.conform_feeds(t.staged_transactions, _indication(t), S.exclusion_score(_legacy(t)), competitor_rows(t))


def enriched_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed staged sales with product attributes, the names of their codes and prescriber details."""
    t = _t(spark, base_dir)
    fact = S.enrich(S.conform(S.tag_market(t.staged_transactions)), t.products)
    return S.name_dimensions(fact, t.lookups, t.prescribers)


def build_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales fact: conformed feeds, product enrichment, organisations, masking."""
    t = _t(spark, base_dir)
    fact = S.resolve_organization(S.enrich(conformed_feeds(spark, base_dir), t.products), t.hco_hierarchy, t.hco_master)
    return S.mask_and_relabel(S.name_dimensions(fact, t.lookups, t.prescribers))


def sales_fact(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Full refresh of the sales fact table; the run is logged and the new version returned."""
    return run_refresh(spark, "sales_fact", lambda: build_sales_fact(spark, base_dir), table_dir)


def market_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly staged quantity per market and its share of the month."""
    s = S.tag_market(_t(spark, base_dir).staged_transactions)
    m = (s.groupBy(F.trunc("transaction_date", "month").alias("month_start"), "mkt_cd")
         .agg(F.sum("qty").cast(T.DecimalType(38, 2)).alias("qty"), F.count(F.lit(1)).alias("rows")))
    month_total = F.sum("qty").over(Window.partitionBy("month_start"))
    return m.withColumn("share", F.when(month_total != 0, F.col("qty").cast("double") / month_total.cast("double")))


def top_outlets_by_units(spark: SparkSession, base_dir: str, feed: int = S.LEGACY_FEED, k: int = 10) -> DataFrame:
    """The k legacy outlets with the most units per month (ties by outlet number).

    The rank filter lets Spark apply a per-partition group limit before the
    shuffle, so only k candidates per month and map task are exchanged.
    """
    rows = _t(spark, base_dir).ddd_outlet_sales.filter(
        (F.col("datafeed_id") == feed) & F.col("transaction_date").isNotNull())
    units = (rows.groupBy(F.trunc("transaction_date", "month").alias("month_start"), "outlet_number")
             .agg(F.sum(decimal_text("qty", 24, 3)).cast(T.DecimalType(38, 3)).alias("units")))
    w = Window.partitionBy("month_start").orderBy(F.col("units").desc_nulls_last(), "outlet_number")
    return (units.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("month_start", "rank", "outlet_number", "units"))


def crosswalk_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """External outlet ids mapped to more than one entity within a feed."""
    o = _t(spark, base_dir).outlet_ids
    return (o.groupBy("tps_datafeed_id", "data_provider_unique_identifier")
            .agg(F.countDistinct("tps_entity_id").alias("entities"),
                 F.min("tps_entity_id").alias("min_entity_id"), F.max("tps_entity_id").alias("max_entity_id"))
            .filter(F.col("entities") > 1))


# ---------------------------------------------------------------- oracle SQL

PAD_CTE = """
w AS (SELECT CAST(max(length(rtrim(product_key))) AS INTEGER) AS w FROM products)
"""

TAGGED_STAGED_SALES_SQL = """
SELECT row_id, datafeed_id, product_id,
       CASE datafeed_id WHEN 4301 THEN 'MM' WHEN 4302 THEN 'EC' WHEN 4303 THEN 'OC'
            WHEN 4304 THEN CASE WHEN product_id = 6300 THEN 'EC' ELSE 'MM' END END AS mkt_cd
FROM staged_transactions
"""

MASKED_RELABELLED_SALES_SQL = """
SELECT row_id, datafeed_id, CASE WHEN datafeed_id IN (3003) THEN NULL ELSE source_transaction_id END
         AS source_transaction_id, CAST(datafeed_id AS VARCHAR) AS feed_label
FROM staged_transactions
"""

PRODUCT_KEY_PADDING_SQL = "WITH" + PAD_CTE + """
SELECT k AS key_value, CASE WHEN length(k) <= w.w THEN lpad(k, w.w, '0') END AS padded_key,
       CAST(w.w AS INTEGER) AS pad_width
FROM (SELECT product_key AS k FROM products UNION SELECT product_group FROM ddd_outlet_sales) keys, w
"""

NDC_NORMALIZATION_SQL = """
SELECT ndc, right('0000000000' || replace(ndc, '-', ''), 11) AS ndc11,
       CASE WHEN bool_or(src = 'p') AND bool_or(src = 'i') THEN 'both'
            WHEN bool_or(src = 'p') THEN 'products' ELSE 'indication' END AS source
FROM (SELECT ndc, 'p' AS src FROM products UNION ALL SELECT ndc, 'i' FROM ddd_indication_sales)
GROUP BY ndc
"""

MARKET_PRODUCTS_SQL = "WITH" + PAD_CTE + """
SELECT DISTINCT product_id, CASE WHEN length(product_key) <= w.w THEN lpad(product_key, w.w, '0') END AS padded_key,
       mkt_cd, ddd_factor
FROM products, w WHERE upper(trim(brand)) IN ('TENAVIO', 'VELANTRA', 'BRIVANTA')
"""

OUTLET_KEY_CTE = """
xw AS (SELECT DISTINCT data_provider_unique_identifier AS k, tps_entity_id AS entity_id
       FROM outlet_ids WHERE tps_datafeed_id = 5011),
lk AS (SELECT *, CASE WHEN upper(ins_number) LIKE 'NS%' THEN outlet_number || '^I' || ins_number
                      ELSE outlet_number END AS crosswalk_key FROM ddd_outlet_sales)
"""

OUTLET_RESOLUTION_SQL = "WITH" + OUTLET_KEY_CTE + """
SELECT lk.import_row_id, lk.crosswalk_key, xw.entity_id FROM lk JOIN xw ON xw.k = lk.crosswalk_key
"""

ROLLUP_CTE = """
roll AS (
  SELECT o.outlet_entity_id, e.parent_hco_id,
         CASE WHEN m.tps_entity_id IS NOT NULL THEN e.parent_hco_id ELSE o.outlet_entity_id END AS rollup_entity_id,
         m.org_type_desc
  FROM (SELECT DISTINCT tps_entity_id AS outlet_entity_id FROM outlet_ids) o
  LEFT JOIN (SELECT DISTINCT child_hco_id, parent_hco_id FROM hco_hierarchy
             WHERE upper(trim(child_org_type)) = 'OUTLET') e ON e.child_hco_id = o.outlet_entity_id
  LEFT JOIN hco_master m ON m.tps_entity_id = e.parent_hco_id)
"""

PARENT_ROLLUP_SQL = "WITH" + ROLLUP_CTE + "SELECT * FROM roll"

SPLIT_CONFIDENCE_SQL = """
SELECT split_methodology,
       CASE WHEN split_methodology ILIKE '%RX%MATCH%OUTLET%' OR split_methodology ILIKE '%MATCH%ORG%' THEN 'High'
            WHEN split_methodology ILIKE '%RX%MATCH%AFF%HCP%' OR split_methodology ILIKE '%RX%MATCH%AFF%PARENT%' THEN 'Medium'
            WHEN split_methodology ILIKE '%GEOGRAPHIC%' THEN 'Low' END AS confidence,
       count(*) AS rows
FROM ddd_indication_sales GROUP BY split_methodology
"""

LEGACY_CTE = "WITH" + PAD_CTE + "," + OUTLET_KEY_CTE + "," + ROLLUP_CTE + """,
leg AS (
  SELECT lk.import_row_id, p.product_id, p.product_key, lk.transaction_date,
         CAST(CAST(trim(lk.qty) AS DECIMAL(24, 6)) * coalesce(p.ddd_factor, 1) AS DECIMAL(38, 8)) AS qty,
         r.rollup_entity_id AS entity_id, p.mkt_cd, r.org_type_desc, lk.outlet_subcat_code
  FROM lk, w
  JOIN products p ON (p.mkt_cd = 'OC' OR p.mkt_cd IS NULL)
   AND CASE WHEN length(p.product_key) <= w.w THEN lpad(p.product_key, w.w, '0') END
     = CASE WHEN length(lk.product_group) <= w.w THEN lpad(lk.product_group, w.w, '0') END
  JOIN xw ON xw.k = lk.crosswalk_key
  JOIN roll r ON r.outlet_entity_id = xw.entity_id
  WHERE lk.datafeed_id = 30140 AND lk.transaction_date IS NOT NULL)
"""

LEGACY_FEED_SQL = LEGACY_CTE + "SELECT * FROM leg"

SCORED_LEGACY_CTE = LEGACY_CTE + """,
scored AS (
  SELECT leg.*,
         CAST((CASE WHEN product_id IS NULL OR product_id = 1840 THEN 1 ELSE 0 END)
            + (CASE WHEN (outlet_subcat_code, mkt_cd) IN (('CLIN', 'OC'), ('HOSP', 'OC'), ('LTC', 'OC'),
                                                          ('RETL', 'OC'), ('MAIL', 'OC'))
                     AND coalesce(CASE org_type_desc WHEN 'Academic Center' THEN 'Y' WHEN 'Clinic' THEN 'Y'
                                     WHEN 'Group Practice' THEN 'Y' WHEN 'Hospital' THEN 'Y' WHEN 'IDN' THEN 'Y'
                                     WHEN 'Pharmacy' THEN 'N' END, 'Y') = 'Y'
                    THEN 0 ELSE 1 END) AS INTEGER) AS is_excluded
  FROM leg)
"""

EXCLUSION_SCORES_SQL = SCORED_LEGACY_CTE + """
SELECT import_row_id, product_id, entity_id, mkt_cd, outlet_subcat_code, org_type_desc, is_excluded FROM scored
"""

ORGANIZATION_RESOLUTION_SQL = """
WITH aff AS (
  SELECT DISTINCT child_hco_id, parent_hco_id FROM hco_hierarchy
  WHERE upper(trim(child_org_type)) = 'HCP' AND upper(trim(is_primary)) = 'Y'),
o AS (
  SELECT s.row_id, s.entity_id, s.entity_type_id, s.entity_id AS organization_id FROM staged_transactions s
  WHERE s.entity_type_id IS NULL OR s.entity_type_id = 2
  UNION ALL
  SELECT s.row_id, s.entity_id, s.entity_type_id, a.parent_hco_id FROM staged_transactions s
  LEFT JOIN aff a ON a.child_hco_id = s.entity_id WHERE s.entity_type_id = 1
  UNION ALL
  SELECT s.row_id, s.entity_id, s.entity_type_id, NULL FROM staged_transactions s
  WHERE s.entity_type_id NOT IN (1, 2))
SELECT o.row_id, o.entity_id, o.entity_type_id, o.organization_id, m.parent_org_id, m.grandparent_org_id
FROM o LEFT JOIN hco_master m ON m.tps_entity_id = o.organization_id
"""

MARKET_SHARE_BY_MONTH_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
         CASE datafeed_id WHEN 4301 THEN 'MM' WHEN 4302 THEN 'EC' WHEN 4303 THEN 'OC'
              WHEN 4304 THEN CASE WHEN product_id = 6300 THEN 'EC' ELSE 'MM' END END AS mkt_cd, qty
  FROM staged_transactions),
m AS (SELECT month_start, mkt_cd, CAST(sum(qty) AS DECIMAL(38, 2)) AS qty, count(*) AS rows
      FROM t GROUP BY 1, 2)
SELECT month_start, mkt_cd, qty, rows,
       CASE WHEN sum(qty) OVER (PARTITION BY month_start) <> 0
            THEN CAST(qty AS DOUBLE) / CAST(sum(qty) OVER (PARTITION BY month_start) AS DOUBLE) END AS share
FROM m
"""

TOP_OUTLETS_BY_UNITS_SQL = """
WITH u AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, outlet_number,
         CAST(sum(TRY_CAST(trim(qty) AS DECIMAL(24, 3))) AS DECIMAL(38, 3)) AS units
  FROM ddd_outlet_sales WHERE datafeed_id = 30140 AND transaction_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY units DESC NULLS LAST,
                                         outlet_number) AS INTEGER) AS rank FROM u)
SELECT month_start, rank, outlet_number, units FROM r WHERE rank <= 10
"""

CROSSWALK_CONFLICTS_SQL = """
SELECT tps_datafeed_id, data_provider_unique_identifier, count(DISTINCT tps_entity_id) AS entities,
       min(tps_entity_id) AS min_entity_id, max(tps_entity_id) AS max_entity_id
FROM outlet_ids GROUP BY 1, 2 HAVING count(DISTINCT tps_entity_id) > 1
"""


def ultimate_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top organisation of each organisation, with walk depth and a cycle flag."""
    return H.ultimate_parent(_t(spark, base_dir).hco_master)


ULTIMATE_PARENT_SQL = """
WITH RECURSIVE m AS (SELECT tps_entity_id AS id, parent_org_id AS p FROM hco_master),
walk(id, cur, depth, path) AS (
  SELECT id, id, 0, [id] FROM m
  UNION ALL
  SELECT w.id, n.id, w.depth + 1, list_append(w.path, n.id)
  FROM walk w JOIN m c ON c.id = w.cur JOIN m n ON n.id = c.p
  WHERE NOT list_contains(w.path, n.id)),
fin AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth DESC) = 1)
SELECT f.id AS tps_entity_id, f.cur AS ultimate_parent_id, CAST(f.depth AS INTEGER) AS depth,
       CAST(CASE WHEN n.id IS NOT NULL AND list_contains(f.path, n.id) THEN 1 ELSE 0 END AS INTEGER) AS cycle
FROM fin f JOIN m c ON c.id = f.cur LEFT JOIN m n ON n.id = c.p
"""

INDICATION_FEED_SQL = "WITH" + ROLLUP_CTE + """,
prods AS (
  SELECT right('0000000000' || replace(ndc, '-', ''), 11) AS n11, product_id, product_key, mkt_cd, ddd_factor,
         patient_equivalence_factor
  FROM products WHERE mkt_cd = 'EC' AND upper(trim(inclusion_ind)) = 'Y'),
xw AS (SELECT DISTINCT data_provider_unique_identifier AS k, tps_entity_id AS entity_id
       FROM outlet_ids WHERE tps_datafeed_id = 5013),
r AS (
  SELECT p.product_id, p.product_key, p.n11 AS ndc,
         last_day(strptime(a.month_id || '01', '%Y%m%d'))::DATE AS transaction_date,
         ro.rollup_entity_id AS entity_id, ro.outlet_entity_id, p.mkt_cd, ro.org_type_desc,
         a.indication AS ddd_indication, a.indication_perc, a.subcat AS outlet_subcat_code, a.split_methodology,
         CASE WHEN a.split_methodology ILIKE '%RX%MATCH%OUTLET%' OR a.split_methodology ILIKE '%MATCH%ORG%' THEN 'High'
              WHEN a.split_methodology ILIKE '%RX%MATCH%AFF%HCP%'
                OR a.split_methodology ILIKE '%RX%MATCH%AFF%PARENT%' THEN 'Medium'
              WHEN a.split_methodology ILIKE '%GEOGRAPHIC%' THEN 'Low' END AS confidence_level,
         coalesce(p.ddd_factor, CAST(1 AS DECIMAL(12, 4))) AS ddd_factor, p.patient_equivalence_factor,
         CAST(CAST(trim(a.ddd_p_units) AS DECIMAL(18, 4)) * CAST(trim(a.indication_perc) AS DECIMAL(12, 4))
              AS DECIMAL(24, 8)) * coalesce(p.ddd_factor, CAST(1 AS DECIMAL(12, 4))) AS q
  FROM ddd_indication_sales a
  JOIN prods p ON p.n11 = right('0000000000' || replace(a.ndc, '-', ''), 11)
  JOIN xw ON xw.k = a.outlet_id
  JOIN roll ro ON ro.outlet_entity_id = xw.entity_id),
g AS (
  SELECT product_id, product_key, ndc, transaction_date, entity_id, outlet_entity_id, mkt_cd, org_type_desc,
         ddd_indication, indication_perc, outlet_subcat_code, split_methodology, confidence_level, ddd_factor,
         patient_equivalence_factor,
         CAST(sum(q) AS DECIMAL(38, 8)) AS qty,
         CAST(sum(CAST(q AS DECIMAL(25, 12)) * coalesce(patient_equivalence_factor, CAST(1 AS DECIMAL(12, 4))))
              AS DECIMAL(12, 4)) AS dose_units
  FROM r GROUP BY ALL)
SELECT CAST(NULL AS BIGINT) AS row_id, '-1' AS source_transaction_id, 4302 AS datafeed_id, product_id,
       1 AS measure_id, transaction_date, qty, 0 AS is_new_patient, 0 AS is_new_fill, entity_id,
       2 AS entity_type_id, CAST(NULL AS BIGINT) AS payer_id, CAST(NULL AS INTEGER) AS program_id,
       1 AS is_excluded, ddd_indication, 3 AS channel_id, product_key, ndc, ddd_factor, patient_equivalence_factor,
       dose_units, confidence_level, split_methodology, mkt_cd, org_type_desc, outlet_subcat_code
FROM g
"""


def parent_org_units_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy DDD units per parent organisation and month, all and included, with the
    organisation's share of the month's included units."""
    t = _t(spark, base_dir)
    scored = S.exclusion_score(_legacy(t))
    per = (scored.groupBy(F.trunc("transaction_date", "month").alias("month_start"), "entity_id", "org_type_desc")
           .agg(F.sum("qty").alias("units"),
                F.sum(F.when(F.col("is_excluded") == 0, F.col("qty"))).alias("included_units"),
                F.count(F.lit(1)).alias("rows")))
    totals = per.groupBy(F.col("month_start").alias("_month")).agg(F.sum("included_units").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("included_units").cast("double") / F.col("_total").cast("double"))
    return (per.join(totals, F.col("month_start").eqNullSafe(F.col("_month")))
            .withColumn("included_share", share).drop("_month", "_total"))


PARENT_ORG_UNITS_BY_MONTH_SQL = SCORED_LEGACY_CTE + """,
per AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, entity_id, org_type_desc,
         sum(qty) AS units, sum(CASE WHEN is_excluded = 0 THEN qty END) AS included_units, count(*) AS rows
  FROM scored GROUP BY 1, 2, 3)
SELECT month_start, entity_id, org_type_desc, units, included_units, rows,
       CASE WHEN sum(included_units) OVER (PARTITION BY month_start) <> 0
            THEN CAST(included_units AS DOUBLE) / CAST(sum(included_units) OVER (PARTITION BY month_start) AS DOUBLE)
       END AS included_share
FROM per
"""


ENRICHED_FACT_SQL = """
WITH s AS (
  SELECT *, CASE datafeed_id WHEN 4301 THEN 'MM' WHEN 4302 THEN 'EC' WHEN 4303 THEN 'OC'
                 WHEN 4304 THEN CASE WHEN product_id = 6300 THEN 'EC' ELSE 'MM' END END AS mkt
  FROM staged_transactions),
names AS (SELECT product_id AS pid, min(product_name) AS product_name, min(brand) AS brand_name
          FROM products GROUP BY product_id),
attrs AS (SELECT product_id AS aid, coalesce(mkt_cd, '') AS amkt, min(inclusion_ind) AS inclusion_ind, min(pack_size) AS pack_size
          FROM products GROUP BY product_id, coalesce(mkt_cd, ''))
SELECT s.row_id, s.source_transaction_id, s.datafeed_id, n.pid AS product_id,
       CASE WHEN EXISTS (SELECT 1 FROM lookups l WHERE l.lookup_key = 'measure:' || s.measure_id) THEN s.measure_id END AS measure_id, s.transaction_date,
       CAST(s.qty AS DECIMAL(38, 8)) AS qty, s.is_new_patient, s.is_new_fill, s.entity_id, s.entity_type_id,
       s.payer_id, s.program_id, s.is_excluded, s.ddd_indication,
       CASE WHEN EXISTS (SELECT 1 FROM lookups l WHERE l.lookup_key = 'channel:' || s.channel_id) THEN s.channel_id END AS channel_id, s.product_key, s.ndc,
       s.ddd_factor, s.patient_equivalence_factor, s.dose_units, s.confidence_level, s.split_methodology,
       s.mkt AS mkt_cd, CAST(NULL AS VARCHAR) AS org_type_desc, CAST(NULL AS VARCHAR) AS outlet_subcat_code,
       n.product_name, n.brand_name, a.inclusion_ind, a.pack_size,
       (SELECT min(name) FROM lookups WHERE lookup_key = 'channel:' || s.channel_id) AS channel_name,
       (SELECT min(name) FROM lookups WHERE lookup_key = 'measure:' || s.measure_id) AS measure_name,
       (SELECT min(name) FROM lookups WHERE lookup_key = 'program:' || s.program_id) AS program_name,
       (SELECT min(code) FROM lookups WHERE lookup_key = 'program:' || s.program_id) AS program_code,
       (SELECT min(name) FROM lookups WHERE lookup_key = 'import_feed:' || s.datafeed_id) AS feed_name,
       CASE WHEN s.entity_type_id = 1 THEN s.entity_id END AS prescriber_id, p.customer_id AS prescriber_customer_id,
       p.restricted AS is_restricted_prescriber
FROM s LEFT JOIN names n ON n.pid = s.product_id
LEFT JOIN attrs a ON a.aid = s.product_id AND a.amkt = coalesce(s.mkt, '')
LEFT JOIN (SELECT prescriber_id AS id, min(customer_id) AS customer_id, max(coalesce(upper(trim(is_restricted)), 'N')) AS restricted
           FROM prescribers GROUP BY prescriber_id) p ON s.entity_type_id = 1 AND p.id = s.entity_id
"""


CONFORMED_FEEDS_SQL = """
SELECT * FROM (
  SELECT row_id, source_transaction_id, datafeed_id, product_id, measure_id, transaction_date,
         CAST(qty AS DECIMAL(38, 8)) AS qty, is_new_patient, is_new_fill, entity_id, entity_type_id, payer_id,
         program_id, is_excluded, ddd_indication, channel_id, product_key, ndc, ddd_factor,
         patient_equivalence_factor, dose_units, confidence_level, split_methodology,
         CASE datafeed_id WHEN 4301 THEN 'MM' WHEN 4302 THEN 'EC' WHEN 4303 THEN 'OC'
              WHEN 4304 THEN CASE WHEN product_id = 6300 THEN 'EC' ELSE 'MM' END END AS mkt_cd,
         CAST(NULL AS VARCHAR) AS org_type_desc, CAST(NULL AS VARCHAR) AS outlet_subcat_code
  FROM staged_transactions)
UNION ALL
SELECT * FROM (""" + INDICATION_FEED_SQL + """)
UNION ALL
SELECT * FROM (""" + COMPETITOR_FACTORED_FEED_SQL + """)
UNION ALL
SELECT * FROM (""" + SCORED_LEGACY_CTE + """
  SELECT CAST(row_number() OVER (ORDER BY transaction_date NULLS FIRST, import_row_id NULLS FIRST,
                                 entity_id NULLS FIRST, product_id NULLS FIRST, mkt_cd NULLS FIRST,
                                 product_key NULLS FIRST, org_type_desc NULLS FIRST) AS BIGINT) AS row_id,
         '-1' AS source_transaction_id, 30140 AS datafeed_id, product_id, 1 AS measure_id, transaction_date, qty,
         0 AS is_new_patient, 0 AS is_new_fill, entity_id, 2 AS entity_type_id, CAST(NULL AS BIGINT) AS payer_id,
         CAST(NULL AS INTEGER) AS program_id, is_excluded, CAST(NULL AS VARCHAR) AS ddd_indication,
         3 AS channel_id, product_key, CAST(NULL AS VARCHAR) AS ndc, CAST(NULL AS DECIMAL(12, 4)) AS ddd_factor,
         CAST(NULL AS DECIMAL(12, 4)) AS patient_equivalence_factor, CAST(NULL AS DECIMAL(12, 4)) AS dose_units,
         CAST(NULL AS VARCHAR) AS confidence_level, CAST(NULL AS VARCHAR) AS split_methodology, mkt_cd,
         org_type_desc, outlet_subcat_code
  FROM scored)
"""
