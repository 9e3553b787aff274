"""Feed jobs: looking feeds up in their registries, and the competitor outlet feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxloom.functions.codes import norm_code
from rxloom.functions.keys import ndc11, outlet_crosswalk_key, pad_key, pad_width
from rxloom.functions.numbers import decimal_text
from rxloom.operators import sales as S
from rxloom.sources.tables import Tables

# Import feeds looked up by the last part of their table's name.
IMPORT_TABLES = {"weekly_feed": "ddd_outlet_weekly", "weekly_feed_c": "ddd_outlet_weekly_c",
                 "competitor_feed": "competitor_outlet_sales", "ec_feed": "ddd_by_indication_ec",
                 "oc_feed": "ddd_by_indication_oc", "all_admins_feed": "all_admins"}

# Outlet crosswalk feeds looked up by their table's full name.
OUTLET_TABLES = {"weekly_outlets": "raw.ddd_outlet_weekly", "competitor_outlets": "raw.competitor_outlet_sales",
                 "indication_outlets": "raw.ddd_by_indication_ec"}


def _code_list(lookups: DataFrame, listed: str) -> DataFrame:
    """One list of the lookups table: (id, code, name), one row per id."""
    entries = lookups.where(F.col("lookup_key").startswith(f"{listed}:"))
    return entries.groupBy(F.substring_index("lookup_key", ":", -1).alias("id")).agg(
        F.min("code").alias("code"), F.min("name").alias("name"))


def _registry(lookups: DataFrame, listed: str) -> DataFrame:
    return _code_list(lookups, listed).select(F.col("id").try_cast("int").alias("feed_id"),
                                              F.col("code").alias("table_name"))


def feed_id_lookup(spark: SparkSession, base_dir: str, import_tables: Mapping[str, str] = IMPORT_TABLES,
                   outlet_tables: Mapping[str, str] = OUTLET_TABLES) -> DataFrame:
    """Feed ids of the wanted tables: import feeds by the last part of the name, outlet feeds by the full name."""
    lookups = Tables(spark, base_dir).lookups
    return S.resolve_feeds(_registry(lookups, "import_feed"), import_tables, by_last_part=True).unionByName(
        S.resolve_feeds(_registry(lookups, "outlet_feed"), outlet_tables))


def _competitor_extract(t: Tables) -> DataFrame:
    groups = _code_list(t.lookups, "subcategory").select(F.col("id").alias("subcat_code"),
                                                         F.col("name").alias("subcat_group"))
    return S.competitor_extract(t.competitor_outlet_sales, t.outlet_details, groups)


def competitor_rows(t: Tables) -> DataFrame:
    """The competitor outlet feed as fact rows."""
    return S.factored_feed(_competitor_extract(t), S.market_products(t.products), t.products, t.outlet_ids,
                           t.hco_hierarchy, t.hco_master, S.COMPETITOR_CROSSWALK_FEED, S.COMPETITOR_FEED)


def competitor_sales_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Competitor outlet lines that name a period, with their outlet's details and subcategory group."""
    return _competitor_extract(Tables(spark, base_dir))


def competitor_factored_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Competitor units as fact rows: packs times factor, summed per product, period and organisation."""
    return competitor_rows(Tables(spark, base_dir))


FEED_ID_LOOKUP_SQL = """
WITH wanted(alias, listed, name) AS (
  VALUES ('weekly_feed', 'import_feed', 'ddd_outlet_weekly'), ('weekly_feed_c', 'import_feed', 'ddd_outlet_weekly_c'),
         ('competitor_feed', 'import_feed', 'competitor_outlet_sales'),
         ('ec_feed', 'import_feed', 'ddd_by_indication_ec'), ('oc_feed', 'import_feed', 'ddd_by_indication_oc'),
         ('all_admins_feed', 'import_feed', 'all_admins'),
         ('weekly_outlets', 'outlet_feed', 'raw.ddd_outlet_weekly'),
         ('competitor_outlets', 'outlet_feed', 'raw.competitor_outlet_sales'),
         ('indication_outlets', 'outlet_feed', 'raw.ddd_by_indication_ec'))
SELECT DISTINCT w.alias, TRY_CAST(split_part(l.lookup_key, ':', 2) AS INTEGER) AS feed_id
FROM wanted w JOIN lookups l
  ON split_part(l.lookup_key, ':', 1) = w.listed
 AND w.name = CASE w.listed WHEN 'import_feed' THEN split_part(l.code, '.', -1) ELSE l.code END
"""

def _in(rows: DataFrame, key: Column, known: DataFrame, name: str) -> DataFrame:
    """Adds the flag ``name``: whether ``key`` is among the values of the one column of ``known``."""
    held = known.toDF("_known").distinct().withColumn(name, F.lit(True))
    return rows.join(held, key == F.col("_known"), "left").drop("_known").withColumn(name, F.col(name).isNotNull())


def sales_feed_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and units of the outlet feeds by what keeps them out of the sales fact, or 'kept'.

    Rows are summed up by the keys that decide before those are looked up, so a
    busy outlet is looked up once per product.
    """
    t = Tables(spark, base_dir)
    width = pad_width(t.products, "product_key")

    def summed(table: DataFrame, keys: list, units: Column) -> DataFrame:
        return table.groupBy(*keys).agg(F.count("*").alias("feed_rows"),
                                        F.sum(F.coalesce(units, F.lit(0)).cast("decimal(30,6)")).alias("units"))

    def outcome(rows: DataFrame, *losses: tuple[str, Column]) -> DataFrame:
        label = F.lit("kept")
        for name, lost in reversed(losses):
            label = F.when(lost, F.lit(name)).otherwise(label)
        return rows.select("datafeed_id", label.alias("outcome"), "feed_rows", "units")

    def outlets(feed: int) -> DataFrame:
        return S.crosswalk(t.outlet_ids, feed).select("crosswalk_key")

    legacy = summed(t.ddd_outlet_sales, ["datafeed_id", F.col("transaction_date").isNull().alias("undated"), "product_group",
                                         outlet_crosswalk_key("outlet_number", "ins_number").alias("outlet")], decimal_text("qty", 38, 6))
    sold = t.products.where("mkt_cd = 'OC' or mkt_cd is null").select(pad_key("product_key", width))
    legacy = _in(_in(legacy, pad_key("product_group", width), sold, "product"), F.col("outlet"), outlets(S.LEGACY_CROSSWALK_FEED), "known")
    legacy = outcome(legacy, ("feed not loaded", F.col("datafeed_id") != S.LEGACY_FEED), ("no date", F.col("undated")),
                     ("no product", ~F.col("product")), ("no outlet", ~F.col("known")))

    undated = F.coalesce(F.trim("period"), F.lit("")) == ""
    rival = summed(t.competitor_outlet_sales, [F.lit(S.COMPETITOR_FEED).alias("datafeed_id"), undated.alias("undated"), "account_id",
                                               "subcategory", ndc11("ndc").alias("code")], decimal_text("pack_units", 38, 6))
    market = S.market_products(t.products).where(F.coalesce("mkt_cd", F.lit(S.COMPETITOR_MARKET)) == S.COMPETITOR_MARKET)
    codes = t.products.select(ndc11("ndc").alias("code"), pad_key("product_key", width).alias("padded_key"))
    rival = _in(rival, F.col("account_id"), t.outlet_details.select("outlet_number"), "details")
    rival = _in(rival, F.concat(F.lit("subcategory:"), "subcategory"), t.lookups.select("lookup_key"), "group")
    rival = _in(rival, F.col("code"), codes.join(market, "padded_key").select("code"), "product")
    rival = outcome(_in(rival, F.col("account_id"), outlets(S.COMPETITOR_CROSSWALK_FEED), "known"), ("no date", F.col("undated")),
                    ("no details", ~F.col("details")), ("no subcategory", ~F.col("group")),
                    ("no product", ~F.col("product")), ("no outlet", ~F.col("known")))

    split = summed(t.ddd_indication_sales, [F.lit(S.INDICATION_FEED).alias("datafeed_id"), "outlet_id", ndc11("ndc").alias("code")],
                   decimal_text("ddd_p_units", 18, 4) * decimal_text("indication_perc", 12, 4))
    included = t.products.where((F.col("mkt_cd") == "EC") & (norm_code("inclusion_ind") == "Y")).select(ndc11("ndc"))
    split = outcome(_in(_in(split, F.col("code"), included, "product"), F.col("outlet_id"), outlets(S.INDICATION_CROSSWALK_FEED), "known"),
                    ("no product", ~F.col("product")), ("no outlet", ~F.col("known")))

    losses = legacy.union(rival).union(split).groupBy("datafeed_id", "outcome").agg(
        F.sum("feed_rows").alias("feed_rows"), F.sum("units").cast("decimal(38,6)").alias("units"))
    return losses.withColumn("row_share", F.col("feed_rows") / F.sum("feed_rows").over(Window.partitionBy("datafeed_id")))


COMPETITOR_CTE = """
subcats AS (SELECT split_part(lookup_key, ':', 2) AS subcat_code, min(name) AS subcat_group
            FROM lookups WHERE lookup_key LIKE 'subcategory:%' GROUP BY 1),
ext AS (
  SELECT c.*, d.*, s.* FROM competitor_outlet_sales c JOIN outlet_details d ON c.account_id = d.outlet_number
  JOIN subcats s ON c.subcategory = s.subcat_code WHERE trim(c.period) <> '')
"""

COMPETITOR_SALES_EXTRACT_SQL = "WITH" + COMPETITOR_CTE + "SELECT * FROM ext"

COMPETITOR_FACTORED_FEED_SQL = "WITH" + COMPETITOR_CTE + """,
w AS (SELECT CAST(max(length(rtrim(product_key))) AS INTEGER) AS w FROM products),
ref AS (SELECT DISTINCT right('0000000000' || replace(ndc, '-', ''), 11) AS n11,
               CASE WHEN length(product_key) <= w.w THEN lpad(product_key, w.w, '0') END AS padded_key,
               patient_equivalence_factor FROM products, w),
mkt AS (SELECT DISTINCT product_id, CASE WHEN length(product_key) <= w.w THEN lpad(product_key, w.w, '0') END
               AS padded_key, mkt_cd, ddd_factor
        FROM products, w WHERE upper(trim(brand)) IN ('TENAVIO', 'VELANTRA', 'BRIVANTA')
          AND coalesce(mkt_cd, 'MM') = 'MM'),
xw AS (SELECT DISTINCT data_provider_unique_identifier AS k, tps_entity_id AS entity_id
       FROM outlet_ids WHERE tps_datafeed_id = 5012),
roll AS (
  SELECT o.outlet_entity_id,
         CASE WHEN m.tps_entity_id IS NOT NULL THEN e.parent_hco_id ELSE o.outlet_entity_id END AS rollup_entity_id,
         m.org_type_desc
  FROM (SELECT DISTINCT tps_entity_id AS outlet_entity_id FROM outlet_ids) o
  LEFT JOIN (SELECT DISTINCT child_hco_id, parent_hco_id FROM hco_hierarchy
             WHERE upper(trim(child_org_type)) = 'OUTLET') e ON e.child_hco_id = o.outlet_entity_id
  LEFT JOIN hco_master m ON m.tps_entity_id = e.parent_hco_id),
agg AS (
  SELECT mkt.product_id, ext.period, mkt.ddd_factor AS f, r.rollup_entity_id AS entity_id,
         mkt.padded_key AS product_key, ref.n11 AS ndc, ref.patient_equivalence_factor,
         ext.subcategory AS outlet_subcat_code, mkt.mkt_cd, r.org_type_desc,
         CAST(sum(CAST(trim(ext.pack_units) AS DECIMAL(24, 6)) * coalesce(mkt.ddd_factor, 1)) AS DECIMAL(38, 8)) AS qty
  FROM ext JOIN ref ON ref.n11 = right('0000000000' || replace(ext.ndc, '-', ''), 11)
  JOIN mkt ON mkt.padded_key = ref.padded_key
  JOIN xw ON xw.k = ext.account_id
  JOIN roll r ON r.outlet_entity_id = xw.entity_id
  GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY period, product_id NULLS FIRST, entity_id NULLS FIRST, ndc NULLS FIRST,
                               outlet_subcat_code NULLS FIRST, product_key NULLS FIRST, org_type_desc NULLS FIRST,
                               mkt_cd NULLS FIRST, patient_equivalence_factor NULLS FIRST,
                               coalesce(f, 1) NULLS FIRST) AS BIGINT) AS row_id,
       '-1' AS source_transaction_id, 4301 AS datafeed_id, product_id, 1 AS measure_id,
       TRY_STRPTIME(period, '%m%d%Y')::DATE AS transaction_date, qty, 0 AS is_new_patient, 0 AS is_new_fill,
       entity_id, 2 AS entity_type_id, CAST(NULL AS BIGINT) AS payer_id, CAST(NULL AS INTEGER) AS program_id,
       1 AS is_excluded, CAST(NULL AS VARCHAR) AS ddd_indication, 3 AS channel_id, product_key, ndc,
       CAST(coalesce(f, 1) AS DECIMAL(12, 4)) AS ddd_factor, patient_equivalence_factor,
       CAST(NULL AS DECIMAL(12, 4)) AS dose_units, CAST(NULL AS VARCHAR) AS confidence_level,
       CAST(NULL AS VARCHAR) AS split_methodology, mkt_cd, org_type_desc, outlet_subcat_code
FROM agg
"""

SALES_FEED_LOSSES_SQL = """
WITH w AS (SELECT CAST(max(length(rtrim(product_key))) AS INTEGER) AS w FROM products),
p AS (SELECT *, right('0000000000' || replace(ndc, '-', ''), 11) AS n11,
             CASE WHEN length(product_key) <= w.w THEN lpad(product_key, w.w, '0') END AS pk FROM products, w),
rows_ AS (
  SELECT datafeed_id, coalesce(try_cast(trim(qty) AS DECIMAL(38, 6)), 0) AS units,
    CASE WHEN datafeed_id <> 30140 THEN 'feed not loaded' WHEN transaction_date IS NULL THEN 'no date'
         WHEN NOT EXISTS (SELECT 1 FROM p WHERE (mkt_cd = 'OC' OR mkt_cd IS NULL)
              AND pk = CASE WHEN length(a.product_group) <= w.w THEN lpad(a.product_group, w.w, '0') END) THEN 'no product'
         WHEN NOT EXISTS (SELECT 1 FROM outlet_ids o WHERE o.tps_datafeed_id = 5011 AND o.data_provider_unique_identifier =
              CASE WHEN a.ins_number ILIKE 'NS%' THEN a.outlet_number || '^I' || a.ins_number ELSE a.outlet_number END)
              THEN 'no outlet' ELSE 'kept' END AS outcome
  FROM ddd_outlet_sales a, w
  UNION ALL
  SELECT 4301, coalesce(try_cast(trim(pack_units) AS DECIMAL(38, 6)), 0),
    CASE WHEN coalesce(trim(period), '') = '' THEN 'no date'
         WHEN account_id NOT IN (SELECT outlet_number FROM outlet_details) THEN 'no details'
         WHEN 'subcategory:' || subcategory NOT IN (SELECT lookup_key FROM lookups) THEN 'no subcategory'
         WHEN NOT EXISTS (SELECT 1 FROM p JOIN p m ON m.pk = p.pk AND coalesce(m.mkt_cd, 'MM') = 'MM'
                           AND upper(trim(m.brand)) IN ('TENAVIO', 'VELANTRA', 'BRIVANTA')
                          WHERE p.n11 = right('0000000000' || replace(c.ndc, '-', ''), 11)) THEN 'no product'
         WHEN NOT EXISTS (SELECT 1 FROM outlet_ids o WHERE o.tps_datafeed_id = 5012
                           AND o.data_provider_unique_identifier = c.account_id) THEN 'no outlet' ELSE 'kept' END
  FROM competitor_outlet_sales c
  UNION ALL
  SELECT 4302, coalesce(try_cast(trim(ddd_p_units) AS DECIMAL(18, 4)) * try_cast(trim(indication_perc) AS DECIMAL(12, 4)), 0),
    CASE WHEN NOT EXISTS (SELECT 1 FROM p WHERE mkt_cd = 'EC' AND upper(trim(inclusion_ind)) = 'Y'
                           AND n11 = right('0000000000' || replace(i.ndc, '-', ''), 11)) THEN 'no product'
         WHEN NOT EXISTS (SELECT 1 FROM outlet_ids o WHERE o.tps_datafeed_id = 5013
                           AND o.data_provider_unique_identifier = i.outlet_id) THEN 'no outlet' ELSE 'kept' END
  FROM ddd_indication_sales i)
SELECT datafeed_id, outcome, count(*) AS feed_rows, CAST(sum(units) AS DECIMAL(38, 6)) AS units,
       count(*) / sum(count(*)) OVER (PARTITION BY datafeed_id) AS row_share
FROM rows_ GROUP BY 1, 2
"""
