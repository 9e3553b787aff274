"""Jobs that match records across feeds: by the next event, by periods, by patterns, by trees and by names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxloom.functions.codes import canonical_pharmacy
from rxloom.functions.numbers import decimal_text, int_text
from rxloom.operators import journeys as J
from rxloom.operators import matching as M
from rxloom.operators import sales as S
from rxloom.operators.hierarchy import ancestors
from rxloom.plans.patients import STATUS_EVENTS_CTE
from rxloom.sources.sinks import run_refresh
from rxloom.sources.tables import Tables

#: Sequences of statuses, each with a substatus where it matters.
REFERRAL_PATTERNS = {
    "appeal": [("Denied", None), ("Pending", "Appeal")],
    "appeal_won": [("Denied", None), ("Pending", "Appeal"), ("Approved", None), ("Shipped", None)],
    "information_gap": [("Pending", "Missing Information"), ("Approved", None), ("Shipped", None)],
}
#: Sketches of 2**12 registers estimate distinct counts within about 2%.
SKETCH_SIZE = 12


def _inventory_periods(inventory: DataFrame) -> DataFrame:
    """Bottles sold per pharmacy and reported period; lines repeated exactly count once."""
    day = lambda col: F.try_to_date(F.trim(col), "yyyy-MM-dd").alias(col)
    sender = F.nullif(F.regexp_extract("file_name", "^[^_]*_([^_]*)_", 1), F.lit(""))
    return (inventory.distinct().select(canonical_pharmacy(sender).alias("pharmacy"), day("inv_from_date"), day("inv_to_date"),
                                        F.coalesce(int_text("qty_sold"), F.lit(0)).alias("sold"))
            .where("inv_from_date is not null and inv_to_date is not null")
            .groupBy("pharmacy", "inv_from_date", "inv_to_date").agg(F.sum("sold").alias("bottles_sold")))


def dispense_inventory_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bottles sold per inventory period against the shipments of the same days, and shipments outside all periods."""
    t = Tables(spark, base_dir)
    periods = _inventory_periods(t.sp_inventory)
    shipped = (J.prepare_status(t.status_archive).where(J.is_status("Shipped") & F.col("patient_id").isNotNull())
               .select("pharmacy", "patient_id", "status_date").distinct()
               .groupBy("pharmacy", "status_date").agg(F.count("*").alias("shipments")))
    inside = M.within_periods(shipped, periods, ["pharmacy"], "status_date", "inv_from_date", "inv_to_date")
    outside = shipped.join(inside.select("pharmacy", "status_date").distinct(), ["pharmacy", "status_date"], "left_anti")
    key = ["pharmacy", "inv_from_date", "inv_to_date"]
    nothing = F.lit(0).cast("bigint")
    rows = (periods.select(*key, "bottles_sold", nothing.alias("shipments"))
            .union(inside.select(*key, nothing, "shipments"))
            .union(outside.select("pharmacy", F.lit(None).cast("date"), F.lit(None).cast("date"), nothing, "shipments")))
    return (rows.groupBy(*key).agg(F.sum("bottles_sold").alias("bottles_sold"), F.sum("shipments").alias("shipments"))
            .withColumn("difference", F.col("bottles_sold") - F.col("shipments")))


def next_inventory_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each shipment record, the pharmacy's first inventory period that ends on or after it, and the days until then."""
    t = Tables(spark, base_dir)
    shipped = J.prepare_status(t.status_archive).where(J.is_status("Shipped")).select("archive_id", "pharmacy", "status_date")
    found = M.next_match(shipped, _inventory_periods(t.sp_inventory), ["pharmacy"], "status_date", "inv_to_date", ["inv_from_date"])
    return found.select(F.col("archive_id").alias("status_archive_id"), "pharmacy", "status_date",
                        F.col("match.inv_from_date").alias("inv_from_date"), F.col("match.inv_to_date").alias("inv_to_date"),
                        F.datediff("match.inv_to_date", "status_date").alias("days_until_report"))


def transfer_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pharmacy that ships first after each transfer, and the median days until then."""
    events = J.prepare_status(Tables(spark, base_dir).status_archive)
    moves = (events.where(F.col("referral_key").isNotNull() & J.qualified_transfer())
             .groupBy("referral_key", "patient_id", F.col("pharmacy").alias("from_pharmacy"))
             .agg(F.min("status_date").alias("moved")))
    shipped = (events.where(J.is_status("Shipped")).select(
        F.col("patient_id").alias("shipped_to"), F.struct("status_date", "pharmacy").alias("shipment")).distinct())
    # A patient ships at most once a day and pharmacy here, so a transfer meets few rows.
    follows = ((F.col("patient_id") == F.col("shipped_to")) & (F.col("shipment.status_date") >= F.col("moved"))
               & (F.col("shipment.pharmacy") != F.col("from_pharmacy")))
    found = moves.join(shipped, follows, "left").groupBy("referral_key", "patient_id", "from_pharmacy", "moved").agg(
        F.min("shipment").alias("next"))
    return found.groupBy("from_pharmacy", F.col("next.pharmacy").alias("to_pharmacy")).agg(
        F.count("*").alias("transfers"), F.countDistinct("patient_id").alias("patients"),
        F.median(F.datediff("next.status_date", "moved")).alias("median_days"))


def _fits(status: str, substatus: str | None) -> Column:
    return J.is_status(status) & (F.lit(True) if substatus is None else F.col("substatus") == substatus.upper())


def referral_event_patterns(spark: SparkSession, base_dir: str, patterns: Mapping[
        str, Sequence[tuple[str, str | None]]] = REFERRAL_PATTERNS) -> DataFrame:
    """How far every referral follows chosen sequences of statuses, such as a denial, its appeal and the shipment won."""
    events = J.referral_events(Tables(spark, base_dir).status_archive)
    return M.event_patterns(events, "referral_key", "status_date", {
        name: [_fits(*step) for step in steps] for name, steps in patterns.items()})


def monthly_patient_sketches(status: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Records and a mergeable sketch of the distinct patients per pharmacy and month."""
    events = J.prepare_status(status).where("patient_id is not null")
    return events.groupBy("pharmacy", J.month("status_date").alias("month")).agg(
        F.count("*").alias("records"), F.hll_sketch_agg("patient_id", F.lit(sketch_size)).alias("patients"))


def patients_by_month_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and estimated distinct patients of every span of months, per pharmacy and for all (NULL).

    The archive is read once, for the table of monthly sketches; all spans are
    answered by merging those.
    """
    stored = run_refresh(spark, "monthly_patients",
                         lambda: monthly_patient_sketches(Tables(spark, base_dir).status_archive))
    everywhere = stored.groupBy(F.lit(None).cast("string").alias("pharmacy"), "month").agg(
        F.sum("records").alias("records"), F.hll_union_agg("patients").alias("patients"))
    months = stored.union(everywhere)
    starts = months.select(F.col("pharmacy").alias("start_pharmacy"), F.col("month").alias("from_month"))
    spans = months.join(starts, F.col("pharmacy").eqNullSafe(F.col("start_pharmacy")) & (F.col("month") >= F.col("from_month")))
    so_far = Window.partitionBy("pharmacy", "from_month").orderBy("month")
    return spans.select("pharmacy", "from_month", F.col("month").alias("to_month"), F.sum("records").over(so_far).alias("records"),
                        F.hll_sketch_estimate(F.hll_union_agg("patients").over(so_far)).alias("approx_patients"))


def organization_tree_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold to each organisation, and to it together with all organisations below it.

    Sales are summed per buyer first: all sales of one buyer belong to the same organisations.
    """
    t = Tables(spark, base_dir)
    bought = (t.staged_transactions.where("measure_id = 1 and is_excluded = 0").groupBy("entity_id", "entity_type_id")
              .agg(F.sum("qty").alias("qty")))
    owned = S.resolve_organization(bought, t.hco_hierarchy, t.hco_master).where("organization_id is not null").select(
        "entity_id", "entity_type_id", "organization_id", "qty")
    above = ancestors(t.hco_master)
    total = lambda name: F.sum("qty").alias(name)
    own = owned.groupBy(F.col("organization_id").alias("tps_entity_id")).agg(total("own_qty"))
    tree = (owned.join(above, F.col("organization_id") == F.col("id")).drop("organization_id", "id").distinct()
            .groupBy(F.col("ancestor").alias("tps_entity_id")).agg(total("tree_qty")))
    sizes = above.groupBy(F.col("ancestor").alias("tps_entity_id")).agg(F.count("*").alias("tree_organizations"))
    units = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(38,2)").alias(name)
    return (t.hco_master.select("tps_entity_id", "org_name").join(sizes, "tps_entity_id").join(own, "tps_entity_id", "left")
            .join(tree, "tps_entity_id", "left")
            .select("tps_entity_id", "org_name", units("own_qty"), units("tree_qty"), "tree_organizations"))


def outlet_match_candidates(spark: SparkSession, base_dir: str, least: float = 0.5) -> DataFrame:
    """For competitor outlets without an entity, the organisations of their state with the most similar name."""
    t = Tables(spark, base_dir)
    known = t.outlet_ids.where(F.col("tps_datafeed_id") == S.COMPETITOR_CROSSWALK_FEED).select(
        F.col("data_provider_unique_identifier").alias("outlet_number"))
    place, words = F.upper(F.trim("state")).alias("place"), lambda name: F.array_sort(M.words_of_name(name)).alias("words")
    outlets = t.outlet_details.join(known, "outlet_number", "left_anti").select("outlet_number", "outlet_name", place, words("outlet_name"))
    organizations = t.hco_master.select("tps_entity_id", "org_name", place, words("org_name"))
    similar = M.similar_names(outlets, organizations, "place", least)
    found = organizations.withColumnRenamed("words", "right_words").join(similar, ["place", "right_words"]).select(
        "place", F.col("left_words").alias("words"), "tps_entity_id", "org_name", "similarity")
    units = t.competitor_outlet_sales.groupBy(F.col("account_id").alias("outlet_number")).agg(
        F.sum(decimal_text("pack_units", 38, 4)).alias("pack_units"))
    return (outlets.join(found, ["place", "words"], "left").join(units, "outlet_number", "left")
            .select("outlet_number", "outlet_name", "tps_entity_id", "org_name", "similarity",
                    F.coalesce("pack_units", F.lit(0)).cast("decimal(38,4)").alias("pack_units")))


def outlet_system_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    """The health system whose name each outlet's name begins with; the longest such name counts.

    Sites of a system often carry its name: "Glen Heights Infusion Clinic" points to
    "Glen Heights Health System".  ``systems`` is the number of health systems of that
    name; more than one means that the name alone does not tell whose site it is.
    """
    t = Tables(spark, base_dir)
    ending = "(?i) +health system$"
    name = F.trim("org_name")
    systems = (t.hco_master.where(name.rlike(ending)).groupBy(F.upper(F.regexp_replace(name, ending, "")).alias("system_name"))
               .agg(F.count("*").alias("systems"))
               .withColumn("pattern", F.concat(F.regexp_replace("system_name", r"([\\%_])", r"\\$1"), F.lit(" %"))))
    longest = (M.fitting_patterns(t.outlet_details, systems, "outlet_name", "pattern").join(systems, "pattern")
               .groupBy("outlet_name").agg(F.max(F.struct(F.char_length("system_name"), "system_name", "systems")).alias("best")))
    return t.outlet_details.join(longest, "outlet_name", "left").select(
        "outlet_number", "outlet_name", "best.system_name", "best.systems")


# ---------------------------------------------------------------- reference SQL

INVENTORY_PERIODS_CTE = """
per AS (
  SELECT pharmacy, f AS inv_from_date, e AS inv_to_date, CAST(sum(sold) AS BIGINT) AS bottles_sold
  FROM (SELECT CASE WHEN p = 'DIP' THEN 'OPT' ELSE p END AS pharmacy, f, e, sold FROM (
    SELECT upper(trim(nullif(regexp_extract(file_name, '^[^_]*_([^_]*)_', 1), ''))) AS p,
           try_cast(trim(inv_from_date) AS DATE) AS f, try_cast(trim(inv_to_date) AS DATE) AS e,
           coalesce(try_cast(trim(qty_sold) AS BIGINT), 0) AS sold
    FROM (SELECT DISTINCT * FROM sp_inventory)))
  WHERE f IS NOT NULL AND e IS NOT NULL GROUP BY 1, 2, 3)
"""

DISPENSE_INVENTORY_CHECK_SQL = "WITH" + STATUS_EVENTS_CTE + "," + INVENTORY_PERIODS_CTE + """,
ship AS (SELECT DISTINCT pharmacy, patient_id, status_date FROM ev WHERE status = 'SHIPPED' AND patient_id IS NOT NULL),
both_ AS (
  SELECT p.pharmacy, p.inv_from_date, p.inv_to_date, p.bottles_sold,
         (SELECT count(*) FROM ship s WHERE s.pharmacy = p.pharmacy
            AND s.status_date BETWEEN p.inv_from_date AND p.inv_to_date) AS shipments
  FROM per p
  UNION ALL
  SELECT s.pharmacy, NULL, NULL, 0, count(*) FROM ship s
  WHERE NOT EXISTS (SELECT 1 FROM per p WHERE s.pharmacy = p.pharmacy
                      AND s.status_date BETWEEN p.inv_from_date AND p.inv_to_date)
  GROUP BY s.pharmacy)
SELECT *, bottles_sold - shipments AS difference FROM both_
"""

NEXT_INVENTORY_REPORT_SQL = "WITH" + STATUS_EVENTS_CTE + "," + INVENTORY_PERIODS_CTE + """,
nxt AS (SELECT e.archive_id, e.pharmacy, e.status_date,
               (SELECT min((p.inv_to_date, p.inv_from_date)) FROM per p
                WHERE p.pharmacy = e.pharmacy AND p.inv_to_date >= e.status_date) AS m
        FROM ev e WHERE e.status = 'SHIPPED')
SELECT archive_id AS status_archive_id, pharmacy, status_date, m[2] AS inv_from_date, m[1] AS inv_to_date,
       m[1] - status_date AS days_until_report
FROM nxt
"""

TRANSFER_DESTINATIONS_SQL = "WITH" + STATUS_EVENTS_CTE + """,
moves AS (
  SELECT referral_key, patient_id, pharmacy AS from_pharmacy, min(status_date) AS moved FROM kv
  WHERE referral_key IS NOT NULL AND status = 'TRANSFERRED' AND spid_code <> 'TWT'
    AND NOT (spid_code = 'DIP' AND coalesce(implicit_to, '') = 'OPT')
  GROUP BY 1, 2, 3),
nxt AS (
  SELECT m.*, e.pharmacy AS to_pharmacy, e.status_date,
         row_number() OVER (PARTITION BY m.referral_key ORDER BY e.status_date, e.pharmacy) AS rn
  FROM moves m LEFT JOIN ev e ON e.status = 'SHIPPED' AND e.patient_id = m.patient_id
   AND e.pharmacy <> m.from_pharmacy AND e.status_date >= m.moved)
SELECT from_pharmacy, to_pharmacy, count(*) AS transfers, count(DISTINCT patient_id) AS patients,
       CAST(median(status_date - moved) AS DOUBLE) AS median_days
FROM nxt WHERE rn = 1 GROUP BY 1, 2
"""

REFERRAL_EVENT_PATTERNS_SQL = "WITH RECURSIVE" + STATUS_EVENTS_CTE + """,
steps(pattern, step, status, substatus) AS (VALUES
  ('appeal', 1, 'DENIED', NULL), ('appeal', 2, 'PENDING', 'APPEAL'),
  ('appeal_won', 1, 'DENIED', NULL), ('appeal_won', 2, 'PENDING', 'APPEAL'),
  ('appeal_won', 3, 'APPROVED', NULL), ('appeal_won', 4, 'SHIPPED', NULL),
  ('information_gap', 1, 'PENDING', 'MISSING INFORMATION'), ('information_gap', 2, 'APPROVED', NULL),
  ('information_gap', 3, 'SHIPPED', NULL)),
fit AS (
  SELECT DISTINCT s.pattern, s.step, k.referral_key, k.status_date
  FROM kv k JOIN steps s ON k.status = s.status AND (s.substatus IS NULL OR k.substatus = s.substatus)
  WHERE k.referral_key IS NOT NULL),
walk AS (
  SELECT pattern, referral_key, 1 AS step, min(status_date) AS first_date, min(status_date) AS last_date
  FROM fit WHERE step = 1 GROUP BY 1, 2
  UNION ALL
  SELECT * FROM (
    SELECT w.pattern, w.referral_key, w.step + 1 AS step, w.first_date, min(f.status_date) AS last_date
    FROM walk w JOIN fit f ON f.pattern = w.pattern AND f.referral_key = w.referral_key
     AND f.step = w.step + 1 AND f.status_date >= w.last_date
    GROUP BY w.pattern, w.referral_key, w.step, w.first_date))
SELECT pattern, referral_key, max(step) AS steps_reached,
       CASE WHEN max(step) = (SELECT max(s.step) FROM steps s WHERE s.pattern = walk.pattern) THEN 1 ELSE 0 END AS completed,
       min(first_date) AS first_date, max(last_date) AS last_date
FROM walk GROUP BY pattern, referral_key
"""

ORGANIZATION_TREE_SALES_SQL = """
WITH RECURSIVE up AS (
  SELECT tps_entity_id AS id, tps_entity_id AS ancestor FROM hco_master
  UNION
  SELECT u.id, p.tps_entity_id FROM up u JOIN hco_master m ON m.tps_entity_id = u.ancestor
  JOIN hco_master p ON p.tps_entity_id = m.parent_org_id),
aff AS (
  SELECT DISTINCT child_hco_id, parent_hco_id FROM hco_hierarchy
  WHERE upper(trim(child_org_type)) = 'HCP' AND upper(trim(is_primary)) = 'Y'),
sale AS (
  SELECT s.row_id, s.qty, CASE WHEN s.entity_type_id = 1 THEN a.parent_hco_id
                               WHEN coalesce(s.entity_type_id, 2) = 2 THEN s.entity_id END AS org
  FROM staged_transactions s LEFT JOIN aff a ON s.entity_type_id = 1 AND a.child_hco_id = s.entity_id
  WHERE s.measure_id = 1 AND s.is_excluded = 0),
own AS (SELECT org, sum(qty) AS qty FROM sale GROUP BY org),
tree AS (SELECT ancestor, sum(qty) AS qty FROM (
  SELECT DISTINCT u.ancestor, s.row_id, s.qty FROM sale s JOIN up u ON u.id = s.org) GROUP BY ancestor)
SELECT m.tps_entity_id, m.org_name, CAST(coalesce(o.qty, 0) AS DECIMAL(38, 2)) AS own_qty,
       CAST(coalesce(t.qty, 0) AS DECIMAL(38, 2)) AS tree_qty,
       (SELECT count(*) FROM up WHERE up.ancestor = m.tps_entity_id) AS tree_organizations
FROM hco_master m LEFT JOIN own o ON o.org = m.tps_entity_id LEFT JOIN tree t ON t.ancestor = m.tps_entity_id
"""

OUTLET_MATCH_CANDIDATES_SQL = """
WITH o AS (
  SELECT outlet_number, outlet_name, upper(trim(state)) AS st,
         list_distinct(regexp_extract_all(upper(outlet_name), '[\\p{L}\\p{N}]+')) AS w
  FROM outlet_details WHERE outlet_number NOT IN (
    SELECT data_provider_unique_identifier FROM outlet_ids WHERE tps_datafeed_id = 5012)),
m AS (SELECT tps_entity_id, org_name, upper(trim(state)) AS st,
             list_distinct(regexp_extract_all(upper(org_name), '[\\p{L}\\p{N}]+')) AS w FROM hco_master),
sim AS (
  SELECT o.outlet_number, m.tps_entity_id, m.org_name,
         len(list_intersect(o.w, m.w)) / (len(o.w) + len(m.w) - len(list_intersect(o.w, m.w))) AS similarity
  FROM o JOIN m ON o.st = m.st AND len(o.w) > 0 AND len(m.w) > 0),
best AS (SELECT * FROM sim WHERE similarity >= 0.5
         QUALIFY similarity = max(similarity) OVER (PARTITION BY outlet_number)),
units AS (SELECT account_id, sum(coalesce(try_cast(trim(pack_units) AS DECIMAL(38, 4)), 0)) AS u
          FROM competitor_outlet_sales GROUP BY 1)
SELECT o.outlet_number, o.outlet_name, b.tps_entity_id, b.org_name, b.similarity,
       CAST(coalesce(u.u, 0) AS DECIMAL(38, 4)) AS pack_units
FROM o LEFT JOIN best b ON b.outlet_number = o.outlet_number LEFT JOIN units u ON u.account_id = o.outlet_number
"""

OUTLET_SYSTEM_BRANDS_SQL = """
WITH systems AS (
  SELECT upper(regexp_replace(trim(org_name), ' +health system$', '', 'i')) AS system_name, count(*) AS systems
  FROM hco_master WHERE trim(org_name) ILIKE '% health system' GROUP BY 1
), best AS (
  SELECT outlet_name, max(length(system_name)) AS size
  FROM (SELECT DISTINCT outlet_name FROM outlet_details) o JOIN systems ON starts_with(upper(outlet_name), system_name || ' ')
  GROUP BY 1
)
SELECT o.outlet_number, o.outlet_name, s.system_name, s.systems
FROM outlet_details o LEFT JOIN best b ON o.outlet_name = b.outlet_name
LEFT JOIN systems s ON s.system_name = upper(o.outlet_name)[:b.size]
"""
