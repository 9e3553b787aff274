"""Sales fact: conform staged sales and the DDD outlet feeds into one enriched fact.

Branches are built independently and appended on one 26-column schema.
Dimension tables that stay small whatever the feed volume (products, rule
tables) are broadcast explicitly; the crosswalk and hierarchy grow with the
data, so their joins are left to the optimizer and AQE, which broadcasts them
only when their measured size is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxloom.functions.codes import SPLIT_CONFIDENCE_RULES, classify_by_pattern, norm_code
from rxloom.functions.keys import ndc11, outlet_crosswalk_key, pad_key, pad_width
from rxloom.functions.numbers import decimal_text
from rxloom.operators.numbering import global_row_number

QTY = T.DecimalType(38, 8)
FACTOR = T.DecimalType(12, 4)

# Crosswalk feeds that identify outlets of each DDD feed.
LEGACY_CROSSWALK_FEED = 5011
COMPETITOR_CROSSWALK_FEED = 5012
INDICATION_CROSSWALK_FEED = 5013

# Import feeds that the competitor and indication rows of the fact come from.
COMPETITOR_FEED = 4301
INDICATION_FEED = 4302

# Legacy weekly DDD feed id, and the product always excluded from its totals.
LEGACY_FEED = 30140
EXCLUDED_PRODUCT = 1840

# Market feeds of the staged sales and the product that makes the all-admins feed EC.
MARKET_FEEDS = {"mm_feed": 4301, "ec_feed": 4302, "oc_feed": 4303, "market_feed": 4304, "ec_product": 6300}

# Subcategory and market pairs whose legacy DDD units count as included.
INCLUDED_SUBCATS = [("CLIN", "OC"), ("HOSP", "OC"), ("LTC", "OC"), ("RETL", "OC"), ("MAIL", "OC")]

# Whether sales to each organisation type count; unknown types count.
ACCOUNT_INCLUSION = {"Academic Center": "Y", "Clinic": "Y", "Group Practice": "Y", "Hospital": "Y",
                     "IDN": "Y", "Pharmacy": "N"}

# Brands of the market basket whose products feed the market product list.
MARKET_BRANDS = ["Tenavio", "Velantra", "Brivanta"]

# Channel of all DDD-sourced fact rows, and the measure they report.
DDD_CHANNEL = 3
DDD_MEASURE = 1

# Market codes competitor DDD units count under (a NULL market counts as MM).
COMPETITOR_MARKET = "MM"

# Feeds whose source transaction ids are hidden in the published fact.
MASKED_FEEDS = [3003]

# The 26 columns every fact branch is conformed to, with their types.
FACT_SCHEMA: list[tuple[str, T.DataType]] = [
    ("row_id", T.LongType()), ("source_transaction_id", T.StringType()), ("datafeed_id", T.IntegerType()),
    ("product_id", T.IntegerType()), ("measure_id", T.IntegerType()), ("transaction_date", T.DateType()),
    ("qty", QTY), ("is_new_patient", T.IntegerType()), ("is_new_fill", T.IntegerType()),
    ("entity_id", T.LongType()), ("entity_type_id", T.IntegerType()), ("payer_id", T.LongType()),
    ("program_id", T.IntegerType()), ("is_excluded", T.IntegerType()), ("ddd_indication", T.StringType()),
    ("channel_id", T.IntegerType()), ("product_key", T.StringType()), ("ndc", T.StringType()),
    ("ddd_factor", FACTOR), ("patient_equivalence_factor", FACTOR), ("dose_units", FACTOR),
    ("confidence_level", T.StringType()), ("split_methodology", T.StringType()), ("mkt_cd", T.StringType()),
    ("org_type_desc", T.StringType()), ("outlet_subcat_code", T.StringType()),
]


# ---------------------------------------------------------------- staged sales

def tag_market(staged: DataFrame, feeds: Mapping[str, int] = MARKET_FEEDS) -> DataFrame:
    """Staged sales with mkt_cd from the feed; the all-admins feed takes it from the product."""
    f = F.col("datafeed_id")
    mkt = (F.when(f == feeds["mm_feed"], "MM").when(f == feeds["ec_feed"], "EC")
           .when(f == feeds["oc_feed"], "OC")
           .when(f == feeds["market_feed"],
                 F.when(F.col("product_id") == feeds["ec_product"], "EC").otherwise("MM")))
    return staged.withColumn("mkt_cd", mkt.cast("string"))


def mask_and_relabel(df: DataFrame, masked_feeds: Iterable[int] = MASKED_FEEDS,
                     feed_labels: Mapping[int, str] | None = None, feed_names: DataFrame | None = None,
                     mask_pattern: str | None = None) -> DataFrame:
    """Hide source ids of protected feeds; feed_label is the chosen name, else the feed id.

    A feed is protected when its id is in ``masked_feeds`` or, given a
    ``feed_names`` table (datafeed_id, feed_name) and a SQL wildcard
    ``mask_pattern``, when its name matches the pattern (case-insensitive).
    Without a chosen label, a named feed shows its name.  The name table has
    one row per feed, a fixed-size lookup that is broadcast.
    """
    labels = feed_labels or {}
    out = df
    label = F.col("datafeed_id").cast("string")
    masked = F.col("datafeed_id").isin(list(masked_feeds))
    if feed_names is not None:
        names = F.broadcast(feed_names.select(F.col("datafeed_id").alias("_fid"), F.col("feed_name").alias("_fname")))
        out = out.join(names, out["datafeed_id"] == names["_fid"], "left")
        label = F.coalesce(F.col("_fname"), label)
        if mask_pattern:
            masked = masked | F.coalesce(F.col("_fname").ilike(mask_pattern), F.lit(False))
    if labels:
        m = F.create_map(*[x for k, v in labels.items() for x in (F.lit(int(k)), F.lit(v))])
        label = F.coalesce(F.element_at(m, F.col("datafeed_id")), label)
    out = (out.withColumn("source_transaction_id",
                          F.when(masked, F.lit(None).cast("string")).otherwise(F.col("source_transaction_id")))
           .withColumn("feed_label", label))
    return out.drop("_fid", "_fname") if feed_names is not None else out


# ---------------------------------------------------------------- products and keys

def market_products(products: DataFrame, brands: Sequence[str] = MARKET_BRANDS) -> DataFrame:
    """Distinct (product_id, padded key, market, factor) of products of the given brands."""
    w = pad_width(products, "product_key")
    chosen = products.filter(norm_code("brand").isin([b.strip().upper() for b in brands]))
    return chosen.select("product_id", pad_key("product_key", w).alias("padded_key"), "mkt_cd",
                         "ddd_factor").distinct()


# ---------------------------------------------------------------- outlets and organisations

def crosswalk(outlet_ids: DataFrame, feed: int) -> DataFrame:
    """(external id, entity) pairs of one crosswalk feed, each pair once."""
    return (outlet_ids.filter(F.col("tps_datafeed_id") == feed)
            .select(F.col("data_provider_unique_identifier").alias("crosswalk_key"),
                    F.col("tps_entity_id").alias("entity_id")).distinct())


def resolve_legacy_outlets(legacy: DataFrame, outlet_ids: DataFrame,
                           feed: int = LEGACY_CROSSWALK_FEED) -> DataFrame:
    """(import_row_id, crosswalk_key, entity_id) for legacy rows whose key is in the crosswalk."""
    keyed = legacy.select("import_row_id",
                          outlet_crosswalk_key("outlet_number", "ins_number").alias("crosswalk_key"))
    return keyed.join(crosswalk(outlet_ids, feed), "crosswalk_key").select(
        "import_row_id", "crosswalk_key", "entity_id")


def parent_rollup(outlet_ids: DataFrame, hierarchy: DataFrame, master: DataFrame,
                  one_parent: bool = False) -> DataFrame:
    """Each outlet rolled one level up to its parent when the parent is a known organisation.

    One row per (outlet, parent) edge, or one row with a NULL parent; an outlet
    with two parents has two rows.  ``one_parent=True`` keeps one edge per
    outlet instead: the highest override flag, then the lowest parent id.
    """
    outlets = outlet_ids.select(F.col("tps_entity_id").alias("outlet_entity_id")).distinct()
    edges = (hierarchy.filter(norm_code("child_org_type") == "OUTLET")
             .select(F.col("child_hco_id").alias("outlet_entity_id"), "parent_hco_id",
                     F.coalesce("override_flag", F.lit(0)).alias("_flag")))
    if one_parent:
        best = Window.partitionBy("outlet_entity_id").orderBy(F.col("_flag").desc(), "parent_hco_id")
        edges = edges.withColumn("_rn", F.row_number().over(best)).filter(F.col("_rn") == 1)
    edges = edges.select("outlet_entity_id", "parent_hco_id").distinct()
    orgs = master.select(F.col("tps_entity_id").alias("parent_hco_id"), "org_type_desc",
                         F.lit(1).alias("_known"))
    rolled = outlets.join(edges, "outlet_entity_id", "left").join(orgs, "parent_hco_id", "left")
    return rolled.select(
        "outlet_entity_id", "parent_hco_id",
        F.when(F.col("_known") == 1, F.col("parent_hco_id")).otherwise(F.col("outlet_entity_id"))
        .alias("rollup_entity_id"), "org_type_desc")


def primary_affiliations(hierarchy: DataFrame) -> DataFrame:
    """Distinct (prescriber, organisation) primary affiliation edges."""
    return (hierarchy.filter((norm_code("child_org_type") == "HCP") & (norm_code("is_primary") == "Y"))
            .select(F.col("child_hco_id").alias("prescriber_id"),
                    F.col("parent_hco_id").alias("affiliated_org_id")).distinct())


def resolve_organization(fact: DataFrame, hierarchy: DataFrame, master: DataFrame) -> DataFrame:
    """Adds organization_id, parent_org_id and grandparent_org_id.

    Organisations (type 2) and untyped entities are their own organisation;
    prescribers (type 1) take each primary affiliation, or NULL when they have none.
    """
    aff = primary_affiliations(hierarchy)
    prescriber = F.col("entity_type_id") == 1
    joined = fact.join(aff, prescriber & (fact["entity_id"] == aff["prescriber_id"]), "left")
    joined = joined.withColumn(
        "organization_id",
        F.when(F.col("entity_type_id").isNull() | (F.col("entity_type_id") == 2), F.col("entity_id"))
        .when(prescriber, F.col("affiliated_org_id")).cast("bigint")).drop("prescriber_id", "affiliated_org_id")
    tiers = master.select(F.col("tps_entity_id").alias("organization_id"), "parent_org_id",
                          "grandparent_org_id")
    out = joined.join(tiers, "organization_id", "left")
    return out.select(*fact.columns, "organization_id", "parent_org_id", "grandparent_org_id")


# ---------------------------------------------------------------- DDD branches

def legacy_feed(ddd_outlet: DataFrame, products: DataFrame, outlet_ids: DataFrame,
                hierarchy: DataFrame, master: DataFrame, feed: int = LEGACY_FEED) -> DataFrame:
    """Legacy weekly rows resolved to products, outlets and parents; qty times the DDD factor.

    One row per combination of feed row, matching product, outlet match and
    rollup edge: fan-out is kept.
    """
    rows = ddd_outlet.filter((F.col("datafeed_id") == feed) & F.col("transaction_date").isNotNull())
    w = pad_width(products, "product_key")
    prods = products.filter((F.col("mkt_cd") == "OC") | F.col("mkt_cd").isNull()).select(
        pad_key("product_key", w).alias("_pkey"), "product_id", "product_key", "mkt_cd", "ddd_factor")
    matched = (rows.withColumn("_pkey", pad_key("product_group", w))
               .withColumn("crosswalk_key", outlet_crosswalk_key("outlet_number", "ins_number"))
               .join(prods, "_pkey"))
    rollup = parent_rollup(outlet_ids, hierarchy, master)
    out = (matched.join(crosswalk(outlet_ids, LEGACY_CROSSWALK_FEED), "crosswalk_key")
           .join(rollup, F.col("entity_id") == rollup["outlet_entity_id"]))
    qty = (decimal_text("qty", 24, 6) * F.coalesce(F.col("ddd_factor"), F.lit(1).cast(FACTOR))).cast(QTY)
    return out.select("import_row_id", "product_id", "product_key", "transaction_date", qty.alias("qty"),
                      F.col("rollup_entity_id").alias("entity_id"), "mkt_cd", "org_type_desc",
                      "outlet_subcat_code", "ddd_factor", "outlet_entity_id")


def exclusion_score(legacy: DataFrame, excluded_product: int = EXCLUDED_PRODUCT,
                    included_subcats: Iterable[tuple[str, str]] = INCLUDED_SUBCATS,
                    account_inclusion: Mapping[str, str] = ACCOUNT_INCLUSION) -> DataFrame:
    """is_excluded = (excluded or unknown product) + (subcategory not included, or account type
    marked 'N').  Rule lookups are literal maps, so rows never multiply."""
    subcats = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(m).alias("m")) for s, m in included_subcats])
    pair = F.struct(F.col("outlet_subcat_code").alias("s"), F.col("mkt_cd").alias("m"))
    accounts = F.create_map(*[x for k, v in account_inclusion.items() for x in (F.lit(k), F.lit(v))])
    account_ok = F.coalesce(F.element_at(accounts, F.coalesce(F.col("org_type_desc"), F.lit(""))),
                            F.lit("Y")) == "Y"
    a = F.when(F.col("product_id").isNull() | (F.col("product_id") == excluded_product), 1).otherwise(0)
    b = F.when(F.coalesce(F.array_contains(subcats, pair), F.lit(False)) & account_ok, 0).otherwise(1)
    return legacy.withColumn("is_excluded", (a + b).cast("int"))


def month_end(month_id: Column) -> Column:
    """Last day of the month given as yyyyMM text."""
    return F.last_day(F.try_to_date(F.concat(month_id, F.lit("01")), "yyyyMMdd"))


def indication_feed(ddd_ind: DataFrame, products: DataFrame, outlet_ids: DataFrame,
                    hierarchy: DataFrame, master: DataFrame,
                    feed: int = INDICATION_CROSSWALK_FEED) -> DataFrame:
    """Monthly outlet units split by indication, resolved to included EC products and parent
    organisations, summed into fact rows with dose units and split confidence.

    Units are units x indication share x DDD factor; dose units also multiply
    by the patient-equivalence factor.  Rows are always excluded from brand
    totals and carry no row id.
    """
    prods = (products.filter((F.col("mkt_cd") == "EC") & (norm_code("inclusion_ind") == "Y"))
             .select(ndc11("ndc").alias("_ndc11"), "product_id", "product_key", "mkt_cd",
                     "ddd_factor", "patient_equivalence_factor"))
    rows = ddd_ind.withColumn("_ndc11", ndc11("ndc")).join(prods, "_ndc11")
    outlets = crosswalk(outlet_ids, feed).withColumnRenamed("crosswalk_key", "outlet_id")
    rollup = parent_rollup(outlet_ids, hierarchy, master)
    rows = (rows.join(outlets, "outlet_id")
            .join(rollup, F.col("entity_id") == rollup["outlet_entity_id"]))
    # exact decimal products: units x share has 8 decimals, x factor 12, x equivalence 16
    units = (decimal_text("ddd_p_units", 18, 4) * decimal_text("indication_perc", 12, 4)).cast(T.DecimalType(24, 8))
    factor = F.coalesce(F.col("ddd_factor"), F.lit(1).cast(FACTOR))
    equiv = F.coalesce(F.col("patient_equivalence_factor"), F.lit(1).cast(FACTOR))
    factored = units * factor
    dosed = factored.cast(T.DecimalType(25, 12)) * equiv
    keys = ["product_id", "product_key", F.col("_ndc11").alias("ndc"),
            month_end(F.col("month_id")).alias("transaction_date"),
            F.col("rollup_entity_id").alias("entity_id"), "outlet_entity_id", "mkt_cd", "org_type_desc",
            F.col("indication").alias("ddd_indication"), "indication_perc",
            F.col("subcat").alias("outlet_subcat_code"),
            "split_methodology",
            classify_by_pattern("split_methodology", SPLIT_CONFIDENCE_RULES).alias("confidence_level"),
            factor.alias("ddd_factor"), "patient_equivalence_factor"]
    return rows.groupBy(*keys).agg(
        F.sum(factored).cast(QTY).alias("qty"),
        F.sum(dosed).cast(FACTOR).alias("dose_units")).drop("indication_perc")


# ---------------------------------------------------------------- conform and enrich

def conform(df: DataFrame, constants: Mapping[str, object] | None = None) -> DataFrame:
    """Select the 26 fact columns, cast to the fact types; missing ones become typed NULLs."""
    constants = constants or {}
    cols = []
    for name, dtype in FACT_SCHEMA:
        if name in constants:
            cols.append(F.lit(constants[name]).cast(dtype).alias(name))
        elif name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


DDD_CONSTANTS = {"source_transaction_id": "-1", "measure_id": DDD_MEASURE, "is_new_patient": 0,
                 "is_new_fill": 0, "entity_type_id": 2, "channel_id": DDD_CHANNEL}


def conform_feeds(staged: DataFrame, indication: DataFrame, legacy: DataFrame,
                  competitor: DataFrame | None = None,
                  indication_feed_id: int = INDICATION_FEED,
                  legacy_feed_id: int = LEGACY_FEED) -> DataFrame:
    """Staged sales plus the DDD branches on the 26-column schema.

    DDD rows are organisation-level (entity type 2) on the DDD channel.  The
    legacy branch is numbered by transaction date and carries its exclusion
    score; indication (and competitor) rows are always excluded from brand totals.
    """
    legacy_rows = global_row_number(legacy, ["transaction_date"], ["import_row_id", "entity_id", "product_id",
                                                                     "mkt_cd", "product_key", "org_type_desc"])
    parts = [
        conform(tag_market(staged)),
        conform(indication, {**DDD_CONSTANTS, "datafeed_id": indication_feed_id, "is_excluded": 1}),
        conform(legacy_rows.drop("ddd_factor"), {**DDD_CONSTANTS, "datafeed_id": legacy_feed_id}),
    ]
    if competitor is not None:
        parts.append(conform(competitor))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- competitor DDD feed

def competitor_extract(competitor: DataFrame, outlet_details: DataFrame, subcat_groups: DataFrame) -> DataFrame:
    """Competitor outlet lines with their outlet details and subcategory group; blank periods dropped.

    ``competitor``: account_id, subcategory, period (MMddyyyy text), ndc,
    pack_units.  ``outlet_details``: outlet_number plus detail columns.
    ``subcat_groups``: subcat_code plus group columns.  Both joins are inner.
    """
    dated = competitor.filter(F.coalesce(F.trim("period"), F.lit("")) != "")
    return (dated.join(outlet_details, dated["account_id"] == outlet_details["outlet_number"])
            .join(subcat_groups, F.col("subcategory") == subcat_groups["subcat_code"]))


def factored_feed(extract: DataFrame, market: DataFrame, products: DataFrame, outlet_ids: DataFrame,
                  hierarchy: DataFrame, master: DataFrame, crosswalk_feed: int, feed_id: int) -> DataFrame:
    """Competitor lines as fact rows: pack units x DDD factor summed over ten keys.

    Drug codes map to products through 11-digit codes; the product must be in
    ``market`` (padded key, MM or NULL market).  Outlets resolve through the
    crosswalk feed and roll up to a known parent.  The period becomes the
    transaction date (NULL when it is not a valid MMddyyyy date); rows are
    numbered by period and always excluded from brand totals.
    """
    w = pad_width(products, "product_key")
    ref = products.select(ndc11("ndc").alias("_ndc11"), pad_key("product_key", w).alias("padded_key"),
                          "patient_equivalence_factor").distinct()
    mkt = market.filter(F.coalesce("mkt_cd", F.lit(COMPETITOR_MARKET)) == COMPETITOR_MARKET)
    rows = (extract.withColumn("_ndc11", ndc11("ndc")).join(ref, "_ndc11").join(mkt, "padded_key")
            .join(crosswalk(outlet_ids, crosswalk_feed), F.col("account_id") == F.col("crosswalk_key")))
    rollup = parent_rollup(outlet_ids, hierarchy, master)
    rows = rows.join(rollup, F.col("entity_id") == rollup["outlet_entity_id"])
    factor = F.coalesce(F.col("ddd_factor"), F.lit(1).cast(FACTOR))
    keys = ["product_id", "period", F.col("ddd_factor").alias("_factor"),
            F.col("rollup_entity_id").alias("entity_id"), F.col("padded_key").alias("product_key"),
            F.col("_ndc11").alias("ndc"), "patient_equivalence_factor",
            F.col("subcategory").alias("outlet_subcat_code"), "mkt_cd", "org_type_desc"]
    agg = rows.groupBy(*keys).agg(F.sum(decimal_text("pack_units", 24, 6) * factor).cast(QTY).alias("qty"))
    agg = agg.withColumn("transaction_date", F.try_to_date(F.col("period"), "MMddyyyy")).withColumn(
        "ddd_factor", F.coalesce(F.col("_factor"), F.lit(1).cast(FACTOR))).drop("_factor")
    numbered = global_row_number(agg, ["period"], ["product_id", "entity_id", "ndc", "outlet_subcat_code",
                                                   "product_key", "org_type_desc", "mkt_cd",
                                                   "patient_equivalence_factor", "ddd_factor"])
    return conform(numbered, {**DDD_CONSTANTS, "datafeed_id": feed_id, "is_excluded": 1})


# ---------------------------------------------------------------- feed registry

def resolve_feeds(registry: DataFrame, wanted: Mapping[str, str], by_last_part: bool = False,
                  id_col: str = "feed_id", name_col: str = "table_name") -> DataFrame:
    """(alias, feed_id) for each wanted table name found in a feed registry.

    Names match in full, or with ``by_last_part`` on the last dotted part with
    square brackets removed ('db.dbo.[tblX]' matches 'tblX').  Matching is
    case-insensitive; a name registered under several feeds gives several rows.
    """
    spark = registry.sparkSession
    names = spark.createDataFrame(list(wanted.items()), "alias string, wanted string")
    reg_name = F.col(name_col)
    if by_last_part:
        reg_name = F.regexp_replace(F.substring_index(reg_name, ".", -1), r"[\[\]]", "")
    reg = registry.select(F.upper(F.trim(reg_name)).alias("_name"), F.col(id_col).alias("feed_id"))
    return (F.broadcast(names).join(reg, F.upper(F.trim(F.col("wanted"))) == F.col("_name"))
            .select("alias", "feed_id"))


def enrich(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join the product dimension: name and brand per product, attributes per (product, market).

    The product id comes from the dimension, so an unknown product becomes NULL.
    A missing market matches a product listed without one.  Both lookups are unique on
    their keys, so fact rows never multiply.
    """
    names = products.groupBy(F.col("product_id").alias("_pid")).agg(
        F.min("product_name").alias("product_name"), F.min("brand").alias("brand_name"))
    market = F.coalesce("mkt_cd", F.lit(""))
    attrs = products.groupBy(F.col("product_id").alias("_aid"), market.alias("_amkt")).agg(
        F.min("inclusion_ind").alias("inclusion_ind"), F.min("pack_size").alias("pack_size"))
    out = fact.join(names, fact["product_id"] == names["_pid"], "left")
    same_market = F.coalesce(out["mkt_cd"], F.lit("")) == attrs["_amkt"]
    out = out.join(attrs, (out["product_id"] == attrs["_aid"]) & same_market, "left")
    return out.withColumn("product_id", F.col("_pid")).drop("_pid", "_aid", "_amkt")


def name_dimensions(fact: DataFrame, lookups: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Left-join the channel, measure, program, feed and prescriber dimensions.

    ``lookups`` holds the code lists in one table, keyed by list name, ':' and id.
    The fact keeps the channel and measure ids that the dimensions know; others
    become NULL.  Organisations have no prescriber id.  An id that a dimension
    lists twice takes its smallest values, so fact rows never multiply.
    """
    entries = lookups.groupBy("lookup_key").agg(F.min("code").alias("_code"), F.min("name").alias("_name"))
    out = fact
    for name, listed, id_col in (("channel", "channel", "channel_id"), ("measure", "measure", "measure_id"),
                                 ("program", "program", "program_id"), ("feed", "import_feed", "datafeed_id")):
        entry = entries.select(F.col("lookup_key").alias("_key"), F.col("_name").alias(f"{name}_name"),
                               *([F.col("_code").alias("program_code")] if name == "program" else []))
        key = F.concat(F.lit(f"{listed}:"), F.col(id_col).cast("string"))
        out = out.join(entry, key == F.col("_key"), "left")
        if name in ("channel", "measure"):
            out = out.withColumn(id_col, F.when(F.col("_key").isNotNull(), F.col(id_col)))
        out = out.drop("_key")
    known = prescribers.groupBy(F.col("prescriber_id").alias("_pid")).agg(
        F.min("customer_id").alias("prescriber_customer_id"),
        F.max(F.coalesce(norm_code("is_restricted"), F.lit("N"))).alias("is_restricted_prescriber"))
    out = out.withColumn("prescriber_id", F.when(F.col("entity_type_id") == 1, F.col("entity_id")))
    return out.join(known, F.col("prescriber_id") == F.col("_pid"), "left").drop("_pid")
