"""Declared schemas of the raw feeds and a reader that applies them.

Reading with a declared schema keeps every job independent of what a file
happens to infer, lets Parquet prune columns and push filters, and loads the
feeds' zone-less arrival times as session-zone timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 39 text payload columns of a distributor sales line, in feed order.
SALES_PAYLOAD_COLUMNS = [
    "ship_from_dea_hin_customer_id", "ship_from_identifier_type", "trade_partner_name",
    "ship_from_junior_parent_name", "distribution_center_channel", "distribution_center_class_of_trade",
    "distribution_center_idic", "distribution_center_name", "distribution_center_address",
    "distribution_center_city", "distribution_center_state", "distribution_center_zip",
    "ship_to_dea_hin_customer_id", "ship_to_identifier_type", "ship_to_senior_parent_name",
    "ship_to_junior_parent_name", "ship_to_point_of_care_channel", "ship_to_point_of_care_class_of_trade",
    "ship_to_poc_id", "ship_to_poc_name", "ship_to_poc_address", "ship_to_poc_city",
    "ship_to_poc_state", "ship_to_poc_zip", "is_clinic", "business_unit", "brand", "strength",
    "pack_size", "dosage_description", "package_description", "ndc", "transaction_type",
    "invoice_number", "contract_number", "day_date", "sum867_qty_sold_pu", "sum867_qty_sold_wacc",
    "sum867_qty_sold_wach",
]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "sales_history": _schema(("history_id", L), ("src_id", L), ("loaded_at", TS),
                             *[(c, S) for c in SALES_PAYLOAD_COLUMNS]),
    "history_overrides": _schema(("override_id", L), ("src_id", L), ("ref_history_id", L),
                                 ("override_reason", S), ("created_by", S), ("created_at", TS)),
    "status_archive": _schema(("status_archive_id", L), ("internal_patient_id", L), ("spid", S),
                              ("referral_start_date", D), ("status_start_date", D), ("record_type", S),
                              ("rx_status", S), ("rx_substatus", S), ("implicit_transfer_to_spid", S),
                              ("loaded_at", TS), ("source_file", S)),
    "sp_inventory": _schema(("ship_from_id", S), ("ndc", S), ("inv_from_date", S), ("inv_to_date", S),
                            ("qty_sold", S), ("qty_on_hand", S), ("qty_received", S), ("file_name", S)),
    "staged_transactions": _schema(
        ("row_id", L), ("source_transaction_id", S), ("datafeed_id", I), ("product_id", I),
        ("measure_id", I), ("transaction_date", D), ("qty", T.DecimalType(18, 2)),
        ("is_new_patient", I), ("is_new_fill", I), ("entity_id", L), ("entity_type_id", I),
        ("payer_id", L), ("program_id", I), ("is_excluded", I), ("ddd_indication", S),
        ("channel_id", I), ("product_key", S), ("ndc", S), ("ddd_factor", T.DecimalType(12, 4)),
        ("patient_equivalence_factor", T.DecimalType(12, 4)), ("dose_units", T.DecimalType(12, 4)),
        ("confidence_level", S), ("split_methodology", S)),
    "ddd_indication_sales": _schema(
        ("import_row_id", L), ("outlet_id", S), ("month_id", S), ("ndc", S), ("ddd_p_units", S),
        ("indication", S), ("indication_perc", S), ("subcat", S), ("split_methodology", S),
        ("source_file", S)),
    "ddd_outlet_sales": _schema(
        ("import_row_id", L), ("datafeed_id", I), ("transaction_date", D), ("qty", S),
        ("product_group", S), ("outlet_number", S), ("ins_number", S), ("outlet_subcat_code", S),
        ("week_id", S)),
    "date_dim": _schema(("date_key", I), ("date_value", D), ("month_date_value", D),
                        ("day_of_week_desc", S), ("year_num", I), ("month_num", I), ("month_desc", S),
                        ("day_of_month", I), ("quarter_num", I)),
    "products": _schema(("product_id", I), ("product_key", S), ("ndc", S), ("brand", S),
                        ("product_name", S), ("mkt_cd", S), ("inclusion_ind", S),
                        ("ddd_factor", T.DecimalType(12, 4)),
                        ("patient_equivalence_factor", T.DecimalType(12, 4)), ("pack_size", S)),
    "outlet_ids": _schema(("outlet_alt_id", L), ("data_provider_unique_identifier", S),
                          ("tps_datafeed_id", I), ("tps_entity_id", L), ("created_date", D)),
    "hco_master": _schema(("tps_entity_id", L), ("org_name", S), ("org_type_desc", S),
                          ("entity_type_id", I), ("parent_org_id", L), ("grandparent_org_id", L),
                          ("state", S)),
    "hco_hierarchy": _schema(("edge_id", L), ("parent_hco_id", L), ("parent_cid", S),
                             ("child_hco_id", L), ("child_cid", S), ("child_org_type", S),
                             ("override_flag", I), ("is_primary", S)),
    "competitor_outlet_sales": _schema(("import_row_id", L), ("account_id", S), ("subcategory", S), ("period", S),
                                       ("ndc", S), ("pack_units", S)),
    "outlet_details": _schema(("outlet_number", S), ("outlet_name", S), ("city", S), ("state", S), ("zip", S)),
    "lookups": _schema(("lookup_key", S), ("code", S), ("name", S)),
    "prescribers": _schema(("prescriber_id", L), ("customer_id", S), ("is_restricted", S), ("specialty", S),
                           ("state", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).status_archive`` reads that table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
