"""Declared schemas of the source extracts and a reader for them.

Every source is read with its declared schema: no inference, so a changed
extract fails loudly instead of silently changing types, and Parquet scans
prune columns and push filters into the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_NTZ, _TS, _D = T.TimestampNTZType(), T.TimestampType(), T.DateType()
_MONEY, _QTY = T.DecimalType(18, 2), T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SERVICE_FIELDS = (
    "accountno", "mapno", "loctype_id", "location_id", "line_and_pole", "meterno",
    "phase", "disconnect_date", "reading_date", "customer_name", "phone", "phone_ext",
    "acct_status", "carrier_code", "service_type", "rate_code", "street_no", "unit",
    "street_name", "street_type", "city", "state", "zip", "zip_4",
)

SCHEMAS: dict[str, T.StructType] = {
    # Billing extracts of the customer system.
    "billing_summary": _schema(("bill_id", _L), ("dts", _NTZ), ("cycle", _I)),
    "invoice_master": _schema(("accountno", _L), ("invoiceno", _L), ("key", _L),
                              ("amount", _MONEY)),
    "meter_reading": _schema(("reading_id", _L), ("bill_id", _L), ("meterno", _S),
                             ("rate_code", _S), ("reading_date", _NTZ), ("billed", _S)),
    "meters_to_bill": _schema(("accountno", _L), ("meterno", _S),
                              ("frommeterreadingid", _L), ("tometerreadingid", _L),
                              ("billed", _S)),
    "meter_reading_detail": _schema(("meter_reading_detail_id", _L), ("reading_id", _L),
                                    ("rate_item_type_id", _I), ("value", _QTY)),
    "meter_reading_usage": _schema(("meter_reading_detail_id_to", _L), ("usage", _QTY)),
    "rate_item_types": _schema(("rate_item_type_id", _I), ("type", _S),
                               ("reading_class_id", _I), ("class_name", _S)),
    "account_usage": _schema(("accountno", _L), ("reading_id", _L), ("rate_code", _S),
                             ("type", _S), ("type_name", _S), ("reading_date", _NTZ),
                             ("usage", _QTY), ("billed", _S)),
    # Nightly service snapshots: every field of the view is text.
    "service_rows": _schema(("snapshot_date", _D), ("row_seq", _L),
                            *[(f, _S) for f in SERVICE_FIELDS]),
    # Fetched weather history pages, outage-map polls, firewall captures.
    "weather_pages": _schema(("station", _S), ("page_date", _D), ("fetched_at", _TS),
                             ("body", _S)),
    "outage_polls": _schema(("poll_id", _L), ("polled_at", _TS), ("payload", _S)),
    "counter_captures": _schema(("host", _S), ("captured_at", _TS), ("capture", _S)),
    # Contacts of accounts, meeting registrations, meter routes, landed files.
    "account_contacts": _schema(
        ("accountno", _L), ("memberno", _L), ("account_status", _S), ("contact_code", _S), ("contact_id", _L),
        *[(f, _S) for f in ("last_name", "first_name", "middle_name", "attn", "street_no", "street_name",
                            "street_type", "unit", "city", "state", "zip")],
        ("meters", T.ArrayType(_schema(("meterno", _S), ("rate_code", _S)))),
        ("attributes", T.ArrayType(_schema(("name", _S), ("value", _S))))),
    "member_annual_meeting": _schema(("memberno", _L), ("dts", _NTZ), ("meetingyear", _I)),
    "meter_routes": _schema(("row_seq", _L), ("meterno", _S), ("meter_book", _S), ("book_sequence", _S)),
    "landing_files": _schema(("file_id", _L), ("pulled_at", _TS), ("name", _S), ("modified_at", _TS),
                             ("size", _L), ("body", _S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) before row-by-row work that is heavy per row.

    A table stored as a few large row groups is read by a few tasks; parsing
    its texts there would leave most cores idle.  A round-robin repartition
    is added only in that case, so a large input that is already split over
    many tasks keeps its shuffle-free plan.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
