"""Declared schemas of the operational tables.

Timestamps are wall-clock times without a zone (``TIMESTAMP_NTZ``); a day key
is an ``INT`` date written ``yyyyMMdd``.  Every column is nullable: the
sources are raw operational extracts and any value may be missing.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HES_VENDOR = _schema(
    ("vendor_id", I), ("vendor_name", S), ("hes_code", S), ("onboarded_ts", TS))

METER_MASTER = _schema(
    ("meter_id", S), ("vendor_id", I), ("meter_kind", S),
    ("installed_ts", TS), ("updated_ts", TS))

NETWORK_HIERARCHY = _schema(
    ("element_id", L), ("element_type", S), ("element_code", S),
    ("parent_code", S), ("meter_id", S), ("record_status", I), ("updated_ts", TS))

INGEST_LOG = _schema(
    ("stage", S), ("profile", S), ("meter_id", S), ("meter_time", TS),
    ("hes_vendor_name", S), ("status", S), ("status_message", S),
    ("file_name", S), ("logged_ts", TS))

LP_READS = _schema(
    ("meter_id", S), ("day_key", I), ("block_no", I), ("kwh_import", D),
    ("vee_flag", S), ("record_status", I), ("received_ts", TS))

ED_READS = _schema(
    ("meter_id", S), ("bill_date", I), ("d_type", I), ("kwh_cum", D),
    ("vee_flag", S), ("record_status", I), ("received_ts", TS))

METER_EVENT_LOG = _schema(
    ("meter_id", S), ("event_date", I), ("event_ts", TS), ("event_code", I),
    ("event_text", S), ("logged_ts", TS))

NFMS_FEED = _schema(
    ("meter_id", S), ("profile", S), ("lp_date", I), ("block_no", I),
    ("meter_time", TS), ("loaded_ts", TS))

NFMS_AUDIT_LOG = _schema(
    ("feeder_code", S), ("profile_name", S), ("meter_time", TS), ("audit_ts", TS),
    ("record_count", I), ("remarks", S))

PREPAID_ACCOUNTS = _schema(
    ("account_id", L), ("meter_id", S), ("consumer_no", S), ("create_date", TS),
    ("billing_status", S), ("tariff_code", S))

PREPAID_BILLS = _schema(
    ("bill_id", L), ("meter_id", S), ("blissue_dt", TS), ("units_kwh", D),
    ("bill_amount", D))

VEE_JOB_QUEUE = _schema(
    ("job_id", L), ("profile", S), ("file_name", S), ("record_status", I),
    ("created_ts", TS), ("updated_ts", TS), ("attempts", I), ("error_text", S))

TABLES: dict[str, T.StructType] = {
    "hes_vendor": HES_VENDOR,
    "meter_master": METER_MASTER,
    "network_hierarchy": NETWORK_HIERARCHY,
    "ingest_log": INGEST_LOG,
    "lp_reads": LP_READS,
    "ed_reads": ED_READS,
    "meter_event_log": METER_EVENT_LOG,
    "nfms_feed": NFMS_FEED,
    "nfms_audit_log": NFMS_AUDIT_LOG,
    "prepaid_accounts": PREPAID_ACCOUNTS,
    "prepaid_bills": PREPAID_BILLS,
    "vee_job_queue": VEE_JOB_QUEUE,
}
