"""Readers and the report menu."""

import datetime as dt

import pytest

from gridspark import reports
from gridspark.sources.sql import parameterized_query
from gridspark.sources.tables import Lake, read_table
from tests.conftest import data_dir
from tests.helpers import rows


def test_parameterized_query_binds_values(spark):
    lake = Lake(spark, data_dir("sf0.001"))
    df = parameterized_query(
        spark,
        "SELECT count(*) AS n FROM {lp} WHERE day_key = :day AND vee_flag = :flag",
        {"day": 20250101, "flag": "V"},
        {"lp": lake.lp_reads},
    )
    expected = lake.lp_reads.where("day_key = 20250101 AND vee_flag = 'V'").count()
    assert df.first().n == expected


def test_run_report_matches_the_direct_call(spark):
    root = data_dir("sf0.001")
    start, end = dt.date(2024, 12, 30), dt.date(2025, 1, 2)
    for name in ["staged_meter_counts", "feeder_block_reconciliation", "ingestion_stage_funnel"]:
        assert rows(reports.run_report(spark, root, name, start, end).collect()) == rows(
            getattr(reports, name)(spark, root, start, end).collect())
    assert rows(reports.run_report(spark, root, "block_validity_by_vendor", start, end).collect()) == rows(
        reports.block_validity_by_vendor(spark, root, start).collect())
    with pytest.raises(KeyError):
        reports.run_report(spark, root, "no_such_report", start, end)


def test_tables_are_read_with_declared_types(spark):
    df = read_table(spark, data_dir("sf0.001"), "meter_master")
    assert df.schema.simpleString() == (
        "struct<meter_id:string,vendor_id:int,meter_kind:string,installed_ts:timestamp_ntz,updated_ts:timestamp_ntz>")


def test_storage_labels_and_per_table_sizes(spark):
    import glob
    import os

    root = data_dir("sf0.001")
    files = glob.glob(os.path.join(root, "**"), recursive=True)
    sizes = {os.path.basename(p)[: -len(".parquet")]: os.path.getsize(p) for p in files if os.path.isfile(p)}
    got = {r.table_name: (r.files, r.bytes) for r in reports.table_storage_breakdown(spark, root).collect()}
    assert got == {name: (1, size) for name, size in sizes.items()}
    total = sum(sizes.values())
    assert reports.storage_footprint(spark, root).first().size_label == _label(total)


def _label(n: int) -> str:
    """The size rule, stated in plain Python."""
    if n < 10240:
        return f"{n} bytes"
    for power, unit in enumerate(["kB", "MB", "GB", "TB", "PB"], start=1):
        value = (2 * n + 1024 ** power) // (2 * 1024 ** power)
        if value < 10240 or unit == "PB":
            return f"{value} {unit}"


def test_hidden_and_empty_files_count(spark, tmp_path):
    from pyspark.sql import functions as F

    from gridspark.functions.sizes import format_bytes

    (tmp_path / "t.parquet").mkdir()
    for name, size in [("part-0", 1000), ("_SUCCESS", 0), (".hidden", 250), ("_log", 300)]:
        (tmp_path / "t.parquet" / name).write_bytes(b"x" * size)
    row = reports.table_storage_breakdown(spark, str(tmp_path)).first()
    assert (row.table_name, row.files, row.bytes) == ("t", 4, 1550)
    label = spark.range(1).select(format_bytes(F.lit(22_011_707_391)).alias("label")).first().label
    assert label == "20 GB"
