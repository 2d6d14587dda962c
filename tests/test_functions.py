import datetime as dt

from pyspark.sql import functions as F

from gridspark.functions.dates import (
    calendar, day_key, key_of, key_to_date, on_days, within_report_window)
from gridspark.functions.sizes import format_bytes


def test_size_labels(spark):
    sizes = [0, 10239, 10240, 3884935, 10485760, 10485247, 1024 ** 4 * 20000]
    df = spark.createDataFrame([(s,) for s in sizes], "n long")
    got = [r[0] for r in df.select(format_bytes("n")).collect()]
    assert got == ["0 bytes", "10239 bytes", "10 kB", "3794 kB", "10 MB", "10239 kB", "20 PB"]


def test_day_keys_round_trip_and_reject_impossible_dates(spark):
    keys = [20250101, 20241231, 20000101, 20250230, 2025011, None, -20250101, 20251301]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = [r[0] for r in df.select(key_to_date("k")).collect()]
    assert got == [dt.date(2025, 1, 1), dt.date(2024, 12, 31), dt.date(2000, 1, 1), None, None, None, None, None]
    assert key_of("2025-01-04") == 20250104
    assert df.select(day_key(F.lit(dt.date(2024, 12, 31)))).first()[0] == 20241231


def test_report_window_drops_the_last_fraction_of_a_second(spark):
    t = dt.datetime
    times = [t(2025, 1, 1, 0, 0), t(2025, 1, 1, 23, 59, 59), t(2025, 1, 1, 23, 59, 59, 500000), t(2025, 1, 2)]
    df = spark.createDataFrame([(x,) for x in times], "ts timestamp_ntz")
    d = dt.date(2025, 1, 1)
    assert df.where(within_report_window("ts", d, d)).count() == 2
    assert df.where(on_days("ts", d, d)).count() == 3


def test_calendar_is_empty_when_reversed(spark):
    assert calendar(spark, "2025-01-03", "2025-01-01").count() == 0
    assert [r[0] for r in calendar(spark, "2024-12-31", "2025-01-01").collect()] == [
        dt.date(2024, 12, 31), dt.date(2025, 1, 1)]
