"""Building blocks checked against brute-force Python versions on small inputs.

Inputs are made up for the tests.
"""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.operators.best import asc_nulls_last, best_per_key, desc_time_nulls_last
from gridspark.operators.hierarchy import resolve_upward
from gridspark.operators.positions import sequential_positions
from gridspark.operators.quantiles import exact_lower_quantiles
from gridspark.operators.runs import longest_absence


def _lower_quantile(values, num, den):
    xs = sorted(values)
    k = -(-len(xs) * num // den)
    return xs[k - 1]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-50, 50)), min_size=1, max_size=120))
def test_exact_quantiles_match_sorting(spark, data):
    df = spark.createDataFrame(data, "g string, v int")
    got = {r["g"]: r for r in exact_lower_quantiles(
        df, ["g"], "v", {"p50": (1, 2), "p90": (9, 10), "p99": (99, 100)}, accuracy=100, count_name="n").collect()}
    groups = {}
    for g, v in data:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g]["n"] == len(vs)
        assert got[g]["p50"] == _lower_quantile(vs, 1, 2)
        assert got[g]["p90"] == _lower_quantile(vs, 9, 10)
        assert got[g]["p99"] == _lower_quantile(vs, 99, 100)


def test_exact_quantiles_on_a_group_far_larger_than_its_band(spark):
    rng = random.Random(7)
    values = [rng.random() * 1000 for _ in range(20000)] + [5.0] * 3000
    df = spark.createDataFrame([("hot", v) for v in values] + [("cold", 1.0)], "g string, v double")
    got = {r["g"]: r for r in exact_lower_quantiles(df, ["g"], "v", {"p50": (50, 100), "p90": (90, 100)}).collect()}
    assert got["hot"]["p50"] == _lower_quantile(values, 50, 100)
    assert got["hot"]["p90"] == _lower_quantile(values, 90, 100)
    assert got["cold"]["p50"] == 1.0


def test_best_per_key_orders_flags_then_times_with_nulls_last(spark):
    t = dt.datetime
    rows = [
        ("m", 1, "I", t(2025, 1, 1, 1)),
        ("m", 1, "V", None),
        ("m", 1, "V", t(2025, 1, 1, 3)),
        ("m", None, "I", t(2025, 1, 1, 2)),
        ("m", None, "I", None),
    ]
    df = spark.createDataFrame(rows, "meter_id string, block_no int, vee_flag string, received_ts timestamp_ntz")
    rank = F.when(F.col("vee_flag") == "V", 0).otherwise(1)
    got = best_per_key(df, ["meter_id", "block_no"], [rank, *asc_nulls_last("received_ts")], ["vee_flag", "received_ts"])
    out = {r["block_no"]: (r["vee_flag"], r["received_ts"]) for r in got.collect()}
    assert out == {1: ("V", t(2025, 1, 1, 3)), None: ("I", t(2025, 1, 1, 2))}


def test_latest_first_with_null_times_oldest(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [("m", None, 3), ("m", t(2025, 1, 1), 9), ("m", t(2025, 1, 1), 2), ("n", None, 4)],
        "meter_id string, updated_ts timestamp_ntz, vendor_id int")
    got = best_per_key(df, ["meter_id"], [*desc_time_nulls_last("updated_ts"), *asc_nulls_last("vendor_id")],
                       ["updated_ts", "vendor_id"])
    assert {r["meter_id"]: r["vendor_id"] for r in got.collect()} == {"m": 2, "n": 4}


def test_sequential_positions_number_rows_in_order_across_partitions(spark):
    rng = random.Random(3)
    data = [(i, rng.randint(0, 40)) for i in range(500)]
    df = spark.createDataFrame(data, "id long, t int").repartition(7)
    got = sequential_positions(df, [F.col("t"), F.col("id")], "pos").collect()
    expected = {row[0]: n + 1 for n, row in enumerate(sorted(data, key=lambda r: (r[1], r[0])))}
    assert {r["id"]: r["pos"] for r in got} == expected


def test_longest_absence_against_day_by_day_scan(spark):
    start, end = dt.date(2025, 1, 1), dt.date(2025, 1, 10)
    present = {"a": [2, 3, 7], "b": [], "c": list(range(1, 11)), "d": [1, 10], "e": [4, 8]}
    keys = spark.createDataFrame([(k,) for k in present], "meter_id string")
    rows = [(k, dt.date(2025, 1, d)) for k, ds in present.items() for d in ds]
    got = {r["meter_id"]: (r["len"], r["from"]) for r in
           longest_absence(keys, spark.createDataFrame(rows, "meter_id string, day date"), "meter_id",
                           start, end, "len", "from").collect()}
    for k, ds in present.items():
        best, best_from, run, run_from = 0, None, 0, None
        for d in range(1, 11):
            if d in ds:
                run = 0
                continue
            run_from = dt.date(2025, 1, d) if run == 0 else run_from
            run += 1
            if run > best:
                best, best_from = run, run_from
        assert got[k] == (best, best_from), k


def test_resolve_upward_handles_chains_stops_missing_codes_and_loops(spark):
    nodes = [
        ("S1", "S", None), ("F1", "F", "S1"), ("T1", "T", "F1"), ("C1", "C", "T1"),
        ("C2", "C", "X9"),          # parent missing
        ("T2", "T", "S1"), ("C3", "C", "T2"),   # reaches a substation first
        ("L1", "C", "L2"), ("L2", "T", "L1"), ("C4", "C", "L1"),   # loop
        ("C5", "C", None),          # chain ends
        ("F2", "F", "T1"),          # a feeder resolves to itself
    ]
    df = spark.createDataFrame(nodes, "code string, node_type string, parent string")
    got = {r["code"]: (r["found_code"], r["hops"]) for r in resolve_upward(df).collect()}
    assert got["C1"] == ("F1", 2) and got["T1"] == ("F1", 1) and got["F1"] == ("F1", 0)
    assert got["F2"] == ("F2", 0)
    for code in ["C2", "C3", "T2", "L1", "L2", "C4", "C5", "S1"]:
        assert got[code] == (None, None), code


def test_resolve_upward_on_a_long_chain_takes_few_rounds(spark):
    n = 300
    nodes = [("N0", "F", None)] + [(f"N{i}", "T", f"N{i - 1}") for i in range(1, n)]
    got = {r["code"]: r["hops"] for r in resolve_upward(spark.createDataFrame(nodes, T.StructType([
        T.StructField("code", T.StringType()), T.StructField("node_type", T.StringType()),
        T.StructField("parent", T.StringType())]))).collect()}
    assert all(got[f"N{i}"] == i for i in range(n))


def test_rows_that_share_a_code_keep_their_own_parents(spark):
    from gridspark.plans.feeders import hierarchy_feeder_of_meter

    rows = [(1, "F", "F1", None, None, 1, None), (2, "F", "F2", None, None, 1, None),
            (3, "T", "T1", "F1", "A", 1, None), (4, "T", "T1", "F2", "B", 1, None)]
    table = spark.createDataFrame(rows, "element_id long, element_type string, element_code string, parent_code string, "
                                        "meter_id string, record_status int, updated_ts timestamp_ntz")
    assert {r.meter_id: (r.feeder_code, r.hops) for r in hierarchy_feeder_of_meter(table).collect()} == {"A": ("F1", 1), "B": ("F2", 1)}
