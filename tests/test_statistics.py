"""Tests for rounding, quantiles, ranking and sketches against exact results."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expm1, spark_partition_id

from tests.support import assert_matches_sql, collect_sorted_rows, run_sql
from tillwise.functions.rounding import exact_ratio, round_estimate
from tillwise.operators.quantiles import exact_quantiles
from tillwise.operators.ranking import split_into_ordered_slices, with_row_numbers
from tillwise.operators.sales import approximate_distinct_counts
from tillwise.plans import sales, sales_sql
from tillwise.runtime import create_small_df

PERCENTS = (0, 25, 30, 50, 80, 100)


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_exact_ratio_rounds_half_even(spark, places):
    rng = random.Random(places)
    cases = [
        (Decimal(rng.randint(-9999, 9999)) / 200, rng.randint(1, 40))
        for _ in range(2000)
    ]
    tie_numerator = 10**24 // 10**places // 2
    cases += [
        (tie_numerator + Decimal(offset), 10**24)
        for offset in (0, "0.001", 2 * tie_numerator)
    ]
    df = create_small_df(spark, cases, "top decimal(32,3), bottom decimal(30,0)")
    rounded = df.select(exact_ratio(col("top"), col("bottom"), places)).collect()
    expected = [
        round(Fraction(numerator) / denominator, places)
        for numerator, denominator in cases
    ]
    assert [Fraction(row[0]) for row in rounded] == expected


def test_round_estimate_rounds_ties_half_even_after_log_round_trip(spark):
    amounts = [
        Fraction(random.Random(n).randrange(10**8) * 10 + 5, 1000) for n in range(2000)
    ]
    df = create_small_df(
        spark, [(math.log1p(amount),) for amount in amounts], "y double"
    )
    rounded = df.select(round_estimate(expm1("y"), 2)).collect()
    assert [row[0] for row in rounded] == [
        float(round(amount, 2)) for amount in amounts
    ]


def test_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(0)
    samples = {
        "one": [3.0],
        "few": [1.0, 2.0, 4.0, 10.0],
        "signed": rng.normal(0, 1e6, 2001),
        "one band": 1e9 + rng.uniform(size=1500),
        "mostly equal": np.where(
            rng.uniform(size=3000) < 0.6, 0.0, rng.lognormal(size=3000)
        ),
        "vast": 10 ** rng.uniform(-200, 200, 500),
    }
    rows = [(name, value) for name in samples for value in [*samples[name], None]]
    df = create_small_df(spark, rows, "sample string, x double")
    quantiles_df = exact_quantiles(df, "x", PERCENTS, ["sample"])
    result = {row[0]: row[1:] for row in quantiles_df.collect()}
    for name, values in samples.items():
        assert result[name] == pytest.approx(np.percentile(values, PERCENTS), rel=1e-12)


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = with_row_numbers(
        session.range(5000).repartition(7), [desc("id")], "place"
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert collect_sorted_rows(numbered_df) == [
        (value, 5000 - value) for value in range(5000)
    ]


@pytest.mark.parametrize("keys", [[], [4], [-(2**63), -1, 0, 7, 2**63 - 1]])
def test_slices_contain_each_row_once_in_key_order(spark, keys):
    slices = split_into_ordered_slices(
        create_small_df(spark, zip(keys), "key bigint"), "key", 3
    )
    assert [
        key for slice_df in slices for (key,) in collect_sorted_rows(slice_df)
    ] == keys


def test_approx_distinct_counts_are_exact_below_sketch_capacity(spark, any_dir):
    estimates_df = sales.approx_monthly_reach(spark, any_dir)
    assert_matches_sql(estimates_df, any_dir, sales_sql.EXACT_MONTHLY_DISTINCT_COUNTS)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    lines_df = spark.range(300_000).selectExpr(
        "add_months(DATE '2011-01-01', int(id % 2)) AS anio_mes",
        "id % 50001 AS customer_id",
        "string(id % 101) AS stockcode",
        "string(id) AS invoice",
        "1.5 AS monto_venta",
    )
    columns = ["period_label", "total_clientes", "total_productos", "total_facturas"]
    estimates = collect_sorted_rows(
        approximate_distinct_counts(lines_df).select(columns)
    )
    expected = [(50_001, 101, n_invoices) for n_invoices in (150_000, 150_000, 300_000)]
    assert [row[0] for row in estimates] == ["2011-01", "2011-02", "total"]
    assert [row[1:] for row in estimates] == [
        pytest.approx(row, rel=0.03) for row in expected
    ]
    duplicated_df = lines_df.union(lines_df.limit(70_000)).repartition(5)
    assert (
        collect_sorted_rows(approximate_distinct_counts(duplicated_df).select(columns))
        == estimates
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    customers = run_sql(any_dir, sales_sql.CUSTOMER_RFM)
    rows = sales.approx_rfm_quantiles(spark, any_dir).collect()
    assert len(rows) == (9 if len(customers) else 0)
    for metric, percent, n, estimate in rows:
        values = customers[metric].to_numpy()
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (percent / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (percent / 100 - 0.001) * n - 1
