"""The full reporting run, the dashboard tables and the approximate quantile reports."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.functions.scalars import is_country_row, rounded_percent
from tessera.jobs import epidemic as J
from tessera.jobs import housing as HJ
from tessera.plans import housing as H


def test_reporting_run_counts_every_report(spark, sf001):
    out = {r.report_name: (r.seq, r.n_rows) for r in J.reporting_run(spark, sf001).collect()}
    assert [out[n][0] for n in J.REPORT_ORDER] == list(range(1, 12))
    assert out["epi_progress_first_500"][1] == min(500, out["epi_progress_view"][1])
    assert out["epi_global_totals"][1] == 1
    assert spark.table("percent_population_vaccinated").count() == out["epi_percent_vaccinated"][1]
    assert spark.table("epi_death_rate").count() == out["epi_death_rate"][1]


def test_dashboard_tables_are_written(spark, sf001):
    out = {r.table_name: r.n_rows for r in J.dashboard_extract(spark, sf001).collect()}
    assert set(out) == set(J.DASHBOARD_SHEETS)
    assert out["global_numbers"] == 1


def _rank_ok(values, got, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_peak_rate_quantiles_are_within_rank_error(spark, sf001):
    deaths = spark.read.parquet(f"{sf001}/epi_deaths.parquet")
    peaks = [r.p for r in deaths.where(is_country_row("location") & F.col("continent").isNotNull())
             .groupBy("location").agg(F.max(rounded_percent("total_cases", "population")).alias("p"))
             .where(F.col("p").isNotNull()).collect()]
    row = J.peak_rate_quantiles(spark, sf001).first()
    assert row.n_locations == len(peaks)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert _rank_ok(peaks, v, q, max(1.0, 0.01 * len(peaks)))


def test_price_quantiles_are_within_rank_error(spark, sf001):
    cleaned = H.clean(HJ._sales(spark, sf001))
    prices = {}
    for r in cleaned.select(F.trim("City").alias("city"), "SalePrice").collect():
        prices.setdefault(r.city, []).append(r.SalePrice)
    for r in HJ.price_quantiles(spark, sf001).collect():
        assert r.n_sales == len(prices[r.city])
        slack = max(1.0, 0.01 * r.n_sales)
        assert _rank_ok(prices[r.city], r.median_price, 0.5, slack)
        assert _rank_ok(prices[r.city], r.p90_price, 0.9, slack)
