"""Star reports, the category walk, stage preparation and the incremental and restarted loads."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.jobs import retail as R
from tessera.operators.hierarchy import walk_to_roots
from tessera.operators.loading import load_keyed
from tessera.plans import retail_model as M
from tessera.plans import retail_star as S
from tessera.plans import star_reports as SR
from tessera.sources.batch_store import BatchStore
from tests.oracle import assert_same_rows

_STAR = M.MODEL_CTES + S.STAR_CTES
REPORT_SQL = {
    "sales_by_month": _STAR + """
        SELECT year_nr, month_nr, count(*) AS n_lines, count(DISTINCT order_id_nr) AS n_orders,
               sum(sales_nr) AS sales, sum(profit_nr) AS profit
        FROM dw_data JOIN dw_period ON period_fk = period_pk GROUP BY 1, 2""",
    "sales_by_region_category": _STAR + """
        SELECT country_tx, region_tx, category_tx, count(*) AS n_lines, sum(sales_nr) AS sales,
               sum(profit_nr) AS profit
        FROM dw_data JOIN dw_location ON location_fk = location_pk
        JOIN dw_product ON product_fk = product_pk GROUP BY 1, 2, 3""",
    "top_products_by_profit": _STAR + """
        SELECT category_tx, CAST(rank AS INTEGER) AS rank, product_pk, product_name_tx, total_profit FROM (
          SELECT category_tx, row_number() OVER (PARTITION BY category_tx
                 ORDER BY total_profit DESC, product_pk) AS rank, product_pk, product_name_tx, total_profit
          FROM (SELECT product_fk AS product_pk, sum(profit_nr) AS total_profit FROM dw_data GROUP BY 1) t
          JOIN dw_product USING (product_pk)) r WHERE rank <= 10""",
    "customer_value": _STAR + """
        SELECT customer_pk, customer_name_tx, count(DISTINCT order_id_nr) AS n_orders,
               count(*) AS n_lines, sum(sales_nr) AS sales, sum(profit_nr) AS profit,
               min(period_dt) AS first_order_dt, max(period_dt) AS last_order_dt
        FROM dw_data JOIN dw_customer ON customer_fk = customer_pk
        JOIN dw_period ON period_fk = period_pk GROUP BY 1, 2""",
    "ship_lag_by_mode": _STAR + """
        SELECT ship_mode_tx, count(*) AS n_lines,
               avg(date_diff('day', period_dt, ship_date_dt)) AS avg_lag_days,
               CAST(max(date_diff('day', period_dt, ship_date_dt)) AS INTEGER) AS max_lag_days,
               count(*) FILTER (WHERE date_diff('day', period_dt, ship_date_dt) < 0) AS negative_lag_lines
        FROM dw_data JOIN dw_period ON period_fk = period_pk GROUP BY 1""",
}


@pytest.fixture(scope="module")
def star(spark, sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("star-reports")
    _, star = R.build_warehouse(spark, R.stage(spark, sf001), f"{root}/m", f"{root}/s")
    return star.table


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_star_report_matches_reference(star, sf001, name):
    assert_same_rows(getattr(SR, name)(star), sf001, REPORT_SQL[name])


def test_distinct_customers_within_five_percent(star, sf001):
    approx = {(r.country_tx, r.year_nr): (r.n_lines, r.approx_customers)
              for r in SR.distinct_customers(star).collect()}
    exact = {}
    loc = star("dw_location").select(F.col("location_pk").alias("location_fk"), "country_tx")
    per = star("dw_period").select(F.col("period_pk").alias("period_fk"), "year_nr")
    for r in (star("dw_data").join(loc, "location_fk").join(per, "period_fk")
              .groupBy("country_tx", "year_nr")
              .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_fk").alias("d"))
              .collect()):
        exact[(r.country_tx, r.year_nr)] = (r.n, r.d)
    assert approx.keys() == exact.keys()
    for k, (n, d) in exact.items():
        assert approx[k][0] == n
        assert abs(approx[k][1] - d) <= 0.05 * d


def test_walk_handles_depth_cycles_and_missing_parents(spark):
    rows = [(1, "a", None), (2, "b", 1), (3, "c", 2), (4, "d", 3), (5, None, 1), (6, "f", 5),
            (7, "g", 8), (8, "h", 7), (9, "i", 99), (10, "j", 10)]
    df = spark.createDataFrame(rows, "id long, name string, parent long")
    got = {r.id: (r.depth, r.root_id, r.path)
           for r in walk_to_roots(df, "id", "parent", "name").collect()}
    assert got[1] == (1, 1, "a")
    assert got[4] == (4, 1, "a > b > c > d")
    assert got[6] == (3, 1, None)
    for broken in (7, 8, 9, 10):
        assert got[broken] == (None, None, None)


def test_category_paths_cover_both_levels(spark, sf001):
    paths = R.category_paths(spark, sf001).collect()
    assert {r.depth for r in paths} <= {1, 2}
    for r in paths:
        if r.depth == 2 and r.path is not None:
            assert r.path.endswith(" > " + r.category_name)


def test_ingest_keeps_latest_extract_per_line(spark, sf001):
    from tests.oracle import duckdb_rows
    got = R.stage_ingest(spark, sf001)
    assert got.columns == [f.name for f in R.RETAIL_STAGE_SCHEMA.fields]
    _, expected = duckdb_rows(sf001, "SELECT count(DISTINCT row_id) FROM retail_stage")
    assert got.count() == expected[0][0]
    assert got.where(F.col("ship_mode") == "").count() == 0


def test_ingest_rejects_other_layouts(spark, sf001):
    from tessera.sources.tables import SchemaMismatch, check_schema
    raw = R.raw_stage(spark, sf001).withColumn("discount", F.col("discount").cast("double"))
    with pytest.raises(SchemaMismatch):
        check_schema(raw, R.RETAIL_STAGE_SCHEMA, "retail_stage")


def test_arrival_report_matches_reference(spark, sf001):
    sql = """
    WITH first_seen AS (SELECT row_id, min(extracted_at) AS f FROM retail_stage GROUP BY 1),
    pairs AS (SELECT CAST(date_trunc('month', extracted_at) AS DATE) AS arrival_month, row_id,
                     extracted_at, count(*) AS copies,
                     count(*) FILTER (WHERE extracted_at > CAST(order_date AS TIMESTAMP) + INTERVAL 30 DAY) AS late
              FROM retail_stage GROUP BY 1, 2, 3)
    SELECT arrival_month, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(sum(late) AS BIGINT) AS late_rows,
           CAST(sum(copies) - count(*) AS BIGINT) AS repeat_rows,
           count(*) FILTER (WHERE extracted_at > f) AS restated_rows
    FROM pairs JOIN first_seen USING (row_id) GROUP BY 1"""
    assert_same_rows(R.stage_arrival_report(spark, sf001), sf001, sql)


def test_incremental_batches_equal_full_load(spark, sf001, tmp_path):
    counts = {r.table_name: r for r in
              R.incremental_load(spark, R.stage(spark, sf001), str(tmp_path / "inc")).collect()}
    full = {r.table_name: r.rows_total for r in R.norm_load(spark, sf001).collect()}
    for t, r in counts.items():
        assert r.rows_after_batch_2 == full[t], t
        assert r.rows_added_by_rerun == 0
        assert r.rows_after_batch_1 <= r.rows_after_batch_2


def test_restart_matches_uninterrupted_load(spark, sf001, tmp_path):
    out = {r.table_name: r for r in
           R.restarted_load(spark, R.stage(spark, sf001), str(tmp_path / "restart")).collect()}
    fresh = R.model_store(spark, str(tmp_path / "full"))
    R.load_model_batch(fresh, R.stage(spark, sf001))
    restarted = R.model_store(spark, str(tmp_path / "restart"))
    for t in M.MODEL_TABLES:
        assert out[t].visible_before_restart == 0
        assert out[t].rows_total == fresh.rows_total(t)
        a = sorted(tuple(x) for x in restarted.table(t).collect())
        b = sorted(tuple(x) for x in fresh.table(t).collect())
        assert a == b, t


def test_batch_compares_only_rows_that_share_its_values(spark, tmp_path):
    schema = "id bigint, owner bigint, item string"
    store = BatchStore(spark, str(tmp_path), {"t": spark.createDataFrame([], schema).schema})
    for rows, added in (([(1, "a"), (None, "a"), (2, None)], 3),
                        ([(1, "a"), (1, "b"), (None, "a"), (None, "b"), (2, None), (2, None)], 2)):
        batch = store.begin()
        new = spark.createDataFrame(rows, "owner bigint, item string")
        assert load_keyed(batch, "t", new, "id", ["owner", "item"], compare_by="owner") == added
        batch.commit()
    assert sorted(r.id for r in store.table("t").collect()) == [1, 2, 3, 4, 5]


def test_lines_are_shuffled_once_to_find_their_keys(spark, sf001, tmp_path):
    stage, store = R.stage(spark, sf001), R.model_store(spark, f"{tmp_path}/model")
    R.load_model_batch(store, stage)
    plan = M.order_items(stage, store.table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2  # the lines and the orders


def test_small_loads_share_the_distinct_values_of_the_stage(spark):
    stage = spark.createDataFrame([("high", "air", 1), ("high", "air", 2), (None, "air", 3)], "order_priority string, ship_mode string, row_id bigint")
    sources = M.load_sources(stage, ["priority", "ship_mode", "order"])
    assert sources["order"] is stage and sources["priority"] is sources["ship_mode"]
    assert {tuple(r) for r in sources["priority"].collect()} == {("high", "air"), (None, "air")} and sources["priority"].count() == 2
