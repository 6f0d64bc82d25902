"""The normalized model and the star schema against their reference SQL, and load invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.jobs import retail as R
from tessera.operators.keys import assign_surrogate_keys
from tessera.operators.loading import set_minus
from tessera.plans import retail_model as M
from tessera.plans import retail_star as S
from tests.oracle import assert_same_rows

STAR_SQL = {t: M.MODEL_CTES + S.STAR_CTES + f"SELECT * FROM {t}" for t in S.STAR_TABLES}
MODEL_SQL = {t: M.MODEL_CTES + f"SELECT * FROM {'category' if t == 'category' else t}"
             for t in M.MODEL_TABLES}
MODEL_SQL["order"] = M.MODEL_CTES + 'SELECT * FROM "order"'


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def warehouse(request, spark, data_root, tmp_path_factory):
    """Model and star built from one data set. The odd tables give some products two base
    margins for one segment, which the fact load must refuse; there the star holds only the
    five dimensions."""
    data_dir = f"{data_root}/{request.param}"
    root = tmp_path_factory.mktemp(f"wh-{request.param}")
    model = R.model_store(spark, f"{root}/model")
    R.load_model_batch(model, R.stage(spark, data_dir))
    star = R.star_store(spark, f"{root}/star")
    try:
        R.load_star_batch(model, star)
        fact_refused = False
    except ValueError:
        R.load_star_batch(model, star, tables=S.STAR_TABLES[:-1])
        fact_refused = True
    return data_dir, root, model, star, fact_refused


@pytest.mark.parametrize("table", M.MODEL_TABLES)
def test_model_table_matches_reference(warehouse, table):
    data_dir, _, model, _, _ = warehouse
    assert_same_rows(model.table(table), data_dir, MODEL_SQL[table])


@pytest.mark.parametrize("table", S.STAR_TABLES)
def test_star_table_matches_reference(warehouse, table):
    data_dir, _, _, star, fact_refused = warehouse
    if table == "dw_data" and fact_refused:
        assert star.rows_total("dw_data") == 0
        return
    assert_same_rows(star.table(table), data_dir, STAR_SQL[table])


def test_fact_refused_only_where_margins_repeat(warehouse):
    data_dir, _, _, _, fact_refused = warehouse
    assert fact_refused == data_dir.endswith("odd")


def test_rerun_adds_nothing_and_keeps_keys(spark, warehouse):
    data_dir, root, model, star, fact_refused = warehouse
    before = {t: sorted(tuple(r) for r in model.table(t).collect()) for t in ("order", "product")}
    model2 = R.model_store(spark, f"{root}/model")
    R.load_model_batch(model2, R.stage(spark, data_dir))
    assert all(v == 0 for v in model2.commits()[-1].rows_added.values())
    for t, rows in before.items():
        assert sorted(tuple(r) for r in model2.table(t).collect()) == rows
    if not fact_refused:
        star2 = R.star_store(spark, f"{root}/star")
        R.load_star_batch(model2, star2)
        assert all(v == 0 for v in star2.commits()[-1].rows_added.values())


def test_keys_unique_and_foreign_keys_resolve(warehouse):
    _, _, model, _, _ = warehouse
    for t in M.TARGETS:
        df = model.table(t.name)
        assert df.select(t.key).distinct().count() == df.count()
    items = model.table("order_item")
    for parent, key in (("order", "order_id"), ("product", "product_id"), ("ship_mode", "mode_id")):
        assert items.join(model.table(parent), key, "left_anti").count() == 0


def test_set_minus_is_null_safe_and_distinct(spark):
    left = spark.createDataFrame([(1, None), (2, "a"), (2, "a")], "k int, v string")
    right = spark.createDataFrame([(1, None)], "k int, v string")
    assert [tuple(r) for r in set_minus(left, right).collect()] == [(2, "a")]


@pytest.mark.parametrize("limit", [20, 101, 10 ** 9])
def test_surrogate_keys_follow_column_order_at_any_partition_count(spark, limit):
    rows = [("z",), ("a",), ("m",), (None,)] + [(f"x{i:04d}",) for i in range(300)]
    df = spark.createDataFrame(rows, "name string").repartition(7)
    keyed = assign_surrogate_keys(df, "id", ["name"], start=1, rows_per_partition=limit)
    got = [tuple(r) for r in keyed.orderBy("id").collect()]
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or ""))
    assert got == [(i + 2, r[0]) for i, r in enumerate(expected)]


def test_period_labels(spark):
    from tessera.functions.scalars import month_label, quarter_label
    df = spark.createDataFrame([("2015-05-03",)], "d string").select(F.to_date("d").alias("d"))
    r = df.select(F.month("d"), month_label("d"), quarter_label("d"), F.year("d")).first()
    assert tuple(r) == (5, "MAY      ", "2015 Q2", 2015)
