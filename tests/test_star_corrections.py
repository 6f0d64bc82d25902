"""Restated and rejected order lines: what is hidden, quarantined and accounted for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.jobs import retail as R
from tessera.jobs import star_corrections as J
from tessera.plans import star_corrections as C
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rejected_lines_match_reference(spark, data_root, tables):
    assert_same_rows(J.load_rejects(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", C.REJECTED_LINES_SQL)


@pytest.fixture(scope="module")
def corrected(spark, sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("corrected")
    stage = R.stage(spark, sf001)
    model, star = R.build_warehouse(spark, stage, f"{root}/model", f"{root}/star")
    before = {r.data_pk: r for r in star.table("dw_data").collect()}
    hidden = J.hide_restated(stage, model, star)
    return root, stage, model, star, before, hidden


def test_hidden_facts_match_reference(corrected, sf001):
    assert_same_rows(corrected[5].select("data_pk", "order_id_nr", "quantity_nr", "sales_nr", "profit_nr"), sf001, C.RESTATED_FACTS_SQL)


def test_correction_keeps_other_rows_and_repeats_safely(spark, corrected):
    root, stage, model, star, before, hidden = corrected
    gone = {r.data_pk for r in hidden.collect()}
    kept = {pk: row for pk, row in before.items() if pk not in gone}
    assert gone and {r.data_pk: r for r in star.table("dw_data").collect()} == kept
    assert J.hide_restated(stage, model, star).count() == 0
    again, star = R.build_warehouse(spark, stage, f"{root}/model", f"{root}/star")  # a later load does not bring them back
    assert not star.commits()[-1].rows_added.get("dw_data")
    assert {r.data_pk: r for r in star.table("dw_data").collect()} == kept


def test_restored_values_are_shown_again(spark, corrected):
    root, stage, model, star, before, hidden = corrected
    superseded = F.col("extracted_at") < F.col("latest_at")
    latest = stage.groupBy("row_id").agg(F.max("extracted_at").alias("latest_at"))
    old = stage.join(latest, "row_id").where(superseded).withColumn("extracted_at", F.col("latest_at") + F.expr("INTERVAL 1 DAY"))
    restored = stage.unionByName(old.select(stage.columns))
    R.load_model_batch(model, restored)
    R.load_star_batch(model, star)
    assert J.hide_restated(restored, model, star).count() > 0  # the values that had replaced them
    assert {r.data_pk for r in hidden.collect()} <= {r.data_pk for r in star.table("dw_data").collect()}


def test_every_month_balances_and_a_lost_line_is_noticed(spark, sf001, tmp_path):
    stage = R.stage(spark, sf001)
    balance = J.audited_load(stage, f"{tmp_path}/model", f"{tmp_path}/star")
    rows = balance.collect()
    assert sum(r.staged_lines for r in rows) == stage.select("row_id").distinct().count()
    assert C.unbalanced(balance).count() == 0
    assert C.unbalanced(balance.withColumn("fact_lines", F.col("fact_lines") + F.when(F.col("month") == "2010-03-01", 1).otherwise(0))).count() == 1
    repeated = J.audited_load(stage, f"{tmp_path}/model", f"{tmp_path}/star")
    assert sorted(map(str, repeated.collect())) == sorted(map(str, rows))


def test_current_lines_are_the_latest_extracts(spark):
    rows = [(1, "2024-01-01", "kept"), (2, "2024-01-01", "old"), (2, "2024-02-01", "new"), (3, "2024-01-01", "copy"), (3, "2024-01-01", "copy")]
    found = C.current_lines(spark.createDataFrame(rows, "row_id bigint, extracted_at string, value string"))
    assert sorted((r.row_id, r.value) for r in found.collect()) == [(1, "kept"), (2, "new"), (3, "copy")]
