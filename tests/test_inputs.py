"""What happens when input files change, differ from the declared layout or arrive twice."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.jobs import epidemic
from tessera.jobs import retail
from tessera.sources.tables import RETAIL_STAGE_SCHEMA, SchemaMismatch, _layouts, read_table
from tessera.streaming.running_totals import _updater


def test_published_view_follows_its_inputs(spark, sf001, tmp_path):
    for name in ("epi_deaths", "epi_vaccinations"):
        read_table(spark, sf001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    view = epidemic.progress_view(spark, str(tmp_path))
    before = view.count()
    assert before > 0
    read_table(spark, sf001, "epi_vaccinations").write.mode("append").parquet(str(tmp_path / "epi_vaccinations.parquet"))
    assert spark.table("v_percent_population_vaccinated").count() == 2 * before


@pytest.mark.parametrize("change", [
    lambda rows: rows.withColumn("extra", F.lit(1)),
    lambda rows: rows.drop("profit"),
    lambda rows: rows.withColumn("quantity_ordered_new", F.col("quantity_ordered_new").cast("smallint")),
])
def test_one_file_of_another_layout_is_rejected(spark, sf001, tmp_path, change):
    rows = read_table(spark, sf001, "retail_stage").limit(20)
    folder = str(tmp_path / "retail_stage.parquet")
    rows.write.parquet(folder)
    assert retail.raw_stage(spark, str(tmp_path)).count() == 20
    change(rows).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        retail.raw_stage(spark, str(tmp_path))


def test_ingest_keeps_the_latest_extract_of_a_line(spark, sf001, tmp_path):
    line = read_table(spark, sf001, "retail_stage").limit(1)
    versions = [line.withColumn("quantity_ordered_new", F.lit(q)).withColumn(
        "extracted_at", F.lit(dt.datetime(2012, 1, day)).cast("timestamp_ntz")) for day, q in ((3, 7), (9, 2), (5, 4))]
    versions[0].union(versions[1]).union(versions[2]).select(*RETAIL_STAGE_SCHEMA.fieldNames()).write.parquet(
        str(tmp_path / "retail_stage.parquet"))
    assert [r.quantity_ordered_new for r in retail.stage_ingest(spark, str(tmp_path)).collect()] == [2]


def test_layouts_of_many_files_take_one_job(spark, sf001, tmp_path):
    read_table(spark, sf001, "retail_stage").limit(400).repartition(40).write.parquet(str(tmp_path / "retail_stage.parquet"))
    status = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("layouts", "reading file layouts")
    try:
        files = read_table(spark, str(tmp_path), "retail_stage").inputFiles()
        before = len(status.getJobIdsForGroup("layouts"))
        assert len(files) == 40 and len(_layouts(spark, files)) == 1
        assert len(status.getJobIdsForGroup("layouts")) - before <= 4  # one query, whose stages adaptive execution runs as jobs
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


class _State:
    """Keeps a state tuple the way the streaming engine does."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_resent_reports_emit_nothing():
    update = _updater("location", "date", "reported_at", ["n"], ["total"])
    reports = pd.DataFrame({"date": [dt.date(2021, 1, 1), dt.date(2021, 1, 2)], "n": [3, 4],
                            "reported_at": pd.to_datetime(["2021-01-03", "2021-01-03"])})
    state = _State()
    (first,) = update(("A",), iter([reports]), state)
    assert first["total"].tolist() == [3, 7]
    assert list(update(("A",), iter([reports]), state)) == []
    revised = reports.head(1).assign(n=5, reported_at=pd.Timestamp("2021-01-04"))
    (again,) = update(("A",), iter([revised]), state)
    assert again["total"].tolist() == [5, 9]
