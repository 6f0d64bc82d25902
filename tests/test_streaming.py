"""Streaming jobs on small arrivals built here: late days, revisions, re-sent copies, restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.sources.tables import EPI_DEATHS_SCHEMA, HOUSING_SALES_SCHEMA
from tessera.streaming.dedupe import dedupe_sales_stream
from tessera.streaming.running_totals import deaths_running_totals
from tessera.streaming.sinks import UpsertSink

D = dt.date
T = dt.datetime


def _report(loc, day, stamp, cases, deaths):
    return ("X", "Asia", loc, day, 100, None, cases, None, deaths, stamp)


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_running_totals_follow_late_and_revised_reports(spark, tmp_path):
    src, root = str(tmp_path / "in"), str(tmp_path / "state")
    _land(spark, src, [_report("A", D(2021, 1, 1), T(2021, 1, 2), 5, 1),
                       _report("A", D(2021, 1, 3), T(2021, 1, 4), 7, None),
                       _report("B", D(2021, 1, 1), T(2021, 1, 2), None, None)], EPI_DEATHS_SCHEMA)
    first = {(r.location, r.date): (r.running_new_cases, r.running_new_deaths)
             for r in deaths_running_totals(spark, src, EPI_DEATHS_SCHEMA, root).collect()}
    assert first == {("A", D(2021, 1, 1)): (5, 1), ("A", D(2021, 1, 3)): (12, 1),
                     ("B", D(2021, 1, 1)): (None, None)}
    # A late day, a revision of day 1 and an exact re-sent copy arrive after a restart.
    _land(spark, src, [_report("A", D(2021, 1, 2), T(2021, 2, 1), 10, 2),
                       _report("A", D(2021, 1, 1), T(2021, 1, 9), 3, None),
                       _report("A", D(2021, 1, 3), T(2021, 1, 4), 7, None),
                       _report("B", D(2021, 1, 2), T(2021, 1, 3), 4, 0)], EPI_DEATHS_SCHEMA)
    rows = deaths_running_totals(spark, src, EPI_DEATHS_SCHEMA, root).collect()
    got = {(r.location, r.date): (r.new_cases, r.running_new_cases, r.running_new_deaths)
           for r in rows}
    assert got == {("A", D(2021, 1, 1)): (3, 3, None), ("A", D(2021, 1, 2)): (10, 13, 2),
                   ("A", D(2021, 1, 3)): (7, 20, 2), ("B", D(2021, 1, 1)): (None, None, None),
                   ("B", D(2021, 1, 2)): (4, 4, 0)}


def _sale(uid, parcel, address):
    base = dict.fromkeys(HOUSING_SALES_SCHEMA.fieldNames())
    base.update(UniqueID=uid, ParcelID=parcel, PropertyAddress=address, LandUse="X",
                SaleDate=D(2015, 1, 1), SalePrice=Decimal("10.00"), LegalReference="L")
    return tuple(base[f] for f in HOUSING_SALES_SCHEMA.fieldNames())


def test_stream_dedupe_replaces_survivor_with_lower_id(spark, tmp_path):
    src, root = str(tmp_path / "in"), str(tmp_path / "state")
    _land(spark, src, [_sale(9, "P", None), _sale(5, "Q", "a")], HOUSING_SALES_SCHEMA)
    assert sorted(r.UniqueID for r in
                  dedupe_sales_stream(spark, src, HOUSING_SALES_SCHEMA, root).collect()) == [5, 9]
    _land(spark, src, [_sale(7, "P", None), _sale(6, "Q", "a"), _sale(1, "Q", "b")],
          HOUSING_SALES_SCHEMA)
    assert sorted(r.UniqueID for r in
                  dedupe_sales_stream(spark, src, HOUSING_SALES_SCHEMA, root).collect()) == [1, 5, 7]


def test_sink_replaces_its_table_by_the_current_rows(spark, tmp_path):
    schema = StructType([StructField("k", LongType()), StructField("v", StringType())])
    sink = UpsertSink(spark, str(tmp_path), schema, ["k"], compact_every=3)
    for batch_id in range(5):
        rows = spark.createDataFrame([(1, f"v{batch_id}"), (10 + batch_id, "own")], schema)
        sink.write_batch(rows, batch_id)
        sink.write_batch(rows, batch_id)  # a replay changes nothing
    assert [c.batch_id for c in sink.store.commits_of("updates")] == [3, 4, 5]
    assert sink.store.rows_total("updates") == 4 + 2 + 2
    expected = [(1, "v4"), *((10 + i, "own") for i in range(5))]
    for reader in (sink, UpsertSink(spark, str(tmp_path), schema, ["k"])):
        assert sorted(tuple(r) for r in reader.current().collect()) == expected
