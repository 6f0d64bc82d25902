"""Runnable housing cleaning jobs over a data folder holding ``housing_sales.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans import comparable_sales as comparables
from tessera.plans import housing as H
from tessera.plans import housing_market as market
from tessera.session import fresh_folder
from tessera.sources.batch_store import BatchStore
from tessera.sources.catalog import save_table
from tessera.sources.tables import HOUSING_SALES_SCHEMA, read_checked

CLEAN_TABLE = "housing_clean"
CLEAN_AS_WRITTEN_TABLE = "housing_clean_as_written"
PARCELS_TABLE = "housing_parcels"


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, data_dir, "housing_sales", HOUSING_SALES_SCHEMA)


def address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.address_candidates(_sales(spark, data_dir))


def address_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.fill_addresses(_sales(spark, data_dir))


def split_property(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.split_property(_sales(spark, data_dir))


def split_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.split_owner(_sales(spark, data_dir))


def vacant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.vacant_counts(_sales(spark, data_dir))


def vacant_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.vacant_recode(_sales(spark, data_dir))


def vacant_recode_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.vacant_recode_as_written(_sales(spark, data_dir))


def dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.dedupe(_sales(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.duplicate_report(_sales(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the cleaned sales as a new table (the raw table is untouched) and returns it."""
    folder = fresh_folder(spark, "housing-clean")
    return save_table(H.clean(_sales(spark, data_dir)), CLEAN_TABLE, f"{folder}/{CLEAN_TABLE}")


def clean_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_folder(spark, "housing-clean-as-written")
    return save_table(H.clean_as_written(_sales(spark, data_dir)), CLEAN_AS_WRITTEN_TABLE,
                      f"{folder}/{CLEAN_AS_WRITTEN_TABLE}")


def price_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.price_by_city_year(H.clean(_sales(spark, data_dir)))


def owner_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.owner_portfolio(H.clean(_sales(spark, data_dir)))


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.price_quantiles(H.clean(_sales(spark, data_dir)))


def parcel_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one current record per parcel as table ``housing_parcels`` and returns it."""
    return save_table(market.parcel_master(H.clean(_sales(spark, data_dir))), PARCELS_TABLE, fresh_folder(spark, "parcels"))


def assessment_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.assessment_ratios(clean(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.repeat_sales_index(H.clean(_sales(spark, data_dir)))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparables.comparable_sales(clean(spark, data_dir))


# -- incremental cleaning ----------------------------------------------------------------------

_BATCH = "batch_id"


class IncrementalCleaner:
    """Keeps a cleaned sales table current as raw sales arrive in batches.

    Filling and deduplication only look at sales of the same parcel, so the clean rows of a
    parcel depend on that parcel's raw rows alone. A batch therefore re-cleans just the parcels
    it touches (their earlier raw rows plus the new ones) and publishes, atomically, the new raw
    rows, the touched parcels and their clean rows. The current table keeps, for every parcel,
    the clean rows of the latest batch that touched it: a later batch can fill an earlier sale's
    address or bring a lower-id repeat that replaces a stored row. Batch ids are chosen by the
    caller (for example the sale year); applying a published batch again changes nothing, and
    after a stop the next run continues with the first batch not yet published.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        clean_schema = H.clean(spark.createDataFrame([], HOUSING_SALES_SCHEMA)).schema
        self.clean_columns = clean_schema.fieldNames()
        with_batch = T.StructType(list(clean_schema.fields) + [T.StructField(_BATCH, T.LongType())])
        parcels = T.StructType([T.StructField("ParcelID", T.StringType()),
                                T.StructField(_BATCH, T.LongType())])
        self.store = BatchStore(spark, root, {"raw": HOUSING_SALES_SCHEMA, "clean": with_batch,
                                              "parcels": parcels})

    def apply(self, batch_id: int, rows: DataFrame) -> bool:
        """Merges raw ``rows`` as batch ``batch_id``; returns False if it was already applied."""
        if self.store.is_committed(batch_id):
            return False
        received = self.store.table("raw")
        new_raw = rows.join(received.select("UniqueID"), "UniqueID", "left_anti").select(
            *HOUSING_SALES_SCHEMA.fieldNames())
        touched = new_raw.select("ParcelID").distinct()
        parcel_rows = received.join(touched, "ParcelID", "left_semi").unionByName(new_raw)
        cleaned = H.clean(parcel_rows).withColumn(_BATCH, F.lit(batch_id).cast("bigint"))
        batch = self.store.begin(batch_id, note=f"batch {batch_id}")
        batch.write("raw", new_raw)
        batch.write("parcels", touched.withColumn(_BATCH, F.lit(batch_id).cast("bigint")))
        batch.write("clean", cleaned)
        batch.commit()
        return True

    def current(self) -> DataFrame:
        """The cleaned table as of the last published batch."""
        latest = self.store.table("parcels").groupBy("ParcelID").agg(F.max(_BATCH).alias(_BATCH))
        return (self.store.table("clean").join(latest, ["ParcelID", _BATCH], "left_semi")
                .select(*self.clean_columns))


def clean_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the sales in yearly batches, oldest first, into a stored table and returns
    the table after the last batch, which equals the whole-table cleaning."""
    cleaner = IncrementalCleaner(spark, fresh_folder(spark, "housing-incremental"))
    sales = _sales(spark, data_dir)
    years = sales.select(F.year("SaleDate").alias("year")).distinct().orderBy("year").collect()
    for (year,) in years:
        cleaner.apply(year, sales.where(F.year("SaleDate") == year))
    return cleaner.current()
