"""Reading the raw input tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. Readers select only
what a job needs, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Every row and column of a named input table."""
    return spark.read.parquet(table_path(data_dir, name))


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared layout of the order-line extracts, in file order.
RETAIL_STAGE_SCHEMA = _schema([
    ("row_id", T.LongType()),
    ("order_priority", T.StringType()),
    ("discount", T.DecimalType(4, 2)),
    ("unit_price", T.DecimalType(12, 2)),
    ("shipping_cost", T.DecimalType(12, 2)),
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("ship_mode", T.StringType()),
    ("customer_segment", T.StringType()),
    ("product_category", T.StringType()),
    ("product_sub_category", T.StringType()),
    ("product_container", T.StringType()),
    ("product_name", T.StringType()),
    ("product_base_margin", T.DecimalType(4, 2)),
    ("country", T.StringType()),
    ("region", T.StringType()),
    ("state_or_province", T.StringType()),
    ("city", T.StringType()),
    ("postal_code", T.StringType()),
    ("order_date", T.DateType()),
    ("ship_date", T.DateType()),
    ("profit", T.DecimalType(18, 4)),
    ("quantity_ordered_new", T.IntegerType()),
    ("sales", T.DecimalType(12, 2)),
    ("order_id", T.LongType()),
    ("extracted_at", T.TimestampNTZType()),
])

# Declared layout of the recorded property sales.
HOUSING_SALES_SCHEMA = _schema([
    ("UniqueID", T.LongType()),
    ("ParcelID", T.StringType()),
    ("LandUse", T.StringType()),
    ("PropertyAddress", T.StringType()),
    ("SaleDate", T.DateType()),
    ("SalePrice", T.DecimalType(12, 2)),
    ("LegalReference", T.StringType()),
    ("SoldAsVacant", T.StringType()),
    ("OwnerName", T.StringType()),
    ("OwnerAddress", T.StringType()),
    ("Acreage", T.DoubleType()),
    ("TaxDistrict", T.StringType()),
    ("LandValue", T.LongType()),
    ("BuildingValue", T.LongType()),
    ("TotalValue", T.LongType()),
    ("YearBuilt", T.IntegerType()),
    ("Bedrooms", T.IntegerType()),
    ("FullBath", T.IntegerType()),
    ("HalfBath", T.IntegerType()),
])

# Declared layout of the daily case and death reports.
EPI_DEATHS_SCHEMA = _schema([
    ("iso_code", T.StringType()),
    ("continent", T.StringType()),
    ("location", T.StringType()),
    ("date", T.DateType()),
    ("population", T.LongType()),
    ("total_cases", T.LongType()),
    ("new_cases", T.LongType()),
    ("total_deaths", T.LongType()),
    ("new_deaths", T.LongType()),
    ("reported_at", T.TimestampNTZType()),
])

# Declared layout of the daily vaccination reports.
EPI_VACCINATIONS_SCHEMA = _schema([
    ("iso_code", T.StringType()),
    ("continent", T.StringType()),
    ("location", T.StringType()),
    ("v_date", T.DateType()),
    ("new_vaccinations", T.LongType()),
    ("total_vaccinations", T.LongType()),
    ("people_vaccinated", T.LongType()),
    ("reported_at", T.TimestampNTZType()),
])


class SchemaMismatch(ValueError):
    """Raised when raw files do not carry the declared columns and types."""


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Returns ``df`` when its column names and types equal ``expected`` in order; raises
    :class:`SchemaMismatch` otherwise. Nothing is coerced."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        changed = [n for n, t in want if n in dict(got) and dict(got)[n] != t]
        raise SchemaMismatch(f"{what}: columns or types differ from the declared layout "
                             f"(missing={missing}, unexpected={extra}, retyped={changed})")
    return df


def _layouts(spark: SparkSession, paths: list[str]) -> list[str]:
    """One of the files for each distinct layout among them, found by a single job that reads the file footers.

    Files in a store that only Spark can open count as a layout each."""
    try:
        fs.FileSystem.from_uri(paths[0])
    except (pa.ArrowInvalid, OSError):
        return paths

    def read(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            opened = [fs.FileSystem.from_uri(name) for name in names]
            layouts = [str(pq.read_schema(path, filesystem=system).remove_metadata()) for system, path in opened]
            yield pa.RecordBatch.from_arrays([pa.array(layouts, pa.string()), pa.array(names, pa.string())], names=["layout", "path"])

    files = spark.createDataFrame([(path,) for path in paths], "path string").repartition(min(len(paths), 200))
    found = files.mapInArrow(read, "layout string, path string").groupBy("layout").agg(F.min("path").alias("path"))
    return [row.path for row in found.collect()]


def read_checked(spark: SparkSession, data_dir: str, name: str, expected: T.StructType) -> DataFrame:
    """Reads a table after comparing the schema of every one of its files with ``expected``.

    Spark takes a folder's schema from one file, which would hide a column that another file adds, lacks or
    stores with another type. Only file footers are read.
    """
    table = read_table(spark, data_dir, name)
    files = table.inputFiles()
    if len(files) > 1:
        for path in _layouts(spark, files):
            check_schema(spark.read.parquet(path), expected, path)
    return check_schema(table, expected, name)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Every empty string in a text column becomes NULL; other text is kept exactly."""
    return df.select(*[
        F.when(F.col(f.name) != F.lit(""), F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])
