"""Named tables and views in the session catalog.

Stored results are external Parquet tables: each save writes to a new location chosen by the
caller and re-points the name at it, so replacing a table never deletes files another run wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Writes ``df`` as Parquet at ``location``, (re)registers it as table ``name`` and returns
    the stored table as read back from the catalog."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; replacing it would delete its data")
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def publish_view(spark: SparkSession, name: str, sql_text: str) -> DataFrame:
    """Creates or replaces temporary view ``name`` from SQL text.

    A view defined by SQL text is analyzed again on every read, so it reflects the current
    contents of the tables and views it names.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql_text}")
    return spark.table(name)


def register_inputs(spark: SparkSession, paths: dict[str, str]) -> None:
    """Registers Parquet folders as temporary views under their table names.

    The views name the folder, not its present files, so later reads see files that arrived since.
    """
    for name, path in paths.items():
        publish_view(spark, name, f"SELECT * FROM parquet.`{path}`")
