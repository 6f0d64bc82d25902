"""Runnable reports on customers, baskets and published figures, over a data folder holding ``retail_stage.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs.retail import prepare_current_lines, raw_stage
from tessera.plans import retail_history as H
from tessera.session import fresh_folder
from tessera.sources.catalog import save_table

CUSTOMER_HISTORY_TABLE = "dw_customer_history"


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """These columns of the current order lines. Only they are shuffled to find the latest extract of each line."""
    return prepare_current_lines(raw_stage(spark, data_dir).select("row_id", "extracted_at", *columns))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the versions of every customer as table ``dw_customer_history`` and returns it."""
    return save_table(H.customer_history(_lines(spark, data_dir, "customer_id", "order_date", "customer_name", "customer_segment", "sales")), CUSTOMER_HISTORY_TABLE, fresh_folder(spark, "customer-history"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.products_bought_together(_lines(spark, data_dir, "order_id", "product_name"))


def sales_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.sales_as_known(raw_stage(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.customer_retention(_lines(spark, data_dir, "customer_id", "order_date", "sales"))
