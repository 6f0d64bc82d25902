"""Reports over the star schema.

Each function takes ``star(name)``, which returns a star table, and aggregates the fact joined to
the dimensions it needs. Dimensions are small next to the fact, so the joins broadcast them once
Spark has measured them; sums of money stay exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sales_by_month(star) -> DataFrame:
    """Order lines, distinct orders, sales and profit per calendar month of the order date."""
    rows = star("dw_data").join(
        star("dw_period").select(F.col("period_pk").alias("period_fk"), "year_nr", "month_nr"),
        "period_fk")
    return rows.groupBy("year_nr", "month_nr").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("order_id_nr").alias("n_orders"),
        F.sum("sales_nr").alias("sales"), F.sum("profit_nr").alias("profit"))


def sales_by_region_category(star) -> DataFrame:
    """Lines, sales and profit per country, region and top-level product category."""
    loc = star("dw_location").select(F.col("location_pk").alias("location_fk"), "country_tx",
                                     "region_tx")
    prod = star("dw_product").select(F.col("product_pk").alias("product_fk"), "category_tx")
    rows = star("dw_data").join(loc, "location_fk").join(prod, "product_fk")
    return rows.groupBy("country_tx", "region_tx", "category_tx").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("sales_nr").alias("sales"),
        F.sum("profit_nr").alias("profit"))


def top_products_by_profit(star, k: int = 10) -> DataFrame:
    """The ``k`` most profitable products of each top-level category (ties: lower key first).

    Profit is first summed per product, so the ranking window sees one row per product, however
    many lines a product or a category has.
    """
    per_product = star("dw_data").groupBy("product_fk").agg(F.sum("profit_nr").alias("total_profit"))
    prod = star("dw_product").select(F.col("product_pk").alias("product_fk"), "product_name_tx",
                                     "category_tx")
    ranked = per_product.join(prod, "product_fk").withColumn(
        "rank", F.row_number().over(Window.partitionBy("category_tx")
                                    .orderBy(F.col("total_profit").desc(), F.col("product_fk"))))
    return ranked.where(F.col("rank") <= k).select(
        "category_tx", F.col("rank").cast("int").alias("rank"),
        F.col("product_fk").alias("product_pk"), "product_name_tx", "total_profit")


def customer_value(star) -> DataFrame:
    """Per customer: distinct orders, lines, sales, profit and first and last order date.

    The aggregation combines partially before the shuffle, so a customer with a large share of
    all lines does not overload one task.
    """
    cust = star("dw_customer").select(F.col("customer_pk").alias("customer_fk"), "customer_name_tx")
    period = star("dw_period").select(F.col("period_pk").alias("period_fk"), "period_dt")
    rows = star("dw_data").join(cust, "customer_fk").join(period, "period_fk")
    return rows.groupBy(F.col("customer_fk").alias("customer_pk"), "customer_name_tx").agg(
        F.count_distinct("order_id_nr").alias("n_orders"), F.count(F.lit(1)).alias("n_lines"),
        F.sum("sales_nr").alias("sales"), F.sum("profit_nr").alias("profit"),
        F.min("period_dt").alias("first_order_dt"), F.max("period_dt").alias("last_order_dt"))


def ship_lag_by_mode(star) -> DataFrame:
    """Days from order to shipment per ship mode; lines shipped before the order count as
    negative lags."""
    period = star("dw_period").select(F.col("period_pk").alias("period_fk"), "period_dt")
    rows = star("dw_data").join(period, "period_fk").withColumn(
        "lag", F.date_diff("ship_date_dt", "period_dt"))
    return rows.groupBy("ship_mode_tx").agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg(F.col("lag").cast("double")).alias("avg_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("negative_lag_lines"))


def distinct_customers(star, relative_error: float = 0.01) -> DataFrame:
    """Exact line count and approximate distinct customers per country and year.

    HyperLogLog++ with a 1% standard error keeps every group well within 5% of the exact count.
    """
    loc = star("dw_location").select(F.col("location_pk").alias("location_fk"), "country_tx")
    period = star("dw_period").select(F.col("period_pk").alias("period_fk"), "year_nr")
    rows = star("dw_data").join(loc, "location_fk").join(period, "period_fk")
    return rows.groupBy("country_tx", "year_nr").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("customer_fk", relative_error).alias("approx_customers"))
