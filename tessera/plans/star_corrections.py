"""Keeps restated and incomplete order lines from distorting the star, and proves that it balances.

The loads turn every extract of an order line into a fact row, so a line that was restated later counts
twice until the correction hides the fact rows of its superseded extracts. Lines that lack a value
which a load looks up never reach the fact; they are listed with the missing columns. The monthly balance
accounts for every current line as a fact row, a rejected line or one merged into an equal line's fact row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans import retail_model as M
from tessera.operators.dedupe import latest_per_key
from tessera.plans.retail_star import FACT_COLUMNS, STAR_CTES, fact_rows
from tessera.session import written_down

#: A stage row must hold a value in each of these columns to become a fact row.
REQUIRED_COLUMNS = ["order_priority", "customer_name", "ship_mode", "customer_segment", "product_category",
                    "product_sub_category", "product_container", "product_name", "country", "region",
                    "state_or_province", "city", "order_date"]

#: Lines that are equal in these columns share one fact row.
_FACT_SOURCE = [c for c in REQUIRED_COLUMNS if c != "order_date"] + [
    "order_date", "order_id", "customer_id", "postal_code", "unit_price", "shipping_cost", "quantity_ordered_new",
    "discount", "profit", "sales", "ship_date"]


def rejected_lines(stage: DataFrame) -> DataFrame:
    """The stage rows that no load turns into a fact row, with the names of their missing columns.

    Exact copies of an extract are listed once."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS])
    return (stage.where(reduce(or_, [F.col(c).isNull() for c in REQUIRED_COLUMNS]))
            .groupBy("row_id", "extracted_at")
            .agg(*[F.first(c).alias(c) for c in ("order_id", "sales", "profit")], F.first(missing).alias("missing_columns")))


def current_lines(stage: DataFrame) -> DataFrame:
    """The latest extract of every line. Only lines with several stage rows are compared, so the others aren't shuffled."""
    repeated = written_down(stage.groupBy("row_id").count().where("count > 1").select("row_id"), "repeated-lines")
    several = latest_per_key(stage.join(repeated, "row_id", "left_semi"), ["row_id"], "extracted_at")
    return stage.join(repeated, "row_id", "left_anti").unionByName(several)


def fact_origins(stage: DataFrame, model, star) -> DataFrame:
    """The fact rows that stem from orders with a superseded extract.

    ``superseded`` tells whether all stage rows behind a fact row were superseded by a later extract of their line. Only
    those orders are resolved again: equal fact rows belong to one order."""
    latest = stage.groupBy("row_id").agg(F.max("extracted_at").alias("latest_at"), F.min("extracted_at").alias("first_at"))
    restated = written_down(latest.where("first_at < latest_at").select("row_id", "latest_at"), "restated-lines")
    orders = written_down(stage.select("row_id", "order_id", "extracted_at").join(restated, "row_id")
                          .where("extracted_at < latest_at").select("order_id").distinct(), "restated-orders")
    marked = (stage.join(orders, "order_id", "left_semi").join(restated, "row_id", "left")
              .withColumn("superseded", F.coalesce(F.col("extracted_at") < F.col("latest_at"), F.lit(False))))
    items = M.order_items(marked, model, carried=("superseded",))
    source = lambda name: items if name == "order_item" else model(name)
    return (fact_rows(source, star, carried=("superseded",)).groupBy(*FACT_COLUMNS)
            .agg(F.min("superseded").alias("superseded")))


def _same_fact(left: str, right: str):
    return reduce(and_, [F.col(f"{left}.order_id_nr") == F.col(f"{right}.order_id_nr"),
                         *[F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in FACT_COLUMNS[1:]]])


def keyed_origins(origins: DataFrame, facts: DataFrame) -> DataFrame:
    """The loaded fact rows among the origins: their columns and ``superseded``."""
    origins = written_down(origins, "origins")
    orders = written_down(origins.select("order_id_nr").distinct(), "origin-orders")
    return facts.join(orders, "order_id_nr", "left_semi").select(*facts.columns).alias("f").join(origins.alias("o"), _same_fact("f", "o")).select("f.*", "o.superseded")


def monthly_balance(current: DataFrame, facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Per month of the order date: number and sales of the current lines, of those rejected, of those merged
    into an equal line's fact row, and of the fact rows. The first equals the sum of the others."""
    month = F.trunc("order_date", "month").alias("month")
    incomplete = reduce(or_, [F.col(c).isNull() for c in REQUIRED_COLUMNS])
    groups = current.groupBy(*_FACT_SOURCE).agg(F.count(F.lit(1)).alias("n"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    lines = groups.withColumn("rejected", incomplete).groupBy(month).agg(
        F.sum("n").alias("staged_lines"), total(F.when(F.col("rejected"), F.col("n"))).alias("rejected_lines"),
        total(F.when(~F.col("rejected"), F.col("n") - 1)).alias("merged_lines"),
        F.sum(F.col("n") * F.col("sales")).alias("staged_sales"),
        total(F.when(F.col("rejected"), F.col("n") * F.col("sales"))).alias("rejected_sales"),
        total(F.when(~F.col("rejected"), (F.col("n") - 1) * F.col("sales"))).alias("merged_sales"))
    in_star = (facts.join(periods.select(F.col("period_pk").alias("period_fk"), "period_dt"), "period_fk")
               .groupBy(F.trunc("period_dt", "month").alias("fact_month"))
               .agg(F.count(F.lit(1)).alias("fact_lines"), F.sum("sales_nr").alias("fact_sales")))
    joined = lines.join(in_star, F.col("month").eqNullSafe(F.col("fact_month")), "full")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(22,2)").alias(c)
    kinds = ["staged", "rejected", "merged", "fact"]
    return joined.select(F.coalesce("month", "fact_month").alias("month"), *[count(f"{k}_lines") for k in kinds],
                         *[amount(f"{k}_sales") for k in kinds])


def unbalanced(balance: DataFrame) -> DataFrame:
    """The months in which lines or sales are lost or counted twice."""
    differs = [F.col(f"staged_{what}") != sum(F.col(f"{k}_{what}") for k in ("rejected", "merged", "fact")) for what in ("lines", "sales")]
    return balance.where(reduce(or_, differs))


_MISSING_SQL = ", ".join(
    f"CASE WHEN nullif(CAST({c} AS VARCHAR), '') IS NULL THEN '{c}' END" for c in REQUIRED_COLUMNS)

REJECTED_LINES_SQL = f"""
SELECT DISTINCT row_id, extracted_at, order_id, sales, profit, concat_ws(',', {_MISSING_SQL}) AS missing_columns
FROM retail_stage WHERE missing_columns <> ''
"""

RESTATED_FACTS_SQL = M.MODEL_CTES + STAR_CTES + """,
facts AS (
  SELECT d.*, o.order_id_in, o.order_date, c.customer_id_nr, c.customer_name_tx, g.customer_segment_tx, l.* EXCLUDE (location_pk), p.*
  FROM dw_data d JOIN "order" o ON o.order_id = d.order_id_nr JOIN dw_customer c ON c.customer_pk = d.customer_fk
  JOIN dw_segment g ON g.segment_pk = d.segment_fk JOIN dw_location l ON l.location_pk = d.location_fk
  JOIN dw_product p ON p.product_pk = d.product_fk),
marked AS (SELECT *, extracted_at < max(extracted_at) OVER (PARTITION BY row_id) AS superseded FROM s)
SELECT data_pk, order_id_nr, quantity_nr, sales_nr, profit_nr FROM facts f JOIN marked s
  ON s.order_id = f.order_id_in AND s.order_date = f.order_date AND s.customer_id = f.customer_id_nr AND s.customer_name = f.customer_name_tx
 AND s.customer_segment = f.customer_segment_tx AND s.order_priority = f.priority_tx AND s.country = f.country_tx AND s.region = f.region_tx
 AND s.state_or_province = f.state_tx AND s.city = f.city_tx AND s.postal_code IS NOT DISTINCT FROM f.zip_tx
 AND s.product_name = f.product_name_tx AND s.product_container = f.container_tx AND s.product_category = f.category_tx
 AND s.product_sub_category = f.sub_category_tx AND s.unit_price = f.unit_price_nr AND s.shipping_cost = f.ship_cost_nr
 AND s.ship_mode = f.ship_mode_tx AND s.quantity_ordered_new = f.quantity_nr AND s.sales = f.sales_nr AND s.profit = f.profit_nr
 AND s.discount IS NOT DISTINCT FROM f.discount_nr AND s.ship_date IS NOT DISTINCT FROM f.ship_date_dt
GROUP BY ALL HAVING bool_and(s.superseded)
"""
