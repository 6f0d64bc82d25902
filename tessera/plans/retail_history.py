"""How customers, baskets and monthly figures of the order lines develop.

All plans take the prepared lines (one current row per order line), but for ``sales_as_known``, which needs every extract. Lines are first
summed by customer and day, quarter or product, so a customer with very many lines reaches no task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import assign_surrogate_keys


def customer_history(lines: DataFrame) -> DataFrame:
    """One row per period in which a customer kept its name and segment, with the lines and sales of that time.

    A day shows what its highest line number with both values says. A value that returns later starts a new version; the last one
    stays open (``valid_to`` is NULL)."""
    seen = F.struct("customer_name", "customer_segment")
    complete = F.col("customer_name").isNotNull() & F.col("customer_segment").isNotNull()
    days = lines.where("order_date IS NOT NULL").groupBy("customer_id", "order_date").agg(
        F.max_by(seen, F.when(complete, F.col("row_id"))).alias("seen"), F.count(F.when(complete, 1)).alias("observed"),
        F.count(F.lit(1)).alias("n_lines"), F.sum("sales").alias("sales"))
    days = days.withColumn("seen", F.when(F.col("observed") > 0, F.col("seen")))
    ordered = Window.partitionBy("customer_id").orderBy("order_date")
    before = F.last("seen", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("seen").isNotNull() & ~F.col("seen").eqNullSafe(F.col("before"))
    versions = (days.withColumn("before", before)
                .withColumn("version_nr", F.sum(starts.cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
                .where("version_nr > 0").groupBy("customer_id", "version_nr")
                .agg(F.min_by("seen", "order_date").alias("seen"), F.min("order_date").alias("valid_from"),
                     F.sum("n_lines").alias("n_lines"), F.sum("sales").cast("decimal(22,2)").alias("sales")))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("version_nr"))
    return versions.select("customer_id", F.col("version_nr").cast("int").alias("version_nr"), "seen.*", "valid_from",
                           F.date_sub(following, 1).alias("valid_to"), "n_lines", "sales")


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with how often and how much more often than by chance.

    Products are numbered in the order of their names, so that baskets and pairs carry numbers, not long names. A
    basket holds each product once and so never exceeds the product catalog."""
    sold = lines.where("product_name IS NOT NULL").select("order_id", "product_name")
    names = assign_surrogate_keys(sold.select("product_name").distinct(), "product", ["product_name"]).select("product", "product_name")
    baskets = sold.join(names, "product_name").groupBy("order_id").agg(F.sort_array(F.collect_set("product")).alias("products"))
    n_baskets = baskets.agg(F.count(F.lit(1)).alias("n_baskets"))
    sold_in = (baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
               .join(names, "product"))
    side = lambda s: sold_in.select(F.col("product").alias(s), F.col("product_name").alias(f"product_{s}"), F.col("n").alias(f"n_{s}"))
    pairs = (baskets.select("products", F.posexplode("products").alias("at", "a"))
             .select("a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_orders")))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("n_baskets", F.lit(n_baskets.first()[0]))
    return joined.select(
        "product_a", "product_b", "n_orders", "n_a", "n_b", (F.col("n_orders") / F.col("n_a")).alias("confidence_ab"),
        (F.col("n_orders") / F.col("n_b")).alias("confidence_ba"),
        (F.col("n_orders") * F.col("n_baskets") / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def sales_as_known(extracts: DataFrame) -> DataFrame:
    """Per order month and age in months: the lines and sales that had reached the stage by then.

    An extract counts from the first month's end after its arrival to the last one before a later extract of its line. It is entered
    as one change at each of the two ages, and the changes are summed up along the ages."""
    at = Window.partitionBy("row_id").orderBy("extracted_at")
    months_since = lambda c: F.greatest(F.lit(0), F.months_between(F.trunc(c, "month"), "order_month").cast("int"))
    known = (extracts.select("row_id", "extracted_at", "order_date", "sales").dropDuplicates(["row_id", "extracted_at"])
             .withColumn("replaced_at", F.lead("extracted_at").over(at)).where("order_date IS NOT NULL")
             .withColumn("order_month", F.trunc("order_date", "month")))
    changes = known.select("order_month", F.explode(F.array(
        F.struct(months_since("extracted_at").alias("age_months"), F.lit(1).alias("lines"), F.col("sales").alias("sales")),
        F.struct(months_since("replaced_at").alias("age_months"), F.lit(-1).alias("lines"), (-F.col("sales")).alias("sales")))).alias("c"),
        "replaced_at").where("c.lines > 0 OR replaced_at IS NOT NULL")
    sums = changes.groupBy("order_month", "c.age_months").agg(F.sum("c.lines").alias("lines"), F.sum("c.sales").alias("sales"))
    latest = extracts.agg(F.trunc(F.max("extracted_at"), "month").alias("m")).first().m
    last_age = F.months_between(F.lit(latest), "order_month").cast("int")
    grid = (known.select("order_month").distinct().where(F.col("order_month") <= F.lit(latest))
            .select("order_month", F.explode(F.sequence(F.lit(0), last_age)).alias("age_months")))
    months = Window.partitionBy("order_month").orderBy("age_months")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shown = grid.join(sums, ["order_month", "age_months"], "left").select(
        "order_month", "age_months", F.coalesce(F.sum("lines").over(so_far), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("sales").over(so_far), F.lit(0)).cast("decimal(22,2)").alias("sales"))
    final = F.last("sales").over(months.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).cast("double")
    return shown.withColumn("completeness", F.when(final != 0, F.col("sales").cast("double") / final))


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per quarter in which customers were won and per later quarter: how many of them ordered, and for how much."""
    quarter = F.trunc("order_date", "quarter").alias("quarter")
    active = lines.where("order_date IS NOT NULL").groupBy("customer_id", quarter).agg(F.sum("sales").alias("sales"))
    won = F.min("quarter").over(Window.partitionBy("customer_id"))
    since = (F.months_between("quarter", "cohort_quarter") / 3).cast("int").alias("quarters_since")
    sums = (active.withColumn("cohort_quarter", won).groupBy("cohort_quarter", since)
            .agg(F.count(F.lit(1)).alias("n_active"), F.sum("sales").alias("sales")))
    last = F.max(F.add_months("cohort_quarter", F.col("quarters_since") * 3)).over(Window.partitionBy())
    cohorts = (sums.withColumn("last_quarter", last).where("quarters_since = 0")
               .select("cohort_quarter", F.col("n_active").alias("n_customers"), F.explode(F.sequence(
                   F.lit(0), (F.months_between("last_quarter", "cohort_quarter") / 3).cast("int"))).alias("quarters_since")))
    return cohorts.join(sums, ["cohort_quarter", "quarters_since"], "left").select(
        "cohort_quarter", "quarters_since", "n_customers", F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
        (F.coalesce("n_active", F.lit(0)) / F.col("n_customers")).alias("retention"),
        F.coalesce("sales", F.lit(0)).cast("decimal(22,2)").alias("sales"))


_LINES_SQL = """
s AS (SELECT * REPLACE (nullif(customer_name, '') AS customer_name, nullif(customer_segment, '') AS customer_segment,
                        nullif(product_name, '') AS product_name)
      FROM retail_stage QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY extracted_at DESC) = 1)"""

CUSTOMER_HISTORY_SQL = f"""
WITH {_LINES_SQL},
o AS (SELECT customer_id, order_date, customer_name, customer_segment FROM s
      WHERE order_date IS NOT NULL AND customer_name IS NOT NULL AND customer_segment IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY row_id DESC) = 1),
c AS (SELECT *, lag(customer_name) OVER w IS DISTINCT FROM customer_name OR lag(customer_segment) OVER w IS DISTINCT FROM customer_segment AS new
      FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)),
v AS (SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version_nr, customer_name, customer_segment, order_date AS valid_from,
             CAST(lead(order_date) OVER w - 1 AS DATE) AS valid_to FROM c WHERE new WINDOW w AS (PARTITION BY customer_id ORDER BY order_date))
SELECT v.*, count(*) AS n_lines, CAST(sum(s.sales) AS DECIMAL(22,2)) AS sales
FROM v JOIN s ON s.customer_id = v.customer_id AND s.order_date >= valid_from AND (valid_to IS NULL OR s.order_date <= valid_to) GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_LINES_SQL},
b AS (SELECT DISTINCT order_id, product_name AS p FROM s WHERE product_name IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS n_orders, any_value(nx.n) AS n_a, any_value(ny.n) AS n_b,
       count(*) / n_a AS confidence_ab, count(*) / n_b AS confidence_ba,
       count(*) * (SELECT count(DISTINCT order_id) FROM b) / (n_a * n_b) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.p < y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p GROUP BY x.p, y.p
"""

SALES_AS_KNOWN_SQL = """
WITH e AS (SELECT DISTINCT row_id, extracted_at, order_date, sales FROM retail_stage),
m AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM e WHERE order_date IS NOT NULL),
g AS (SELECT order_month, CAST(unnest(generate_series(0, date_diff('month', order_month, (SELECT max(extracted_at) FROM e)))) AS INTEGER) AS age_months FROM m),
t AS (SELECT *, order_month + to_months(age_months + 1) AS t FROM g),
k AS (SELECT DISTINCT t FROM t),
l AS (SELECT k.t, e.* FROM k JOIN e ON e.extracted_at < k.t QUALIFY row_number() OVER (PARTITION BY k.t, row_id ORDER BY extracted_at DESC) = 1),
r AS (SELECT order_month, age_months, count(row_id) AS n_lines, CAST(coalesce(sum(sales), 0) AS DECIMAL(22,2)) AS sales
      FROM t LEFT JOIN l ON l.t = t.t AND date_trunc('month', l.order_date) = order_month GROUP BY ALL)
SELECT *, CAST(sales AS DOUBLE) / nullif(CAST(last_value(sales) OVER (PARTITION BY order_month ORDER BY age_months
       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS DOUBLE), 0) AS completeness FROM r
"""

CUSTOMER_RETENTION_SQL = f"""
WITH {_LINES_SQL},
q AS (SELECT customer_id, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter, sales FROM s WHERE order_date IS NOT NULL),
c AS (SELECT customer_id, min(quarter) AS cohort_quarter FROM q GROUP BY customer_id),
n AS (SELECT cohort_quarter, count(*) AS n_customers FROM c GROUP BY cohort_quarter),
g AS (SELECT *, CAST(unnest(generate_series(0, date_diff('quarter', cohort_quarter, (SELECT max(quarter) FROM q)))) AS INTEGER) AS quarters_since FROM n)
SELECT g.cohort_quarter, quarters_since, n_customers, count(DISTINCT x.customer_id) AS n_active,
       count(DISTINCT x.customer_id) / any_value(n_customers) AS retention,
       CAST(coalesce(sum(x.sales), 0) AS DECIMAL(22,2)) AS sales
FROM g LEFT JOIN (SELECT q.*, c.cohort_quarter FROM q JOIN c USING (customer_id)) x
  ON x.cohort_quarter = g.cohort_quarter AND date_diff('quarter', g.cohort_quarter, x.quarter) = quarters_since GROUP BY g.cohort_quarter, quarters_since, n_customers
"""
