"""Loading the star schema (five dimensions and an order-line fact) from the normalized model.

Like the model loads, each star load appends only rows the table does not hold yet, compared on
all its non-key columns, so a rerun adds nothing. Segment and customer keep the model's keys;
the other dimensions and the fact draw new keys in ascending order of their columns.

The fact joins each order item to its order, which already carries its priority and dimension keys,
to its product, ship mode and the base margin of the product and the order's segment. Items and orders are
the only large inputs; every other side is a dimension-sized table that Spark broadcasts once its
measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import month_label, quarter_label
from tessera.operators.loading import append_carried, append_keyed, load_keyed
from tessera.plans.retail_model import MODEL_CTES as _MODEL_CTES
from tessera.plans.retail_model import Target
from tessera.session import written_down

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DateType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FACT_COLUMNS = ["order_id_nr", "quantity_nr", "unit_price_nr", "base_margin_nr", "sales_nr",
                "profit_nr", "discount_nr", "ship_date_dt", "ship_cost_nr", "ship_mode_tx",
                "priority_tx", "period_fk", "location_fk", "segment_fk", "product_fk",
                "customer_fk"]

STAR_TARGETS = [
    Target("dw_segment", "segment_pk", _schema(("segment_pk", _L), ("customer_segment_tx", _S))),
    Target("dw_customer", "customer_pk", _schema(("customer_pk", _L), ("customer_id_nr", _L),
                                                 ("customer_name_tx", _S))),
    Target("dw_period", "period_pk", _schema(("period_pk", _L), ("period_dt", _D), ("month_nr", _I),
                                             ("month_tx", _S), ("quarter_tx", _S), ("year_nr", _I))),
    Target("dw_location", "location_pk", _schema(
        ("location_pk", _L), ("country_tx", _S), ("region_tx", _S), ("state_tx", _S),
        ("city_tx", _S), ("zip_tx", _S), ("location_in_id_nr", _L))),
    Target("dw_product", "product_pk", _schema(
        ("product_pk", _L), ("product_name_tx", _S), ("container_tx", _S), ("category_tx", _S),
        ("sub_category_tx", _S))),
    Target("dw_data", "data_pk", _schema(
        ("data_pk", _L), ("order_id_nr", _L), ("quantity_nr", _I),
        ("unit_price_nr", T.DecimalType(12, 2)), ("base_margin_nr", T.DecimalType(4, 2)),
        ("sales_nr", T.DecimalType(12, 2)), ("profit_nr", T.DecimalType(18, 4)),
        ("discount_nr", T.DecimalType(4, 2)), ("ship_date_dt", _D),
        ("ship_cost_nr", T.DecimalType(12, 2)), ("ship_mode_tx", _S), ("priority_tx", _S),
        ("period_fk", _L), ("location_fk", _L), ("segment_fk", _L), ("product_fk", _L),
        ("customer_fk", _L)), "order_id_nr"),
]
STAR_TARGET_BY_NAME = {t.name: t for t in STAR_TARGETS}
STAR_TABLES = [t.name for t in STAR_TARGETS]
STAR_SCHEMAS = {t.name: t.schema for t in STAR_TARGETS}
CARRIED_KEYS = {"dw_segment", "dw_customer"}


def _product_names(model) -> DataFrame:
    """Each product with its container name, sub-category name and parent category name."""
    cat = model("category")
    sub = cat.select(F.col("category_id"), F.col("category_name").alias("sub_category_tx"),
                     F.col("parent_category_id").alias("sub_parent"))
    parent = cat.select(F.col("category_id").alias("sub_parent"),
                        F.col("category_name").alias("category_tx"))
    cont = model("container").select("container_id", F.col("container_name").alias("container_tx"))
    return (model("product").join(cont, "container_id").join(sub, "category_id")
            .join(parent, "sub_parent"))


def star_candidates(table: str, model, star) -> DataFrame:
    """Candidate rows of one star table from the model (``model(name)``) and, for the fact, the
    dimensions already loaded (``star(name)``)."""
    if table == "dw_segment":
        return (model("customer_segment").where(F.col("segment_name").isNotNull())
                .select(F.col("segment_id").alias("segment_pk"),
                        F.col("segment_name").alias("customer_segment_tx")))
    if table == "dw_customer":
        return (model("customer").where(F.col("customer_pk").isNotNull()
                                        & F.col("customer_id_in").isNotNull()
                                        & F.col("customer_name").isNotNull())
                .select("customer_pk", F.col("customer_id_in").alias("customer_id_nr"),
                        F.col("customer_name").alias("customer_name_tx")))
    if table == "dw_period":
        return (model("order").where(F.col("order_date").isNotNull())
                .select(F.col("order_date").alias("period_dt")))
    if table == "dw_location":
        return (model("location").join(model("state"), "state_id")
                .join(model("region"), "region_id").join(model("country"), "country_id")
                .select(F.col("country_name").alias("country_tx"),
                        F.col("region_name").alias("region_tx"),
                        F.col("state_name").alias("state_tx"), F.col("city_name").alias("city_tx"),
                        F.col("postal_code").alias("zip_tx"),
                        F.col("location_id").alias("location_in_id_nr")))
    if table == "dw_product":
        return _product_names(model).select(F.col("product_name").alias("product_name_tx"),
                                            "container_tx", "category_tx", "sub_category_tx")
    if table == "dw_data":
        return fact_rows(model, star)
    raise KeyError(table)


def check_single_margin(model) -> None:
    """Fails when a product has several base margins for a segment that its orders use: the
    fact would otherwise repeat the line once per margin."""
    margins = model("base_margin")
    repeated = (margins.groupBy("product_id", "segment_id").count()
                .where(F.col("count") > 1).select("product_id", "segment_id"))
    if repeated.isEmpty():
        return
    used = (model("order_item").select("order_id", "product_id")
            .join(repeated.select("product_id").distinct(), "product_id", "left_semi")
            .join(model("order").select("order_id", "segment_id"), "order_id"))
    clash = repeated.join(used, ["product_id", "segment_id"], "left_semi").limit(1).collect()
    if clash:
        raise ValueError(f"product {clash[0].product_id} has several base margins for segment "
                         f"{clash[0].segment_id}")


def _order_dimensions(model, star) -> DataFrame:
    """Each order with its priority name and dimension keys; orders without one of them drop out."""
    prios = model("priority").select("orderp_id", F.col("priority").alias("priority_tx"))
    period = star("dw_period").select(F.col("period_pk").alias("period_fk"),
                                      F.col("period_dt").alias("order_date"))
    location = star("dw_location").select(F.col("location_pk").alias("location_fk"),
                                          F.col("location_in_id_nr").alias("location_id"))
    segment = star("dw_segment").select(F.col("segment_pk").alias("segment_id"))
    return (model("order").join(prios, "orderp_id").join(period, "order_date").join(location, "location_id")
            .join(segment, "segment_id").join(star("dw_customer").select("customer_pk"), "customer_pk")
            .select("order_id", "segment_id", "customer_pk", "priority_tx", "period_fk", "location_fk"))


def fact_rows(model, star, carried: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per order item whose order, product, mode, priority, margin and dimension
    rows all exist, with the 16 fact columns and those ``carried`` over from the item.

    The dimensions of an order join the orders first. Items then meet their order only, so a customer, place or day with
    very many lines does not gather them in one task."""
    items = model("order_item").select(
        "order_id", "product_id", "mode_id", F.col("quantity").alias("quantity_nr"),
        F.col("sales").alias("sales_nr"), F.col("profit").alias("profit_nr"),
        F.col("discount").alias("discount_nr"), F.col("ship_date").alias("ship_date_dt"), *carried)
    products = _product_names(model).select(
        "product_id", F.col("unit_price").alias("unit_price_nr"),
        F.col("shipping_cost").alias("ship_cost_nr"), F.col("product_name").alias("p_name"),
        F.col("container_tx").alias("p_container"), F.col("category_tx").alias("p_category"),
        F.col("sub_category_tx").alias("p_sub"))
    product_dim = star("dw_product").alias("dp")
    cond = (F.col("p_name").eqNullSafe(F.col("dp.product_name_tx"))
            & F.col("p_container").eqNullSafe(F.col("dp.container_tx"))
            & F.col("p_category").eqNullSafe(F.col("dp.category_tx"))
            & F.col("p_sub").eqNullSafe(F.col("dp.sub_category_tx")))
    products = written_down(products.join(product_dim, cond).select(
        "product_id", "unit_price_nr", "ship_cost_nr", F.col("dp.product_pk").alias("product_fk")), "fact-products")
    modes = model("ship_mode").select("mode_id", F.col("mode_name").alias("ship_mode_tx"))
    margins = model("base_margin").select("product_id", "segment_id",
                                          F.col("base_margin").alias("base_margin_nr"))
    rows = (items.join(_order_dimensions(model, star), "order_id").join(products, "product_id")
            .join(modes, "mode_id").join(margins, ["product_id", "segment_id"]))
    return rows.select(
        F.col("order_id").alias("order_id_nr"), "quantity_nr", "unit_price_nr", "base_margin_nr",
        "sales_nr", "profit_nr", "discount_nr", "ship_date_dt", "ship_cost_nr", "ship_mode_tx",
        "priority_tx", "period_fk", "location_fk", F.col("segment_id").alias("segment_fk"),
        "product_fk", F.col("customer_pk").alias("customer_fk"), *carried)


def _with_calendar(keyed: DataFrame) -> DataFrame:
    d = F.col("period_dt")
    return keyed.select("period_pk", "period_dt", F.month(d).alias("month_nr"),
                        month_label(d).alias("month_tx"), quarter_label(d).alias("quarter_tx"),
                        F.year(d).alias("year_nr"))


def run_star_loads(model, batch, tables: list[str] | None = None,
                   items: DataFrame | None = None) -> dict[str, int]:
    """Runs the star loads (default: the five dimensions concurrently, then the fact) into
    ``batch``, reading the model through ``model(name)``. Returns rows appended per table.

    ``items`` are the order items to load facts from, by default all of the model. An item's margin
    and dimensions are loaded from the same extract, so older items gain no facts later."""
    from tessera.plans.retail_model import run_waves

    added: dict[str, int] = {}

    def run_one(table: str) -> None:
        target = STAR_TARGET_BY_NAME[table]
        if table == "dw_data":
            check_single_margin(model)
        source = (lambda name: items if name == "order_item" else model(name)) if items is not None else model
        cands = star_candidates(table, source, batch.table)
        if table in CARRIED_KEYS:
            rows, n = append_carried(cands, batch.table(table), target.key, target.columns)
            batch.write(table, rows, count=n)
        elif table == "dw_period":
            rows, n = append_keyed(cands, batch.table(table), target.key, ["period_dt"],
                                   existing_rows=batch.rows_total(table))
            batch.write(table, _with_calendar(rows), count=n)
        else:
            n = load_keyed(batch, table, cands, target.key, target.columns, target.compare_by)
        added[table] = n

    selected = tables or STAR_TABLES
    dims = [t for t in selected if t != "dw_data"]
    run_waves([dims] + ([["dw_data"]] if "dw_data" in selected else []), run_one)
    return added


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the star built from a fresh model; appended to the model CTEs.

STAR_CTES = """,
dw_segment AS (SELECT segment_id AS segment_pk, segment_name AS customer_segment_tx
               FROM customer_segment WHERE segment_name IS NOT NULL),
dw_customer AS (SELECT customer_pk, customer_id_in AS customer_id_nr, customer_name AS customer_name_tx
                FROM customer WHERE customer_pk IS NOT NULL AND customer_id_in IS NOT NULL
                AND customer_name IS NOT NULL),
dw_period AS (
  SELECT CAST(row_number() OVER (ORDER BY period_dt) AS BIGINT) AS period_pk, period_dt,
         CAST(month(period_dt) AS INTEGER) AS month_nr,
         rpad(upper(monthname(period_dt)), 9, ' ') AS month_tx,
         CAST(year(period_dt) AS VARCHAR) || ' Q' || CAST(quarter(period_dt) AS VARCHAR) AS quarter_tx,
         CAST(year(period_dt) AS INTEGER) AS year_nr
  FROM (SELECT DISTINCT order_date AS period_dt FROM "order" WHERE order_date IS NOT NULL) d),
dw_location AS (
  SELECT CAST(row_number() OVER (ORDER BY country_tx NULLS FIRST, region_tx NULLS FIRST,
         state_tx NULLS FIRST, city_tx NULLS FIRST, zip_tx NULLS FIRST,
         location_in_id_nr NULLS FIRST) AS BIGINT) AS location_pk, *
  FROM (SELECT DISTINCT c.country_name AS country_tx, r.region_name AS region_tx,
        st.state_name AS state_tx, l.city_name AS city_tx, l.postal_code AS zip_tx,
        l.location_id AS location_in_id_nr
        FROM location l JOIN state st ON l.state_id = st.state_id
        JOIN region r ON st.region_id = r.region_id JOIN country c ON r.country_id = c.country_id) d),
product_names AS (
  SELECT p.*, ct.container_name AS container_tx, par.category_name AS category_tx,
         sub.category_name AS sub_category_tx
  FROM product p JOIN container ct ON p.container_id = ct.container_id
  JOIN category sub ON p.category_id = sub.category_id
  JOIN category par ON sub.parent_category_id = par.category_id),
dw_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_name_tx NULLS FIRST, container_tx NULLS FIRST,
         category_tx NULLS FIRST, sub_category_tx NULLS FIRST) AS BIGINT) AS product_pk, *
  FROM (SELECT DISTINCT product_name AS product_name_tx, container_tx, category_tx, sub_category_tx
        FROM product_names) d),
fact AS (
  SELECT DISTINCT o.order_id AS order_id_nr, i.quantity AS quantity_nr, pn.unit_price AS unit_price_nr,
         bm.base_margin AS base_margin_nr, i.sales AS sales_nr, i.profit AS profit_nr,
         i.discount AS discount_nr, i.ship_date AS ship_date_dt, pn.shipping_cost AS ship_cost_nr,
         m.mode_name AS ship_mode_tx, pr.priority AS priority_tx, pe.period_pk AS period_fk,
         dl.location_pk AS location_fk, ds.segment_pk AS segment_fk, dp.product_pk AS product_fk,
         dc.customer_pk AS customer_fk
  FROM order_item i JOIN "order" o ON i.order_id = o.order_id
  JOIN product_names pn ON i.product_id = pn.product_id
  JOIN ship_mode m ON i.mode_id = m.mode_id JOIN priority pr ON o.orderp_id = pr.orderp_id
  JOIN base_margin bm ON bm.product_id = pn.product_id AND bm.segment_id = o.segment_id
  JOIN dw_period pe ON pe.period_dt = o.order_date
  JOIN dw_location dl ON dl.location_in_id_nr = o.location_id
  JOIN dw_segment ds ON ds.segment_pk = o.segment_id
  JOIN dw_customer dc ON dc.customer_pk = o.customer_pk
  JOIN dw_product dp ON dp.product_name_tx IS NOT DISTINCT FROM pn.product_name
   AND dp.container_tx IS NOT DISTINCT FROM pn.container_tx
   AND dp.category_tx IS NOT DISTINCT FROM pn.category_tx
   AND dp.sub_category_tx IS NOT DISTINCT FROM pn.sub_category_tx),
dw_data AS (
  SELECT CAST(row_number() OVER (ORDER BY order_id_nr NULLS FIRST, quantity_nr NULLS FIRST,
         unit_price_nr NULLS FIRST, base_margin_nr NULLS FIRST, sales_nr NULLS FIRST,
         profit_nr NULLS FIRST, discount_nr NULLS FIRST, ship_date_dt NULLS FIRST,
         ship_cost_nr NULLS FIRST, ship_mode_tx NULLS FIRST, priority_tx NULLS FIRST,
         period_fk NULLS FIRST, location_fk NULLS FIRST, segment_fk NULLS FIRST,
         product_fk NULLS FIRST, customer_fk NULLS FIRST) AS BIGINT) AS data_pk, *
  FROM fact)
"""

STAR_SQL = {t: _MODEL_CTES + STAR_CTES + f"SELECT * FROM {t}" for t in STAR_TABLES}
