"""Normalizing order-line extracts into a fourteen-table model with surrogate keys.

The staging table is flat: one row per extract of an order line, with geography, customer,
order, product and line attributes side by side. The model splits it into a country > region >
state > location chain, customers, segments, priorities, orders, ship modes, containers, a
two-level category table (sub-categories point to their parent in the same table), products,
order items and base margins.

Each load is one declaration: the candidate tuples it derives from the stage (after resolving
parent keys through the tables loaded before it) and its key. They all end in
:func:`tessera.operators.loading.append_keyed`, so every load is insert-only and a rerun adds
nothing. Lookups match the full natural key of the parent (a region is found by its name and its
country's name, a location by city, postal code and its whole state path), so names shared by
different parents never multiply rows. Stage rows failing a lookup drop out of that load.

Candidates are reduced to distinct lookup columns before they are joined to the (small) parent
tables; Spark broadcasts a parent when its size, known from its files or measured at runtime by
adaptive execution, is under the broadcast threshold, and shuffles otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import written_down
from tessera.sources.tables import blanks_to_null

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DateType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class Target:
    name: str
    key: str
    schema: T.StructType
    #: For tables that grow with the orders: the column by which a batch finds the rows to compare.
    compare_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name != self.key]


TARGETS = [
    Target("country", "country_id", _schema(("country_id", _L), ("country_name", _S))),
    Target("region", "region_id", _schema(("region_id", _L), ("region_name", _S),
                                          ("country_id", _L))),
    Target("state", "state_id", _schema(("state_id", _L), ("state_name", _S), ("region_id", _L))),
    Target("location", "location_id", _schema(("location_id", _L), ("city_name", _S),
                                              ("postal_code", _S), ("state_id", _L))),
    Target("customer_segment", "segment_id", _schema(("segment_id", _L), ("segment_name", _S))),
    Target("customer", "customer_pk", _schema(("customer_pk", _L), ("customer_name", _S),
                                              ("customer_id_in", _L)), "customer_id_in"),
    Target("priority", "orderp_id", _schema(("orderp_id", _L), ("priority", _S))),
    Target("order", "order_id", _schema(("order_id", _L), ("order_date", _D), ("orderp_id", _L),
                                        ("customer_pk", _L), ("segment_id", _L),
                                        ("location_id", _L), ("order_id_in", _L)), "order_id_in"),
    Target("ship_mode", "mode_id", _schema(("mode_id", _L), ("mode_name", _S))),
    Target("container", "container_id", _schema(("container_id", _L), ("container_name", _S))),
    Target("category", "category_id", _schema(("category_id", _L), ("category_name", _S),
                                              ("parent_category_id", _L))),
    Target("product", "product_id", _schema(
        ("product_id", _L), ("product_name", _S), ("unit_price", T.DecimalType(12, 2)),
        ("shipping_cost", T.DecimalType(12, 2)), ("category_id", _L), ("container_id", _L))),
    Target("order_item", "order_item_id", _schema(
        ("order_item_id", _L), ("quantity", _I), ("discount", T.DecimalType(4, 2)),
        ("profit", T.DecimalType(18, 4)), ("sales", T.DecimalType(12, 2)), ("ship_date", _D),
        ("order_id", _L), ("product_id", _L), ("mode_id", _L)), "order_id"),
    Target("base_margin", "margin_id", _schema(("margin_id", _L), ("base_margin", T.DecimalType(4, 2)),
                                               ("segment_id", _L), ("product_id", _L))),
]
TARGET_BY_NAME = {t.name: t for t in TARGETS}
MODEL_TABLES = [t.name for t in TARGETS]
MODEL_SCHEMAS = {t.name: t.schema for t in TARGETS}

# The fifteen loads in dependency order; the two category loads share one table.
LOADS = ["country", "region", "state", "location", "customer_segment", "customer", "priority",
         "order", "ship_mode", "container", "category", "subcategory", "product", "order_item",
         "base_margin"]
LOAD_TARGET = {name: ("category" if name == "subcategory" else name) for name in LOADS}


def prepare_stage(raw: DataFrame) -> DataFrame:
    """The stage as every load reads it: empty strings become NULL, other text is kept exactly."""
    return blanks_to_null(raw)


# -- parent paths, each resolving a stage row's names to a key ---------------------------------

def _region_path(model) -> DataFrame:
    return model("region").join(model("country"), "country_id").select(
        "region_id", "region_name", "country_name")


def _state_path(model) -> DataFrame:
    return (model("state").join(model("region"), "region_id").join(model("country"), "country_id")
            .select("state_id", "state_name", "region_name", "country_name"))


def _location_path(model) -> DataFrame:
    return (model("location").join(model("state"), "state_id").join(model("region"), "region_id")
            .join(model("country"), "country_id")
            .select("location_id", "city_name", "postal_code", "state_name", "region_name",
                    "country_name"))


def _subcategory_path(model) -> DataFrame:
    cat = model("category")
    sub = cat.where(F.col("parent_category_id").isNotNull()).select(
        F.col("category_id").alias("sub_id"), F.col("category_name").alias("sub_name"),
        "parent_category_id")
    parent = cat.where(F.col("parent_category_id").isNull()).select(
        F.col("category_id").alias("parent_category_id"), F.col("category_name").alias("parent_name"))
    return sub.join(parent, "parent_category_id").select("sub_id", "sub_name", "parent_name")


def _with_location(rows: DataFrame, model) -> DataFrame:
    """Adds ``location_id``: city equal, postal code equal or both NULL, state path equal."""
    loc = written_down(_location_path(model), "locations").alias("loc")
    cond = ((F.col("r.city") == F.col("loc.city_name"))
            & F.col("r.postal_code").eqNullSafe(F.col("loc.postal_code"))
            & (F.col("r.state_or_province") == F.col("loc.state_name"))
            & (F.col("r.region") == F.col("loc.region_name"))
            & (F.col("r.country") == F.col("loc.country_name")))
    return rows.alias("r").join(loc, cond).select("r.*", "loc.location_id")


_ORDER_SOURCE = ["order_date", "order_priority", "customer_name", "customer_id",
                 "customer_segment", "city", "postal_code", "state_or_province", "region",
                 "country", "order_id"]
_ORDER_KEY = ["order_date", "orderp_id", "customer_pk", "segment_id", "location_id", "order_id_in"]


_NULLABLE = {"order_date", "postal_code"}


def _all_equal(columns: list[str], left: str, right: str) -> Column:
    """Equality of all columns under their two names; an order may lack its date or postal code."""
    def equal(name: str) -> Column:
        a, b = F.col(left.format(name)), F.col(right.format(name))
        return a.eqNullSafe(b) if name in _NULLABLE else a == b
    return reduce(and_, map(equal, columns))


def _order_keys(rows: DataFrame, model) -> DataFrame:
    """Resolves the order's parents of each row: priority, customer (name and id), segment and
    delivery location. Adds ``orderp_id``, ``customer_pk``, ``segment_id``, ``location_id`` and
    ``order_id_in``; rows failing a lookup drop out."""
    pri = model("priority").select("orderp_id", F.col("priority").alias("order_priority"))
    cust = model("customer").select("customer_pk", "customer_name",
                                    F.col("customer_id_in").alias("customer_id"))
    seg = model("customer_segment").select("segment_id",
                                           F.col("segment_name").alias("customer_segment"))
    keyed = (rows.join(pri, "order_priority").join(cust, ["customer_name", "customer_id"])
             .join(seg, "customer_segment"))
    return _with_location(keyed, model).withColumn("order_id_in", F.col("order_id"))


def _with_order(lines: DataFrame, model) -> DataFrame:
    """Replaces the header columns of each line by ``order_pk``. Names of the small tables give way to their keys
    first. Customers join the orders, not the lines: lines meet one order at a time, so a customer with very many
    lines does not gather them in one task."""
    pri = model("priority").select("orderp_id", F.col("priority").alias("order_priority"))
    seg = model("customer_segment").select("segment_id", F.col("segment_name").alias("customer_segment"))
    keyed = _with_location(lines.join(pri, "order_priority").join(seg, "customer_segment"), model)
    key = ["order_id", "order_date", "orderp_id", "segment_id", "location_id", "customer_name", "customer_id"]
    orders = (model("order").withColumnRenamed("order_id", "order_pk").join(model("customer"), "customer_pk")
              .withColumnsRenamed({"order_id_in": "order_id", "customer_id_in": "customer_id"})
              .select("order_pk", *[F.col(c).alias(f"o_{c}") for c in key]))
    kept = [c for c in lines.columns if c not in _ORDER_SOURCE]
    return keyed.select(*key, *kept).join(orders, _all_equal(key, "{}", "o_{}")).select("order_pk", *kept)


_PRODUCT_SOURCE = ["product_name", "unit_price", "shipping_cost", "product_sub_category",
                   "product_category", "product_container"]
_PRODUCT_KEY = ["product_name", "unit_price", "shipping_cost", "category_id", "container_id"]


def _product_parents(rows: DataFrame, model) -> DataFrame:
    """Adds ``category_id`` (the sub-category named ``product_sub_category`` under the top-level
    category named ``product_category``) and ``container_id``."""
    subs = _subcategory_path(model).select(
        F.col("sub_id").alias("category_id"), F.col("sub_name").alias("product_sub_category"),
        F.col("parent_name").alias("product_category"))
    cont = model("container").select("container_id",
                                     F.col("container_name").alias("product_container"))
    return rows.join(subs, ["product_sub_category", "product_category"]).join(
        cont, "product_container")


def _product_path(model) -> DataFrame:
    subs = _subcategory_path(model).select(
        F.col("sub_id").alias("category_id"), F.col("sub_name").alias("product_sub_category"),
        F.col("parent_name").alias("product_category"))
    cont = model("container").select("container_id", F.col("container_name").alias("product_container"))
    return (model("product").join(subs, "category_id").join(cont, "container_id")
            .select("product_id", *_PRODUCT_SOURCE))


def _product_id(rows: DataFrame, model) -> DataFrame:
    """Replaces the product's columns by the ``product_id`` of the product equal in name, prices, sub-category,
    category and container."""
    return rows.join(written_down(_product_path(model), "products"), _PRODUCT_SOURCE).drop(*_PRODUCT_SOURCE)


def order_items(stage: DataFrame, model, carried: tuple[str, ...] = ()) -> DataFrame:
    """The order item that each stage row loads, with the columns ``carried`` over from the row."""
    lines = stage.select(*_ORDER_SOURCE, *_PRODUCT_SOURCE, "ship_mode", "quantity_ordered_new",
                         "discount", "profit", "sales", "ship_date", *carried)
    modes = model("ship_mode").select("mode_id", F.col("mode_name").alias("ship_mode"))
    keyed = _with_order(_product_id(lines, model).join(modes, "ship_mode").drop("ship_mode"), model)
    return keyed.select(F.col("quantity_ordered_new").alias("quantity"), "discount", "profit",
                        "sales", "ship_date", F.col("order_pk").alias("order_id"), "product_id",
                        "mode_id", *carried)


# -- the fifteen candidate derivations ----------------------------------------------------------

def _single(stage: DataFrame, column: str, target_col: str) -> DataFrame:
    return (stage.select(F.col(column).alias(target_col)).where(F.col(target_col).isNotNull())
            .distinct())


def candidates(load: str, stage: DataFrame, model) -> DataFrame:
    """Candidate tuples of one load, in the target's column order.

    ``model(name)`` returns the current rows of a model table (including rows this batch has
    already loaded).
    """
    if load == "country":
        return _single(stage, "country", "country_name")
    if load == "region":
        src = stage.select("region", "country").distinct()
        c = model("country").select("country_id", F.col("country_name").alias("country"))
        return src.join(c, "country").select(F.col("region").alias("region_name"), "country_id")
    if load == "state":
        src = stage.select("state_or_province", "region", "country").distinct()
        r = _region_path(model).select("region_id", F.col("region_name").alias("region"),
                                       F.col("country_name").alias("country"))
        return src.join(r, ["region", "country"]).select(
            F.col("state_or_province").alias("state_name"), "region_id")
    if load == "location":
        src = stage.select("city", "postal_code", "state_or_province", "region", "country").distinct()
        s = _state_path(model).select("state_id", F.col("state_name").alias("state_or_province"),
                                      F.col("region_name").alias("region"),
                                      F.col("country_name").alias("country"))
        return src.join(s, ["state_or_province", "region", "country"]).select(
            F.col("city").alias("city_name"), "postal_code", "state_id")
    if load == "customer_segment":
        return _single(stage, "customer_segment", "segment_name")
    if load == "customer":
        return (stage.where(F.col("customer_name").isNotNull())
                .select("customer_name", F.col("customer_id").alias("customer_id_in")).distinct())
    if load == "priority":
        return _single(stage, "order_priority", "priority")
    if load == "order":
        src = stage.select(*_ORDER_SOURCE).distinct()
        return _order_keys(src, model).select(*_ORDER_KEY)
    if load == "ship_mode":
        return _single(stage, "ship_mode", "mode_name")
    if load == "container":
        return _single(stage, "product_container", "container_name")
    if load == "category":
        return _single(stage, "product_category", "category_name").select(
            "category_name", F.lit(None).cast("bigint").alias("parent_category_id"))
    if load == "subcategory":
        src = stage.select("product_sub_category", "product_category").distinct()
        parents = model("category").where(F.col("parent_category_id").isNull()).select(
            F.col("category_id").alias("parent_category_id"),
            F.col("category_name").alias("product_category"))
        return src.join(parents, "product_category").select(
            F.col("product_sub_category").alias("category_name"), "parent_category_id")
    if load == "product":
        src = stage.select(*_PRODUCT_SOURCE).distinct()
        return _product_parents(src, model).select(*_PRODUCT_KEY)
    if load == "order_item":
        return order_items(stage, model)
    if load == "base_margin":
        src = stage.select("product_base_margin", "customer_segment", *_PRODUCT_SOURCE).distinct()
        seg = model("customer_segment").select("segment_id",
                                               F.col("segment_name").alias("customer_segment"))
        keyed = _product_id(src.join(seg, "customer_segment"), model)
        return keyed.select(F.col("product_base_margin").alias("base_margin"), "segment_id",
                            "product_id")
    raise KeyError(load)


# -- running the loads --------------------------------------------------------------------------

# Loads each load needs to have run first (its parents, transitively).
PARENTS = {
    "country": [], "region": ["country"], "state": ["region"], "location": ["state"],
    "customer_segment": [], "customer": [], "priority": [],
    "order": ["priority", "customer", "customer_segment", "location"],
    "ship_mode": [], "container": [], "category": [], "subcategory": ["category"],
    "product": ["subcategory", "container"],
    "order_item": ["order", "product", "ship_mode"],
    "base_margin": ["customer_segment", "product"],
}


def loads_for(load: str) -> list[str]:
    """``load`` and every load it depends on, in run order."""
    needed: set[str] = set()
    todo = [load]
    while todo:
        cur = todo.pop()
        if cur not in needed:
            needed.add(cur)
            todo.extend(PARENTS[cur])
    return [name for name in LOADS if name in needed]


class LoadStopped(RuntimeError):
    """Raised when a load run is stopped on request before its batch is published."""


def waves(loads: list[str], parents: dict[str, list[str]]) -> list[list[str]]:
    """Groups ``loads`` into waves: each load comes after every parent it depends on, and loads
    of one wave are independent of each other."""
    level: dict[str, int] = {}

    def depth(name: str) -> int:
        if name not in level:
            level[name] = 1 + max((depth(p) for p in parents[name]), default=-1)
        return level[name]

    out: dict[int, list[str]] = {}
    for name in loads:
        out.setdefault(depth(name), []).append(name)
    return [out[k] for k in sorted(out)]


def run_waves(jobs: list[list[str]], run_one) -> None:
    """Runs ``run_one(name)`` for every name, wave by wave; the names of one wave run as
    concurrent Spark jobs, which keeps the cluster busy while each small load waits on its own
    short stages. The first error stops the run after its wave."""
    from concurrent.futures import ThreadPoolExecutor

    for wave in jobs:
        if not wave:
            continue
        if len(wave) == 1:
            run_one(wave[0])
            continue
        with ThreadPoolExecutor(max_workers=len(wave)) as pool:
            for future in [pool.submit(run_one, name) for name in wave]:
                future.result()


#: Loads that need only the distinct values of a few columns, which are far fewer than the stage rows.
_SHARED_SOURCES = {
    "places": (["city", "postal_code", "state_or_province", "region", "country"],
               {"country", "region", "state", "location"}),
    "goods": ([*_PRODUCT_SOURCE, "product_base_margin", "customer_segment"],
              {"customer_segment", "container", "category", "subcategory", "product", "base_margin"}),
    "handling": (["order_priority", "ship_mode"], {"priority", "ship_mode"}),
}


def load_sources(stage: DataFrame, loads: list[str]) -> dict[str, DataFrame]:
    """The rows that each load reads: the stage, or its distinct values found once for several loads."""
    sources = dict.fromkeys(loads, stage)

    def reduce_stage(name: str) -> None:
        columns, readers = _SHARED_SOURCES[name]
        found = written_down(stage.select(*columns).distinct(), name)
        sources.update({load: found for load in loads if load in readers})

    run_waves([[name for name, (_, readers) in _SHARED_SOURCES.items() if readers & set(loads)]], reduce_stage)
    return sources


def run_loads(stage: DataFrame, batch, loads: list[str] | None = None,
              stop_after: str | None = None) -> dict[str, int]:
    """Runs ``loads`` (default: all fifteen) into ``batch``, each after the loads it depends on
    and seeing their rows; independent loads run concurrently. Returns rows appended per model
    table. The batch is not published here.

    ``stop_after`` names a load after whose wave the run raises :class:`LoadStopped`, leaving
    the batch unpublished, as a job killed at that point would; recovery drills use it.
    """
    from tessera.operators.loading import load_keyed

    added: dict[str, int] = {}
    selected = loads or LOADS
    sources = load_sources(stage, selected)

    def run_one(load: str) -> None:
        target = TARGET_BY_NAME[LOAD_TARGET[load]]
        added[load] = load_keyed(batch, target.name, candidates(load, sources[load], batch.table),
                                 target.key, target.columns, target.compare_by)

    for wave in waves(selected, PARENTS):
        run_waves([wave], run_one)
        if stop_after in wave:
            raise LoadStopped(f"stopped after load {stop_after}")
    totals: dict[str, int] = {}
    for load, n in added.items():
        totals[LOAD_TARGET[load]] = totals.get(LOAD_TARGET[load], 0) + n
    return totals


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB): the model a single load of the whole stage builds into an empty store.
# Keys are row numbers in ascending order of the other columns, NULLs first.

_STAGE_SQL = """
s AS (
  SELECT row_id, nullif(order_priority, '') AS order_priority, discount, unit_price, shipping_cost,
         customer_id, nullif(customer_name, '') AS customer_name, nullif(ship_mode, '') AS ship_mode,
         nullif(customer_segment, '') AS customer_segment,
         nullif(product_category, '') AS product_category,
         nullif(product_sub_category, '') AS product_sub_category,
         nullif(product_container, '') AS product_container,
         nullif(product_name, '') AS product_name, product_base_margin,
         nullif(country, '') AS country, nullif(region, '') AS region,
         nullif(state_or_province, '') AS state_or_province, nullif(city, '') AS city,
         nullif(postal_code, '') AS postal_code, order_date, ship_date, profit,
         quantity_ordered_new, sales, order_id, extracted_at
  FROM retail_stage
)"""


def _keyed(name: str, key: str, cols: str, source: str, start: str = "0") -> str:
    order = ", ".join(f"{c.strip()} NULLS FIRST" for c in cols.split(","))
    return (f"{name} AS (SELECT CAST({start} + row_number() OVER (ORDER BY {order}) AS BIGINT) AS {key}, "
            f"{cols} FROM (SELECT DISTINCT {cols} FROM ({source}) src) d)")


_LOC_PATH = ("location l JOIN state st ON l.state_id = st.state_id JOIN region r ON "
             "st.region_id = r.region_id JOIN country c ON r.country_id = c.country_id")
_LOC_MATCH = ("s.city = l.city_name AND s.postal_code IS NOT DISTINCT FROM l.postal_code AND "
              "s.state_or_province = st.state_name AND s.region = r.region_name AND "
              "s.country = c.country_name")
_ORDER_RESOLVE = f"""
  s JOIN priority p ON s.order_priority = p.priority
    JOIN customer cu ON s.customer_name = cu.customer_name AND s.customer_id = cu.customer_id_in
    JOIN customer_segment sg ON s.customer_segment = sg.segment_name
    JOIN {_LOC_PATH} ON {_LOC_MATCH}"""
_PRODUCT_RESOLVE = """
    JOIN category sub ON s.product_sub_category = sub.category_name AND sub.parent_category_id IS NOT NULL
    JOIN category par ON sub.parent_category_id = par.category_id AND par.parent_category_id IS NULL
         AND s.product_category = par.category_name
    JOIN container ct ON s.product_container = ct.container_name"""

MODEL_CTES = "WITH " + ",\n".join([
    _STAGE_SQL,
    _keyed("country", "country_id", "country_name",
           "SELECT country AS country_name FROM s WHERE country IS NOT NULL"),
    _keyed("region", "region_id", "region_name, country_id",
           "SELECT s.region AS region_name, c.country_id FROM s JOIN country c "
           "ON s.country = c.country_name"),
    _keyed("state", "state_id", "state_name, region_id",
           "SELECT s.state_or_province AS state_name, r.region_id FROM s JOIN region r "
           "ON s.region = r.region_name JOIN country c ON r.country_id = c.country_id "
           "AND s.country = c.country_name"),
    _keyed("location", "location_id", "city_name, postal_code, state_id",
           "SELECT s.city AS city_name, s.postal_code, st.state_id FROM s JOIN state st "
           "ON s.state_or_province = st.state_name JOIN region r ON st.region_id = r.region_id "
           "AND s.region = r.region_name JOIN country c ON r.country_id = c.country_id "
           "AND s.country = c.country_name"),
    _keyed("customer_segment", "segment_id", "segment_name",
           "SELECT customer_segment AS segment_name FROM s WHERE customer_segment IS NOT NULL"),
    _keyed("customer", "customer_pk", "customer_name, customer_id_in",
           "SELECT customer_name, customer_id AS customer_id_in FROM s "
           "WHERE customer_name IS NOT NULL"),
    _keyed("priority", "orderp_id", "priority",
           "SELECT order_priority AS priority FROM s WHERE order_priority IS NOT NULL"),
    _keyed("\"order\"", "order_id",
           "order_date, orderp_id, customer_pk, segment_id, location_id, order_id_in",
           "SELECT s.order_date, p.orderp_id, cu.customer_pk, sg.segment_id, l.location_id, "
           f"s.order_id AS order_id_in FROM {_ORDER_RESOLVE}"),
    _keyed("ship_mode", "mode_id", "mode_name",
           "SELECT ship_mode AS mode_name FROM s WHERE ship_mode IS NOT NULL"),
    _keyed("container", "container_id", "container_name",
           "SELECT product_container AS container_name FROM s WHERE product_container IS NOT NULL"),
    _keyed("top_category", "category_id", "category_name, parent_category_id",
           "SELECT product_category AS category_name, CAST(NULL AS BIGINT) AS parent_category_id "
           "FROM s WHERE product_category IS NOT NULL"),
    _keyed("sub_category", "category_id", "category_name, parent_category_id",
           "SELECT s.product_sub_category AS category_name, t.category_id AS parent_category_id "
           "FROM s JOIN top_category t ON s.product_category = t.category_name",
           start="(SELECT count(*) FROM top_category)"),
    "category AS (SELECT * FROM top_category UNION ALL SELECT * FROM sub_category)",
    _keyed("product", "product_id",
           "product_name, unit_price, shipping_cost, category_id, container_id",
           "SELECT s.product_name, s.unit_price, s.shipping_cost, sub.category_id, ct.container_id "
           f"FROM s {_PRODUCT_RESOLVE}"),
    _keyed("order_item", "order_item_id",
           "quantity, discount, profit, sales, ship_date, order_id, product_id, mode_id",
           "SELECT s.quantity_ordered_new AS quantity, s.discount, s.profit, s.sales, s.ship_date, "
           "o.order_id, pr.product_id, m.mode_id "
           f"FROM {_ORDER_RESOLVE} JOIN \"order\" o ON o.order_id_in = s.order_id "
           "AND o.orderp_id = p.orderp_id AND o.customer_pk = cu.customer_pk "
           "AND o.segment_id = sg.segment_id AND o.location_id = l.location_id "
           "AND o.order_date IS NOT DISTINCT FROM s.order_date "
           f"{_PRODUCT_RESOLVE} "
           "JOIN product pr ON pr.product_name = s.product_name AND pr.unit_price = s.unit_price "
           "AND pr.shipping_cost = s.shipping_cost AND pr.category_id = sub.category_id "
           "AND pr.container_id = ct.container_id "
           "JOIN ship_mode m ON s.ship_mode = m.mode_name"),
    _keyed("base_margin", "margin_id", "base_margin, segment_id, product_id",
           "SELECT s.product_base_margin AS base_margin, sg.segment_id, pr.product_id FROM s "
           "JOIN customer_segment sg ON s.customer_segment = sg.segment_name "
           f"{_PRODUCT_RESOLVE} "
           "JOIN product pr ON pr.product_name = s.product_name AND pr.unit_price = s.unit_price "
           "AND pr.shipping_cost = s.shipping_cost AND pr.category_id = sub.category_id "
           "AND pr.container_id = ct.container_id"),
]) + "\n"

LOAD_SQL = {
    "country": MODEL_CTES + "SELECT * FROM country",
    "region": MODEL_CTES + "SELECT * FROM region",
    "state": MODEL_CTES + "SELECT * FROM state",
    "location": MODEL_CTES + "SELECT * FROM location",
    "customer_segment": MODEL_CTES + "SELECT * FROM customer_segment",
    "customer": MODEL_CTES + "SELECT * FROM customer",
    "priority": MODEL_CTES + "SELECT * FROM priority",
    "order": MODEL_CTES + "SELECT * FROM \"order\"",
    "ship_mode": MODEL_CTES + "SELECT * FROM ship_mode",
    "container": MODEL_CTES + "SELECT * FROM container",
    "category": MODEL_CTES + "SELECT * FROM top_category",
    "subcategory": MODEL_CTES + "SELECT * FROM sub_category",
    "product": MODEL_CTES + "SELECT * FROM product",
    "order_item": MODEL_CTES + "SELECT * FROM order_item",
    "base_margin": MODEL_CTES + "SELECT * FROM base_margin",
}
