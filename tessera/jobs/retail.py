"""Runnable retail warehouse jobs over a data folder holding ``retail_stage.parquet``.

Every job that loads writes into fresh store folders under the session's checkpoint root, so
one run never touches another's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.dedupe import latest_per_key
from tessera.operators.hierarchy import walk_to_roots
from tessera.plans import retail_model as M
from tessera.plans import retail_star as S
from tessera.plans import star_reports as SR
from tessera.plans.loss_model import score_losses
from tessera.session import fresh_folder
from tessera.sources.batch_store import BatchStore
from tessera.sources.catalog import save_table
from tessera.sources.tables import RETAIL_STAGE_SCHEMA, read_checked


def raw_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, data_dir, "retail_stage", RETAIL_STAGE_SCHEMA)


def stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.prepare_stage(raw_stage(spark, data_dir))


def model_store(spark: SparkSession, root: str) -> BatchStore:
    return BatchStore(spark, root, M.MODEL_SCHEMAS)


def single_load(spark: SparkSession, data_dir: str, load: str) -> DataFrame:
    """Runs ``load`` and the loads it depends on into an empty model; returns the rows it added."""
    store = model_store(spark, fresh_folder(spark, f"model-{load}"))
    batch = store.begin(note=f"load {load}")
    M.run_loads(stage(spark, data_dir), batch, M.loads_for(load))
    batch.commit()
    rows = store.table(M.LOAD_TARGET[load])
    if load == "category":
        rows = rows.where(F.col("parent_category_id").isNull())
    elif load == "subcategory":
        rows = rows.where(F.col("parent_category_id").isNotNull())
    return rows


def _loader(load: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return single_load(spark, data_dir, load)
    run.__name__ = f"load_{load}"
    run.__doc__ = f"The rows the {load} load appends to an empty model."
    return run


load_country = _loader("country")
load_region = _loader("region")
load_state = _loader("state")
load_location = _loader("location")
load_segment = _loader("customer_segment")
load_customer = _loader("customer")
load_priority = _loader("priority")
load_order = _loader("order")
load_ship_mode = _loader("ship_mode")
load_container = _loader("container")
load_category = _loader("category")
load_subcategory = _loader("subcategory")
load_product = _loader("product")
load_order_item = _loader("order_item")
load_base_margin = _loader("base_margin")


# -- whole-model and star loads ------------------------------------------------------------------

def star_store(spark: SparkSession, root: str) -> BatchStore:
    return BatchStore(spark, root, S.STAR_SCHEMAS, hideable={"dw_data": "data_pk"})


def load_model_batch(store: BatchStore, stage_rows: DataFrame, note: str | None = None,
                     stop_after: str | None = None) -> dict[str, int]:
    """Runs the fifteen loads on ``stage_rows`` as one batch and publishes it."""
    batch = store.begin(note=note)
    added = M.run_loads(stage_rows, batch, stop_after=stop_after)
    batch.commit()
    return added


def load_star_batch(model: BatchStore, star: BatchStore, note: str | None = None,
                    tables: list[str] | None = None) -> dict[str, int]:
    """Runs the star loads from the published model as one batch and publishes it."""
    batch = star.begin(note=note)
    added = S.run_star_loads(model.table, batch, tables)
    batch.commit()
    return added


_COUNTS = T.StructType([T.StructField("table_name", T.StringType()),
                        T.StructField("rows_added", T.LongType()),
                        T.StructField("rows_total", T.LongType())])


def norm_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the whole stage into an empty model as one batch; rows added and total per table."""
    store = model_store(spark, fresh_folder(spark, "model"))
    added = load_model_batch(store, stage(spark, data_dir), note="full load")
    return spark.createDataFrame(
        [(t, added.get(t, 0), store.rows_total(t)) for t in M.MODEL_TABLES], _COUNTS)


#: The model load that each dimension is copied from; the fact needs them all.
_DIMENSION_SOURCE = {"dw_segment": "customer_segment", "dw_customer": "customer", "dw_period": "order",
                     "dw_location": "location", "dw_product": "product"}


def single_star_load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Builds the part of the model that ``table`` needs, then ``table`` (and, for the fact, every
    dimension) into an empty star; returns the star table."""
    model = model_store(spark, fresh_folder(spark, "model"))
    if table in _DIMENSION_SOURCE:
        batch = model.begin(note=f"sources of {table}")
        M.run_loads(stage(spark, data_dir), batch, M.loads_for(_DIMENSION_SOURCE[table]))
        batch.commit()
    else:
        load_model_batch(model, stage(spark, data_dir), note="full load")
    star = star_store(spark, fresh_folder(spark, "star"))
    tables = S.STAR_TABLES if table == "dw_data" else [table]
    load_star_batch(model, star, note=f"load {table}", tables=tables)
    return star.table(table)


def _star_loader(table: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return single_star_load(spark, data_dir, table)
    run.__name__ = f"load_{table}"
    run.__doc__ = f"The {table} table loaded from a fresh model into an empty star."
    return run


load_dw_segment = _star_loader("dw_segment")
load_dw_customer = _star_loader("dw_customer")
load_dw_period = _star_loader("dw_period")
load_dw_location = _star_loader("dw_location")
load_dw_product = _star_loader("dw_product")
load_dw_fact = _star_loader("dw_data")


def dw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the model, then loads the five dimensions and the fact into an empty star as one
    batch; rows added and total per star table."""
    model = model_store(spark, fresh_folder(spark, "model"))
    load_model_batch(model, stage(spark, data_dir), note="full load")
    star = star_store(spark, fresh_folder(spark, "star"))
    added = load_star_batch(model, star, note="full load")
    return spark.createDataFrame(
        [(t, added.get(t, 0), star.rows_total(t)) for t in S.STAR_TABLES], _COUNTS)


def build_warehouse(spark: SparkSession, stage_rows: DataFrame, model_root: str,
                    star_root: str) -> tuple[BatchStore, BatchStore]:
    """Staging rows to normalized model to star schema; each layer published as one batch.
    Running it again on the same rows publishes batches that add nothing."""
    model = model_store(spark, model_root)
    load_model_batch(model, stage_rows, note="stage to model")
    star = star_store(spark, star_root)
    load_star_batch(model, star, note="model to star")
    return model, star


_LAYERS = T.StructType([T.StructField("table_name", T.StringType()),
                        T.StructField("layer", T.StringType()),
                        T.StructField("rows_total", T.LongType())])


def layer_counts(spark: SparkSession, model: BatchStore, star: BatchStore) -> DataFrame:
    rows = ([(t, "model", model.rows_total(t)) for t in M.MODEL_TABLES]
            + [(t, "star", star.rows_total(t)) for t in S.STAR_TABLES])
    return spark.createDataFrame(rows, _LAYERS)


def stage_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    model, star = build_warehouse(spark, stage(spark, data_dir), fresh_folder(spark, "model"),
                                  fresh_folder(spark, "star"))
    return layer_counts(spark, model, star)


# -- reports over the star, the category walk, stage preparation -----------------------------------

def _built_star(spark: SparkSession, data_dir: str):
    _, star = build_warehouse(spark, stage(spark, data_dir), fresh_folder(spark, "model"),
                              fresh_folder(spark, "star"))
    return star.table


def star_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.sales_by_month(_built_star(spark, data_dir))


def star_sales_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.sales_by_region_category(_built_star(spark, data_dir))


def star_top_products_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.top_products_by_profit(_built_star(spark, data_dir))


def star_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.customer_value(_built_star(spark, data_dir))


def star_ship_lag_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.ship_lag_by_mode(_built_star(spark, data_dir))


def star_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.distinct_customers(_built_star(spark, data_dir))


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, root and full path of every row of the category table the model load builds."""
    store = model_store(spark, fresh_folder(spark, "model"))
    batch = store.begin(note="categories")
    M.run_loads(stage(spark, data_dir), batch, M.loads_for("subcategory"))
    batch.commit()
    walked = walk_to_roots(store.table("category"), "category_id", "parent_category_id",
                           "category_name")
    return walked.select("category_id", "category_name", "depth",
                         F.col("root_id").alias("root_category_id"), "path")


PREPARED_STAGE_TABLE = "retail_stage_prepared"


def prepare_current_lines(raw: DataFrame) -> DataFrame:
    """One current row per order line: empty strings become NULL and, of the extracts of a line,
    the latest wins (rows equal in line id and extraction time are identical copies)."""
    return latest_per_key(M.prepare_stage(raw), ["row_id"], "extracted_at")


def stage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates the raw extract files against the declared layout, prepares one current row per
    order line and writes it as table ``retail_stage_prepared``."""
    folder = fresh_folder(spark, "stage-ingest")
    return save_table(prepare_current_lines(raw_stage(spark, data_dir)), PREPARED_STAGE_TABLE,
                      f"{folder}/{PREPARED_STAGE_TABLE}")


def arrival_report(raw: DataFrame) -> DataFrame:
    """Per month of arrival in staging: rows, late rows (more than 30 days after the order
    date), surplus exact copies and restated lines (a line id seen before with an earlier
    extraction time)."""
    late = F.col("extracted_at") > (F.col("order_date").cast("timestamp_ntz")
                                    + F.expr("INTERVAL 30 DAYS"))
    month = F.trunc(F.to_date("extracted_at"), "month").alias("arrival_month")
    pairs = raw.groupBy(month, "row_id", "extracted_at").agg(
        F.count(F.lit(1)).alias("copies"), F.count(F.when(late, 1)).alias("late"))
    first_seen = raw.groupBy("row_id").agg(F.min("extracted_at").alias("first_extracted_at"))
    marked = pairs.join(first_seen, "row_id")
    return marked.groupBy("arrival_month").agg(
        F.sum("copies").alias("n_rows"), F.sum("late").alias("late_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeat_rows"),
        F.count(F.when(F.col("extracted_at") > F.col("first_extracted_at"), 1))
        .alias("restated_rows"))


def stage_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_report(raw_stage(spark, data_dir))


# -- incremental and restarted loads -----------------------------------------------------------------

_INCREMENTAL = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("rows_after_batch_1", T.LongType()),
                             T.StructField("rows_after_batch_2", T.LongType()),
                             T.StructField("rows_added_by_rerun", T.LongType())])


def incremental_load(spark: SparkSession, stage_rows: DataFrame, root: str,
                     split_date: str = "2012-01-01", overlap_from: str = "2011-01-01") -> DataFrame:
    """Loads the stage in two overlapping batches (orders before ``split_date``; orders from
    ``overlap_from`` or undated), then repeats the second batch. Rows of the first batch keep
    their keys; the second batch keys only rows not loaded yet. Returns row counts per table."""
    store = model_store(spark, root)
    first = stage_rows.where(F.col("order_date") < F.lit(split_date).cast("date"))
    second = stage_rows.where((F.col("order_date") >= F.lit(overlap_from).cast("date"))
                              | F.col("order_date").isNull())
    load_model_batch(store, first, note="batch 1")
    after_1 = {t: store.rows_total(t) for t in M.MODEL_TABLES}
    load_model_batch(store, second, note="batch 2")
    after_2 = {t: store.rows_total(t) for t in M.MODEL_TABLES}
    rerun = load_model_batch(store, second, note="batch 2 again")
    return spark.createDataFrame(
        [(t, after_1[t], after_2[t], rerun.get(t, 0)) for t in M.MODEL_TABLES], _INCREMENTAL)


def norm_load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_load(spark, stage(spark, data_dir), fresh_folder(spark, "model-incremental"))


_RESTART = T.StructType([T.StructField("table_name", T.StringType()),
                         T.StructField("rows_total", T.LongType()),
                         T.StructField("visible_before_restart", T.LongType())])


def restarted_load(spark: SparkSession, stage_rows: DataFrame, root: str,
                   stop_after: str = "order") -> DataFrame:
    """A full load stopped after load ``stop_after`` (its tables written, the batch unpublished),
    then started again. Reports what a reader saw between stop and restart and the final totals."""
    store = model_store(spark, root)
    try:
        load_model_batch(store, stage_rows, note="interrupted", stop_after=stop_after)
    except M.LoadStopped:
        pass
    reader = model_store(spark, root)
    visible = {t: reader.table(t).count() for t in M.MODEL_TABLES}
    load_model_batch(store, stage_rows, note="restart")
    return spark.createDataFrame(
        [(t, store.rows_total(t), visible[t]) for t in M.MODEL_TABLES], _RESTART)


def norm_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    return restarted_load(spark, stage(spark, data_dir), fresh_folder(spark, "model-restart"))


def loss_line_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of loss for every order line of the last year, learned from earlier lines
    of the prepared stage (one current row per line)."""
    return score_losses(prepare_current_lines(raw_stage(spark, data_dir)))
