"""Runnable corrections and checks of the loaded star, over a data folder holding ``retail_stage.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs import retail as R
from tessera.plans import star_corrections as C
from tessera.session import fresh_folder
from tessera.sources.batch_store import BatchStore
from tessera.sources.catalog import save_table

REJECTED_TABLE = "retail_rejected_lines"
BALANCE_TABLE = "retail_monthly_balance"


def hide_restated(stage: DataFrame, model: BatchStore, star: BatchStore) -> DataFrame:
    """Hides the fact rows that stem from superseded extracts only and returns them.

    A hidden row whose values a later extract restores is shown again. All other rows keep their values and keys,
    and a second call changes nothing. The origins are written down once, so that what is returned is what was hidden."""
    spark = stage.sparkSession
    folder = fresh_folder(spark, "fact-origins")
    hidden = star.hidden_keys("dw_data").select("data_pk", F.lit(True).alias("is_hidden"))
    (C.keyed_origins(C.fact_origins(stage, model.table, star.table), star.loaded("dw_data"))
     .join(hidden, "data_pk", "left").withColumn("is_hidden", F.coalesce("is_hidden", F.lit(False)))
     .where("superseded <> is_hidden").write.parquet(folder))
    changed = spark.read.parquet(folder)
    batch = star.begin(note="restated lines")
    batch.hide("dw_data", changed.where("superseded"))
    batch.hide("dw_data", changed.where("NOT superseded"), hidden=False)
    batch.commit()
    return changed.where("superseded").select(star.schemas["dw_data"].names)


def remove_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the star and corrects it; returns the fact rows removed."""
    stage = R.stage(spark, data_dir)
    model, star = R.build_warehouse(spark, stage, fresh_folder(spark, "model"), fresh_folder(spark, "star"))
    return hide_restated(stage, model, star).select("data_pk", "order_id_nr", "quantity_nr", "sales_nr", "profit_nr")


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the stage rows that the loads would silently drop as table ``retail_rejected_lines``."""
    return save_table(C.rejected_lines(R.stage(spark, data_dir)), REJECTED_TABLE, fresh_folder(spark, "rejected-lines"))


def audited_load(stage: DataFrame, model_root: str, star_root: str) -> DataFrame:
    """Loads model and star, quarantines rejected lines, corrects restated ones and writes the monthly balance.

    Fails if a month does not balance. May be repeated on the same stores."""
    spark = stage.sparkSession
    model, star = R.build_warehouse(spark, stage, model_root, star_root)
    save_table(C.rejected_lines(stage), REJECTED_TABLE, fresh_folder(spark, "rejected-lines"))
    hide_restated(stage, model, star)
    balance = save_table(C.monthly_balance(C.current_lines(stage), star.table("dw_data"), star.table("dw_period")), BALANCE_TABLE,
                         fresh_folder(spark, "monthly-balance"))
    wrong = C.unbalanced(balance).limit(1).collect()
    if wrong:
        raise ValueError(f"the star does not balance: {wrong[0].asDict()}")
    return balance


def audited_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return audited_load(R.stage(spark, data_dir), fresh_folder(spark, "model"), fresh_folder(spark, "star"))
