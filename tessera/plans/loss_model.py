"""Scoring order lines with a probability of losing money.

A gradient-boosted tree classifier (Spark ML, trained on the executors) learns ``profit < 0``
from line, product, shipping and customer attributes of the lines ordered before a cut-off date,
and scores the lines ordered in the following year. Missing values are features too: a NULL
number becomes -1 plus a missing flag, and a NULL category its own level.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ["discount", "unit_price", "shipping_cost", "product_base_margin",
           "quantity_ordered_new", "ship_lag_days"]
CATEGORICAL = ["ship_mode", "order_priority", "customer_segment", "product_category",
               "product_sub_category", "product_container", "region"]


def _features(lines: DataFrame) -> DataFrame:
    cols = [F.col("row_id"), (F.col("profit") < 0).cast("double").alias("label"),
            F.col("order_date")]
    for c in NUMERIC:
        src = (F.date_diff("ship_date", "order_date") if c == "ship_lag_days" else F.col(c))
        cols.append(F.coalesce(src.cast("double"), F.lit(-1.0)).alias(c))
        cols.append(src.isNull().cast("double").alias(f"{c}_missing"))
    for c in CATEGORICAL:
        cols.append(F.coalesce(F.col(c), F.lit("(missing)")).alias(c))
    return lines.select(*cols)


def score_losses(lines: DataFrame, cutoff: str = "2012-01-01", until: str = "2013-01-01",
                 seed: int = 7) -> DataFrame:
    """Trains on lines ordered before ``cutoff`` and returns ``(row_id, p_loss)`` for lines
    ordered from ``cutoff`` up to ``until``."""
    data = _features(lines)
    start, end = F.lit(cutoff).cast("date"), F.lit(until).cast("date")
    train = data.where(F.col("order_date") < start).persist(StorageLevel.MEMORY_AND_DISK)
    test = data.where((F.col("order_date") >= start) & (F.col("order_date") < end))
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep").fit(train)
    levels = max(len(labels) for labels in indexer.labelsArray) + 1
    inputs = NUMERIC + [f"{c}_missing" for c in NUMERIC] + [f"{c}_ix" for c in CATEGORICAL]
    model = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=inputs, outputCol="features"),
        GBTClassifier(maxIter=40, maxDepth=5, maxBins=max(64, levels), seed=seed),
    ]).fit(train)
    train.unpersist()
    scored = model.transform(test)
    return scored.select("row_id", vector_to_array("probability")[1].alias("p_loss"))
