"""The loss-line scores beat a sub-category loss-share scorer on held-out lines."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tessera.jobs import retail as R
from tessera.plans.loss_model import score_losses


def _baseline(lines):
    loss = (F.col("profit") < 0).cast("double")
    train = lines.where(F.col("order_date") < F.lit("2012-01-01").cast("date"))
    overall = train.agg(F.avg(loss)).first()[0]
    shares = (train.where(F.col("product_sub_category").isNotNull())
              .groupBy("product_sub_category").agg(F.avg(loss).alias("share")))
    test = lines.where(F.year("order_date") == 2012)
    return test.join(shares, "product_sub_category", "left").select(
        "row_id", F.coalesce("share", F.lit(overall)).alias("p_loss"))


def test_scores_beat_subcategory_share(spark, sf001):
    lines = R.prepare_current_lines(R.raw_stage(spark, sf001))
    labels = lines.select("row_id", (F.col("profit") < 0).cast("double").alias("label"))
    scored = score_losses(lines)
    assert scored.columns == ["row_id", "p_loss"]
    assert scored.count() == lines.where(F.year("order_date") == 2012).count()
    assert scored.where((F.col("p_loss") < 0) | (F.col("p_loss") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_loss", labelCol="label")
    assert auc.evaluate(scored.join(labels, "row_id")) > auc.evaluate(
        _baseline(lines).join(labels, "row_id"))
