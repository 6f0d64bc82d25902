"""Mixes sources to target weights along a time-varying curriculum, in DataFrame functions only.

Sources get weights in turn (by name, NULL last) and share a token budget in proportion, up to a number
of passes over each source. Every document has a place in its source's supply, in a fixed pseudo-random
order; the source's budget takes the supply from its start, pass after pass. A source's weight may
also drift over the run: integrating the drift gives the tokens demanded up to any moment, and
inverting that function turns a document's place in the supply into its training position in [0, 1).

NULL texts have size 0 and are taken 0 times. Repeated rows each take part. Running totals are built in
two levels (buckets of about ``BUCKET_ROWS`` rows, then rows), so a source of any size spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Words are runs of characters other than space and \\t \\n \\v \\f \\r.
WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 4096
WEIGHTS = (5.0, 2.0, 1.0)
#: Weight at the end of the run as a multiple of the weight at its start, for each entry of ``WEIGHTS``.
DRIFT = (0.5, 1.0, 2.0)


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, drift: tuple[float, ...] = DRIFT,
                   budget: float = 1.5, passes: int = 2) -> DataFrame:
    """One row per source: its size, row count, weight drift and token target.

    Targets are proportional to the weights and add up to ``budget`` times all sizes. A source whose share
    exceeds ``passes`` times its size gets just that, and the others share the rest by weight. Taking the
    sources by size per weight, it is enough to compare each with what the ones before it leave.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), turn.cast("int"))
    most = F.col("source_size") * float(passes)
    ranked = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = ranked.rowsBetween(Window.unboundedPreceding, -1), ranked.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * budget - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    capped = F.col("capped")
    free_tokens = F.sum("source_size").over(every) * budget - F.sum(F.when(capped, most).otherwise(0.0)).over(every)
    free_weight = F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).over(every)
    return (sources.withColumn("weight", pick(weights)).withColumn("drift", pick(drift))
            .withColumn("capped", most * F.sum("weight").over(onward) <= left * F.col("weight"))
            .withColumn("target", F.when(capped, most).otherwise(F.col("weight") * free_tokens / free_weight))
            .select("source", "source_size", "source_rows", "drift", "target"))


def moment(share: Column, drift: Column) -> Column:
    """When a source has spent this share of its tokens, if its weight moves evenly from 1 to ``drift``."""
    slope = drift - 1
    return F.when(slope == 0, share).otherwise((F.sqrt(1 + slope * (drift + 1) * share) - 1) / slope)


def mix(docs: DataFrame, doc_id: str = "doc_id", passes: int = 2, **options) -> DataFrame:
    """Adds source_size, target, taken (words, repeats counted) and positions to documents that have a size.

    ``docs`` needs the columns ``source`` and ``size``; its other columns are kept, but for those named like an added one, which are
    replaced. ``positions`` has an entry for each pass that takes words of the document; the pass on which a source's budget ends takes
    only part of its last document.
    """
    targets = source_targets(docs.select("source", "size"), passes=passes, **options).withColumnRenamed("source", "of_source")
    given = docs.select(F.struct("*").alias("row"), "source", "size", F.col(doc_id).alias("id"), F.xxhash64(F.col(doc_id), F.lit(5)).alias("draw"))
    joined = given.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    buckets = F.floor(F.col("source_rows") / BUCKET_ROWS) + 1
    dealt = joined.withColumn("bucket", F.pmod(F.col("draw"), buckets))
    sums = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("o_source"), F.col("bucket").alias("o_bucket"),
                          F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset"))
    within = (Window.partitionBy("source", "bucket").orderBy("draw", "id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (dealt.withColumn("running", F.sum("size").over(within))
              .join(offsets, F.col("source").eqNullSafe(F.col("o_source")) & (F.col("bucket") == F.col("o_bucket")))
              .withColumn("start", F.col("offset") + F.col("running") - F.col("size")))
    demand = F.round("target").cast("bigint")
    begins = [F.col("start") + turn * F.col("source_size") for turn in range(passes)]
    takes = [F.greatest(F.lit(0), F.least(F.col("size"), demand - begin)) for begin in begins]
    moments = [F.when(take > 0, moment(begin / F.col("target"), F.col("drift"))) for take, begin in zip(takes, begins)]
    added = {"source_size": F.col("source_size"), "target": F.col("target"), "taken": sum(takes[1:], takes[0]).cast("bigint"),
             "positions": F.array_compact(F.array(*moments))}
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *[value.alias(name) for name, value in added.items()])


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per pass of a document, sorted by training position.

    Documents are kept whole: one of which a pass takes less than half is left out of that pass.
    """
    whole = F.slice("positions", F.lit(1), F.round(F.col("taken") / F.col("size")).cast("int"))
    return mixed.where("taken > 0").withColumn("position", F.explode(whole)).orderBy("position")
