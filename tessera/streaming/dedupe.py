"""Removing repeated sale records from a stream of incoming records.

Each micro-batch is reduced to the record with the lowest id per business key and published to an :class:`UpsertSink`, which
picks the lowest id again over all micro-batches. So a lower id arriving later replaces the survivor, and the table equals a batch
deduplication of all records received, in any arrival order. The query itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators.dedupe import lowest_per_key
from tessera.plans.housing import SALE_KEY
from tessera.streaming.running_totals import run_to_sink
from tessera.streaming.sinks import UpsertSink


def dedupe_sales_stream(spark: SparkSession, source_dir: str, schema: T.StructType, root: str,
                        max_files_per_trigger: int = 1000) -> DataFrame:
    """Consumes sale records landing in ``source_dir`` and returns the published survivors: one
    record per business key, the lowest id. Calling again resumes from the checkpoint."""
    records = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
               .parquet(source_dir))
    sink = UpsertSink(spark, f"{root}/output", schema, SALE_KEY, pick=lambda rows: lowest_per_key(rows, SALE_KEY, "UniqueID"))
    run_to_sink(spark, records, sink, f"{root}/checkpoint", "sales_dedupe")
    return sink.current()
