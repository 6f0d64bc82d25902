"""An exactly-once upsert sink for streaming queries, built on :class:`BatchStore`.

Each micro-batch's output rows are appended as one store batch whose id is the micro-batch id,
so a micro-batch replayed after a failure finds its batch already published and writes
nothing. The current table is read by keeping one row per key: that of the latest batch, or the one that another
rule picks. Every ``COMPACT_EVERY`` micro-batches the table is replaced by its current rows, so superseded ones
do not pile up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.dedupe import latest_per_key
from tessera.sources.batch_store import BatchStore

BATCH_COLUMN = "stream_batch"
COMPACT_EVERY = 20


class UpsertSink:
    """Rows keyed by ``keys``; a later micro-batch's row replaces an earlier one's.

    ``pick`` may name another rule: it reduces rows to one per key, and must not depend on the order in which it sees them."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                 table: str = "updates", pick: Callable[[DataFrame], DataFrame] | None = None, compact_every: int = COMPACT_EVERY):
        self.pick = pick or (lambda rows: latest_per_key(rows, keys, BATCH_COLUMN))
        self.table_name = table
        self.schema = schema
        self.compact_every = compact_every
        stored = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
        self.store = BatchStore(spark, root, {table: stored})

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: publishes the micro-batch's rows once."""
        store_id = batch_id + 1
        if self.store.is_committed(store_id):
            return
        batch = self.store.begin(store_id, note=f"micro-batch {batch_id}")
        picked = self.pick(rows.withColumn(BATCH_COLUMN, F.lit(store_id)))
        if store_id % self.compact_every:
            batch.write(self.table_name, picked)
        else:
            batch.replace(self.table_name, self.pick(self.store.table(self.table_name).unionByName(picked)))
        batch.commit()

    def current(self) -> DataFrame:
        """The current row of every key."""
        return self.pick(self.store.table(self.table_name)).select(*self.schema.fieldNames())
