"""A folder of tables that are appended to in batches, each batch published atomically.

Layout under ``root``::

    <table>/batch=<n>/attempt=<id>/part-*.parquet   rows a batch appended to a table
    commit_log/<n>-<id>/part-*.json                 one marker per published batch

A batch writes each table's new rows into its own attempt folder, and only then writes its
commit marker. Readers use the rows of batches that have a marker, so a batch that stopped part
way is never visible. Restarting a batch writes a new attempt; the abandoned attempt's files
stay where they are and are never read. A batch may also replace a table: readers then ignore what
earlier batches appended to it, which keeps tables with many superseded rows quick to read. Nothing is deleted or overwritten, which keeps every
step safe to repeat after a lost executor or a killed job. One writer per store is assumed.

Rows of a table declared in ``hideable`` can be hidden by key, and shown again. Each change is a row of
the table ``<table>_hidden``, published with its batch; the latest change of a key holds. Readers don't see
hidden rows; loads do, so that they don't load them again.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_MARKER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("rows_added", T.LongType()),
    ]))),
    T.StructField("note", T.StringType()),
    T.StructField("replaced", T.ArrayType(T.StringType())),
])


@dataclass
class Commit:
    batch_id: int
    attempt: str
    rows_added: dict[str, int]
    note: str | None
    replaced: frozenset[str] = frozenset()


class BatchStore:
    """Tables under ``root`` with batch-level atomic publishing."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                 hideable: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.hideable = hideable or {}
        self.schemas = schemas | {
            f"{table}_hidden": T.StructType([T.StructField(key, T.LongType()), T.StructField("hidden", T.BooleanType()),
                                             T.StructField("batch_id", T.LongType())])
            for table, key in self.hideable.items()}
        self._commits: list[Commit] | None = None

    # -- reading -------------------------------------------------------------------------------
    def commits(self) -> list[Commit]:
        """Published batches in batch order (the first published attempt of each batch id)."""
        if self._commits is None:
            try:
                rows = (self.spark.read.schema(_MARKER_SCHEMA)
                        .option("recursiveFileLookup", "true")
                        .json(f"{self.root}/commit_log").collect())
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            seen: dict[int, Commit] = {}
            for r in sorted(rows, key=lambda r: (r.batch_id, r.committed_at)):
                if r.batch_id not in seen:
                    seen[r.batch_id] = Commit(r.batch_id, r.attempt,
                                              {t.name: t.rows_added for t in r.tables or []},
                                              r.note, frozenset(r.replaced or ()))
            self._commits = [seen[k] for k in sorted(seen)]
        return self._commits

    def is_committed(self, batch_id: int) -> bool:
        return any(c.batch_id == batch_id for c in self.commits())

    def next_batch_id(self) -> int:
        done = self.commits()
        return done[-1].batch_id + 1 if done else 1

    def _path(self, table: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{table}/batch={batch_id}/attempt={attempt}"

    def _read(self, table: str, parts: list[tuple[int, str]]) -> DataFrame:
        schema = self.schemas[table]
        if not parts:
            return self.spark.createDataFrame([], schema)
        paths = [self._path(table, b, a) for b, a in parts]
        return (self.spark.read.schema(schema).option("recursiveFileLookup", "true")
                .parquet(*paths))

    def commits_of(self, name: str) -> list[Commit]:
        """The published batches that hold rows of table ``name``, from the last one that replaced it."""
        commits = self.commits()
        start = max((at for at, c in enumerate(commits) if name in c.replaced), default=0)
        return [c for c in commits[start:] if c.rows_added.get(name, 0) > 0]

    def loaded(self, name: str) -> DataFrame:
        """The published rows of table ``name``, hidden ones included."""
        return self._read(name, [(c.batch_id, c.attempt) for c in self.commits_of(name)])

    def table(self, name: str) -> DataFrame:
        """The published rows of table ``name``."""
        if not self.rows_total(f"{name}_hidden"):
            return self.loaded(name)
        return self.loaded(name).join(self.hidden_keys(name), self.hideable[name], "left_anti")

    def hidden_keys(self, name: str) -> DataFrame:
        """The keys of the rows of ``name`` that are hidden now."""
        latest = self.loaded(f"{name}_hidden").groupBy(self.hideable[name]).agg(F.max_by("hidden", "batch_id").alias("hidden"))
        return latest.where("hidden").select(self.hideable[name])

    def appended(self, name: str, batch_id: int) -> DataFrame:
        """The rows that the published batch ``batch_id`` appended to table ``name``."""
        return self._read(name, [(c.batch_id, c.attempt) for c in self.commits()
                                 if c.batch_id == batch_id and c.rows_added.get(name, 0) > 0])

    def rows_total(self, name: str) -> int:
        """Rows loaded into the published table, from the commit markers (no scan)."""
        return sum(c.rows_added[name] for c in self.commits_of(name))

    def begin(self, batch_id: int | None = None, note: str | None = None) -> "Batch":
        """Starts a batch; by default the one after the last published batch."""
        return Batch(self, self.next_batch_id() if batch_id is None else batch_id,
                     uuid.uuid4().hex[:12], note)


@dataclass
class Batch:
    """One unpublished batch: its writes are visible to itself, to readers only after commit."""

    store: BatchStore
    batch_id: int
    attempt: str
    note: str | None = None
    rows_added: dict[str, int] = field(default_factory=dict)
    replaced: set[str] = field(default_factory=set)
    writes: int = 0
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    def write(self, table: str, rows: DataFrame, count: int | None = None) -> str | None:
        """Appends ``rows`` to ``table`` within this batch; returns the folder written, if any.

        A table may be appended to several times in one batch; each write gets its own folder.
        Without a known ``count`` the rows are kept while they are counted and written, so their
        plan runs once.
        """
        schema = self.store.schemas[table]
        aligned = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        held = aligned.persist(StorageLevel.MEMORY_AND_DISK) if count is None else None
        try:
            count = aligned.count() if count is None else count
            path = None
            if count:
                with self._lock:
                    self.writes += 1
                    path = f"{self.store._path(table, self.batch_id, self.attempt)}/w={self.writes}"
                aligned.write.mode("errorifexists").parquet(path)
        finally:
            if held is not None:
                held.unpersist()
        with self._lock:
            self.rows_added[table] = self.rows_added.get(table, 0) + count
        return path

    def hide(self, table: str, keys: DataFrame, hidden: bool = True) -> None:
        """Hides the rows of ``table`` with the given keys, or shows them again."""
        self.write(f"{table}_hidden", keys.select(self.store.hideable[table], F.lit(hidden).alias("hidden"),
                                                  F.lit(self.batch_id).alias("batch_id")))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Makes ``rows`` the whole content of ``table`` once the batch is published."""
        self.write(table, rows)
        self.replaced.add(table)

    def rows_total(self, name: str) -> int:
        """Rows of ``name`` loaded so far: published rows plus this batch's."""
        return self.store.rows_total(name) + self.rows_added.get(name, 0)

    def table(self, name: str) -> DataFrame:
        """Published rows of ``name``, hidden ones included, plus this batch's rows."""
        parts = [(c.batch_id, c.attempt) for c in self.store.commits_of(name)]
        if self.rows_added.get(name, 0) > 0:
            parts.append((self.batch_id, self.attempt))
        return self.store._read(name, parts)

    def commit(self) -> None:
        """Publishes the batch by writing its marker. A batch id already published is kept as
        it is: publishing it again is a no-op."""
        store = self.store
        if store.is_committed(self.batch_id):
            return
        marker = [(self.batch_id, self.attempt, dt.datetime.now(dt.timezone.utc).isoformat(),
                   [(k, v) for k, v in sorted(self.rows_added.items())], self.note, sorted(self.replaced))]
        (store.spark.createDataFrame(marker, _MARKER_SCHEMA).coalesce(1).write
         .mode("errorifexists").json(f"{store.root}/commit_log/{self.batch_id}-{self.attempt}"))
        done = Commit(self.batch_id, self.attempt, dict(self.rows_added), self.note, frozenset(self.replaced))
        store._commits = sorted([*store.commits(), done], key=lambda c: c.batch_id)
