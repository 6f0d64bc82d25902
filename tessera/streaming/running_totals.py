"""Running totals per location kept current as daily reports stream in, late or revised.

Reports arrive in any order: a late report for an old day, a revision of a day already seen
(a later ``reported_at``), or an exact re-sent copy. The state of one location is its current
report per day (the one with the greatest ``reported_at``); when a micro-batch changes a day,
the totals of that day and every later day of the location are recomputed and emitted. Re-sent
copies change nothing and emit nothing.

``applyInPandasWithState`` keeps that state per location. A location's state is one entry per
reported day, so it is bounded by the calendar, not by how many reports arrive. Output rows go
to an :class:`UpsertSink`, so the published table always holds the latest totals per day.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.streaming.sinks import UpsertSink

_EPOCH = pd.Timestamp("1970-01-01")


def _state_schema(values: list[str]) -> T.StructType:
    fields = [T.StructField("days", T.ArrayType(T.LongType())),
              T.StructField("stamps", T.ArrayType(T.LongType()))]
    fields += [T.StructField(v, T.ArrayType(T.LongType())) for v in values]
    return T.StructType(fields)


def _running(values: pd.Series) -> pd.Series:
    """Cumulative sum skipping missing values; missing until the first present value."""
    present = values.notna()
    total = values.fillna(0).astype("int64").cumsum()
    return total.astype("Int64").where(present.cumsum() > 0)


def _updater(key_col: str, day_col: str, stamp_col: str, values: list[str], totals: list[str]):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        incoming = pd.concat(list(batches), ignore_index=True)
        new = pd.DataFrame({
            "day": (pd.to_datetime(incoming[day_col]) - _EPOCH).dt.days.astype("int64"),
            "stamp": pd.to_datetime(incoming[stamp_col]).astype("datetime64[us]").astype("int64"),
        })
        for v in values:
            new[v] = incoming[v].astype("Int64")
        if state.exists:
            saved = state.get
            old = pd.DataFrame({"day": np.asarray(saved[0], dtype="int64"),
                                "stamp": np.asarray(saved[1], dtype="int64")})
            for i, v in enumerate(values):
                old[v] = pd.array(saved[2 + i], dtype="Int64")
        else:
            old = pd.DataFrame({"day": pd.Series([], dtype="int64"),
                                "stamp": pd.Series([], dtype="int64"),
                                **{v: pd.Series([], dtype="Int64") for v in values}})
        old["fresh"] = False
        new["fresh"] = True
        merged = pd.concat([old, new], ignore_index=True)
        # Latest report per day wins; on a tie (an identical copy) the stored report stays.
        merged = merged.sort_values(["day", "stamp", "fresh"], ascending=[True, True, False])
        current = merged.drop_duplicates("day", keep="last").reset_index(drop=True)
        changed = current.loc[current["fresh"], "day"]
        if changed.empty:
            return
        for v, t in zip(values, totals):
            current[t] = _running(current[v])
        state.update(tuple([current["day"].tolist(), current["stamp"].tolist()]
                           + [[None if pd.isna(x) else int(x) for x in current[v]] for v in values]))
        out = current[current["day"] >= changed.min()]
        out = out.reset_index(drop=True)
        result = pd.DataFrame({
            key_col: key[0],
            day_col: (_EPOCH + pd.to_timedelta(out["day"], unit="D")).dt.date,
            stamp_col: pd.to_datetime(out["stamp"], unit="us"),
        })
        for v in values:
            result[v] = out[v].array
        for t in totals:
            result[t] = out[t].array
        yield result

    return update


def running_totals_stream(reports: DataFrame, key_col: str, day_col: str, stamp_col: str,
                          values: list[str], totals: list[str], output_schema: T.StructType
                          ) -> DataFrame:
    """The streaming plan: per ``key_col``, current report per day and running totals of
    ``values`` (as ``totals``), emitted for every day a micro-batch changes."""
    cols = [key_col, day_col, stamp_col] + values
    return (reports.select(*cols).groupBy(key_col).applyInPandasWithState(
        _updater(key_col, day_col, stamp_col, values, totals), output_schema,
        _state_schema(values), "update", GroupStateTimeout.NoTimeout))


def run_to_sink(spark: SparkSession, stream: DataFrame, sink: UpsertSink, checkpoint: str,
                query_name: str, once: bool = True):
    """Starts ``stream`` into ``sink`` with a checkpoint; with ``once`` it processes what has
    arrived and stops (resuming from the checkpoint next time)."""
    writer = (stream.writeStream.queryName(query_name).outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink.write_batch))
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


DEATHS_RUNNING_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("new_cases", T.LongType()), T.StructField("new_deaths", T.LongType()),
    T.StructField("running_new_cases", T.LongType()),
    T.StructField("running_new_deaths", T.LongType()),
])

VACCINATIONS_RUNNING_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()), T.StructField("v_date", T.DateType()),
    T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("new_vaccinations", T.LongType()),
    T.StructField("running_vaccinations", T.LongType()),
])


def deaths_running_totals(spark: SparkSession, source_dir: str, schema: T.StructType,
                          root: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Consumes case reports landing in ``source_dir`` (oldest file first) and returns the
    published running totals of new cases and deaths per location and day. State, progress and
    output live under ``root``; calling again resumes where the last run stopped."""
    reports = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
               .parquet(source_dir))
    stream = running_totals_stream(reports, "location", "date", "reported_at",
                                   ["new_cases", "new_deaths"],
                                   ["running_new_cases", "running_new_deaths"],
                                   DEATHS_RUNNING_SCHEMA)
    sink = UpsertSink(spark, f"{root}/output", DEATHS_RUNNING_SCHEMA, ["location", "date"])
    run_to_sink(spark, stream, sink, f"{root}/checkpoint", "deaths_running_totals")
    return sink.current()


def vaccinations_running_totals(spark: SparkSession, source_dir: str, schema: T.StructType,
                                root: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Consumes vaccination reports landing in ``source_dir`` and returns the published running
    vaccination totals per location and day (the report timestamp is not part of the result)."""
    reports = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
               .parquet(source_dir))
    stream = running_totals_stream(reports, "location", "v_date", "reported_at",
                                   ["new_vaccinations"], ["running_vaccinations"],
                                   VACCINATIONS_RUNNING_SCHEMA)
    sink = UpsertSink(spark, f"{root}/output", VACCINATIONS_RUNNING_SCHEMA, ["location", "v_date"])
    run_to_sink(spark, stream, sink, f"{root}/checkpoint", "vaccinations_running_totals")
    return sink.current().select("location", "v_date", "new_vaccinations", "running_vaccinations")
