"""Comparable sales: for each sold property, the earlier sales nearby that tell most about its price.

Comparing every two sales of a city grows with the square of its sales. Instead, time is divided into spans of 1, 2, 4, ... days. A sale
lies in one span of each length, and the year before any sale consists of at most two spans of each length. Within a span only the order
by assessed value counts: the nearest sales stand next to the place of the sale in question. The rows are therefore sorted by city, land use,
span and value into tasks of bounded size; a city that holds most sales is spread over many. Where a span continues in other tasks, these
pass on the few sales at their edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.housing import CLEAN_SQL
from tessera.session import checkpoint_root

DAYS = 365
WANTED = 5
ROWS_PER_TASK = 500_000

_SPAN = ["city", "use", "level", "span"]
_ROW = "city string, use string, level int, span int, asks boolean, value bigint, day int, id bigint, parcel string, cents bigint"
_FOUND = "UniqueID bigint, distance bigint, comparable_id bigint, day int, cents bigint"


def comparable_sales(cleaned: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The five sales of other parcels, 1 to 365 days earlier in the same city and land use, that are closest in assessed value.

    Ties go to the later sale, then to the lower id. Sales without a price are no comparables, but get some. Sales without city, land use,
    parcel or assessed value are left out. ``cleaned`` is read twice, so it should be a stored table."""
    sales = cleaned.select(
        F.trim("City").alias("city"), F.col("LandUse").alias("use"), F.col("TotalValue").alias("value"), F.unix_date("SaleDate").alias("day"),
        F.col("UniqueID").alias("id"), F.col("ParcelID").alias("parcel"), (F.col("SalePrice") * 100).cast("bigint").alias("cents")).dropna(
        subset=["city", "use", "value", "day", "parcel"])
    spans = F.array(*_spans_of(F.col("day"), F.col("cents") > 0), *_spans_before(F.col("day")))
    rows = sales.withColumn("in", F.explode(F.array_compact(spans))).select("city", "use", "in.*", "value", "day", "id", "parcel", "cents")
    tasks = 1 + sales.count() * 2 * DAYS.bit_length() // rows_per_task
    checkpoint_root(cleaned.sparkSession)
    order = [*_SPAN, "value", "day", "id"]
    placed = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).checkpoint()
    edges = placed.mapInPandas(_edges, f"{_ROW}, task int").toPandas()  # at most 40 rows a task
    found = placed.mapInPandas(_search(edges), _FOUND)
    nearest = Window.partitionBy("UniqueID").orderBy("distance", F.desc("day"), "comparable_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= WANTED).select(
        "UniqueID", "rank", "comparable_id", F.date_from_unix_date("day").alias("comparable_date"),
        (F.col("cents").cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias("comparable_price"))


def _piece(level: int, span: Column, asks: bool) -> Column:
    return F.struct(F.lit(level).alias("level"), span.cast("int").alias("span"), F.lit(asks).alias("asks"))


def _spans_of(day: Column, priced: Column) -> list[Column]:
    """The span of each length that holds the day."""
    return [F.when(priced, _piece(level, F.shiftright(day, level), False)) for level in range(DAYS.bit_length())]


def _spans_before(day: Column) -> list[Column]:
    """Spans that together hold each of the ``DAYS`` days before the day once; NULL where a length isn't needed."""
    pieces = []
    for level in range(DAYS.bit_length()):
        first, end = -F.shiftright(DAYS - day, level), F.shiftright(day, level)  # whole spans of this length in the window
        pieces += [F.when((first < end) & (first % 2 != 0), _piece(level, first, True)),
                   F.when((first < end) & (end % 2 != 0), _piece(level, end - 1, True))]
    return pieces


def _edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lowest and highest sales of the first and the last span of a task.

    Ten are enough for the tasks around it: of one parcel at most five are taken, so five remain for a sale of that parcel."""
    frames = [frame for frame in frames if len(frame)]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True)
    span = rows.groupby(_SPAN, sort=False).ngroup()
    kept = []
    for number in {span.iloc[0], span.iloc[-1]}:
        sales = rows[(span == number) & ~rows.asks]
        for rising in (True, False):
            ordered = sales.sort_values(["value", "day", "id"], ascending=[rising, False, True])
            kept.append(ordered[ordered.groupby("parcel").cumcount() < WANTED].head(2 * WANTED))
    edges = pd.concat(kept)
    yield edges[~edges.index.duplicated()].assign(task=TaskContext.get().partitionId())


def _search(edges: pd.DataFrame):
    """A function that finds, for each asking row of a task, the nearest sales in its span."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [frame for frame in frames if len(frame)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        around = edges[edges.task != TaskContext.get().partitionId()].merge(rows.iloc[[0, -1]][_SPAN].drop_duplicates(), on=_SPAN)
        rows = pd.concat([rows, around[rows.columns]], ignore_index=True)
        rows["group"] = rows.groupby(_SPAN, sort=False).ngroup()
        rows["parcel"] = pd.factorize(rows.parcel)[0]
        rows["place"] = rows.value.rank(method="dense").astype("int64")
        asks = rows.asks.astype(bool)
        asking, sales = rows[asks], rows[~asks].reset_index(drop=True)
        if len(asking) and len(sales):
            yield _nearest(asking, sales)

    return search


def _nearest(asking: pd.DataFrame, sales: pd.DataFrame) -> pd.DataFrame:
    width = int(max(asking.place.max(), sales.place.max())) + 1
    upward = _walk(asking, sales, lambda rows: rows.group * width + rows.place, "left")
    downward = _walk(asking, sales, lambda rows: rows.group * width + width - rows.place, "right")
    found = np.hstack([upward, downward])
    value, day, ids = (sales[c].to_numpy() for c in ("value", "day", "id"))
    distance = np.where(found < 0, np.iinfo(np.int64).max, np.abs(value[found] - asking.value.to_numpy()[:, None]))
    best = np.lexsort((ids[found], -day[found], distance))[:, :WANTED]
    found, distance = np.take_along_axis(found, best, 1), np.take_along_axis(distance, best, 1)
    row, column = np.nonzero(found >= 0)
    sale = found[row, column]
    return pd.DataFrame({"UniqueID": asking.id.to_numpy()[row], "distance": distance[row, column], "comparable_id": ids[sale],
                         "day": day[sale], "cents": sales.cents.to_numpy()[sale]})


def _walk(asking: pd.DataFrame, sales: pd.DataFrame, key, side: str) -> np.ndarray:
    """The first five sales of other parcels from each asking row's place on, in the order of ``key``; -1 where its span ends before."""
    keys = key(sales).to_numpy()
    order = np.lexsort((sales.id, -sales.day, keys))
    at = np.searchsorted(keys[order], key(asking).to_numpy(), side)
    end = len(order)
    order = np.append(order, -1)
    group, parcel = (np.append(sales[c].to_numpy()[order[:-1]], -1) for c in ("group", "parcel"))
    changes = np.append(np.flatnonzero(parcel[1:] != parcel[:-1]) + 1, end)
    next_parcel = changes[np.searchsorted(changes[:-1], np.arange(end + 1), "right")]
    own_group, own_parcel = asking.group.to_numpy(), asking.parcel.to_numpy()
    found = np.empty((len(asking), WANTED), np.int64)
    for number in range(WANTED):
        at = np.where(parcel[at] == own_parcel, next_parcel[at], at)
        found[:, number] = np.where(group[at] == own_group, order[at], -1)
        at = np.minimum(at + 1, end)
    return found


COMPARABLE_SALES_SQL = f"""
WITH c AS (SELECT *, trim(City) AS town FROM ({CLEAN_SQL}) s WHERE City IS NOT NULL AND TotalValue IS NOT NULL)
SELECT a.UniqueID, CAST(row_number() OVER nearest AS INTEGER) AS rank, b.UniqueID AS comparable_id, b.SaleDate AS comparable_date,
       b.SalePrice AS comparable_price
FROM c a JOIN c b ON a.town = b.town AND a.LandUse = b.LandUse AND a.ParcelID <> b.ParcelID AND b.SalePrice > 0
                 AND b.SaleDate < a.SaleDate AND b.SaleDate >= a.SaleDate - 365
WINDOW nearest AS (PARTITION BY a.UniqueID ORDER BY abs(a.TotalValue - b.TotalValue), b.SaleDate DESC, b.UniqueID)
QUALIFY row_number() OVER nearest <= 5
"""
