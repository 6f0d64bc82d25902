"""What the cleaned sales say about parcels, prices and assessments."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.medians import exact_medians
from tessera.plans.housing import CLEAN_SQL


def parcel_master(cleaned: DataFrame) -> DataFrame:
    """One current record per parcel: each attribute as its latest sale that knows it tells.

    Owner and owner address come from one sale, as do the three assessed values."""
    sale = F.struct("SaleDate", "UniqueID")

    def latest(value, known):
        return F.max_by(value, F.when(known.isNotNull(), sale))

    owner = ["OwnerName", "OwnerAddress_Split", "OwnerAddress_City", "OwnerAddress_State"]
    values = ["LandValue", "BuildingValue", "TotalValue"]
    single = ["LandUse", "PropertySplit_Address", "City", "Acreage", "TaxDistrict", "YearBuilt", "Bedrooms", "FullBath", "HalfBath"]
    known = lambda column, fields: F.when(F.count(column) > 0, latest(F.struct(*fields), F.col(column)))
    rows = cleaned.groupBy("ParcelID").agg(
        *[latest(F.col(c), F.col(c)).alias(c) for c in single],
        known("OwnerName", [*owner, F.col("SaleDate").alias("owner_as_of")]).alias("owner"), known("TotalValue", values).alias("assessed"),
        F.count(F.lit(1)).alias("n_sales"), F.max_by(F.struct("SaleDate", "SalePrice"), sale).alias("last"))
    return rows.select("ParcelID", "LandUse", "PropertySplit_Address", "City", "owner.*", "Acreage", "TaxDistrict", "assessed.*", "YearBuilt",
                       "Bedrooms", "FullBath", "HalfBath", "n_sales", F.col("last.SaleDate").alias("last_sale_date"),
                       F.col("last.SalePrice").alias("last_price"))


def assessment_ratios(cleaned: DataFrame) -> DataFrame:
    """Per tax district: how high assessed values are against sale prices, how much they scatter around the median (``cod``),
    and whether dear property is assessed lower than cheap (``prd`` above 1)."""
    sales = cleaned.where("SalePrice > 0 AND TotalValue > 0").select(
        "TaxDistrict", F.col("TotalValue").cast("double").alias("assessed"), F.col("SalePrice").cast("double").alias("price"),
        (F.col("TotalValue").cast("double") / F.col("SalePrice").cast("double")).alias("ratio"))
    medians = exact_medians(sales, "TaxDistrict", "ratio").select(F.col("TaxDistrict").alias("district"), "median")
    joined = sales.join(medians, F.col("TaxDistrict").eqNullSafe(F.col("district")))
    return joined.groupBy("TaxDistrict").agg(
        F.count(F.lit(1)).alias("n_sales"), F.first("median").alias("median_ratio"),
        (100 * F.avg(F.abs(F.col("ratio") - F.col("median"))) / F.first("median")).alias("cod"),
        (F.avg("ratio") / (F.sum("assessed") / F.sum("price"))).alias("prd"))


def repeat_sales_index(cleaned: DataFrame) -> DataFrame:
    """Quarterly price index from parcels that were sold again: the levels that explain the price changes between
    their sales best, 100 in the first quarter with such a pair.

    Sales are first reduced to one row per parcel and day, so a parcel with very many sales stays spread out. The least-squares
    problem needs only the number of pairs and the summed log price change for each two quarters; that small table is solved here.
    A quarter that no chain of pairs links to the first one has no index."""
    quarter = lambda c: F.trunc(c, "quarter")
    days = cleaned.where("SalePrice > 0").groupBy("ParcelID", "SaleDate").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("SalePrice", "UniqueID").alias("opening"), F.max_by("SalePrice", "UniqueID").alias("closing"))
    ordered = Window.partitionBy("ParcelID").orderBy("SaleDate")
    steps = days.select(quarter("SaleDate").alias("quarter_start"), "n", quarter(F.lag("SaleDate").over(ordered)).alias("earlier"),
                        F.log(F.col("opening").cast("double") / F.lag("closing").over(ordered).cast("double")).alias("change"))
    sums = steps.groupBy("quarter_start", "earlier").agg(
        F.sum("n").alias("sales"), F.count(F.lit(1)).alias("days"), F.sum("change").alias("change")).collect()
    quarters = sorted({row.quarter_start for row in sums})
    place = {q: i for i, q in enumerate(quarters)}
    sales, resales = np.zeros(len(quarters), np.int64), np.zeros(len(quarters), np.int64)
    pairs, changes = np.zeros((len(quarters),) * 2), np.zeros(len(quarters))
    for row in sums:
        later = place[row.quarter_start]
        sales[later] += row.sales
        resales[later] += row.sales - (row.days if row.earlier is None else 0)
        if row.earlier is not None and row.earlier != row.quarter_start:
            before = place[row.earlier]
            pairs[before, later] += row.days
            changes[later] += row.change
            changes[before] -= row.change
    levels = _levels(pairs + pairs.T, changes)
    index = [None if np.isnan(level) else float(100 * np.exp(level)) for level in levels]
    return cleaned.sparkSession.createDataFrame(list(zip(quarters, sales.tolist(), resales.tolist(), index)),
                                                "quarter_start date, n_sales bigint, n_resales bigint, price_index double")


def _levels(pairs: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """The levels that fit the summed changes between linked quarters, 0 for the first linked one; NaN for those not linked to it."""
    levels = np.full(len(changes), np.nan)
    linked = np.flatnonzero(pairs.any(axis=1))[:1]
    while len(more := np.union1d(linked, np.flatnonzero(pairs[linked].any(axis=0)))) > len(linked):
        linked = more
    if len(linked):
        matrix = np.diag(pairs.sum(axis=1)) - pairs
        rest = linked[1:]
        levels[linked[0]] = 0
        levels[rest] = np.linalg.solve(matrix[np.ix_(rest, rest)], changes[rest])
    return levels


ASSESSMENT_RATIOS_SQL = f"""
WITH r AS (SELECT TaxDistrict, TotalValue, CAST(SalePrice AS DOUBLE) AS price, TotalValue / CAST(SalePrice AS DOUBLE) AS ratio
           FROM ({CLEAN_SQL}) c WHERE SalePrice > 0 AND TotalValue > 0),
m AS (SELECT *, median(ratio) OVER (PARTITION BY TaxDistrict) AS med FROM r)
SELECT TaxDistrict, count(*) AS n_sales, any_value(med) AS median_ratio, 100 * avg(abs(ratio - med)) / any_value(med) AS cod,
       avg(ratio) / (sum(TotalValue) / sum(price)) AS prd FROM m GROUP BY TaxDistrict
"""

_LATEST = ("(SELECT {0} FROM c x WHERE x.ParcelID IS NOT DISTINCT FROM p.ParcelID AND {1} IS NOT NULL "
           "ORDER BY SaleDate DESC, UniqueID DESC LIMIT 1) AS {2}")

PARCEL_MASTER_SQL = f"WITH c AS ({CLEAN_SQL}), p AS (SELECT ParcelID, count(*) AS n FROM c GROUP BY 1) SELECT ParcelID, " + ", ".join(
    [_LATEST.format(value, known, name) for value, known, name in [
        *[(c, c, c) for c in ("LandUse", "PropertySplit_Address", "City", "OwnerName")],
        *[(c, "OwnerName", c) for c in ("OwnerAddress_Split", "OwnerAddress_City", "OwnerAddress_State")],
        ("SaleDate", "OwnerName", "owner_as_of"), *[(c, c, c) for c in ("Acreage", "TaxDistrict")],
        *[(c, "TotalValue", c) for c in ("LandValue", "BuildingValue", "TotalValue")],
        *[(c, c, c) for c in ("YearBuilt", "Bedrooms", "FullBath", "HalfBath")]]]
    + ["n AS n_sales", _LATEST.format("SaleDate", "UniqueID", "last_sale_date"), _LATEST.format("SalePrice", "UniqueID", "last_price")]) + " FROM p"
