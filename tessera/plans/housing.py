"""Cleaning recorded property sales.

The raw table (one row per recorded sale, ``UniqueID`` unique) has missing property addresses
that another sale of the same parcel carries, comma-separated addresses, a vacancy flag coded
four ways, and about 3% repeated records. The cleaning job fills, splits, recodes, removes
repeats and drops the raw address columns. Every step is a DataFrame transform; fill and
deduplication are aggregations keyed by parcel, so they shuffle once and stay skew-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.columns import fill_from_group, split_after
from tessera.operators.dedupe import lowest_per_key

# Columns that identify one sale: records equal in all five are repeats of each other.
SALE_KEY = ["ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference"]
PROPERTY_PARTS = ["PropertySplit_Address", "City"]
OWNER_PARTS = ["OwnerAddress_Split", "OwnerAddress_City", "OwnerAddress_State"]


def address_candidates(sales: DataFrame) -> DataFrame:
    """Each sale lacking a property address beside every other sale of its parcel.

    A preview of possible donors: a donor may itself lack an address. ``filled_address`` is
    the donor's address. The left side is only the addressless sales, joined to their parcel.
    """
    a = sales.where(F.col("PropertyAddress").isNull()).select(
        F.col("UniqueID").alias("a_unique_id"), F.col("ParcelID").alias("a_parcel_id"),
        F.col("PropertyAddress").alias("a_property_address"))
    b = sales.select(F.col("UniqueID").alias("b_unique_id"), F.col("ParcelID").alias("b_parcel_id"),
                     F.col("PropertyAddress").alias("b_property_address"))
    pairs = a.join(b, (F.col("a_parcel_id") == F.col("b_parcel_id"))
                   & (F.col("a_unique_id") != F.col("b_unique_id")))
    return pairs.select("a_unique_id", "a_parcel_id", "a_property_address", "b_unique_id",
                        "b_parcel_id", "b_property_address",
                        F.coalesce("a_property_address", "b_property_address")
                        .alias("filled_address"))


def fill_addresses(sales: DataFrame) -> DataFrame:
    """A missing property address takes that of the lowest-id sale of the same parcel that has
    one; when donors disagree the lowest id wins. All columns keep their order."""
    return fill_from_group(sales, "PropertyAddress", ["ParcelID"], "UniqueID")


def split_property(sales: DataFrame) -> DataFrame:
    """Street (before the first comma) and city (after the last comma) placed after the
    property address; tokens are not trimmed."""
    return split_after(sales, "PropertyAddress", PROPERTY_PARTS)


def split_owner(sales: DataFrame) -> DataFrame:
    """Street, city and state of the owner address placed after it: first token, second token
    (the first when there is only one) and last token, untrimmed."""
    return split_after(sales, "OwnerAddress", OWNER_PARTS)


def vacant_counts(sales: DataFrame) -> DataFrame:
    """How often each exact vacancy flag value occurs; the NULL group counts non-NULL values,
    so it reports 0."""
    return sales.groupBy("SoldAsVacant").agg(F.count("SoldAsVacant").alias("n"))


def recoded_vacancy(flag: str = "SoldAsVacant"):
    """'Y' reads 'Yes' and 'N' reads 'No' (either case); every other value passes through."""
    upper = F.upper(F.col(flag))
    return (F.when(upper == F.lit("Y"), F.lit("Yes"))
            .when(upper == F.lit("N"), F.lit("No"))
            .otherwise(F.col(flag)))


def vacant_recode(sales: DataFrame) -> DataFrame:
    return sales.select("UniqueID", "SoldAsVacant",
                        recoded_vacancy().alias("sold_as_vacant_recoded"))


def vacant_recode_as_written(sales: DataFrame) -> DataFrame:
    """The literal form of the recode, whose branches return a comparison instead of a value:
    the comparison is false, so both one-letter codes become the text '0'."""
    upper = F.upper(F.col("SoldAsVacant"))
    literal = (F.when(upper.isin("Y", "N"), F.lit("0")).otherwise(F.col("SoldAsVacant")))
    return sales.select("UniqueID", "SoldAsVacant", literal.alias("sold_as_vacant_recoded"))


def dedupe(sales: DataFrame) -> DataFrame:
    """Keeps the lowest-id record of each group of repeated sales (equal in parcel, address,
    price, date and legal reference; text compared exactly, NULLs equal)."""
    return lowest_per_key(sales, SALE_KEY, "UniqueID")


def duplicate_report(sales: DataFrame) -> DataFrame:
    """Every record that deduplication removes, with the id of the record that survives."""
    keep = sales.groupBy(*[F.col(c).alias(f"k_{c}") for c in SALE_KEY]).agg(
        F.min("UniqueID").alias("kept_unique_id"))
    cond = None
    for c in SALE_KEY:
        term = F.col(c).eqNullSafe(F.col(f"k_{c}"))
        cond = term if cond is None else cond & term
    joined = sales.select("UniqueID", *SALE_KEY).join(keep, cond)
    return (joined.where(F.col("UniqueID") != F.col("kept_unique_id"))
            .select("UniqueID", "kept_unique_id", "ParcelID", "SaleDate", "LegalReference"))


def _drop_raw_addresses(df: DataFrame) -> DataFrame:
    return df.drop("PropertyAddress", "OwnerAddress")


def clean(sales: DataFrame) -> DataFrame:
    """The whole cleaning job: fill addresses, split both addresses, recode the vacancy flag,
    remove repeated records (judged on the filled address) and drop the raw addresses."""
    filled = fill_addresses(sales)
    split = split_owner(split_property(filled))
    recoded = split.withColumn("SoldAsVacant", recoded_vacancy())
    return _drop_raw_addresses(dedupe(recoded))


def clean_as_written(sales: DataFrame) -> DataFrame:
    """The cleaning without fill and recode: split both raw addresses, remove repeated records
    (judged on the raw address) and drop the raw addresses."""
    split = split_owner(split_property(sales))
    return _drop_raw_addresses(dedupe(split))


def price_by_city_year(cleaned: DataFrame) -> DataFrame:
    """Sales count, exact total and average price per trimmed city and sale year."""
    grouped = cleaned.groupBy(F.trim("City").alias("city"),
                              F.year("SaleDate").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("SalePrice").alias("total_price"))
    return grouped.select("city", "sale_year", "n_sales", "total_price",
                          (F.col("total_price") / F.col("n_sales")).cast("double")
                          .alias("avg_price"))


def owner_portfolio(cleaned: DataFrame) -> DataFrame:
    """Owners (exact name) on sales of at least two parcels, with parcels, sales, total price
    and first and last sale date."""
    owners = cleaned.where(F.col("OwnerName").isNotNull()).groupBy("OwnerName").agg(
        F.count_distinct("ParcelID").alias("n_parcels"),
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("SalePrice").alias("total_price"),
        F.min("SaleDate").alias("first_sale"),
        F.max("SaleDate").alias("last_sale"))
    return owners.where(F.col("n_parcels") >= 2)


def price_quantiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile sale price per trimmed city; each value is one of
    the group's prices, with rank error at most ``n / accuracy``."""
    grouped = cleaned.groupBy(F.trim("City").alias("city")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.percentile_approx("SalePrice", [0.5, 0.9], accuracy).alias("q"))
    return grouped.select("city", "n_sales", F.col("q")[0].alias("median_price"),
                          F.col("q")[1].alias("p90_price"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each cleaning step returns; the tests compare against it.

_ALL = ("UniqueID, ParcelID, LandUse, {addr}, SaleDate, SalePrice, LegalReference, {vac}, "
        "OwnerName, {owner}, Acreage, TaxDistrict, LandValue, BuildingValue, TotalValue, "
        "YearBuilt, Bedrooms, FullBath, HalfBath")

_PROPERTY_SPLIT = ("string_split(PropertyAddress, ',')[1] AS PropertySplit_Address, "
                   "string_split(PropertyAddress, ',')[-1] AS City")
_OWNER_SPLIT = ("string_split(OwnerAddress, ',')[1] AS OwnerAddress_Split, "
                "string_split(OwnerAddress, ',')[1:2][-1] AS OwnerAddress_City, "
                "string_split(OwnerAddress, ',')[-1] AS OwnerAddress_State")
_RECODE = ("CASE WHEN upper(SoldAsVacant) = 'Y' THEN 'Yes' WHEN upper(SoldAsVacant) = 'N' "
           "THEN 'No' ELSE SoldAsVacant END")
_FILLED = """
WITH donors AS (
  SELECT ParcelID AS d_parcel, arg_min(PropertyAddress, UniqueID) AS donor
  FROM housing_sales WHERE PropertyAddress IS NOT NULL GROUP BY ParcelID
)
SELECT UniqueID, ParcelID, LandUse, coalesce(PropertyAddress, donor) AS PropertyAddress,
       SaleDate, SalePrice, LegalReference, SoldAsVacant, OwnerName, OwnerAddress, Acreage,
       TaxDistrict, LandValue, BuildingValue, TotalValue, YearBuilt, Bedrooms, FullBath, HalfBath
FROM housing_sales LEFT JOIN donors ON ParcelID = d_parcel
"""
_KEEP_FIRST = ("QUALIFY row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, "
               "SaleDate, LegalReference ORDER BY UniqueID) = 1")

ADDRESS_CANDIDATES_SQL = """
SELECT a.UniqueID AS a_unique_id, a.ParcelID AS a_parcel_id, a.PropertyAddress AS a_property_address,
       b.UniqueID AS b_unique_id, b.ParcelID AS b_parcel_id, b.PropertyAddress AS b_property_address,
       coalesce(a.PropertyAddress, b.PropertyAddress) AS filled_address
FROM housing_sales a JOIN housing_sales b ON a.ParcelID = b.ParcelID
WHERE a.UniqueID <> b.UniqueID AND a.PropertyAddress IS NULL
"""

ADDRESS_FILL_SQL = _FILLED

SPLIT_PROPERTY_SQL = ("SELECT " + _ALL.format(addr="PropertyAddress, " + _PROPERTY_SPLIT,
                                              vac="SoldAsVacant", owner="OwnerAddress")
                      + " FROM housing_sales")

SPLIT_OWNER_SQL = ("SELECT " + _ALL.format(addr="PropertyAddress", vac="SoldAsVacant",
                                           owner="OwnerAddress, " + _OWNER_SPLIT)
                   + " FROM housing_sales")

VACANT_COUNTS_SQL = "SELECT SoldAsVacant, count(SoldAsVacant) AS n FROM housing_sales GROUP BY 1"

VACANT_RECODE_SQL = f"""
SELECT UniqueID, SoldAsVacant, {_RECODE} AS sold_as_vacant_recoded FROM housing_sales
"""

VACANT_RECODE_AS_WRITTEN_SQL = """
SELECT UniqueID, SoldAsVacant,
       CASE WHEN upper(SoldAsVacant) IN ('Y', 'N') THEN '0' ELSE SoldAsVacant END
         AS sold_as_vacant_recoded
FROM housing_sales
"""

DEDUPE_SQL = f"SELECT * FROM housing_sales {_KEEP_FIRST}"

DUPLICATE_REPORT_SQL = """
SELECT UniqueID, min(UniqueID) OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate,
       LegalReference) AS kept_unique_id, ParcelID, SaleDate, LegalReference
FROM housing_sales
QUALIFY UniqueID <> kept_unique_id
"""

CLEAN_SQL = ("SELECT " + _ALL.format(addr=_PROPERTY_SPLIT, vac=_RECODE + " AS SoldAsVacant",
                                     owner=_OWNER_SPLIT)
             + f" FROM ({_FILLED}) f {_KEEP_FIRST}")

CLEAN_AS_WRITTEN_SQL = ("SELECT " + _ALL.format(addr=_PROPERTY_SPLIT, vac="SoldAsVacant",
                                                owner=_OWNER_SPLIT)
                        + f" FROM housing_sales {_KEEP_FIRST}")

PRICE_BY_CITY_YEAR_SQL = f"""
SELECT trim(City) AS city, CAST(year(SaleDate) AS INTEGER) AS sale_year, count(*) AS n_sales,
       CAST(sum(SalePrice) AS DECIMAL(22,2)) AS total_price,
       CAST(sum(SalePrice) AS DOUBLE) / count(*) AS avg_price
FROM ({CLEAN_SQL}) c GROUP BY 1, 2
"""

OWNER_PORTFOLIO_SQL = f"""
SELECT OwnerName, count(DISTINCT ParcelID) AS n_parcels, count(*) AS n_sales,
       CAST(sum(SalePrice) AS DECIMAL(22,2)) AS total_price, min(SaleDate) AS first_sale,
       max(SaleDate) AS last_sale
FROM ({CLEAN_SQL}) c WHERE OwnerName IS NOT NULL GROUP BY OwnerName
HAVING count(DISTINCT ParcelID) >= 2
"""
