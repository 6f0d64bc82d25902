"""Housing cleaning steps against their reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tessera.jobs import housing as J
from tessera.plans import housing as H
from tessera.sources.tables import HOUSING_SALES_SCHEMA
from tests.oracle import assert_same_rows

CASES = [
    (J.address_candidates, H.ADDRESS_CANDIDATES_SQL),
    (J.address_fill, H.ADDRESS_FILL_SQL),
    (J.split_property, H.SPLIT_PROPERTY_SQL),
    (J.split_owner, H.SPLIT_OWNER_SQL),
    (J.vacant_counts, H.VACANT_COUNTS_SQL),
    (J.vacant_recode, H.VACANT_RECODE_SQL),
    (J.vacant_recode_as_written, H.VACANT_RECODE_AS_WRITTEN_SQL),
    (J.dedupe, H.DEDUPE_SQL),
    (J.duplicate_report, H.DUPLICATE_REPORT_SQL),
    (J.clean, H.CLEAN_SQL),
    (J.clean_as_written, H.CLEAN_AS_WRITTEN_SQL),
    (J.price_by_city_year, H.PRICE_BY_CITY_YEAR_SQL),
    (J.owner_portfolio, H.OWNER_PORTFOLIO_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def _sales(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(HOUSING_SALES_SCHEMA.fieldNames())
        base.update(LandUse="SINGLE FAMILY", SaleDate=dt.date(2014, 1, 1),
                    SalePrice=Decimal("100.00"), LegalReference="20140101-0000001")
        base.update(r)
        full.append(tuple(base[f] for f in HOUSING_SALES_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, HOUSING_SALES_SCHEMA)


def test_owner_split_examples(spark):
    df = _sales(spark, [dict(UniqueID=i, ParcelID="P", OwnerAddress=a) for i, a in
                        enumerate(["a, b, c", "a, b", "a", "a,b,c,d", None])])
    got = {r.UniqueID: (r.OwnerAddress_Split, r.OwnerAddress_City, r.OwnerAddress_State)
           for r in H.split_owner(df).collect()}
    assert got == {0: ("a", " b", " c"), 1: ("a", " b", " b"), 2: ("a", "a", "a"),
                   3: ("a", "b", "d"), 4: (None, None, None)}
    cols = H.split_owner(df).columns
    assert cols[cols.index("OwnerAddress") + 1: cols.index("OwnerAddress") + 4] == H.OWNER_PARTS


def test_fill_takes_lowest_id_donor_and_candidates_list_all_pairs(spark):
    df = _sales(spark, [dict(UniqueID=1, ParcelID="P"), dict(UniqueID=2, ParcelID="P", PropertyAddress="B"),
                        dict(UniqueID=3, ParcelID="P", PropertyAddress="A"), dict(UniqueID=4, ParcelID="P"),
                        dict(UniqueID=5, ParcelID="Q")])
    filled = {r.UniqueID: r.PropertyAddress for r in H.fill_addresses(df).collect()}
    assert filled == {1: "B", 2: "B", 3: "A", 4: "B", 5: None}
    assert H.address_candidates(df).count() == 6


def test_vacancy_counts_and_recodes(spark):
    df = _sales(spark, [dict(UniqueID=i, ParcelID="P", SoldAsVacant=v) for i, v in
                        enumerate(["Y", "Y", None, "n", "Yes"])])
    counts = {r.SoldAsVacant: r.n for r in H.vacant_counts(df).collect()}
    assert counts == {"Y": 2, None: 0, "n": 1, "Yes": 1}
    rec = [r.sold_as_vacant_recoded for r in H.vacant_recode(df).orderBy("UniqueID").collect()]
    assert rec == ["Yes", "Yes", None, "No", "Yes"]
    lit = [r.sold_as_vacant_recoded for r in
           H.vacant_recode_as_written(df).orderBy("UniqueID").collect()]
    assert lit == ["0", "0", None, "0", "Yes"]


def test_dedupe_groups_nulls_and_keeps_lowest_id(spark):
    df = _sales(spark, [dict(UniqueID=9, ParcelID="P"), dict(UniqueID=7, ParcelID="P"),
                        dict(UniqueID=8, ParcelID="P", PropertyAddress="x")])
    assert sorted(r.UniqueID for r in H.dedupe(df).collect()) == [7, 8]
    report = H.duplicate_report(df).collect()
    assert [(r.UniqueID, r.kept_unique_id) for r in report] == [(9, 7)]


def test_incremental_batches_equal_whole_cleaning(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    sales = J._sales(spark, sf001)
    cleaner = J.IncrementalCleaner(spark, str(tmp_path / "inc"))
    for year in (2013, 2014):
        assert cleaner.apply(year, sales.where(F.year("SaleDate") == year))
    so_far = sales.where(F.year("SaleDate") <= 2014)
    assert sorted(map(tuple, cleaner.current().collect())) == sorted(map(tuple, H.clean(so_far).collect()))
    assert not cleaner.apply(2014, sales.where(F.year("SaleDate") == 2014))
    restarted = J.IncrementalCleaner(spark, str(tmp_path / "inc"))
    for year in (2013, 2014, 2015, 2016):
        restarted.apply(year, sales.where(F.year("SaleDate") == year))
    assert_same_rows(restarted.current(), sf001, H.CLEAN_SQL)
