"""Panels, histories and market reports against reference SQL, and on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics

import numpy as np
import pytest

from tessera.jobs import epidemic, housing, retail_history
from tessera.operators.medians import exact_medians
from tessera.plans import comparable_sales as CS
from tessera.plans import epidemic_panel as P
from tessera.plans import housing_market as HM
from tessera.plans import retail_history as RH
from tests.oracle import assert_same_rows

REPORTS = [
    (epidemic.country_day_panel, P.COUNTRY_DAY_PANEL_SQL), (epidemic.death_delay, P.DEATH_DELAY_SQL),
    (housing.assessment_ratios, HM.ASSESSMENT_RATIOS_SQL), (housing.parcel_master, HM.PARCEL_MASTER_SQL),
    (housing.comparable_sales, CS.COMPARABLE_SALES_SQL),
    (retail_history.customer_history, RH.CUSTOMER_HISTORY_SQL), (retail_history.products_bought_together, RH.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (retail_history.sales_as_known, RH.SALES_AS_KNOWN_SQL), (retail_history.customer_retention, RH.CUSTOMER_RETENTION_SQL)]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("report, sql", REPORTS, ids=[report.__name__ for report, _ in REPORTS])
def test_report_matches_reference(spark, data_root, tables, report, sql):
    assert_same_rows(report(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", sql)


def test_death_delay_of_counts_that_never_change(spark):
    day = lambda n: dt.date(2021, 1, 1) + dt.timedelta(days=n)
    cases = lambda n: 100 * (n % 30)
    rows = [("still", day(n), 5, 0) for n in range(80)] + [("short", day(0), 1, 1)]
    rows += [("late", day(n), cases(n), cases(n - 9) // 50 if n >= 9 else None) for n in range(90)]
    reports = spark.createDataFrame([(place, "Europe", date, 1000, dt.datetime(2022, 1, 1), new, died) for place, date, new, died in rows],
                                    "location string, continent string, date date, population bigint, reported_at timestamp_ntz, new_cases bigint, new_deaths bigint")
    found = {r.location: (r.delay_days, r.fatality_percent) for r in P.death_delay(reports).collect()}
    assert found == {"still": (None, None), "short": (None, None), "late": (9, pytest.approx(2))}


def test_exact_medians_of_a_group_that_holds_most_rows(spark):
    draw = random.Random(2)
    rows = [("most", draw.choice([0.5, 2.0, draw.uniform(0.01, 9)])) for _ in range(5001)] + [("even", 1.0), ("even", 1e6), (None, 3.0)]
    rows += [("equal", 1 / 3)] * 400
    found = {r.k: (r.n, r.median) for r in exact_medians(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()}
    groups = {key: [v for k, v in rows if k == key] for key in ("most", "even", "equal", None)}
    assert found == {key: (len(values), statistics.median(values)) for key, values in groups.items()}


def _plain_index(sales):
    """Levels by least squares over all pairs of successive sales, from (parcel, day, id, price)."""
    quarter = lambda day: dt.date(day.year, day.month - (day.month - 1) % 3, 1)
    pairs = []
    for _, parcel in itertools.groupby(sorted(s for s in sales if s[3] > 0), key=lambda s: s[0]):
        parcel = list(parcel)
        pairs += [(quarter(a[1]), quarter(b[1]), math.log(float(b[3]) / float(a[3]))) for a, b in zip(parcel, parcel[1:])]
    quarters = sorted({quarter(s[1]) for s in sales if s[3] > 0})
    links = [(a, b, change) for a, b, change in pairs if a != b]
    reached = {min(a for a, _, _ in links)} if links else set()
    for _ in quarters:
        reached |= {q for a, b, _ in links if a in reached or b in reached for q in (a, b)}
    base, known = min(reached, default=None), sorted(reached)[1:]
    used = [link for link in links if link[0] in reached]
    matrix = np.array([[(b == q) - (a == q) for q in known] for a, b, _ in used], float).reshape(len(used), len(known))
    levels = dict(zip(known, np.linalg.lstsq(matrix, np.array([c for *_, c in used]), rcond=None)[0])) | {base: 0.0}
    return {q: (sum(quarter(s[1]) == q for s in sales if s[3] > 0), sum(b == q for _, b, _ in pairs),
                100 * math.exp(levels[q]) if q in levels else None) for q in quarters}


def test_repeat_sales_index_equals_plain_least_squares(spark):
    draw = random.Random(6)
    day = lambda: dt.date(2013, 1, 1) + dt.timedelta(days=draw.randrange(900))
    sales = [(f"p{draw.randrange(60)}", day(), i, draw.choice([0, 1, 90_000, draw.randrange(1, 500_000)])) for i in range(300)]
    sales += [("hot", day(), 1000 + i, draw.randrange(1, 9_000)) for i in range(200)]
    sales += [("apart", dt.date(2020, 1, 5), 2000, 10), ("apart", dt.date(2020, 6, 5), 2001, 20), ("alone", dt.date(2021, 1, 1), 2002, 5)]

    def index(rows, factor=1):
        df = spark.createDataFrame([(p, d, i, price * factor) for p, d, i, price in rows], "ParcelID string, SaleDate date, UniqueID bigint, SalePrice bigint")
        return {r.quarter_start: (r.n_sales, r.n_resales, r.price_index) for r in HM.repeat_sales_index(df).collect()}

    expected = _plain_index(sales)
    assert expected[dt.date(2020, 1, 1)][2] is None
    for found in (index(sales), index(sales, factor=7)):
        assert found.keys() == expected.keys()
        for quarter, (n_sales, n_resales, level) in expected.items():
            assert found[quarter] == (n_sales, n_resales, level and pytest.approx(level, rel=1e-9))
    assert index(sales[-1:]) == {dt.date(2021, 1, 1): (1, 0, None)}
    assert index([]) == {}


def _plain_comparables(sales):
    """(sale, rank, comparable) by comparing every two of (id, parcel, city, use, day, price, value)."""
    found = set()
    for sale, parcel, city, use, day, _, value in sales:
        if city is None or value is None:
            continue
        near = sorted((abs(v - value), -d.toordinal(), i) for i, p, c, u, d, price, v in sales if c is not None and v is not None and price > 0
                      and (c.strip(), u) == (city.strip(), use) and p != parcel and 1 <= (day - d).days <= 365)
        found |= {(sale, rank, i) for rank, (_, _, i) in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("rows_per_task", [100, 2000, 500_000])
def test_comparable_sales_equal_comparing_all(spark, rows_per_task):
    draw = random.Random(3)
    day = lambda: dt.date(1969, 6, 1) + dt.timedelta(days=draw.choice([0, 365, 366, draw.randrange(1100)]))
    parcel = lambda: draw.choice(["hot", "hot", f"p{draw.randrange(40)}"])
    sales = [(i, parcel(), draw.choice(["A", "A", " A ", "a", None]), draw.choice(["home", "home", "home", "land"]), day(),
              draw.choice([0, 7, 9]), draw.choice([None, 50, 50, draw.randrange(200)])) for i in range(700)]
    df = spark.createDataFrame(sales, "UniqueID bigint, ParcelID string, City string, LandUse string, SaleDate date, SalePrice bigint, TotalValue bigint")
    found = [(r.UniqueID, r.rank, r.comparable_id) for r in CS.comparable_sales(df, rows_per_task).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain_comparables(sales)
    assert CS.comparable_sales(df.limit(0)).collect() == []


def test_returning_value_starts_a_new_version(spark):
    day = lambda n: dt.date(2010, 1, n)
    lines = [(1, day(1), 1, None, "A", 5), (1, day(2), 2, "x", "A", 1), (1, day(2), 3, "y", None, 1), (1, day(4), 4, "x", "B", 1), (1, day(5), 5, None, "A", 1),
             (1, day(6), 6, "x", "A", 1), (1, day(6), 7, "x", "A", 1), (1, None, 8, "x", "A", 9), (2, day(1), 9, None, None, 1)]
    rows = RH.customer_history(spark.createDataFrame(
        lines, "customer_id bigint, order_date date, row_id bigint, customer_name string, customer_segment string, sales bigint")).collect()
    assert sorted((r.version_nr, r.customer_segment, r.valid_from.day, r.valid_to and r.valid_to.day, r.n_lines, int(r.sales)) for r in rows) == [
        (1, "A", 2, 3, 2, 2), (2, "B", 4, 5, 2, 2), (3, "A", 6, None, 2, 2)]


def test_baskets_prepare_only_their_columns(spark, data_root, monkeypatch):
    prepare, prepared = retail_history.prepare_current_lines, []
    monkeypatch.setattr(retail_history, "prepare_current_lines", lambda raw: prepared.append(set(raw.columns)) or prepare(raw))
    retail_history.products_bought_together(spark, f"{data_root}/sf0.001")
    assert prepared == [{"row_id", "extracted_at", "order_id", "product_name"}]


def test_repeated_product_counts_once_per_basket(spark):
    lines = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "b"), (3, "é"), (3, "a"), (4, None), (5, "z")], "order_id bigint, product_name string")
    rows = {(r.product_a, r.product_b): (r.n_orders, r.n_a, r.n_b, r.lift) for r in RH.products_bought_together(lines).collect()}
    assert rows == {("a", "b"): (2, 3, 2, 2 * 4 / 6), ("a", "é"): (1, 3, 1, 4 / 3), ("b", "é"): (1, 2, 1, 2.0)}
