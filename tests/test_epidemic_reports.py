"""Epidemic reports against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tessera.jobs import epidemic as J
from tessera.plans import epidemic as E
from tests.oracle import assert_same_rows

CASES = [
    (J.death_rate, E.DEATH_RATE_SQL),
    (J.infection_rate, E.INFECTION_RATE_SQL),
    (J.peak_infection, E.PEAK_INFECTION_SQL),
    (J.peak_infection_matching, E.PEAK_INFECTION_MATCHING_SQL),
    (J.deaths_by_location, E.DEATHS_BY_LOCATION_SQL),
    (J.deaths_by_continent, E.DEATHS_BY_CONTINENT_SQL),
    (J.global_totals, E.GLOBAL_TOTALS_SQL),
    (J.daily_totals, E.DAILY_TOTALS_SQL),
    (J.vaccinations_running, E.VACCINATIONS_RUNNING_SQL),
    (J.progress_first_500, E.PROGRESS_FIRST_500_SQL),
    (J.progress_view, E.PROGRESS_VIEW_SQL),
    (J.percent_vaccinated, E.PERCENT_VACCINATED_SQL),
    (J.panel_left_join, E.PANEL_LEFT_JOIN_SQL),
    (J.location_daily_rates, E.LOCATION_DAILY_RATES_SQL),
    (J.panel_dedupe, E.PANEL_DEDUPE_SQL),
    (J.latest_by_location, E.LATEST_BY_LOCATION_SQL),
    (J.panel_quality, E.PANEL_QUALITY_SQL),
    (J.continent_daily, E.CONTINENT_DAILY_SQL),
    (J.rolling_7day_average, E.ROLLING_7DAY_AVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("report, column", [
    (J.deaths_by_location, "total_death_count"), (J.deaths_by_continent, "total_death_count"),
    (J.peak_infection, "infection_rate"), (J.peak_infection_matching, "infection_rate")])
def test_rankings_start_with_the_highest_and_end_with_nulls(spark, sf001, report, column):
    values = [row[column] for row in report(spark, sf001).collect()]
    assert values and values == sorted(values, key=lambda v: (v is None, -(v or 0)))


@pytest.mark.parametrize("report, columns", [(J.daily_totals, ["date"]), (J.vaccinations_running, ["location", "date"])])
def test_daily_reports_are_in_order(spark, sf001, report, columns):
    keys = [tuple(row[c] for c in columns) for row in report(spark, sf001).collect()]
    assert keys and keys == sorted(keys)
