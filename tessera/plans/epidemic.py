"""Epidemic reporting over the daily case/death panel and the vaccination panel.

Each function takes DataFrames of the raw reports (``epi_deaths``: one row per location and day
as delivered, with re-sent and revised rows; ``epi_vaccinations``: the same for doses) and
returns the report as a DataFrame. Nothing here collects to the driver; every report is a plan
of scans, filters, joins, aggregations and windows that Catalyst optimizes as a whole.

Conventions shared by the reports:

* Rates are percentages rounded half away from zero to two places, computed exactly
  (:func:`tessera.functions.scalars.rounded_percent`); a zero or NULL divisor gives NULL.
* "Country rows" pass the roll-up filter (:func:`tessera.functions.scalars.is_country_row`):
  world, income groups, unions and unknown areas share the location column with countries.
* The "current" report of a location and day is the one with the greatest ``reported_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import (
    contains_ignore_case,
    equals_ignore_case,
    is_country_row,
    percent,
    rounded_percent,
)
from tessera.operators.dedupe import latest_per_key
from tessera.operators.windows import running_sum, trailing_mean

DEFAULT_LOCATION = "United States"
DEFAULT_PATTERN = "states"


def death_rate(deaths: DataFrame, location: str = DEFAULT_LOCATION) -> DataFrame:
    """Chance of dying after infection for one location, per reported day.

    Every report row of the location (matched ignoring case) gives a row, repeats included.
    """
    return deaths.where(equals_ignore_case("location", location)).select(
        "location", "date", "total_cases", "total_deaths",
        rounded_percent("total_deaths", "total_cases").alias("death_rate"))


def infection_rate(deaths: DataFrame, location: str = DEFAULT_LOCATION) -> DataFrame:
    """Share of the population with a recorded case, for one location, per reported day."""
    return deaths.where(equals_ignore_case("location", location)).select(
        "location", "date", "total_cases", "population",
        rounded_percent("total_cases", "population").alias("infection_rate"))


def _peaks(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("location", "population")
            .agg(F.max("total_cases").alias("highest_infection_count"),
                 F.max(rounded_percent("total_cases", "population")).alias("infection_rate"))
            .orderBy(F.col("infection_rate").desc_nulls_last()))


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Highest case count and highest infection rate per (location, population), roll-ups
    included, highest rate first."""
    return _peaks(deaths)


def peak_infection_matching(deaths: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The peak infection report for locations whose name contains ``pattern`` (any case)."""
    return _peaks(deaths.where(contains_ignore_case("location", pattern)))


def deaths_by_location(deaths: DataFrame) -> DataFrame:
    """Highest cumulative death count per location after the roll-up filter, highest first.

    Continent is not checked, so continent-named roll-ups and countries without a continent stay.
    """
    return (deaths.where(is_country_row("location"))
            .groupBy("location").agg(F.max("total_deaths").alias("total_death_count"))
            .orderBy(F.col("total_death_count").desc_nulls_last()))


def deaths_by_continent(deaths: DataFrame) -> DataFrame:
    """Per continent, the worst single location's cumulative deaths (a maximum, not a sum)."""
    return (deaths.where(is_country_row("location") & F.col("continent").isNotNull())
            .groupBy("continent").agg(F.max("total_deaths").alias("total_death_count"))
            .orderBy(F.col("total_death_count").desc_nulls_last()))


def _totals(grouped) -> DataFrame:
    return grouped.agg(F.sum("new_cases").alias("total_new_cases"),
                       F.sum("new_deaths").alias("total_new_deaths"))


def global_totals(deaths: DataFrame) -> DataFrame:
    """Sums of daily cases and deaths over all rows with a continent, and deaths as a
    percentage of cases. Always one row."""
    sums = _totals(deaths.where(F.col("continent").isNotNull()).groupBy())
    return sums.select("total_new_cases", "total_new_deaths",
                       rounded_percent("total_new_deaths", "total_new_cases")
                       .alias("death_percentage"))


def daily_totals(deaths: DataFrame) -> DataFrame:
    """The global totals per day, ordered by date."""
    sums = _totals(deaths.where(F.col("continent").isNotNull()).groupBy("date"))
    return sums.select("date", "total_new_cases", "total_new_deaths",
                       rounded_percent("total_new_deaths", "total_new_cases")
                       .alias("death_percentage")).orderBy("date")


def _paired(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Vaccination reports beside the case reports of the same location and day (exact text)."""
    c = deaths.select("continent", "location", "date", "population")
    v = vaccinations.select(F.col("location").alias("v_location"), "v_date", "new_vaccinations")
    return v.join(c, (F.col("v_location") == F.col("location")) & (F.col("v_date") == F.col("date")))


def vaccinations_running(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running total of reported doses per location over days with a reported count.

    Rows pair on location and day; every pair counts, repeats included. Unknown areas drop,
    NULL continents stay. Pairs of the same day share one total.
    """
    pairs = _paired(deaths, vaccinations).where(
        F.col("new_vaccinations").isNotNull() & ~contains_ignore_case("location", "unknown"))
    rows = pairs.select("continent", "location", "date", "population", "new_vaccinations")
    return (running_sum(rows, ["location"], "date", "new_vaccinations",
                        "rolling_people_vaccinated").orderBy("location", "date"))


def progress_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Vaccination progress: every paired report of a country with a continent (unknown areas
    excluded), with the location's running total of doses up to that day. NULL dose counts stay
    as rows and leave the total unchanged."""
    pairs = _paired(deaths, vaccinations).where(
        ~contains_ignore_case("location", "unknown") & F.col("continent").isNotNull())
    rows = pairs.select("continent", "location", "date", "population", "new_vaccinations")
    return running_sum(rows, ["location"], "date", "new_vaccinations", "rolling_people_vaccinated")


def progress_first(deaths: DataFrame, vaccinations: DataFrame, k: int = 500) -> DataFrame:
    """The first ``k`` progress rows by location, date and dose count (NULLs first).

    Totals are computed over all progress rows before the limit; the limit is a top-k, so no
    global sort of the whole report is needed.
    """
    return progress_rows(deaths, vaccinations).orderBy(
        F.col("location").asc_nulls_first(), F.col("date").asc_nulls_first(),
        F.col("new_vaccinations").asc_nulls_first()).limit(k)


def progress_for_storage(progress: DataFrame) -> DataFrame:
    """Progress rows in the stored layout: the day becomes a timestamp at midnight."""
    return progress.select("continent", "location",
                           F.col("date").cast("timestamp_ntz").alias("date"),
                           "population", "new_vaccinations", "rolling_people_vaccinated")


def with_percent_vaccinated(stored: DataFrame) -> DataFrame:
    """Adds doses so far as an unrounded percentage of population. The sum counts doses, not
    people, so values above 100 are kept."""
    return stored.select("*", percent("rolling_people_vaccinated", "population")
                         .alias("percent_population_vaccinated"))


def panel_left_join(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Every vaccination report beside the case reports of its location and day; reports
    without a match keep one row with empty case columns and ``matched`` false."""
    v = vaccinations.select("location", "v_date", "new_vaccinations")
    c = deaths.select(F.col("location").alias("c_location"), F.col("date").alias("c_date"),
                      "continent", "population", "total_cases", "total_deaths",
                      F.lit(True).alias("c_present"))
    joined = v.join(c, (F.col("location") == F.col("c_location"))
                    & (F.col("v_date") == F.col("c_date")), "left")
    return joined.select("location", "v_date", "new_vaccinations", "continent", "population",
                         "total_cases", "total_deaths",
                         F.coalesce(F.col("c_present"), F.lit(False)).alias("matched"))


def location_daily_rates(deaths: DataFrame) -> DataFrame:
    """Death rate and infection rate for every country row, repeats included."""
    rows = deaths.where(is_country_row("location") & F.col("continent").isNotNull())
    return rows.select("continent", "location", "date", "total_cases", "total_deaths",
                       "population",
                       rounded_percent("total_deaths", "total_cases").alias("death_rate"),
                       rounded_percent("total_cases", "population").alias("infection_rate"))


def current_reports(deaths: DataFrame) -> DataFrame:
    """One row per (location, date): the latest report. A revision replaces the earlier report
    even when it carries NULL counts; late reports count like any other."""
    return latest_per_key(deaths, ["location", "date"], "reported_at")


def latest_by_location(deaths: DataFrame) -> DataFrame:
    """The latest state of every location: its last day's latest report, with both rates.

    A NULL count on that row stays NULL; no earlier value is carried forward.
    """
    last = latest_per_key(
        deaths.select("location", "continent", "date", "reported_at", "population",
                      "total_cases", "total_deaths"),
        ["location"], ["date", "reported_at"])
    return last.select("*",
                       rounded_percent("total_deaths", "total_cases").alias("death_rate"),
                       rounded_percent("total_cases", "population").alias("infection_rate"))


def panel_quality(deaths: DataFrame) -> DataFrame:
    """Completeness of the case feed per location: rows, distinct days, date span, missing days
    inside the span, repeated rows, negative corrections, missing counts and late arrivals
    (reported more than two days after the start of their day)."""
    late = F.col("reported_at") > (F.col("date").cast("timestamp_ntz") + F.expr("INTERVAL 2 DAYS"))
    per_location = deaths.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("date").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.when(F.col("new_cases") < 0, 1)).alias("negative_new_cases"),
        F.count(F.when(F.col("new_cases").isNull(), 1)).alias("null_new_cases"),
        F.count(F.when(late, 1)).alias("late_rows"))
    return per_location.select(
        "location", "n_rows", "n_days", "first_date", "last_date",
        (F.date_diff("last_date", "first_date") + 1 - F.col("n_days")).cast("bigint")
        .alias("missing_days"),
        (F.col("n_rows") - F.col("n_days")).alias("repeated_rows"),
        "negative_new_cases", "null_new_cases", "late_rows")


def continent_daily(deaths: DataFrame) -> DataFrame:
    """Daily new cases and deaths per continent over its countries' current reports, with the
    number of locations reporting that day. Negative corrections are added as given."""
    current = current_reports(deaths.select("location", "date", "reported_at", "continent",
                                            "new_cases", "new_deaths"))
    rows = current.where(F.col("continent").isNotNull()
                         & ~contains_ignore_case("location", "unknown"))
    return rows.groupBy("continent", "date").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("reporting_locations"))


def rolling_average(deaths: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of new cases per location over the current reports; missing
    days are absent, not zero, and NULL counts are skipped."""
    current = current_reports(deaths.select("location", "date", "reported_at", "new_cases"))
    out = trailing_mean(current, ["location"], "date", "new_cases", days, "new_cases_7day_avg")
    return out.select("location", "date", "new_cases", "new_cases_7day_avg")


def peak_rate_quantiles(deaths: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of countries' peak infection rates.

    The quantiles come from ``percentile_approx``, whose rank error is at most
    ``n / accuracy``; each returned value is one of the peak rates.
    """
    rows = deaths.where(is_country_row("location") & F.col("continent").isNotNull())
    peaks = (rows.groupBy("location")
             .agg(F.max(rounded_percent("total_cases", "population")).alias("peak"))
             .where(F.col("peak").isNotNull()))
    q = F.percentile_approx("peak", [0.5, 0.9, 0.99], accuracy)
    return peaks.groupBy().agg(F.count(F.lit(1)).alias("n_locations"), q.alias("q")).select(
        "n_locations", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each report returns; the tests compare against it.


def _pct_sql(n: str, d: str) -> str:
    return (f"CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * CAST((20000 * abs(CAST({n} AS HUGEINT))"
            f" + abs({d})) // (2 * abs(CAST({d} AS HUGEINT))) AS DOUBLE) / 100 END")


_COUNTRY_SQL = ("location IS NOT NULL AND lower(location) <> 'world' AND lower(location) NOT LIKE "
                "'%income' AND lower(location) NOT LIKE '%unknown%' AND lower(location) NOT LIKE "
                "'%union%'")

DEATH_RATE_SQL = f"""
SELECT location, date, total_cases, total_deaths,
       {_pct_sql('total_deaths', 'total_cases')} AS death_rate
FROM epi_deaths WHERE lower(location) = 'united states'
"""

INFECTION_RATE_SQL = f"""
SELECT location, date, total_cases, population,
       {_pct_sql('total_cases', 'population')} AS infection_rate
FROM epi_deaths WHERE lower(location) = 'united states'
"""

PEAK_INFECTION_SQL = f"""
SELECT location, population, max(total_cases) AS highest_infection_count,
       max({_pct_sql('total_cases', 'population')}) AS infection_rate
FROM epi_deaths GROUP BY location, population
"""

PEAK_INFECTION_MATCHING_SQL = f"""
SELECT location, population, max(total_cases) AS highest_infection_count,
       max({_pct_sql('total_cases', 'population')}) AS infection_rate
FROM epi_deaths WHERE lower(location) LIKE '%states%' GROUP BY location, population
"""

DEATHS_BY_LOCATION_SQL = f"""
SELECT location, max(total_deaths) AS total_death_count
FROM epi_deaths WHERE {_COUNTRY_SQL} GROUP BY location
"""

DEATHS_BY_CONTINENT_SQL = f"""
SELECT continent, max(total_deaths) AS total_death_count
FROM epi_deaths WHERE {_COUNTRY_SQL} AND continent IS NOT NULL GROUP BY continent
"""

GLOBAL_TOTALS_SQL = f"""
SELECT CAST(sum(new_cases) AS BIGINT) AS total_new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS total_new_deaths,
       {_pct_sql('sum(new_deaths)', 'sum(new_cases)')} AS death_percentage
FROM epi_deaths WHERE continent IS NOT NULL
"""

DAILY_TOTALS_SQL = f"""
SELECT date, CAST(sum(new_cases) AS BIGINT) AS total_new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS total_new_deaths,
       {_pct_sql('sum(new_deaths)', 'sum(new_cases)')} AS death_percentage
FROM epi_deaths WHERE continent IS NOT NULL GROUP BY date
"""

VACCINATIONS_RUNNING_SQL = """
SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations,
       CAST(sum(v.new_vaccinations) OVER (PARTITION BY c.location ORDER BY c.date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_people_vaccinated
FROM epi_vaccinations v JOIN epi_deaths c ON v.location = c.location AND v.v_date = c.date
WHERE v.new_vaccinations IS NOT NULL AND lower(c.location) NOT LIKE '%unknown%'
"""

_PROGRESS_SQL = """
SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations,
       CAST(sum(v.new_vaccinations) OVER (PARTITION BY c.location ORDER BY c.date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_people_vaccinated
FROM epi_vaccinations v JOIN epi_deaths c ON v.location = c.location AND v.v_date = c.date
WHERE lower(c.location) NOT LIKE '%unknown%' AND c.continent IS NOT NULL
"""

PROGRESS_VIEW_SQL = _PROGRESS_SQL

PROGRESS_FIRST_500_SQL = f"""
SELECT * FROM ({_PROGRESS_SQL}) p
ORDER BY location NULLS FIRST, date NULLS FIRST, new_vaccinations NULLS FIRST LIMIT 500
"""

PERCENT_VACCINATED_SQL = f"""
SELECT continent, location, CAST(date AS TIMESTAMP) AS date, population, new_vaccinations,
       rolling_people_vaccinated,
       CASE WHEN population <> 0 THEN CAST(rolling_people_vaccinated AS DOUBLE) * 100.0
            / CAST(population AS DOUBLE) END AS percent_population_vaccinated
FROM ({_PROGRESS_SQL}) p
"""

PANEL_LEFT_JOIN_SQL = """
SELECT v.location, v.v_date, v.new_vaccinations, c.continent, c.population, c.total_cases,
       c.total_deaths, c.location IS NOT NULL AS matched
FROM epi_vaccinations v LEFT JOIN epi_deaths c ON v.location = c.location AND v.v_date = c.date
"""

LOCATION_DAILY_RATES_SQL = f"""
SELECT continent, location, date, total_cases, total_deaths, population,
       {_pct_sql('total_deaths', 'total_cases')} AS death_rate,
       {_pct_sql('total_cases', 'population')} AS infection_rate
FROM epi_deaths WHERE {_COUNTRY_SQL} AND continent IS NOT NULL
"""

_CURRENT_SQL = """
SELECT * FROM epi_deaths
QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1
"""

PANEL_DEDUPE_SQL = _CURRENT_SQL

LATEST_BY_LOCATION_SQL = f"""
SELECT location, continent, date, reported_at, population, total_cases, total_deaths,
       {_pct_sql('total_deaths', 'total_cases')} AS death_rate,
       {_pct_sql('total_cases', 'population')} AS infection_rate
FROM epi_deaths
QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC, reported_at DESC) = 1
"""

PANEL_QUALITY_SQL = """
SELECT location, count(*) AS n_rows, count(DISTINCT date) AS n_days, min(date) AS first_date,
       max(date) AS last_date,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days,
       count(*) - count(DISTINCT date) AS repeated_rows,
       count(*) FILTER (WHERE new_cases < 0) AS negative_new_cases,
       count(*) FILTER (WHERE new_cases IS NULL) AS null_new_cases,
       count(*) FILTER (WHERE reported_at > CAST(date AS TIMESTAMP) + INTERVAL 2 DAY) AS late_rows
FROM epi_deaths GROUP BY location
"""

CONTINENT_DAILY_SQL = f"""
SELECT continent, date, CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths, count(*) AS reporting_locations
FROM ({_CURRENT_SQL}) c
WHERE continent IS NOT NULL AND lower(location) NOT LIKE '%unknown%'
GROUP BY continent, date
"""

ROLLING_7DAY_AVERAGE_SQL = f"""
SELECT location, date, new_cases,
       avg(new_cases) OVER (PARTITION BY location ORDER BY date
           RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS new_cases_7day_avg
FROM ({_CURRENT_SQL}) c
"""


# ---------------------------------------------------------------------------------------------
# Published view for charts. It is SQL text over named inputs so that every read re-evaluates
# it against the current inputs.

PROGRESS_VIEW_NAME = "v_percent_population_vaccinated"


def progress_view_body(deaths_name: str = "epi_deaths",
                       vaccinations_name: str = "epi_vaccinations") -> str:
    """Spark SQL text of the progress rows over the named case and vaccination tables."""
    return f"""
SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations,
       sum(v.new_vaccinations) OVER (PARTITION BY c.location ORDER BY c.date
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS rolling_people_vaccinated
FROM {vaccinations_name} v JOIN {deaths_name} c ON v.location = c.location AND v.v_date = c.date
WHERE NOT lower(c.location) LIKE '%unknown%' AND c.continent IS NOT NULL
"""
