"""Runnable epidemic reporting jobs: each takes a session and a data folder holding
``epi_deaths.parquet`` and ``epi_vaccinations.parquet`` and returns its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import is_country_row, rounded_percent
from tessera.plans import epidemic as E
from tessera.plans import epidemic_panel as P
from tessera.session import fresh_folder
from tessera.sources.catalog import publish_view, register_inputs, save_table
from tessera.sources.tables import read_table

STORED_PROGRESS_TABLE = "percent_population_vaccinated"
CURRENT_PANEL_TABLE = "epi_current_panel"
COUNTRY_PANEL_TABLE = "epi_country_panel"


def _deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epi_deaths")


def _vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epi_vaccinations")


def death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.death_rate(_deaths(spark, data_dir))


def infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.infection_rate(_deaths(spark, data_dir))


def peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.peak_infection(_deaths(spark, data_dir))


def peak_infection_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.peak_infection_matching(_deaths(spark, data_dir))


def deaths_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.deaths_by_location(_deaths(spark, data_dir))


def deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.deaths_by_continent(_deaths(spark, data_dir))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.global_totals(_deaths(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.daily_totals(_deaths(spark, data_dir))


def vaccinations_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.vaccinations_running(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def progress_first_500(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.progress_first(_deaths(spark, data_dir), _vaccinations(spark, data_dir), 500)


def store_progress(spark: SparkSession, deaths: DataFrame, vaccinations: DataFrame,
                   folder: str) -> DataFrame:
    """Stores the progress rows as table ``percent_population_vaccinated`` (replacing any
    earlier one) and returns the stored table read back, with the percentage added."""
    stored = save_table(E.progress_for_storage(E.progress_rows(deaths, vaccinations)),
                        STORED_PROGRESS_TABLE, f"{folder}/{STORED_PROGRESS_TABLE}")
    return E.with_percent_vaccinated(stored)


def percent_vaccinated(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_folder(spark, "percent-vaccinated")
    return store_progress(spark, _deaths(spark, data_dir), _vaccinations(spark, data_dir), folder)


def publish_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the inputs as ``epi_deaths`` and ``epi_vaccinations`` and publishes the progress
    rows as view ``v_percent_population_vaccinated`` over them; returns the view."""
    register_inputs(spark, {name: f"{data_dir}/{name}.parquet" for name in ("epi_deaths", "epi_vaccinations")})
    return publish_view(spark, E.PROGRESS_VIEW_NAME, E.progress_view_body())


def progress_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_progress(spark, data_dir)


def panel_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.panel_left_join(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def location_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.location_daily_rates(_deaths(spark, data_dir))


def panel_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the current panel (latest report per location and day) as a table and returns it."""
    folder = fresh_folder(spark, "current-panel")
    return save_table(E.current_reports(_deaths(spark, data_dir)), CURRENT_PANEL_TABLE,
                      f"{folder}/{CURRENT_PANEL_TABLE}")


def latest_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.latest_by_location(_deaths(spark, data_dir))


def panel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.panel_quality(_deaths(spark, data_dir))


def continent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.continent_daily(_deaths(spark, data_dir))


def rolling_7day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.rolling_average(_deaths(spark, data_dir), 7)


def peak_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.peak_rate_quantiles(_deaths(spark, data_dir))


# The reports of a full reporting run, in the order they run.
REPORT_ORDER = [
    "epi_death_rate", "epi_infection_rate", "epi_peak_infection", "epi_deaths_by_location",
    "epi_deaths_by_continent", "epi_global_totals", "epi_daily_totals",
    "epi_vaccinations_running", "epi_progress_first_500", "epi_percent_vaccinated",
    "epi_progress_view",
]


def run_reports(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Runs every report in order.

    Every report is stored as a table named after it (readable by name afterwards), the progress
    rows are stored as ``percent_population_vaccinated`` and published as a view. Returns one row
    per report with its position and row count. A rerun replaces the tables and the view.
    """
    deaths, vaccinations = _deaths(spark, data_dir), _vaccinations(spark, data_dir)
    builders = {
        "epi_death_rate": lambda: E.death_rate(deaths),
        "epi_infection_rate": lambda: E.infection_rate(deaths),
        "epi_peak_infection": lambda: E.peak_infection(deaths),
        "epi_deaths_by_location": lambda: E.deaths_by_location(deaths),
        "epi_deaths_by_continent": lambda: E.deaths_by_continent(deaths),
        "epi_global_totals": lambda: E.global_totals(deaths),
        "epi_daily_totals": lambda: E.daily_totals(deaths),
        "epi_vaccinations_running": lambda: E.vaccinations_running(deaths, vaccinations),
        "epi_progress_first_500": lambda: E.progress_first(deaths, vaccinations, 500),
        "epi_percent_vaccinated": lambda: store_progress(spark, deaths, vaccinations, folder),
        "epi_progress_view": lambda: publish_progress(spark, data_dir),
    }
    counts = []
    for seq, name in enumerate(REPORT_ORDER, start=1):
        result = builders[name]()
        stored = save_table(result, name, f"{folder}/reports/{name}")
        counts.append((name, seq, stored.count()))
    schema = T.StructType([T.StructField("report_name", T.StringType()),
                           T.StructField("seq", T.IntegerType()),
                           T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


def reporting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_folder(spark, "epi-reports")
    return run_reports(spark, data_dir, folder)


DASHBOARD_SHEETS = ["global_numbers", "deaths_per_continent", "infection_by_country",
                    "infection_over_time"]


def dashboard_tables(current: DataFrame) -> dict[str, DataFrame]:
    """The four tables behind the epidemic dashboard.

    * ``global_numbers``: total cases, deaths and death percentage over country rows.
    * ``deaths_per_continent``: summed latest cumulative deaths of each continent's countries.
    * ``infection_by_country``: peak infection count and rate per country and population.
    * ``infection_over_time``: the same per country, population and day, for the time chart.

    ``current`` holds one report per location and day, so re-sent and revised rows count once.
    """
    countries = current.where(is_country_row("location") & F.col("continent").isNotNull())
    latest = E.latest_by_location(countries)
    per_continent = (latest.groupBy("continent")
                     .agg(F.sum("total_deaths").alias("total_death_count"))
                     .orderBy(F.col("total_death_count").desc_nulls_last()))
    by_country = (countries.groupBy("location", "population")
                  .agg(F.max("total_cases").alias("highest_infection_count"),
                       F.max(rounded_percent("total_cases", "population"))
                       .alias("percent_population_infected")))
    over_time = (countries.groupBy("location", "population", "date")
                 .agg(F.max("total_cases").alias("highest_infection_count"),
                      F.max(rounded_percent("total_cases", "population"))
                      .alias("percent_population_infected")))
    return {
        "global_numbers": E.global_totals(countries),
        "deaths_per_continent": per_continent,
        "infection_by_country": by_country,
        "infection_over_time": over_time,
    }


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the dashboard tables as Parquet tables and returns (table_name, n_rows)."""
    folder = fresh_folder(spark, "epi-dashboard")
    rows = []
    E.current_reports(_deaths(spark, data_dir)).write.parquet(f"{folder}/current")
    for name, df in dashboard_tables(spark.read.parquet(f"{folder}/current")).items():
        stored = save_table(df, f"dashboard_{name}", f"{folder}/{name}")
        rows.append((name, stored.count()))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def country_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the gap-free daily panel of all countries as table ``epi_country_panel`` and returns it."""
    return save_table(P.country_day_panel(_deaths(spark, data_dir), _vaccinations(spark, data_dir)), COUNTRY_PANEL_TABLE,
                      fresh_folder(spark, "country-panel"))


def death_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.death_delay(_deaths(spark, data_dir))
