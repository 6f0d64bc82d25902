"""One gap-free daily table per country from both epidemic feeds, and what can be read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import is_country_row, rounded_percent
from tessera.operators.dedupe import latest_per_key
from tessera.plans.epidemic import current_reports

DAYS_OF_DELAY = 42
FEWEST_PAIRS = 30


def _countries(current: DataFrame) -> DataFrame:
    """Countries by their latest current report, with continent, population and span of reports."""
    latest = current.groupBy("location").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.max_by(F.struct("continent", "population"), "date").alias("latest"))
    return (latest.where(is_country_row("location") & F.col("latest.continent").isNotNull())
            .select("location", "latest.*", "first_day", "last_day"))


def country_day_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per country and calendar day from its first to its last case report.

    Daily counts are those of the day, NULL without a report. Cumulative counts carry the last known value forward,
    also from days before the first case report. A country's rows are bounded by the calendar."""
    current = current_reports(deaths)
    doses = latest_per_key(vaccinations, ["location", "v_date"], "reported_at").select(
        "location", F.col("v_date").alias("date"), "new_vaccinations", "people_vaccinated")
    cases = current.select("location", "date", "new_cases", "new_deaths", "total_cases", "total_deaths")
    countries = _countries(current)
    calendar = countries.select("location", F.explode(F.sequence("first_day", "last_day")).alias("date"))
    counts = ["new_cases", "new_deaths", "new_vaccinations", "total_cases", "total_deaths", "people_vaccinated"]
    days = (calendar.unionByName(cases, allowMissingColumns=True).unionByName(doses, allowMissingColumns=True)
            .groupBy("location", "date").agg(*[F.max(c).alias(c) for c in counts]))
    so_far = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = {c: F.last(c, ignorenulls=True).over(so_far) for c in counts[3:]}
    return (days.withColumns(carried).join(countries, "location").where(F.col("date").between(F.col("first_day"), F.col("last_day")))
            .select("continent", "location", "date", "population", *counts,
                    rounded_percent("people_vaccinated", "population").alias("percent_vaccinated")))


def death_delay(deaths: DataFrame) -> DataFrame:
    """Per country, by how many days deaths trail cases: the delay at which weekly cases and deaths correlate most.

    Each day's weekly sums meet the weekly deaths of the following days inside the country's calendar. Delays with few pairs or
    with a side that never changes are ignored."""
    current = current_reports(deaths.select("location", "continent", "date", "population", "reported_at", "new_cases", "new_deaths"))
    countries = _countries(current)
    days = (countries.select("location", F.explode(F.sequence("first_day", "last_day")).alias("date"))
            .join(current.select("location", "date", "new_cases", "new_deaths"), ["location", "date"], "left"))
    ordered = Window.partitionBy("location").orderBy("date")
    week = ordered.rowsBetween(-6, 0)
    weekly = days.select("location", "date", F.sum("new_cases").over(week).alias("cases"), F.sum("new_deaths").over(week).alias("deaths"))
    coming = F.collect_list(F.struct("deaths")).over(ordered.rowsBetween(0, DAYS_OF_DELAY))
    pairs = (weekly.select("location", "cases", coming.alias("coming")).where("cases IS NOT NULL")
             .select("location", "cases", F.posexplode("coming").alias("delay_days", "later"))
             .select("location", "delay_days", "cases", "later.deaths").where("deaths IS NOT NULL"))
    # corr() fails on a side that never changes
    correlation = F.try_divide(F.covar_pop("cases", "deaths"), F.stddev_pop("cases") * F.stddev_pop("deaths"))
    delays = pairs.groupBy("location", "delay_days").agg(
        correlation.alias("correlation"), F.count(F.lit(1)).alias("n_pairs"),
        F.sum("cases").alias("all_cases"), F.sum("deaths").alias("all_deaths"),
        ((F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))).alias("varies"))
    usable = delays.where(F.col("varies") & (F.col("n_pairs") >= FEWEST_PAIRS))
    best = F.max("correlation").over(Window.partitionBy("location"))
    chosen = (usable.withColumn("best", best).where("correlation >= best - 1e-9").groupBy("location")
              .agg(F.min_by(F.struct("delay_days", "correlation", "n_pairs", "all_cases", "all_deaths"), "delay_days").alias("c")))
    fatality = F.when(F.col("c.all_cases") != 0, 100.0 * F.col("c.all_deaths") / F.col("c.all_cases"))
    return countries.select("location").join(chosen, "location", "left").select(
        "location", "c.delay_days", "c.correlation", "c.n_pairs", fatality.alias("fatality_percent"))


_CURRENT_SQL = """
c AS (SELECT * FROM epi_deaths QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1),
v AS (SELECT * FROM epi_vaccinations QUALIFY row_number() OVER (PARTITION BY location, v_date ORDER BY reported_at DESC) = 1),
k AS (SELECT location, continent, population, min(date) OVER w AS first_day, max(date) OVER w AS last_day FROM c
      WHERE NOT regexp_matches(lower(location), '^world$|income$|unknown|union') WINDOW w AS (PARTITION BY location)
      QUALIFY date = max(date) OVER (PARTITION BY location) AND continent IS NOT NULL),
d AS (SELECT location, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date FROM k)"""

COUNTRY_DAY_PANEL_SQL = f"""
WITH {_CURRENT_SQL},
p AS (SELECT k.continent, location, d.date, k.population, c.new_cases, c.new_deaths, v.new_vaccinations,
      (SELECT arg_max(total_cases, date) FROM c x WHERE x.location = d.location AND x.date <= d.date AND total_cases IS NOT NULL) AS total_cases,
      (SELECT arg_max(total_deaths, date) FROM c x WHERE x.location = d.location AND x.date <= d.date AND total_deaths IS NOT NULL) AS total_deaths,
      (SELECT arg_max(people_vaccinated, v_date) FROM v x
       WHERE x.location = d.location AND x.v_date <= d.date AND people_vaccinated IS NOT NULL) AS people_vaccinated
      FROM d JOIN k USING (location) LEFT JOIN c USING (location, date) LEFT JOIN v ON v.location = d.location AND v.v_date = d.date)
SELECT *, CASE WHEN population <> 0 THEN CAST((CAST(people_vaccinated AS HUGEINT) * 20000 + population) // (2 * CAST(population AS HUGEINT))
                                              AS DOUBLE) / 100 END AS percent_vaccinated FROM p
"""

DEATH_DELAY_SQL = f"""
WITH {_CURRENT_SQL},
w AS (SELECT location, date,
      (SELECT sum(new_cases) FROM c WHERE c.location = d.location AND c.date BETWEEN d.date - 6 AND d.date) AS cases,
      (SELECT sum(new_deaths) FROM c WHERE c.location = d.location AND c.date BETWEEN d.date - 6 AND d.date) AS deaths FROM d),
r AS (SELECT a.location, CAST(b.date - a.date AS INTEGER) AS delay_days, corr(a.cases, b.deaths) AS correlation, count(*) AS n_pairs,
             100.0 * sum(b.deaths) / nullif(sum(a.cases), 0) AS fatality_percent
      FROM w a JOIN w b ON a.location = b.location AND b.date BETWEEN a.date AND a.date + {DAYS_OF_DELAY}
      WHERE a.cases IS NOT NULL AND b.deaths IS NOT NULL GROUP BY ALL
      HAVING n_pairs >= {FEWEST_PAIRS} AND min(a.cases) < max(a.cases) AND min(b.deaths) < max(b.deaths)),
best AS (SELECT * FROM r QUALIFY correlation >= max(correlation) OVER (PARTITION BY location) - 1e-9)
SELECT k.location, delay_days, correlation, n_pairs, CAST(fatality_percent AS DOUBLE) AS fatality_percent
FROM k LEFT JOIN (SELECT * FROM best QUALIFY row_number() OVER (PARTITION BY location ORDER BY delay_days) = 1) b ON k.location = b.location
"""
