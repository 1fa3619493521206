"""Estimates over the panels: reproduction numbers, forecasts, nowcasts, clusters, changepoints.

These have no single right answer; each follows a standard published method,
and each is built from Spark windows and aggregates so the work is spread by
location (or country) with per-entity state bounded by its calendar span.

* Reproduction number: the instantaneous reproduction number of Cori et al.
  (2013) over a 7-day window, with a discretised gamma serial interval.
* Forecast: a least-squares trend of log weekly cases over recent weeks.
* Nowcast: completeness by reporting delay, learned from the revision history
  of publications (a chain-ladder style correction).
* Clusters: k-means (Spark ML) on monthly new cases per million, scaled per location.
* Changepoints: the break years that best split a country's series into
  least-squares lines, as many as the BIC supports (after Bai and Perron, 2003).
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panora.functions.calendar import week_start
from panora.operators.series import day_index, until_next
from panora.operators.versions import country_rows, current_rows, row_fingerprint
from panora.plans.emissions import emissions_country_rows
from panora.sources.storage import run_folder, write_table
from panora.sources.tables import daily_table, emissions_table

# --- reproduction number ----------------------------------------------------------


def serial_interval_weights(mean: float = 4.7, sd: float = 2.9, max_days: int = 14) -> list[float]:
    """Discretised gamma serial interval: weight of a lag of 1..max_days days, summing to 1."""
    shape = (mean / sd) ** 2
    scale = sd * sd / mean

    def density(x: float) -> float:
        return x ** (shape - 1) * math.exp(-x / scale) / (math.gamma(shape) * scale**shape)

    raw = [density(s) for s in range(1, max_days + 1)]
    total = sum(raw)
    return [w / total for w in raw]


def daily_incidence(rows: DataFrame) -> DataFrame:
    """New cases per location and calendar day, zero on days without a report, corrections clipped at 0."""
    per_day = rows.where(F.col("date").isNotNull()).groupBy("location", "date").agg(F.sum("new_cases").alias("_cases"))
    return _zero_filled(per_day, "date", 1)


def _zero_filled(sums: DataFrame, start: str, step_days: int) -> DataFrame:
    """``cases`` from ``_cases`` on a grid without gaps: 0 in between, and never below 0."""
    own = F.when(F.col("_on") == F.col(start), F.col("_cases").cast("double"))
    return until_next(sums, "location", start, "_on", step_days).select(
        "location", F.col("_on").alias(start), F.greatest(F.coalesce(own, F.lit(0.0)), F.lit(0.0)).alias("cases")
    )


def reproduction_number(
    rows: DataFrame,
    window_days: int = 7,
    si_mean: float = 4.7,
    si_sd: float = 2.9,
    prior_shape: float = 1.0,
    prior_scale: float = 5.0,
) -> DataFrame:
    """Time-varying reproduction number per location and day (posterior mean and 95% band).

    R_t = (a + sum of cases over the window) / (1/b + sum of the infection
    pressure over the window), where the pressure of a day is the serial-interval
    weighted sum of earlier cases (Cori et al. 2013, gamma prior a, b).
    """
    weights = serial_interval_weights(si_mean, si_sd)
    series = daily_incidence(rows)
    by_day = Window.partitionBy("location").orderBy("date")
    pressure = sum(
        (F.coalesce(F.lag("cases", s).over(by_day), F.lit(0.0)) * w for s, w in enumerate(weights, start=1)),
        F.lit(0.0),
    )
    with_pressure = series.withColumn("pressure", pressure)
    span = by_day.rowsBetween(-(window_days - 1), 0)
    summed = with_pressure.select(
        "location",
        "date",
        F.sum("cases").over(span).alias("cases_window"),
        F.sum("pressure").over(span).alias("pressure_window"),
        F.row_number().over(by_day).alias("_day_no"),
    )
    shape = F.lit(prior_shape) + F.col("cases_window")
    rate = F.lit(1.0 / prior_scale) + F.col("pressure_window")
    mean = shape / rate
    spread = F.sqrt(shape) / rate
    ready = (F.col("_day_no") > len(weights)) & (F.col("pressure_window") > 0)
    return summed.where(ready).select(
        "location",
        "date",
        mean.alias("r_mean"),
        F.greatest(mean - 1.96 * spread, F.lit(0.0)).alias("r_low"),
        (mean + 1.96 * spread).alias("r_high"),
        "cases_window",
    )


# --- forecast ---------------------------------------------------------------------


def weekly_cases(rows: DataFrame) -> DataFrame:
    """New cases per location and Monday-based week, zero-floored, on a gap-free weekly grid."""
    dated = rows.where(F.col("date").isNotNull())
    weekly = dated.groupBy("location", week_start(F.col("date")).alias("week_start")).agg(
        F.sum("new_cases").alias("_cases")
    )
    return _zero_filled(weekly, "week_start", 7)


def trend_forecasts(weekly: DataFrame, weeks: int = 4) -> DataFrame:
    """For every week, the forecast of the next week from a log-linear fit over the last ``weeks``."""
    by_week = Window.partitionBy("location").orderBy("week_start")
    recent = by_week.rowsBetween(-(weeks - 1), 0)
    x = F.row_number().over(by_week).cast("double")
    staged = weekly.withColumn("_x", x).withColumn("_y", F.log1p("cases"))
    fit = staged.select(
        "location",
        "week_start",
        "cases",
        "_x",
        F.count(F.lit(1)).over(recent).alias("_n"),
        F.avg("_x").over(recent).alias("_mx"),
        F.avg("_y").over(recent).alias("_my"),
        F.covar_pop("_x", "_y").over(recent).alias("_cxy"),
        F.var_pop("_x").over(recent).alias("_vx"),
    )
    slope = F.coalesce(F.try_divide(F.col("_cxy"), F.col("_vx")), F.lit(0.0))
    predicted = F.col("_my") + slope * (F.col("_x") + 1 - F.col("_mx"))
    return fit.select(
        "location",
        F.col("week_start").alias("base_week"),
        F.date_add("week_start", 7).alias("forecast_week"),
        "cases",
        F.greatest(F.expm1(predicted), F.lit(0.0)).alias("forecast"),
        F.col("_n").alias("weeks_used"),
    )


def cases_forecast_next_week(rows: DataFrame, weeks: int = 4) -> DataFrame:
    """Next week's new cases per location, with the location's backtest error of the same method.

    The backtest compares each past forecast with the week that followed
    (mean absolute error), next to the error of repeating the last week.
    """
    weekly = weekly_cases(rows)
    forecasts = trend_forecasts(weekly, weeks)
    location = Window.partitionBy("location")
    scored = forecasts.withColumn("_actual", F.lead("cases").over(location.orderBy("base_week")))  # there are no gaps
    errors = {
        name: F.avg(F.abs(F.col(guess) - F.col("_actual"))).over(location)
        for name, guess in (("backtest_mae", "forecast"), ("naive_mae", "cases"))
    }
    return scored.withColumns(errors).where(F.col("_actual").isNull()).select(
        "location", "base_week", "forecast_week", F.col("cases").alias("last_week_cases"), "forecast",
        "weeks_used", "backtest_mae", "naive_mae",
    )


# --- nowcast ------------------------------------------------------------------------


def version_values(log: DataFrame) -> DataFrame:
    """New cases of each published version of each (location, date), exact repeats once."""
    keep = ["location", "date", "last_updated", "new_cases"]
    dated = log.where(F.col("date").isNotNull())
    distinct = dated.select(*keep, *row_fingerprint(dated)).dropDuplicates()
    return distinct.groupBy("location", "date", "last_updated").agg(F.sum("new_cases").alias("value"))


def reporting_delay_nowcast(
    log: DataFrame, horizon_days: int = 60, as_of: dt.date | None = None, folder: str | None = None
) -> DataFrame:
    """Nowcast of final new cases, as it could have been made on the day ``as_of``.

    Only versions published by the end of that day (by default the last day that the log reports)
    count.  The value known ``d`` days after a date is the latest version published by then.
    Completeness at delay ``d`` is the sum of those values over mature keys, dated at least
    ``horizon_days`` before ``as_of``, divided by the sum of what the same keys report now; keys
    not yet published at ``d`` are in neither sum.  A key of age ``a`` is nowcast as its reported
    value divided by the completeness at ``a``; keys at or past the horizon keep their value.

    ``revised`` is the value of the latest version in the whole log, to score the nowcast with.
    With ``folder``, the per-version table, which several branches of the plan read, is written
    there once.
    """
    published = F.floor(F.unix_micros("last_updated") / F.lit(86_400_000_000)).cast("int")
    timed = version_values(log).withColumn("published", published)
    timed = timed.withColumn("delay", F.greatest(F.col("published") - day_index(F.col("date")), F.lit(0)).cast("int"))
    if folder is not None:
        timed = write_table(timed, f"{folder}/versions")
    today = day_index(F.lit(as_of).cast("date") if as_of else timed.select(F.max("date")).scalar())
    timed = timed.withColumn("known", F.col("published") <= today)

    keys = timed.groupBy("location", "date").agg(
        F.max_by("value", "last_updated").alias("revised"),
        F.max_by("value", F.when(F.col("known"), F.col("last_updated"))).alias("reported"),
        F.min(F.when(F.col("known"), F.col("delay"))).alias("first"),
    )
    keys = keys.where(F.col("first").isNotNull()).withColumn("age", (today - day_index(F.col("date"))).cast("int"))
    mature = keys.where((F.col("age") >= horizon_days) & F.col("reported").isNotNull())

    # Each version counts from its own delay until the next version's: add its
    # value at the first delay, take it away after the last, and a running sum
    # over the delay grid gives the total known at every delay.
    following = F.lead("delay").over(Window.partitionBy("location", "date").orderBy("last_updated"))
    spans = timed.where("known").select("location", "date", "value", "delay", following.alias("until"))
    spans = spans.join(mature.select("location", "date"), ["location", "date"], "left_semi")
    none = F.lit(0).cast("decimal(30,2)")
    steps = (
        spans.select(F.col("delay").alias("d"), F.col("value").alias("early"), none.alias("late"))
        .unionByName(spans.where("until is not null").select(F.col("until").alias("d"), (-F.col("value")).alias("early"), none.alias("late")))
        .unionByName(mature.select(F.col("first").alias("d"), none.alias("early"), F.col("reported").alias("late")))
    )
    steps = steps.where(F.col("d") <= horizon_days).groupBy("d").agg(F.sum("early").alias("early"), F.sum("late").alias("late"))
    grid = log.sparkSession.range(horizon_days + 1).select(F.col("id").cast("int").alias("d"))
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = lambda name: F.sum(F.coalesce(F.col(name), F.lit(0))).over(running).cast("double")
    completeness = grid.join(steps, "d", "left").select("d", F.try_divide(so_far("early"), so_far("late")).alias("completeness"))

    joined = keys.where("age >= 0").join(completeness, F.col("age") == F.col("d"), "left")
    factor = F.when(F.col("age") >= horizon_days, F.lit(1.0)).otherwise(F.col("completeness"))
    nowcast = F.when(factor > 0, F.col("reported").cast("double") / factor)
    return joined.select(
        "location", "date", "reported", "age", factor.alias("completeness"), nowcast.alias("nowcast"), "revised"
    )


# --- clusters -------------------------------------------------------------------------


def monthly_profiles(rows: DataFrame) -> DataFrame:
    """Per location, monthly new cases per million as a vector over all months of the data, scaled to unit peak."""
    dated = rows.where(F.col("date").isNotNull() & F.col("new_cases_per_million").isNotNull())
    first, last = dated.agg(F.trunc(F.min("date"), "month"), F.trunc(F.max("date"), "month")).first()
    monthly = dated.groupBy("location", F.trunc("date", "month").alias("month")).agg(
        F.sum("new_cases_per_million").cast("double").alias("v")
    )
    per_location = monthly.groupBy("location").agg(F.map_from_entries(F.collect_list(F.struct("month", "v"))).alias("m"))
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    curve = F.transform(months, lambda mo: F.greatest(F.coalesce(F.element_at("m", mo), F.lit(0.0)), F.lit(0.0)))
    with_curve = per_location.select("location", curve.alias("curve"))
    peak = F.array_max("curve")
    scaled = F.when(peak > 0, F.transform("curve", lambda v: v / peak)).otherwise(F.col("curve"))
    return with_curve.select("location", scaled.alias("profile"))


def trajectory_clusters(rows: DataFrame, k: int = 4, seed: int = 7, folder: str | None = None) -> DataFrame:
    """Locations grouped by the shape of their monthly curves (k-means on unit-peak profiles).

    With ``folder``, the profiles (one row per location) are written there
    first, so k-means iterates over a small stored table instead of
    recomputing the reduction of the daily log on every pass.
    """
    profiles = monthly_profiles(rows)
    if folder is not None:
        profiles = write_table(profiles, f"{folder}/profiles")
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    n = profiles.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    assigned = model.transform(profiles)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    center_col = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centers])
    distance = F.sqrt(
        F.aggregate(
            F.arrays_zip("profile", F.element_at(center_col, F.col("cluster") + 1).alias("c")),
            F.lit(0.0),
            lambda acc, p: acc + (p["profile"] - p["c"]) * (p["profile"] - p["c"]),
        )
    )
    return assigned.select("location", F.col("cluster").cast("int"), distance.alias("distance"), "profile")


# --- changepoints --------------------------------------------------------------------


def _lines(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared error and slope of the least-squares line through the first 1, 2, 3 ... points."""
    n, sx, sy = np.arange(1, len(x) + 1), np.cumsum(x), np.cumsum(y)
    spread = np.cumsum(x * x) - sx * sx / n
    common = np.cumsum(x * y) - sx * sy / n
    slope = np.divide(common, spread, out=np.zeros(len(x)), where=spread > 1e-9)
    return np.maximum(np.cumsum(y * y) - sy * sy / n - slope * common, 0), slope


def trend_changes(years: np.ndarray, totals: np.ndarray, min_segment: int = 5) -> tuple[list[tuple], float]:
    """Every year in which the trend changes, with the slopes before and after, and the BIC gain over one line.

    For each number of lines, dynamic programming over the segments' errors finds the cuts with the
    smallest total error; the number of lines with the lowest BIC wins.
    """
    n = len(years)
    if n < 2 * min_segment:
        return [], 0.0
    x, y = years - years.mean(), totals - totals.mean()
    error, slope = np.full((n, n + 1), np.inf), np.zeros((n, n + 1))  # of the line over the years a to b - 1
    for a in range(n - min_segment + 1):
        errors, slopes = _lines(x[a:], y[a:])
        error[a, a + min_segment :], slope[a, a + min_segment :] = errors[min_segment - 1 :], slopes[min_segment - 1 :]
    bic = lambda total, lines: n * np.log(max(total / n, 1e-9)) + (3 * lines - 1) * np.log(n)
    best, cuts = error[0], []  # for each end the smallest error so far; where the last line then begins
    one = lowest = bic(best[n], 1)
    lines = 1
    for more in range(2, n // min_segment + 1):
        totals_by_cut = best[:n, None] + error
        cuts.append(totals_by_cut.argmin(0))
        best = totals_by_cut.min(0)
        if (value := bic(best[n], more)) < lowest:
            lowest, lines = value, more
    bounds = [n]
    for begin in reversed(cuts[: lines - 1]):
        bounds.insert(0, int(begin[bounds[0]]))
    bounds.insert(0, 0)
    changes = [
        (int(years[b - 1]), float(slope[a, b]), float(slope[b, c])) for a, b, c in zip(bounds, bounds[1:], bounds[2:])
    ]
    return changes, float(one - lowest)


def emissions_changepoints(rows: DataFrame, min_segment: int = 5) -> DataFrame:
    """All years where a country's emissions trend changes course: the last year of each trend but the newest.

    ``bic_gain`` says how much lower the BIC is than that of a single line, ``n`` counts the years.
    A country's group has one row a year, however many rows report that year.
    """
    points = (
        rows.dropDuplicates()
        .where(F.col("total").isNotNull() & F.col("year").isNotNull())
        .groupBy("country", "year")
        .agg(F.avg(F.col("total").cast("double")).alias("total"))
    )
    def changes(key: tuple, years: pd.DataFrame) -> pd.DataFrame:
        years = years.sort_values("year")
        found, gain = trend_changes(years["year"].to_numpy(float), years["total"].to_numpy(), min_segment)
        out = pd.DataFrame(found, columns=["change_year", "slope_before", "slope_after"])
        return out.assign(country=key[0], bic_gain=gain, n=len(years))

    return points.groupBy("country").applyInPandas(
        changes,
        "country string, change_year long, slope_before double, slope_after double, bic_gain double, n long",
    )


# --- jobs over a tables folder ------------------------------------------------


def _country(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return country_rows(current_rows(daily_table(spark, tables_dir), ["continent", *columns]))


def reproduction_number_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reproduction_number(_country(spark, tables_dir, "new_cases"))


def cases_forecast_next_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases_forecast_next_week(_country(spark, tables_dir, "new_cases"))


def reporting_delay_nowcast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting_delay_nowcast(country_rows(daily_table(spark, tables_dir)), folder=run_folder(spark, "reporting_delay_nowcast"))


def trajectory_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _country(spark, tables_dir, "new_cases_per_million")
    return trajectory_clusters(rows, folder=run_folder(spark, "trajectory_clusters"))


def emissions_changepoints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_changepoints(emissions_country_rows(emissions_table(spark, tables_dir)))
