"""Statistical signals: trends, correlations, outlier flags and wave peaks.

All of them are built from Spark aggregates and windows.  The per-location
window analyses first reduce to one row per (location, date) -- with the
values of that date collected when a statistic needs them individually -- so
a location's window is bounded by its calendar span.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from math import sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panora.operators.series import day_index
from panora.operators.versions import country_rows, current_rows
from panora.plans.emissions import emissions_country_rows
from panora.plans.duckdb_sql import COUNTRY_YEARS_CTE, CURRENT_ROWS_CTE
from panora.sources.tables import daily_table, emissions_table

DEATH_RATE_TRAITS = (
    "median_age",
    "gdp_per_capita",
    "cardiovasc_death_rate",
    "diabetes_prevalence",
    "hospital_beds_per_thousand",
)
_FACTORS = ["trait", "coefficient", "standardised", "countries", "r2"]


def emissions_trend_fit(rows: DataFrame, start: int = 1990, end: int | None = 2021, value: str = "total") -> DataFrame:
    """Least-squares line of ``value`` against year per country over distinct rows in range.

    slope, intercept and r2 are NULL below three points; r2 is NULL when all values are equal.
    """
    in_range = rows.dropDuplicates().where(
        F.col("year") >= start if end is None else F.col("year").between(start, end)
    )
    y = F.col(value).cast("double")
    x = F.when(F.col(value).isNotNull(), F.col("year").cast("double"))
    fit = in_range.groupBy("country").agg(
        F.count(y).alias("n"),
        F.covar_pop(y, x).alias("_cov"),
        F.var_pop(x).alias("_var_x"),
        F.var_pop(y).alias("_var_y"),
        F.avg(x).alias("_mean_x"),
        F.avg(y).alias("_mean_y"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
    )
    slope = F.try_divide(F.col("_cov"), F.col("_var_x"))
    r2 = F.try_divide(F.col("_cov") * F.col("_cov"), F.col("_var_x") * F.col("_var_y"))
    enough = F.col("n") >= 3
    return fit.select(
        "country",
        "n",
        F.when(enough, slope).alias("slope"),
        F.when(enough, F.col("_mean_y") - slope * F.col("_mean_x")).alias("intercept"),
        F.when(enough & (F.col("_lo") != F.col("_hi")), r2).alias("r2"),
    )


def stringency_cases_correlation(rows: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Pearson correlation of stringency and smoothed new cases per million, per location."""
    both = F.col("stringency_index").isNotNull() & F.col("new_cases_smoothed_per_million").isNotNull()
    x = F.when(both, F.col("stringency_index"))
    y = F.when(both, F.col("new_cases_smoothed_per_million"))
    stats = rows.groupBy("location").agg(
        F.count(x).alias("pairs"),
        F.covar_pop(x.cast("double"), y.cast("double")).alias("_cov"),
        F.stddev_pop(x.cast("double")).alias("_sd_x"),
        F.stddev_pop(y.cast("double")).alias("_sd_y"),
        F.min(x).alias("_x_lo"),
        F.max(x).alias("_x_hi"),
        F.min(y).alias("_y_lo"),
        F.max(y).alias("_y_hi"),
    )
    varied = (F.col("_x_lo") != F.col("_x_hi")) & (F.col("_y_lo") != F.col("_y_hi"))
    corr = F.try_divide(F.col("_cov"), F.col("_sd_x") * F.col("_sd_y"))
    return stats.select(
        "location", "pairs", F.when((F.col("pairs") >= min_pairs) & varied, corr).alias("corr")
    )


def _median(sorted_values: Column) -> Column:
    """Median of a sorted, non-empty array: the middle value or the mean of the two middle ones."""
    n = F.size(sorted_values)
    lower = F.element_at(sorted_values, ((n + 1) / 2).cast("int"))
    upper = F.element_at(sorted_values, (n / 2 + 1).cast("int"))
    return F.when(n % 2 == 1, lower).otherwise((lower + upper) / 2.0)


def reporting_anomaly_flags(
    rows: DataFrame, lookback_days: int = 28, min_prior: int = 7, threshold: float = 5.0
) -> DataFrame:
    """Flags new-case reports far from the location's recent median (a robust z-score).

    The prior values of a row are the location's non-NULL new cases dated in
    the ``lookback_days`` days before it.  With at least ``min_prior`` of them,
    baseline is their median, mad the median absolute deviation, and the row is
    an anomaly when ``|new_cases - baseline| > threshold * max(mad, 1)``.
    """
    valid = rows.where(F.col("date").isNotNull() & F.col("new_cases").isNotNull())
    daily = valid.groupBy("location", "date").agg(
        F.collect_list(F.col("new_cases")).alias("_today")
    )
    w = (
        Window.partitionBy("location")
        .orderBy(day_index(F.col("date")))
        .rangeBetween(-lookback_days, -1)
    )
    prior = F.flatten(F.collect_list("_today").over(w))
    with_prior = daily.select("location", "date", "_today", prior.alias("_prior"))
    scored = with_prior.where(F.size("_prior") >= min_prior).select(
        "location",
        "date",
        F.explode("_today").alias("new_cases"),
        F.array_sort(F.transform("_prior", lambda v: v.cast("double"))).alias("_sorted"),
    )
    with_base = scored.withColumn("baseline", _median(F.col("_sorted")))
    deviations = F.array_sort(F.transform("_sorted", lambda v: F.abs(v - F.col("baseline"))))
    with_mad = with_base.withColumn("mad", _median(deviations))
    anomaly = F.abs(F.col("new_cases").cast("double") - F.col("baseline")) > threshold * F.greatest(
        F.col("mad"), F.lit(1.0)
    )
    return with_mad.select("location", "date", "new_cases", "baseline", "mad", anomaly.alias("anomaly"))


def _days_with_peaks(rows: DataFrame, half_width_days: int, min_share: float, *more: str) -> DataFrame:
    """One row per location and date with ``is_peak``, the date's smoothed new cases and the greatest values of ``more``.

    A peak is above 0, at least ``min_share`` of the location's maximum, and
    strictly greater than every other row dated within ``half_width_days``
    before or after it (another row of the same date included).  Only a
    date's top value can qualify, and only when no other row of that date
    equals it, so the window runs over one row per date.
    """
    value = "new_cases_smoothed"
    greatest = [F.max(name).alias(name) for name in more]
    per_value = rows.where(F.col("date").isNotNull()).groupBy("location", "date", value).agg(
        F.count(F.lit(1)).alias("_n"), *greatest
    )
    per_date = per_value.groupBy("location", "date").agg(
        F.max(F.struct(value, "_n")).alias("_top"), F.min(value).alias("_lowest"), *greatest
    )
    top = per_date.select("*", F.col(f"_top.{value}").alias(value), F.col("_top._n").alias("_n"))
    by_day = Window.partitionBy("location").orderBy(day_index(F.col("date")))
    before = F.max(value).over(by_day.rangeBetween(-half_width_days, -1))
    after = F.max(value).over(by_day.rangeBetween(1, half_width_days))
    overall = F.max(value).over(Window.partitionBy("location"))
    marked = top.select(
        "*",
        before.alias("_before"), after.alias("_after"), overall.alias("_max"),
    )
    v = F.col(value)
    is_peak = (
        (F.col("_n") == 1)
        & (v > 0)
        & (v >= F.col("_max") * F.lit(Decimal(str(min_share))))  # exact: a value on the border counts
        & (F.col("_before").isNull() | (v > F.col("_before")))
        & (F.col("_after").isNull() | (v > F.col("_after")))
    )
    return marked.select("location", "date", value, "_lowest", *more, F.coalesce(is_peak, F.lit(False)).alias("is_peak"))


def wave_peaks(rows: DataFrame, half_width_days: int = 14, min_share: float = 0.1) -> DataFrame:
    """Peaks of epidemic waves in each location's smoothed new cases, numbered by date.

    A peak is above 0, at least ``min_share`` of the location's maximum, and greater than every other
    row within ``half_width_days``.
    """
    days = _days_with_peaks(rows, half_width_days, min_share)
    peaks = days.where("is_peak").select("location", "date", "new_cases_smoothed")
    wave = F.row_number().over(Window.partitionBy("location").orderBy("date"))
    return peaks.withColumn("wave", wave)


def hospital_load_per_wave(rows: DataFrame, half_width_days: int = 14, min_share: float = 0.1) -> DataFrame:
    """The highest ICU and hospital occupancy within each wave of :func:`wave_peaks`, and its first day.

    Waves part where smoothed new cases are lowest between two peaks, on the earliest such day; that
    day belongs to the later wave.  The first wave reaches back to the location's first day, the last
    one on to its last.
    """
    days = _days_with_peaks(rows, half_width_days, min_share, "icu_patients", "hosp_patients")
    location = Window.partitionBy("location")
    earlier = location.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.col("is_peak").cast("int")
    # a stretch reaches from the day after one peak to the next peak; its lowest day starts the wave
    stretches = days.select("*", (F.coalesce(F.sum(peak).over(earlier), F.lit(0)) + 1).alias("_stretch"), F.sum(peak).over(location).alias("_waves"))
    lowest = F.min(F.when(F.col("_lowest").isNotNull(), F.struct("_lowest", "date"))).over(Window.partitionBy("location", "_stretch"))
    still_before = (F.col("_stretch") > 1) & (F.col("date") < F.col("_start"))
    wave = F.least(F.col("_stretch") - F.when(still_before, 1).otherwise(0), F.col("_waves")).cast("int")
    dated = stretches.withColumn("_start", lowest["date"]).where("_waves > 0").withColumn("wave", wave)

    def top(name: str, value: str, day: str) -> list[Column]:
        best = F.max(F.when(F.col(name).isNotNull(), F.struct(name, -day_index(F.col("date")))))
        return [best[name].alias(value), F.date_from_unix_date(-best["col2"]).alias(day)]

    return dated.groupBy("location", "wave").agg(
        F.max(F.when(F.col("is_peak"), F.col("date"))).alias("peak_date"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        *top("icu_patients", "icu_peak", "icu_date"),
        *top("hosp_patients", "hosp_peak", "hosp_date"),
    )


def _solved(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction] | None:
    """The only solution of a system of linear equations, or None if there is none or several."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next((k for k in range(i, len(rows)) if rows[k][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        rows = [row if k == i else [x - row[i] * y for x, y in zip(row, rows[i])] for k, row in enumerate(rows)]
    return [row[-1] for row in rows]


def _factors(n: int, sums: Sequence[Decimal], products: Mapping[tuple[str, str], Decimal], columns: Sequence[str]) -> list[tuple]:
    """Rows of :func:`death_rate_factors` from sums over ``n`` countries; the first column is the outcome."""
    outcome, *traits = columns
    if n < len(traits) + 2:
        return [(t, None, None, n, None) for t in traits]
    total = {c: Fraction(s) for c, s in zip(columns, sums)}
    spread = {(a, b): Fraction(p) - total[a] * total[b] / n for (a, b), p in products.items()}
    spread |= {(b, a): s for (a, b), s in spread.items()}
    found = _solved([[spread[a, b] for b in traits] for a in traits], [spread[a, outcome] for a in traits])
    if found is None or not spread[outcome, outcome]:
        return [(t, None, None, n, None) for t in traits]
    r2 = float(sum(b * spread[t, outcome] for b, t in zip(found, traits)) / spread[outcome, outcome])
    return [(t, float(b), float(b) * sqrt(spread[t, t] / spread[outcome, outcome]), n, r2) for b, t in zip(found, traits)]


def death_rate_factors(rows: DataFrame, traits: Sequence[str] = DEATH_RATE_TRAITS, outcome: str = "total_deaths_per_million") -> DataFrame:
    """Linear regression of countries' death rates on their ``traits``, one row per trait.

    A country counts once, with its latest value of each column, if it has them all.  The fit needs
    only sums of products, which Spark adds up exactly; they are solved as fractions, so a trait that
    follows from the others is told apart from one that nearly does.  Then, with fewer countries than
    traits plus 2, or with equal outcomes, all figures but ``countries`` are NULL.
    """
    columns = [outcome, *traits]
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("date", c)))[c].cast("decimal(18,2)").alias(c) for c in columns]
    countries = rows.where(F.col("date").isNotNull()).groupBy("iso_code").agg(*latest).dropna()
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = countries.agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(c).cast("decimal(38,4)") for c in columns]).alias("sums"),
        F.array(*[F.sum(F.col(a) * F.col(b)).cast("decimal(38,4)") for a, b in pairs]).alias("products"),
    )

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, own, products in batch.itertuples(index=False):
                yield pd.DataFrame(_factors(int(n), own, dict(zip(pairs, products)), columns), columns=_FACTORS)

    return sums.mapInPandas(fit, "trait string, coefficient double, standardised double, countries long, r2 double")


# --- jobs over a tables folder ------------------------------------------------


def _country(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return country_rows(current_rows(daily_table(spark, tables_dir), ["continent", *columns]))


def emissions_trend_fit_job(spark: SparkSession, tables_dir: str, start: int = 1990, end: int = 2021) -> DataFrame:
    return emissions_trend_fit(emissions_country_rows(emissions_table(spark, tables_dir)), start, end)


def stringency_cases_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _country(spark, tables_dir, "stringency_index", "new_cases_smoothed_per_million")
    return stringency_cases_correlation(rows)


def reporting_anomaly_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting_anomaly_flags(_country(spark, tables_dir, "new_cases"))


def wave_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wave_peaks(_country(spark, tables_dir, "new_cases_smoothed"))


def emissions_per_capita_trend_job(spark: SparkSession, tables_dir: str, since: int = 1950) -> DataFrame:
    """The trend of per-capita emissions of every country since a year."""
    return emissions_trend_fit(emissions_country_rows(emissions_table(spark, tables_dir)), since, None, "per_capita")


def hospital_load_per_wave_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hospital_load_per_wave(_country(spark, tables_dir, "new_cases_smoothed", "icu_patients", "hosp_patients"))


def death_rate_factors_job(spark: SparkSession, tables_dir: str, traits: Sequence[str] = DEATH_RATE_TRAITS) -> DataFrame:
    columns = ["continent", "iso_code", "total_deaths_per_million", *traits]
    return death_rate_factors(country_rows(current_rows(daily_table(spark, tables_dir), columns, as_set=True)), traits)


# --- DuckDB statements of the same results ----------------------------------

EMISSIONS_TREND_FIT_SQL = f"""
WITH {COUNTRY_YEARS_CTE},
d AS (SELECT DISTINCT * FROM country_years WHERE year BETWEEN 1990 AND 2021),
f AS (SELECT country, count(total) AS n,
             regr_slope(CAST(total AS DOUBLE), CAST(year AS DOUBLE)) AS slope,
             regr_intercept(CAST(total AS DOUBLE), CAST(year AS DOUBLE)) AS intercept,
             regr_r2(CAST(total AS DOUBLE), CAST(year AS DOUBLE)) AS r2,
             min(total) AS lo, max(total) AS hi
      FROM d GROUP BY country)
SELECT country, n, CASE WHEN n >= 3 THEN slope END AS slope,
       CASE WHEN n >= 3 THEN intercept END AS intercept,
       CASE WHEN n >= 3 AND lo <> hi THEN r2 END AS r2
FROM f
"""

STRINGENCY_CASES_CORRELATION_SQL = f"""
WITH {CURRENT_ROWS_CTE},
p AS (SELECT location,
             CASE WHEN stringency_index IS NOT NULL AND new_cases_smoothed_per_million IS NOT NULL
                  THEN CAST(stringency_index AS DOUBLE) END AS x,
             CASE WHEN stringency_index IS NOT NULL AND new_cases_smoothed_per_million IS NOT NULL
                  THEN CAST(new_cases_smoothed_per_million AS DOUBLE) END AS y
      FROM country_rows)
SELECT location, count(x) AS pairs,
       CASE WHEN count(x) >= 10 AND min(x) <> max(x) AND min(y) <> max(y) THEN corr(y, x) END AS corr
FROM p GROUP BY location
"""

REPORTING_ANOMALY_FLAGS_SQL = f"""
WITH {CURRENT_ROWS_CTE},
v AS (SELECT location, date, new_cases FROM country_rows
      WHERE date IS NOT NULL AND new_cases IS NOT NULL),
k AS (SELECT DISTINCT location, date FROM v),
pri AS (SELECT k.location, k.date, CAST(b.new_cases AS DOUBLE) AS p
        FROM k JOIN v b ON b.location = k.location
         AND b.date BETWEEN k.date - INTERVAL 28 DAY AND k.date - INTERVAL 1 DAY),
base AS (SELECT location, date, count(*) AS n, median(p) AS baseline FROM pri GROUP BY 1, 2),
mad AS (SELECT pri.location, pri.date, median(abs(pri.p - base.baseline)) AS mad
        FROM pri JOIN base USING (location, date) GROUP BY 1, 2)
SELECT v.location, v.date, v.new_cases, base.baseline, mad.mad,
       abs(CAST(v.new_cases AS DOUBLE) - base.baseline) > 5 * greatest(mad.mad, 1.0) AS anomaly
FROM v JOIN base USING (location, date) JOIN mad USING (location, date)
WHERE base.n >= 7
"""

WAVE_PEAKS_SQL = f"""
WITH {CURRENT_ROWS_CTE},
v AS (SELECT location, date, new_cases_smoothed AS s, row_number() OVER () AS rid FROM country_rows
      WHERE date IS NOT NULL AND new_cases_smoothed IS NOT NULL),
m AS (SELECT location, max(s) AS mx FROM v GROUP BY 1),
peaks AS (
  SELECT a.location, a.date, a.s FROM v a JOIN m USING (location)
  WHERE a.s > 0 AND a.s >= m.mx * 0.1
    AND NOT EXISTS (SELECT 1 FROM v b WHERE b.location = a.location AND b.rid <> a.rid
                    AND b.date BETWEEN a.date - INTERVAL 14 DAY AND a.date + INTERVAL 14 DAY
                    AND b.s >= a.s))
SELECT location, date, s AS new_cases_smoothed,
       CAST(row_number() OVER (PARTITION BY location ORDER BY date) AS INTEGER) AS wave
FROM peaks
"""

EMISSIONS_PER_CAPITA_TREND_SQL = f"""
WITH {COUNTRY_YEARS_CTE},
d AS (SELECT DISTINCT * FROM country_years WHERE year >= 1950),
f AS (SELECT country, count(per_capita) AS n, min(per_capita) AS lo, max(per_capita) AS hi,
             regr_slope(CAST(per_capita AS DOUBLE), CAST(year AS DOUBLE)) AS slope,
             regr_intercept(CAST(per_capita AS DOUBLE), CAST(year AS DOUBLE)) AS intercept,
             regr_r2(CAST(per_capita AS DOUBLE), CAST(year AS DOUBLE)) AS r2
      FROM d GROUP BY country)
SELECT country, n, CASE WHEN n >= 3 THEN slope END AS slope, CASE WHEN n >= 3 THEN intercept END AS intercept,
       CASE WHEN n >= 3 AND lo <> hi THEN r2 END AS r2
FROM f
"""

HOSPITAL_LOAD_PER_WAVE_SQL = f"""
WITH waves AS ({WAVE_PEAKS_SQL}),
{CURRENT_ROWS_CTE},
b AS (SELECT location, wave, date AS peak_date, lag(date) OVER (PARTITION BY location ORDER BY wave) AS previous FROM waves),
s AS (SELECT b.location, b.wave, b.peak_date, CASE WHEN b.wave = 1 THEN DATE '0001-01-01' ELSE (
        SELECT r.date FROM country_rows r
        WHERE r.location = b.location AND r.date > b.previous AND r.date <= b.peak_date AND r.new_cases_smoothed IS NOT NULL
        ORDER BY r.new_cases_smoothed, r.date LIMIT 1) END AS start FROM b),
w AS (SELECT *, lead(start, 1, DATE '9999-01-01') OVER (PARTITION BY location ORDER BY wave) AS stop FROM s)
SELECT w.location, w.wave, w.peak_date, min(r.date) AS first_day, max(r.date) AS last_day,
       max(r.icu_patients) AS icu_peak, arg_min(r.date, (-r.icu_patients, r.date)) FILTER (r.icu_patients IS NOT NULL) AS icu_date,
       max(r.hosp_patients) AS hosp_peak, arg_min(r.date, (-r.hosp_patients, r.date)) FILTER (r.hosp_patients IS NOT NULL) AS hosp_date
FROM w JOIN country_rows r ON r.location = w.location AND r.date >= w.start AND r.date < w.stop
GROUP BY 1, 2, 3
"""
