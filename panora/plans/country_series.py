"""Daily series that make countries comparable: even shares of irregular reports, and deaths after cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panora.operators.versions import country_rows, current_rows
from panora.plans.duckdb_sql import CURRENT_ROWS_CTE
from panora.sources.tables import daily_table


def even_daily_series(rows: DataFrame) -> DataFrame:
    """Cases and deaths per day, each report shared out evenly among the days since the one before it.

    A code's first report covers only its own day.  Reports of 0 and negative corrections are shared
    out too, so a code's parts add up to what it reported.
    """
    measures = {"cases": "new_cases", "deaths": "new_deaths"}
    daily = rows.where(F.col("date").isNotNull()).groupBy("iso_code", "date").agg(
        *[F.max(column).cast("double").alias(name) for name, column in measures.items()]
    )
    earlier = Window.partitionBy("iso_code").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)

    def report(name: str):
        previous = F.last(F.when(F.col(name).isNotNull(), F.col("date")), ignorenulls=True).over(earlier)
        first_day = F.coalesce(F.date_add(previous, 1), F.col("date"))
        return F.struct(F.lit(name).alias("of"), F.col(name).alias("value"), first_day.alias("first_day"))

    reports = daily.select("iso_code", "date", *[report(name).alias(f"_{name}") for name in measures])
    reports = reports.select("iso_code", "date", F.inline(F.array(*[f"_{name}" for name in measures]))).where("value is not null")
    days = F.sequence("first_day", "date", F.expr("INTERVAL 1 DAY"))
    parts = reports.withColumn("days", days).select(
        "iso_code", "of", (F.col("value") / F.size("days")).alias("part"), F.explode("days").alias("date")
    )
    return parts.groupBy("iso_code", "date").agg(*[F.max(F.when(F.col("of") == name, F.col("part"))).alias(name) for name in measures])


def _best_lag(code: str | None, days: np.ndarray, cases: np.ndarray, deaths: np.ndarray, max_lag: int, min_pairs: int) -> tuple | None:
    """The lag in days at which deaths follow cases most closely; missing values are NaN."""
    grid = np.full((2, int(days.max() - days.min()) + 1), np.nan)
    grid[:, days - days.min()] = cases, deaths
    found = []
    for lag in range(min(max_lag, grid.shape[1] - 1) + 1):
        x, y = grid[0, : grid.shape[1] - lag], grid[1, lag:]
        both = ~(np.isnan(x) | np.isnan(y))
        x, y = x[both], y[both]
        if len(x) >= min_pairs and x.min() < x.max() and y.min() < y.max():
            dx, dy = x - x.mean(), y - y.mean()
            ratio = None if abs(x.sum()) < 5e-3 else float(y.sum() / x.sum())
            found.append((float(dx @ dy / np.sqrt((dx @ dx) * (dy @ dy))), lag, len(x), ratio))
    if not found:
        return None
    top = max(found)[0]
    correlation, lag, pairs, ratio = next(f for f in found if f[0] >= top - 1e-9)
    return code, lag, correlation, pairs, ratio


def case_death_lag(rows: DataFrame, max_lag: int = 60, min_pairs: int = 30) -> DataFrame:
    """By how many days smoothed deaths follow smoothed cases in each country, and deaths per case then.

    The lag has the greatest correlation, the smallest of equals.  Lags with fewer than ``min_pairs``
    days to compare, or with a series that never changes, don't count.  Rows are reduced to one for
    each code and date first, so a code's group holds no more than its days.
    """
    daily = rows.where(F.col("date").isNotNull()).groupBy("iso_code", "date").agg(
        F.max("new_cases_smoothed").cast("double").alias("cases"), F.max("new_deaths_smoothed").cast("double").alias("deaths")
    )
    schema = "iso_code string, lag_days int, correlation double, pairs long, deaths_per_case double"

    def fit(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        columns = (days[c].to_numpy() for c in ("day", "cases", "deaths"))
        best = _best_lag(key[0], *columns, max_lag, min_pairs)
        return pd.DataFrame([best] if best else [], columns=["iso_code", "lag_days", "correlation", "pairs", "deaths_per_case"])

    return daily.select("iso_code", F.unix_date("date").alias("day"), "cases", "deaths").groupBy("iso_code").applyInPandas(fit, schema)


# --- jobs over a tables folder ------------------------------------------------


def _country(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return country_rows(current_rows(daily_table(spark, tables_dir), ["continent", "iso_code", *columns], as_set=True))


def even_daily_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return even_daily_series(_country(spark, tables_dir, "new_cases", "new_deaths"))


def case_death_lag_job(spark: SparkSession, tables_dir: str, max_lag: int = 60) -> DataFrame:
    return case_death_lag(_country(spark, tables_dir, "new_cases_smoothed", "new_deaths_smoothed"), max_lag)


# --- DuckDB statements of the same results ----------------------------------

EVEN_DAILY_SERIES_SQL = f"""
WITH {CURRENT_ROWS_CTE},
v AS (SELECT iso_code, date, 'cases' AS of, max(new_cases) AS value FROM country_rows WHERE date IS NOT NULL AND new_cases IS NOT NULL GROUP BY 1, 2
      UNION ALL
      SELECT iso_code, date, 'deaths', max(new_deaths) FROM country_rows WHERE date IS NOT NULL AND new_deaths IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, coalesce(lag(date) OVER (PARTITION BY iso_code, of ORDER BY date), date - 1) AS previous FROM v),
d AS (SELECT iso_code, of, CAST(value AS DOUBLE) / (date - previous) AS part,
             CAST(unnest(generate_series(previous + INTERVAL 1 DAY, date::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS date FROM p)
SELECT iso_code, date, sum(part) FILTER (of = 'cases') AS cases, sum(part) FILTER (of = 'deaths') AS deaths FROM d GROUP BY 1, 2
"""

CASE_DEATH_LAG_SQL = f"""
WITH {CURRENT_ROWS_CTE},
v AS (SELECT iso_code, date, CAST(max(new_cases_smoothed) AS DOUBLE) AS cases, CAST(max(new_deaths_smoothed) AS DOUBLE) AS deaths
      FROM country_rows WHERE date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT a.iso_code, b.date - a.date AS lag_days, corr(a.cases, b.deaths) AS correlation, count(*) AS pairs,
             sum(b.deaths) / nullif(round(sum(a.cases), 2), 0) AS deaths_per_case
      FROM v a JOIN v b ON a.iso_code = b.iso_code AND b.date BETWEEN a.date AND a.date + 60
      WHERE a.cases IS NOT NULL AND b.deaths IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) >= 30 AND min(a.cases) < max(a.cases) AND min(b.deaths) < max(b.deaths)),
m AS (SELECT *, max(correlation) OVER (PARTITION BY iso_code) AS top FROM l)
SELECT iso_code, lag_days, correlation, pairs, deaths_per_case FROM m
WHERE correlation >= top - 1e-9 QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY lag_days) = 1
"""
