"""Excess mortality of countries that report none, estimated from those that do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panora.functions.calendar import year_month
from panora.operators.versions import country_rows, current_rows
from panora.sources.tables import daily_table

EXCESS = "excess_mortality_cumulative_per_million"
DEATHS = "total_deaths_per_million"


def _features() -> list[Column]:
    """What a month's estimate rests on: its place in the epidemic, and the deaths reported by then."""
    years = (F.months_between(F.to_date("year_month", "yyyy-MM"), F.lit("2020-01-01").cast("date")) / 12).cast("double")
    deaths = F.coalesce(F.col("deaths").cast("double") / 1000, F.lit(0.0))
    return [F.lit(1.0), years, years * years, deaths, F.col("deaths").isNull().cast("double")]


def excess_mortality_estimate(rows: DataFrame) -> DataFrame:
    """``reported`` and estimated cumulative excess deaths per million, per country and month.

    The estimate is a linear model of the time since 2020 and of reported deaths.  It is fitted for
    every country anew, without that country's own months: Spark adds up the model's sums of products
    for each country, and taking them off the overall sums leaves those of all others.
    """

    def latest(column: str) -> Column:
        return F.max(F.when(F.col(column).isNotNull(), F.struct("date", column)))[column]

    months = rows.where(F.col("date").isNotNull()).groupBy("iso_code", year_month(F.col("date")).alias("year_month")).agg(
        latest(EXCESS).alias("reported"), latest(DEATHS).alias("deaths")
    )
    months = months.withColumn("_x", F.array(*_features())).withColumn("_y", F.col("reported").cast("double"))
    size = len(_features())
    products = {(i, j): F.col("_x")[i] * F.col("_x")[j] for i in range(size) for j in range(i, size)}
    products |= {(i, size): F.col("_x")[i] * F.col("_y") for i in range(size)}
    sums = [F.coalesce(F.sum(F.when(F.col("_y").isNotNull(), p)), F.lit(0.0)) for p in products.values()]
    own = months.groupBy("iso_code").agg(F.array(*sums).alias("sums"))
    total = np.array(own.agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(len(sums))])).first()[0], float)

    places = tuple(np.array(list(products)).T)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes in batches:
            found = []
            for mine in codes["sums"]:
                matrix = np.zeros((size, size + 1))
                matrix[places] = total - mine
                square = matrix[:, :size] + np.triu(matrix[:, :size], 1).T
                others = square[0, 0] > 0.5
                found.append(np.linalg.lstsq(square, matrix[:, size], rcond=1e-9)[0].tolist() if others else None)
            yield pd.DataFrame({"code": codes["iso_code"], "weights": found})

    weights = own.mapInPandas(fit, "code string, weights array<double>")
    value = F.aggregate(F.zip_with("_x", "weights", lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    return months.join(weights, F.col("iso_code") == F.col("code")).select("iso_code", "year_month", "reported", value.alias("estimate"))


def excess_mortality_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["continent", "iso_code", EXCESS, DEATHS]
    return excess_mortality_estimate(country_rows(current_rows(daily_table(spark, tables_dir), columns, as_set=True)))
