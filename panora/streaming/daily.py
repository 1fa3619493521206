"""Streaming jobs over the daily publication log.

Each job reads ``daily_panel`` as a stream of arriving files and keeps its
output exactly once across restarts, by one of two means:

* Spark's file sink, whose commit log (``_spark_metadata``) makes every
  micro-batch visible once, however often it is retried; or
* ``foreachBatch`` appends whose rows carry the batch id and whose readers
  are idempotent (a maximum, or a de-duplication on the batch id), so a
  retried batch cannot count twice.

Every job takes a checkpoint folder; restarting with the same folder resumes
after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panora.functions.calendar import day_start_micros, utc_day, week_start
from panora.operators.versions import country_rows, current_rows, latest_versions, row_fingerprint

# --- current panel kept from the stream ----------------------------------------


def start_panel_log(stream: DataFrame, log_dir: str, checkpoint: str):
    """Appends every arriving daily row, all 68 columns, to an exactly-once log."""
    return (
        stream.writeStream.format("parquet")
        .option("compression", "zstd")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(log_dir)
    )


def read_current_panel(spark: SparkSession, log_dir: str) -> DataFrame:
    """The current daily table: the current versions of all rows logged so far, however they arrived."""
    return current_rows(spark.read.parquet(log_dir), by_month=True)


# --- weekly cases with a lateness bound ---------------------------------------

_MS_PER_DAY = 86_400_000


def _in_time(lag_days: int):
    """Whether a row has a date and was published within ``lag_days`` after its week's end."""
    deadline = day_start_micros(F.date_add(week_start(F.col("date")), 7)) + F.lit(lag_days * _MS_PER_DAY * 1000)
    return F.col("date").isNotNull() & (F.unix_micros("last_updated") <= deadline)


def start_weekly_log(stream: DataFrame, log_dir: str, checkpoint: str, lag_days: int = 35):
    """Appends what weekly sums need of every row that is in time for its week to an exactly-once log.

    A row is judged by its own week alone, never by what arrived before it, so the order of
    arrival doesn't matter and no state is kept: the log is all that a restart needs.
    """
    fingerprint = row_fingerprint(stream)
    return (
        stream.where(_in_time(lag_days))
        .select("location", "date", "last_updated", "new_cases", *fingerprint)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(log_dir)
    )


def _weekly_sums(rows: DataFrame) -> DataFrame:
    return (
        latest_versions(rows)
        .groupBy("location", week_start(F.col("date")).alias("week_start"))
        .agg(F.sum("new_cases").alias("cases"))
    )


def read_weekly_cases(spark: SparkSession, log_dir: str) -> DataFrame:
    """Weekly new cases per location from the rows logged so far, unfinished weeks included.

    The row fingerprints in the log tell exact repeats, which count once, from revisions that
    differ in other columns.
    """
    kinds = "location string, date date, last_updated timestamp, new_cases decimal(30,2), _fp1 long, _fp2 long"
    return _weekly_sums(spark.read.schema(kinds).parquet(log_dir))


def write_final_weeks(spark: SparkSession, log_dir: str, final_dir: str, lag_days: int = 35) -> DataFrame:
    """Emits every week that has become final since the last call, and returns all emitted so far.

    A week is final once something was published after its deadline.  Each is appended once; where
    files arrive out of order and still change one, its new sum follows, and the latest holds.
    """
    weeks = read_weekly_cases(spark, log_dir)
    published = spark.read.parquet(log_dir).select(F.max(F.unix_micros("last_updated"))).scalar()
    deadline = day_start_micros(F.date_add("week_start", 7)) + F.lit(lag_days * _MS_PER_DAY * 1000)
    final = weeks.where(deadline < published)
    kinds = "location string, week_start date, cases decimal(38,2), emitted long"
    spark.createDataFrame([], kinds).write.mode("append").parquet(final_dir)
    emitted = spark.read.schema(kinds).parquet(final_dir)
    known = emitted.groupBy("location", "week_start").agg(F.max(F.struct("emitted", "cases")).alias("_last"))
    both = final.join(known, ["location", "week_start"], "left")
    news = both.where(F.col("_last").isNull() | ~F.col("_last.cases").eqNullSafe(F.col("cases")))
    number = F.coalesce(F.col("_last.emitted"), F.lit(0)) + 1
    news.select("location", "week_start", "cases", number.cast("long").alias("emitted")).write.mode("append").parquet(final_dir)
    return spark.read.schema(kinds).parquet(final_dir)


def weekly_cases_batch(daily: DataFrame, lag_days: int = 35) -> DataFrame:
    """The same result as :func:`read_weekly_cases` computed on a static table."""
    return _weekly_sums(daily.where(_in_time(lag_days)))


# --- monitors -------------------------------------------------------------------


def latest_per_location_stream(stream: DataFrame) -> DataFrame:
    """Running per-location aggregate: latest day, latest publication and row count."""
    return stream.groupBy("location").agg(
        F.max("date").alias("latest_date"),
        F.max("last_updated").alias("last_published"),
        F.count(F.lit(1)).alias("row_count"),
    )


def start_latest_per_location(stream: DataFrame, table_dir: str, checkpoint: str):
    """Upserts the changed locations of every micro-batch into a per-location table.

    Each batch appends its updated rows; all three figures only grow, so the
    table is the per-location maximum over the appended rows, and a retried
    batch changes nothing.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(table_dir)

    return (
        latest_per_location_stream(stream)
        .writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_latest_per_location(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).groupBy("location").agg(
        F.max("latest_date").alias("latest_date"),
        F.max("last_published").alias("last_published"),
        F.max("row_count").alias("row_count"),
    )


def start_publication_counts(stream: DataFrame, counts_dir: str, checkpoint: str, late_days: int = 30):
    """Per micro-batch, rows and late rows per (publication day, location), appended with the batch id."""

    def append(batch: DataFrame, batch_id: int) -> None:
        day = utc_day(F.col("last_updated"))
        late = F.col("date").isNull() | (F.col("date") < F.date_sub(day, late_days))
        (
            batch.select("location", day.alias("day"), late.alias("_late"))
            .groupBy("day", "location")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col("_late"), F.lit(1))).alias("late"),
            )
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("append")
            .parquet(counts_dir)
        )

    return (
        stream.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_publication_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Counts per publication day; a batch appended twice counts once."""
    parts = spark.read.parquet(counts_dir).dropDuplicates(["batch_id", "day", "location"])
    return parts.groupBy("day").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count_distinct("location").alias("locations"),
        F.sum("late").cast("bigint").alias("late_rows"),
    )


def publication_counts_batch(daily: DataFrame, late_days: int = 30) -> DataFrame:
    """The same counts computed on a static table."""
    day = utc_day(F.col("last_updated"))
    late = F.col("date").isNull() | (F.col("date") < F.date_sub(day, late_days))
    return daily.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("location").alias("locations"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    )


ALERT_COLUMNS = ("location", "date", "continent", "last_updated", "new_cases_smoothed_per_million")


def _first_hits(hits: DataFrame, value: str) -> DataFrame:
    """Per location the earliest date among ``hits``, with the greatest value on it.

    ``min(struct(date is NULL, date, -value))`` gives the earliest date (a
    NULL date only when no dated row qualifies) and, on it, the greatest value
    in one aggregate.
    """
    order = F.struct(F.col("date").isNull().alias("undated"), F.col("date"), (-F.col(value)).alias("neg"))
    first = hits.groupBy("location").agg(F.min(order).alias("_f"))
    return first.select("location", F.col("_f.date").alias("first_date"), (-F.col("_f.neg")).cast("decimal(30,2)").alias("value"))


def threshold_alerts(log: DataFrame, threshold: float = 100) -> DataFrame:
    """First date each location's current country rows reach ``threshold``, with the value that day."""
    measure = "new_cases_smoothed_per_million"
    return _first_hits(country_rows(latest_versions(log)).where(F.col(measure) >= threshold), measure)


DAY_PEAKS_SCHEMA = "location string, date date, last_updated timestamp, value decimal(30,2)"
RAISED_SCHEMA = "location string, first_date date, value decimal(30,2)"


def _latest_peaks(peaks: DataFrame) -> DataFrame:
    """Per location and date the newest publication, with its best value (NULL: none reaches the threshold)."""
    newest = F.max(F.struct("last_updated", "value")).alias("_p")
    return peaks.groupBy("location", "date").agg(newest).select("location", "date", "_p.*")


def start_threshold_alerts(stream: DataFrame, alerts_dir: str, checkpoint: str, threshold: float = 100):
    """Raises one alert for each location, when its current rows first reach ``threshold``.

    Every micro-batch is reduced to a row per location and date and appended to ``days``.  Those
    rows are maxima, so a retried batch changes nothing.  Locations of the batch that now qualify
    and have no row in ``raised`` get one there; a later revision never raises a second.
    """
    days, raised = f"{alerts_dir}/days", f"{alerts_dir}/raised"
    stream.sparkSession.createDataFrame([], RAISED_SCHEMA).write.mode("ignore").parquet(raised)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark, value = batch.sparkSession, F.col("new_cases_smoothed_per_million")
        reaches = F.when(F.col("continent").isNotNull() & (value >= threshold), value)
        peaks = _latest_peaks(batch.select("location", "date", "last_updated", reaches.alias("value")))
        peaks.write.mode("append").parquet(days)
        known = spark.read.schema(RAISED_SCHEMA).parquet(raised)
        fresh = batch.select("location").distinct().join(known, "location", "left_anti")
        log = spark.read.schema(DAY_PEAKS_SCHEMA).parquet(days).join(fresh, "location", "left_semi")
        alerts = _first_hits(_latest_peaks(log).where("value is not null"), "value")
        alerts.write.mode("append").parquet(raised)

    return (
        stream.select(*ALERT_COLUMNS)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_threshold_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Each location's alert by its current rows, as revised since it was raised."""
    peaks = _latest_peaks(spark.read.schema(DAY_PEAKS_SCHEMA).parquet(f"{alerts_dir}/days"))
    return _first_hits(peaks.where("value is not null"), "value")


def read_raised_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Alerts as first raised by the stream, one per location."""
    return spark.read.schema(RAISED_SCHEMA).parquet(f"{alerts_dir}/raised")
