"""Loading the panels' stored tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading Parquet keeps projection and filter pushdown: an analysis that needs
four columns reads four columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DAILY_TABLE = "daily_panel"
EMISSIONS_TABLE = "annual_emissions"
DAILY_LINES_TABLE = "daily_csv_lines"
EMISSIONS_LINES_TABLE = "emissions_csv_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published daily report: 67 panel columns plus ``last_updated``."""
    return load_table(spark, tables_dir, DAILY_TABLE)


def emissions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annual emissions panel: 11 columns, roll-up rows included."""
    return load_table(spark, tables_dir, EMISSIONS_TABLE)


def daily_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of daily delivery files: ``file_name``, ``line_no``, ``line``."""
    return load_table(spark, tables_dir, DAILY_LINES_TABLE)


def emissions_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of emissions release files: ``file_name``, ``line_no``, ``line``."""
    return load_table(spark, tables_dir, EMISSIONS_LINES_TABLE)
