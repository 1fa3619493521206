"""Readers of the panels' CSV files (comma-separated, one header line).

Columns bind by position to the fixed schemas; the header line is skipped,
not matched, unless ``check_header`` is set, in which case a file whose
header names differ from the schema is rejected.  Bad values become NULL and
their rows stay (Spark's permissive mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panora.sources.schemas import DAILY_SCHEMA, EMISSIONS_HEADER, EMISSIONS_SCHEMA


def _read(spark: SparkSession, path, schema: T.StructType, check_header: bool) -> DataFrame:
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        sep=",",
        escape='"',
        enforceSchema=not check_header,
        mode="PERMISSIVE",
    )


def read_covid_csv(spark: SparkSession, path, check_header: bool = False) -> DataFrame:
    """The 67-column daily panel from CSV file(s) at ``path``."""
    return _read(spark, path, DAILY_SCHEMA, check_header)


def read_emissions_csv(spark: SparkSession, path, check_header: bool = False) -> DataFrame:
    """The 11-column annual panel from CSV file(s) at ``path``, with snake_case names.

    With ``check_header`` the file's own header names are expected.
    """
    if not check_header:
        return _read(spark, path, EMISSIONS_SCHEMA, False)
    named = T.StructType(
        [T.StructField(h, f.dataType, True) for h, f in zip(EMISSIONS_HEADER, EMISSIONS_SCHEMA.fields)]
    )
    return _read(spark, path, named, True).toDF(*EMISSIONS_SCHEMA.fieldNames())
