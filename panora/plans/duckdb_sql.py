"""Shared pieces of the DuckDB SQL that states what the analyses return.

The analyses run on Spark; these SQL texts are independent re-statements that
the test suite runs on DuckDB over the same tables, registered as views under
their table names, and compares with the Spark results.
"""

from __future__ import annotations

# Current rows of the daily publication log: exact repeats once, then the rows
# holding the greatest last_updated of each (location, date).
CURRENT_ROWS_CTE = """
distinct_rows AS (SELECT DISTINCT * FROM daily_panel),
current_rows AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, rank() OVER (PARTITION BY location, date ORDER BY last_updated DESC) AS version_rank
    FROM distinct_rows)
  WHERE version_rank = 1),
country_rows AS (SELECT * FROM current_rows WHERE continent IS NOT NULL)
"""

# Country-year rows of the annual table: roll-ups and uncoded rows dropped.
COUNTRY_YEARS_CTE = """
country_years AS (
  SELECT * FROM annual_emissions
  WHERE iso_code IS NOT NULL AND iso_code NOT IN ('XIT', 'WLD'))
"""


def exact_mean(column: str, precision: int) -> str:
    """DuckDB text for the mean of a 2-place decimal column, rounded half up to 6 places.

    DuckDB's own ``avg`` of a decimal is a double; this keeps the arithmetic in
    integers (hundredths) so it agrees with Spark's decimal average exactly.
    """
    total = f"sum({column})"
    n = f"count({column})"
    scaled = (
        f"sign({total}) * ((abs(CAST({total} * 100 AS HUGEINT)) * 20000 + {n})"
        f" // (2 * nullif({n}, 0)))"
    )
    return (
        f"CAST(CAST({scaled} AS DECIMAL(28,0)) * CAST(0.000001 AS DECIMAL(7,6))"
        f" AS DECIMAL({precision},6))"
    )
