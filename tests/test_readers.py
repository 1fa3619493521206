"""CSV file readers: round trips of the stored tables, positional binding and header checks."""

from __future__ import annotations

import os
import tempfile

import pytest

from panora.sources.readers import read_covid_csv, read_emissions_csv
from panora.sources.schemas import DAILY_COLUMNS, EMISSIONS_COLUMNS, EMISSIONS_HEADER
from panora.sources.tables import daily_table, emissions_table


def test_daily_csv_round_trip(spark, odd_dir):
    table = daily_table(spark, odd_dir).select(*DAILY_COLUMNS)
    folder = os.path.join(tempfile.mkdtemp(prefix="panora-csv-"), "daily")
    table.write.csv(folder, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    back = read_covid_csv(spark, folder)
    assert back.schema == table.schema
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_emissions_csv_round_trip_and_header_check(spark, odd_dir):
    table = emissions_table(spark, odd_dir)
    folder = os.path.join(tempfile.mkdtemp(prefix="panora-csv-"), "annual")
    table.toDF(*EMISSIONS_HEADER).write.csv(
        folder, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    back = read_emissions_csv(spark, folder)
    assert back.columns == list(EMISSIONS_COLUMNS)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    checked = read_emissions_csv(spark, folder, check_header=True)
    assert checked.count() == table.count()


def test_reordered_header_binds_by_position_or_fails_when_checked(spark):
    folder = tempfile.mkdtemp(prefix="panora-csv-")
    path = os.path.join(folder, "swapped.csv")
    # made-up file whose header swaps two columns
    header = list(EMISSIONS_HEADER)
    header[5], header[6] = header[6], header[5]
    with open(path, "w") as f:
        f.write(",".join(header) + "\nA,AAA,1990,10,1,2,3,4,5,6,7\n")
    row = read_emissions_csv(spark, path).first()
    assert (row["oil"], row["gas"]) == (2, 3)
    with pytest.raises(Exception):
        read_emissions_csv(spark, path, check_header=True).collect()
