"""Fixed schemas of the two panels.

Both panels are bound by position: the column order below is the order of
the fields in a delivery file, and it is the order the typed tables keep.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 67 columns of the daily epidemic panel, in file order.
DAILY_COLUMNS: tuple[str, ...] = (
    "iso_code", "continent", "location", "date",
    "total_cases", "new_cases", "new_cases_smoothed",
    "total_deaths", "new_deaths", "new_deaths_smoothed",
    "total_cases_per_million", "new_cases_per_million", "new_cases_smoothed_per_million",
    "total_deaths_per_million", "new_deaths_per_million", "new_deaths_smoothed_per_million",
    "reproduction_rate", "icu_patients", "icu_patients_per_million",
    "hosp_patients", "hosp_patients_per_million",
    "weekly_icu_admissions", "weekly_icu_admissions_per_million",
    "weekly_hosp_admissions", "weekly_hosp_admissions_per_million",
    "new_tests", "total_tests", "total_tests_per_thousand", "new_tests_per_thousand",
    "new_tests_smoothed", "new_tests_smoothed_per_thousand",
    "positive_rate", "tests_per_case", "tests_units",
    "total_vaccinations", "people_vaccinated", "people_fully_vaccinated", "total_boosters",
    "new_vaccinations", "new_vaccinations_smoothed",
    "total_vaccinations_per_hundred", "people_vaccinated_per_hundred",
    "people_fully_vaccinated_per_hundred", "total_boosters_per_hundred",
    "new_vaccinations_smoothed_per_million", "new_people_vaccinated_smoothed",
    "new_people_vaccinated_smoothed_per_hundred",
    "stringency_index", "population", "population_density", "median_age",
    "aged_65_older", "aged_70_older", "gdp_per_capita", "extreme_poverty",
    "cardiovasc_death_rate", "diabetes_prevalence", "female_smokers", "male_smokers",
    "handwashing_facilities", "hospital_beds_per_thousand", "life_expectancy",
    "human_development_index",
    "excess_mortality_cumulative_absolute", "excess_mortality_cumulative",
    "excess_mortality", "excess_mortality_cumulative_per_million",
)

# The text columns of the daily panel; "date" is a date and every other column
# is a decimal measure.
DAILY_TEXT_COLUMNS: frozenset[str] = frozenset({"iso_code", "continent", "location", "tests_units"})

DAILY_MEASURE = T.DecimalType(30, 2)


def _daily_type(name: str) -> T.DataType:
    if name == "date":
        return T.DateType()
    if name in DAILY_TEXT_COLUMNS:
        return T.StringType()
    return DAILY_MEASURE


DAILY_SCHEMA = T.StructType([T.StructField(c, _daily_type(c), True) for c in DAILY_COLUMNS])

# Publication time of a report version; stored next to the 67 file columns.
PUBLISHED_COLUMN = "last_updated"

#: The measures of the daily panel, which are all its decimal columns.
DAILY_MEASURE_COLUMNS: tuple[str, ...] = tuple(f.name for f in DAILY_SCHEMA if f.dataType == DAILY_MEASURE)

DAILY_TABLE_SCHEMA = T.StructType(
    DAILY_SCHEMA.fields + [T.StructField(PUBLISHED_COLUMN, T.TimestampType(), True)]
)

# Columns that most report-style outputs show of a daily row.
DAILY_PREVIEW_COLUMNS: tuple[str, ...] = (
    "iso_code", "continent", "location", "date", "total_cases", "new_cases",
    "total_deaths", "new_deaths", "tests_units", "population", "last_updated",
)

# Header line of an emissions release file, in file order.
EMISSIONS_HEADER: tuple[str, ...] = (
    "Country", "ISO 3166-1 alpha-3", "Year", "Total", "Coal", "Oil", "Gas",
    "Cement", "Flaring", "Other", "Per Capita",
)

# Our snake_case names for the same 11 columns, in the same order.  Units: total and the
# fuel parts (coal, oil, gas, cement, flaring, other) in million tonnes of CO2 per year;
# per_capita in tonnes of CO2 per person.
EMISSIONS_COLUMNS: tuple[str, ...] = (
    "country", "iso_code", "year", "total", "coal", "oil", "gas",
    "cement", "flaring", "other", "per_capita",
)

EMISSIONS_MEASURE = T.DecimalType(15, 2)

FUEL_COLUMNS: tuple[str, ...] = ("coal", "oil", "gas", "cement", "flaring", "other")


def _emissions_type(name: str) -> T.DataType:
    if name in ("country", "iso_code"):
        return T.StringType()
    if name == "year":
        return T.LongType()
    return EMISSIONS_MEASURE


EMISSIONS_SCHEMA = T.StructType(
    [T.StructField(c, _emissions_type(c), True) for c in EMISSIONS_COLUMNS]
)

# Codes that mark roll-up rows of the annual panel: world and international transport.
EMISSIONS_ROLLUP_CODES: tuple[str, ...] = ("XIT", "WLD")
WORLD_CODE = "WLD"

# Traits of a location that should not change over time.
STATIC_TRAITS: tuple[str, ...] = (
    "population", "population_density", "median_age", "aged_65_older", "aged_70_older",
    "gdp_per_capita", "extreme_poverty", "cardiovasc_death_rate", "diabetes_prevalence",
    "female_smokers", "male_smokers", "handwashing_facilities",
    "hospital_beds_per_thousand", "life_expectancy", "human_development_index",
)

# Continents that get their own column in the monthly pivot, with the column names.
CONTINENT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Africa", "africa"), ("Asia", "asia"), ("Europe", "europe"),
    ("North America", "north_america"), ("Oceania", "oceania"),
    ("South America", "south_america"),
)
