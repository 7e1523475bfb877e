"""Column layout of census-income records and the income label convention."""

from __future__ import annotations

# The fifteen census fields in file order, with hyphens replaced by underscores.
CENSUS_COLUMNS = [
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
    "income",
]

# Integer fields, in list order; these are also the numeric measures of the statistics jobs.
INTEGER_COLUMNS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
NUMERIC_MEASURES = INTEGER_COLUMNS

#: The census fields as a Spark schema.
CENSUS_SCHEMA = ", ".join(f"{c} {'long' if c in INTEGER_COLUMNS else 'string'}" for c in CENSUS_COLUMNS)

TEXT_COLUMNS = [c for c in CENSUS_COLUMNS if c not in INTEGER_COLUMNS]

# Income classes as text. In processed tables income is boolean and true means LOW_INCOME.
LOW_INCOME = "<=50K"
HIGH_INCOME = ">50K"

# Facets a dashboard user can filter on, in display form.
FACETS = ["income_label", "sex", "race"]

# Seed used for the hold-out split and the scatter sample.
SPLIT_SEED = 42
TEST_FRACTION = 0.2
