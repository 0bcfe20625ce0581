"""Column roles and declared schemas of the application tables.

The operators take column lists as arguments; these constants are the loan
defaults, kept in one place so that a caller with another table only swaps
them.
"""

from pyspark.sql import types as T

# The ten numeric columns that cleaning imputes with a median, in feature order.
NUMERIC_COLUMNS = [
    "loan_amount", "rate_of_interest", "interest_rate_spread", "upfront_charges", "term",
    "property_value", "income", "credit_score", "ltv", "dtir1",
]

# Numeric columns that the charts and profiles look at: the constant year first.
PROFILE_NUMERIC_COLUMNS = ["year"] + NUMERIC_COLUMNS

# The 19 category columns used as model features, in feature-vector order.
FEATURE_CATEGORY_COLUMNS = [
    "loan_limit", "gender", "approv_in_adv", "loan_type", "loan_purpose", "credit_worthiness",
    "business_or_commercial", "neg_ammortization", "interest_only", "lump_sum_payment",
    "construction_type", "occupancy_type", "secured_by", "credit_type",
    "submission_of_application", "region", "security_type", "high_interest_rate", "senior_age",
]

# The 20 category columns whose nulls cleaning fills: the features plus the co-applicant type.
CATEGORY_COLUMNS = [
    "loan_limit", "gender", "approv_in_adv", "loan_type", "loan_purpose", "credit_worthiness",
    "business_or_commercial", "neg_ammortization", "interest_only", "lump_sum_payment",
    "construction_type", "occupancy_type", "secured_by", "credit_type", "co_applicant_credit_type",
    "submission_of_application", "region", "security_type", "high_interest_rate", "senior_age",
]

# Feature vector slots: year, the numeric columns, then the category indexes.
FEATURE_SLOT_COLUMNS = ["year"] + NUMERIC_COLUMNS + FEATURE_CATEGORY_COLUMNS

LABEL_COLUMN = "status"
FILL_VALUE = "Unknown"

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()

# Fields of a CSV export line, in file order (the stored table adds received_at).
CSV_FIELDS = [
    ("id", _L), ("branch_id", _L), ("applied_at", _TS), ("year", _I),
    ("loan_limit", _S), ("gender", _S), ("approv_in_adv", _S), ("loan_type", _S),
    ("loan_purpose", _S), ("credit_worthiness", _S), ("business_or_commercial", _S),
    ("loan_amount", _I), ("rate_of_interest", _D), ("interest_rate_spread", _D),
    ("upfront_charges", _D), ("term", _I), ("neg_ammortization", _S), ("interest_only", _S),
    ("lump_sum_payment", _S), ("property_value", _I), ("construction_type", _S),
    ("occupancy_type", _S), ("secured_by", _S), ("income", _I), ("credit_type", _S),
    ("credit_score", _I), ("co_applicant_credit_type", _S), ("age", _S),
    ("submission_of_application", _S), ("ltv", _D), ("region", _S), ("security_type", _S),
    ("high_interest_rate", _S), ("senior_age", _S), ("status", _I), ("dtir1", _I),
]

APPLICATIONS_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in CSV_FIELDS[:3]]
    + [T.StructField("received_at", _TS)]
    + [T.StructField(n, t) for n, t in CSV_FIELDS[3:]]
)

CSV_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CSV_FIELDS])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", _S), T.StructField("line_no", _I), T.StructField("line", _S),
])

STATUS_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", _L), T.StructField("application_id", _L),
    T.StructField("status", _I), T.StructField("decided_at", _TS),
    T.StructField("received_at", _TS), T.StructField("source", _S), T.StructField("note", _S),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", _L), T.StructField("application_id", _L),
    T.StructField("model_version", _S), T.StructField("score", _D),
    T.StructField("scored_at", _TS), T.StructField("actual_status", _I),
])

BRANCHES_SCHEMA = T.StructType([
    T.StructField("branch_id", _L), T.StructField("branch_name", _S),
    T.StructField("branch_region", _S), T.StructField("channel", _S),
    T.StructField("opened_on", T.DateType()), T.StructField("closed_on", T.DateType()),
])

TABLE_SCHEMAS = {
    "applications": APPLICATIONS_SCHEMA,
    "application_csv_lines": CSV_LINES_SCHEMA,
    "status_updates": STATUS_UPDATES_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "branches": BRANCHES_SCHEMA,
}
