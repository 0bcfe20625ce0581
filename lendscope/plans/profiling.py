"""Profiling jobs over the applications table, before and after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import profile
from lendscope.operators.clean import APPLICATION_ROW_KEY, clean_applications, drop_duplicates
from lendscope.schema import (APPLICATIONS_SCHEMA, CATEGORY_COLUMNS, NUMERIC_COLUMNS,
                              PROFILE_NUMERIC_COLUMNS)
from lendscope.sources.tables import read_applications, read_as_stored

STRING_COLUMNS = [f.name for f in APPLICATIONS_SCHEMA.fields if f.dataType.simpleString() == "string"]
ALL_COLUMNS = [f.name for f in APPLICATIONS_SCHEMA.fields]
PREVIEW_COLUMNS = ["id", "received_at", "status", "loan_amount", "gender"]
SELECTED_COLUMNS = ["id", "status", "loan_amount", "co_applicant_credit_type"]


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.select_columns(read_applications(spark, root), SELECTED_COLUMNS)


SELECT_COLUMNS_SQL = "SELECT id, status, loan_amount, co_applicant_credit_type FROM applications"


def select_by_type(spark: SparkSession, root: str) -> DataFrame:
    return profile.select_by_type(read_as_stored(spark, root, "applications"), "string")


SELECT_BY_TYPE_SQL = """
SELECT ordinal_position::INT AS position, column_name, 'string' AS data_type
FROM information_schema.columns
WHERE table_name = 'applications' AND data_type = 'VARCHAR'
"""


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return profile.preview_rows(read_applications(spark, root), ["id", "received_at"], 5,
                                PREVIEW_COLUMNS)


PREVIEW_ROWS_SQL = """
SELECT id, received_at, status, loan_amount, gender FROM applications
ORDER BY id, received_at LIMIT 5
"""


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_shape(read_as_stored(spark, root, "applications"))


TABLE_SHAPE_SQL = """
SELECT ordinal_position::INT AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
       true AS nullable,
       (SELECT count(*) FROM applications)::BIGINT AS row_count,
       (SELECT count(*) FROM information_schema.columns
         WHERE table_name = 'applications')::INT AS column_count
FROM information_schema.columns WHERE table_name = 'applications'
"""


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_values(read_applications(spark, root), "gender")


DISTINCT_VALUES_SQL = "SELECT gender AS value, count(*)::BIGINT AS rows FROM applications GROUP BY 1"


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_counts(read_applications(spark, root), "status")


CLASS_COUNTS_SQL = """
SELECT status, count(*)::BIGINT AS rows,
       count(*)::DOUBLE / (SELECT count(*) FROM applications) AS share
FROM applications GROUP BY status
"""


def describe(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(read_applications(spark, root))


def _describe_sql(columns: list[str], strings: list[str]) -> str:
    parts = []
    for c in columns:
        if c in strings:
            parts.append(
                f"SELECT '{c}' AS column_name, count({c})::BIGINT AS non_null, NULL::DOUBLE AS mean, "
                f"NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, "
                f"min({c}) AS min_text, max({c}) AS max_text FROM applications")
        else:
            parts.append(
                f"SELECT '{c}' AS column_name, count({c})::BIGINT AS non_null, "
                f"avg({c}::DOUBLE) AS mean, "
                # Taken from the smallest value, large ids keep their digits.
                f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE - (SELECT min({c}::DOUBLE) FROM applications)) END "
                f"AS stddev, "
                f"min({c}::DOUBLE) AS min_value, max({c}::DOUBLE) AS max_value, "
                f"NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM applications")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_SQL = _describe_sql([c for c in ALL_COLUMNS if c not in ("applied_at", "received_at")],
                             STRING_COLUMNS)


def describe_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """describe over the cleaned applications, with the number of values cleaning filled in."""
    distinct = drop_duplicates(read_applications(spark, root), APPLICATION_ROW_KEY)
    cleaned, _ = clean_applications(distinct, exact=True, key=None)
    before = profile.null_counts(distinct).select("column_name", (F.col("rows") - F.col("nulls")).alias("_before"))
    after = profile.describe(cleaned)
    return after.join(before, "column_name").select(
        "column_name", "non_null", (F.col("non_null") - F.col("_before")).alias("filled"),
        *[c for c in after.columns if c not in ("column_name", "non_null")])


def _describe_cleaned_sql() -> str:
    cleaned = [f"coalesce({c}, 'Unknown') AS {c}" for c in CATEGORY_COLUMNS]
    cleaned += [f"coalesce({c}::DOUBLE, (SELECT quantile_disc({c}, 0.5) FROM d WHERE NOT isnan({c}::DOUBLE))::DOUBLE)"
                f" AS {c}" for c in NUMERIC_COLUMNS]
    counts = ", ".join(f"count({c}) AS {c}" for c in ALL_COLUMNS if c not in ("applied_at", "received_at"))
    described = DESCRIBE_SQL.replace("FROM applications", "FROM cleaned")
    return f"""WITH d AS (SELECT DISTINCT * FROM applications),
cleaned AS (SELECT * REPLACE ({", ".join(cleaned)}) FROM d),
b AS (UNPIVOT (SELECT {counts} FROM d) ON COLUMNS(*) INTO NAME column_name VALUE before)
SELECT column_name, non_null, non_null - before AS filled, mean, stddev, min_value, max_value, min_text, max_text
FROM ({described}) JOIN b USING (column_name)"""


DESCRIBE_CLEANED_SQL = _describe_cleaned_sql()


def summary(spark: SparkSession, root: str) -> DataFrame:
    """describe plus approximate quartiles, for raw rows and for cleaned rows."""
    raw = read_applications(spark, root)
    cleaned, _ = clean_applications(raw, exact=True, category_cols=[],
                                    numeric_cols=NUMERIC_COLUMNS)
    parts = [profile.numeric_summary(df, PROFILE_NUMERIC_COLUMNS, relative_error=5e-5)
             .select(F.lit(stage).alias("stage"), "*")
             for stage, df in (("raw", raw), ("cleaned", cleaned))]
    return parts[0].unionByName(parts[1])


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Surplus copies among application rows (rows equal in id and received_at are copies)."""
    return profile.duplicate_count(read_applications(spark, root), "id", APPLICATION_ROW_KEY)


DUPLICATE_COUNT_SQL = """
WITH d AS (SELECT DISTINCT * FROM applications)
SELECT (SELECT count(*) FROM applications)::BIGINT AS total_rows,
       (SELECT count(*) FROM d)::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM applications) - (SELECT count(*) FROM d))::BIGINT AS duplicate_rows,
       (SELECT count(*) FROM (SELECT id FROM d GROUP BY id HAVING count(*) > 1))::BIGINT
         AS ids_repeated
"""


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column for raw rows and for cleaned rows."""
    raw = read_applications(spark, root)
    cleaned, _ = clean_applications(raw, exact=False)
    return (profile.null_counts(raw, "raw")
            .unionByName(profile.null_counts(cleaned, "cleaned")))


def _null_counts_sql() -> str:
    parts = []
    for c in ALL_COLUMNS:
        parts.append(f"SELECT 'raw' AS stage, '{c}' AS column_name, count(*)::BIGINT AS rows, "
                     f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
                     f"count(*) FILTER (WHERE {c} IS NULL)::DOUBLE / count(*) AS null_share "
                     f"FROM applications")
    for c in ALL_COLUMNS:
        if c in CATEGORY_COLUMNS:
            nulls = "0"
        elif c in NUMERIC_COLUMNS:
            nulls = f"CASE WHEN count({c}) = 0 THEN count(*) ELSE 0 END"
        else:
            nulls = f"count(*) FILTER (WHERE {c} IS NULL)"
        parts.append(f"SELECT 'cleaned', '{c}', count(*)::BIGINT, ({nulls})::BIGINT, "
                     f"({nulls})::DOUBLE / count(*) FROM d")
    return "WITH d AS (SELECT DISTINCT * FROM applications)\n" + "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _null_counts_sql()


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.category_counts(read_applications(spark, root), STRING_COLUMNS)


CATEGORY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS rows FROM applications GROUP BY {c}"
    for c in STRING_COLUMNS)


def category_variants(spark: SparkSession, root: str) -> DataFrame:
    return profile.category_variants(read_applications(spark, root), CATEGORY_COLUMNS + ["age"])


CATEGORY_VARIANTS_SQL = """
WITH v AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM applications "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORY_COLUMNS + ["age"]) + """
), f AS (
  SELECT *, lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS normal_form FROM v
)
SELECT column_name, normal_form, value, rows::BIGINT AS rows FROM f
WHERE (column_name, normal_form) IN (
  SELECT column_name, normal_form FROM f GROUP BY 1, 2 HAVING count(*) >= 2)
"""


def column_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median per numeric column with the reference's 10% rank error, and the exact one."""
    distinct = drop_duplicates(read_applications(spark, root), APPLICATION_ROW_KEY)
    return profile.column_quantiles(distinct, NUMERIC_COLUMNS, 0.5, 0.1)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_distinct_counts(read_applications(spark, root))
