"""Cleaning jobs: the load-clean-export job and the reports built on cleaned rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.expressions import safe_div
from lendscope.operators.clean import clean_applications, column_medians, impute, unify_spellings
from lendscope.operators.patterns import flag_patterns
from lendscope.plans.history import current_applications, store_name
from lendscope.schema import CATEGORY_COLUMNS, NUMERIC_COLUMNS
from lendscope.session import scratch_path, unique_table_name, work_dir
from lendscope.sources.sinks import create_table, publish_version, write_csv
from lendscope.sources.tables import read_applications

log = logging.getLogger(__name__)


@dataclass
class CleanExport:
    """Where the cleaned applications went, and what could not be imputed."""
    table: DataFrame
    csv_path: str
    table_name: str
    replaced_table_name: str
    all_null_columns: list[str]


def clean_and_export(spark: SparkSession, root: str, csv_path: str, table_name: str,
                     replaced_table_name: str, fmt: str = "parquet",
                     relative_error: float = 1e-4) -> CleanExport:
    """Load, clean and export applications.

    Reads applications with the declared schema, drops exact repeats, fills missing
    categories with 'Unknown' and imputes numeric nulls with column medians (a
    sketch within `relative_error` ranks), then writes the cleaned rows three ways:
    CSV with a header (replacing earlier output), a new catalog table (failing if it
    exists) and a second catalog table replaced in the named format. Numeric
    columns with no value at all stay null and are reported.
    """
    raw = read_applications(spark, root)
    cleaned, model = clean_applications(raw, exact=False, relative_error=relative_error)
    missing = model.all_null_columns()
    if missing:
        log.warning("columns left all-null after cleaning: %s", ", ".join(missing))
    # The first catalog table is written from the plan; the other sinks read it back,
    # so the cleaning plan runs once.
    stored = create_table(cleaned, table_name)
    write_csv(stored, csv_path)
    publish_version(stored, replaced_table_name, scratch_path(spark, "cleaned_applications"), fmt)
    return CleanExport(stored, csv_path, table_name, replaced_table_name, missing)


def clean_export_applications(spark: SparkSession, root: str) -> DataFrame:
    """The load-clean-export job; returns the stored table.

    The CSV folder and the replaced table have fixed names per input folder, so each run
    replaces the one before. The new table gets a name of its own.
    """
    csv_path = f"{work_dir(spark)}/{store_name('cleaned_csv', root)}"
    result = clean_and_export(spark, root, csv_path, unique_table_name("cleaned_applications"),
                              store_name("cleaned_applications_latest", root))
    return result.table


def denial_rate_by_region_purpose(spark: SparkSession, root: str) -> DataFrame:
    """Denial rate and mean cleaned income per (region, loan_purpose) after cleaning.

    Only the three columns the report reads are cleaned, which gives the same values
    as cleaning every column and lets the scan read four columns.
    """
    raw = read_applications(spark, root)
    cleaned, _ = clean_applications(raw, exact=True, numeric_cols=["income"],
                                    category_cols=["region", "loan_purpose"])
    return (cleaned.groupBy("region", "loan_purpose")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count(F.when(F.col("status") == 1, True)).alias("denied"),
                 F.avg("income").alias("mean_income"))
            .select("region", "loan_purpose", "applications", "denied",
                    safe_div(F.col("denied"), F.col("applications")).alias("denial_rate"),
                    "mean_income"))


DENIAL_RATE_BY_REGION_PURPOSE_SQL = """
WITH d AS (SELECT DISTINCT * FROM applications),
m AS (SELECT quantile_disc(income, 0.5) AS med FROM d WHERE income IS NOT NULL)
SELECT coalesce(region, 'Unknown') AS region,
       coalesce(loan_purpose, 'Unknown') AS loan_purpose,
       count(*)::BIGINT AS applications,
       count(*) FILTER (WHERE status = 1)::BIGINT AS denied,
       (count(*) FILTER (WHERE status = 1))::DOUBLE / count(*) AS denial_rate,
       avg(coalesce(income::DOUBLE, m.med::DOUBLE)) AS mean_income
FROM d CROSS JOIN m
GROUP BY 1, 2
"""


def curated_applications(spark: SparkSession, root: str) -> DataFrame:
    """The table for analysis: one current row per application, every gap treated alike.

    Spellings of a category are unified, and null, blank and NaN all count as missing:
    categories get 'Unknown' and numbers the column's exact lower median. Each run replaces
    the table of the run before.
    """
    path = scratch_path(spark, "current_applications")
    current_applications(spark, root).write.parquet(path)
    current = spark.read.parquet(path)
    unified = unify_spellings(current, CATEGORY_COLUMNS, scratch_path(spark, "replaced_spellings"))
    curated = impute(unified, column_medians(current, NUMERIC_COLUMNS, exact=True), nan_missing=True)
    return publish_version(curated, store_name("curated_applications", root),
                           scratch_path(spark, "curated_applications"))


def _curated_sql() -> str:
    """Every category column joins its families' chosen spellings; numbers take medians."""
    trim = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    ctes = ["cur AS (SELECT * FROM applications QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)"]
    joins, cols = [], []
    for c in CATEGORY_COLUMNS:
        t = trim.format(c=c)
        ctes.append(f"k_{c} AS (SELECT lower(s) AS family, first(s ORDER BY n DESC, s) AS chosen FROM "
                    f"(SELECT {t} AS s, count(*) AS n FROM cur GROUP BY 1) WHERE s <> '' GROUP BY 1)")
        joins.append(f"LEFT JOIN k_{c} ON lower({trim.format(c='cur.' + c)}) = k_{c}.family")
        cols.append(f"coalesce(k_{c}.chosen, 'Unknown') AS {c}")
    for c in NUMERIC_COLUMNS:
        known = f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END"
        cols.append(f"coalesce({known}, (SELECT quantile_disc({known}, 0.5) FROM cur)) AS {c}")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT cur.* REPLACE ({', '.join(cols)}) FROM cur " + "\n".join(joins)


CURATED_APPLICATIONS_SQL = _curated_sql()


def denial_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of up to three category values with their denial rate, and what each adds to its parts."""
    curated = curated_applications(spark, root)
    return flag_patterns(curated.withColumn("is_denied", F.col("status") == 1), CATEGORY_COLUMNS, "is_denied")


DENIAL_PATTERNS_SQL = f"""
WITH curated AS ({CURATED_APPLICATIONS_SQL}),
r AS (SELECT row_number() OVER () AS row, status, [{", ".join(f"'{c}=' || {c}" for c in CATEGORY_COLUMNS)}] AS items FROM curated),
i AS (SELECT row, status, unnest(items) AS item, unnest(range(len(items))) AS place FROM r),
p AS (SELECT [item] AS parts, status FROM i
      UNION ALL SELECT [a.item, b.item], a.status FROM i a JOIN i b ON a.row = b.row AND a.place < b.place
      UNION ALL SELECT [a.item, b.item, c.item], a.status
      FROM i a JOIN i b ON a.row = b.row AND a.place < b.place JOIN i c ON b.row = c.row AND b.place < c.place),
g AS (SELECT parts, count(*) AS n, count(*) FILTER (WHERE status = 1) AS denied FROM p GROUP BY parts
      HAVING 100 * count(*) >= (SELECT count(*) FROM r)),
s AS (SELECT parts, denied / n AS rate FROM g UNION ALL SELECT []::VARCHAR[], count(*) FILTER (WHERE status = 1) / count(*) FROM r),
l AS (SELECT *, unnest(range(1, len(parts) + 1)) AS k FROM g)
SELECT array_to_string(l.parts, ' & ') AS pattern, len(l.parts)::INT AS columns_used, n::BIGINT AS applications,
       denied::BIGINT AS denied, denied / n AS denial_rate, denied / n - max(s.rate) AS gain
FROM l JOIN s ON s.parts = l.parts[1:k - 1] || l.parts[k + 1:] GROUP BY l.parts, n, denied
"""


# ---- single cleaning steps on the raw table ---------------------------------------------

def drop_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each fully identical application row (every column compared)."""
    from lendscope.operators.clean import drop_duplicates as distinct_rows
    return distinct_rows(read_applications(spark, root))


DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM applications"


def fill_categories(spark: SparkSession, root: str) -> DataFrame:
    """Raw applications with null in the 20 category columns replaced by 'Unknown'."""
    from lendscope.operators.clean import fill_categories as fill
    return fill(read_applications(spark, root), CATEGORY_COLUMNS)


FILL_CATEGORIES_SQL = ("SELECT * REPLACE (" + ", ".join(
    f"coalesce({c}, 'Unknown') AS {c}" for c in CATEGORY_COLUMNS) + ") FROM applications")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Raw applications with numeric nulls replaced by each column's exact lower median.

    Medians are learned over the raw rows' non-null, non-NaN values in one
    distributed job; the imputed columns become doubles and NaN stays NaN.
    """
    raw = read_applications(spark, root)
    return impute(raw, column_medians(raw, NUMERIC_COLUMNS, exact=True))


IMPUTE_MEDIAN_SQL = ("SELECT * REPLACE (" + ", ".join(
    f"coalesce({c}::DOUBLE, (SELECT quantile_disc({c}, 0.5) FROM applications "
    f"WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))::DOUBLE) AS {c}"
    for c in NUMERIC_COLUMNS) + ") FROM applications")
