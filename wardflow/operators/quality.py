"""Data-quality profiles computed as Spark aggregates.

Each profile is one aggregation pass over its input: all counters of a
table are expressions of a single ``agg``, so the scan happens once and
only one row per task crosses the shuffle. The one-row result is then
turned into one row per column with ``inline``.

Missing means SQL NULL. Empty or blank strings and the text ``'None'`` are
values. (Float columns can optionally count NaN as missing, as pandas
does; the hospital tables have none.)
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow import schemas
from wardflow.functions.exact import count_pct_1dp

PLACEHOLDER_CHARGE = Decimal("99999.99")


def _missing(df: DataFrame, name: str, nan_as_missing: bool) -> Column:
    column = F.col(name)
    dtype = df.schema[name].dataType
    if nan_as_missing and isinstance(dtype, (T.FloatType, T.DoubleType)):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def missing_counts(df: DataFrame, nan_as_missing: bool = False) -> DataFrame:
    """One row per column of ``df``: position, name, rows and missing count."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                    *[F.count_if(_missing(df, name, nan_as_missing)).alias(f"m{i}")
                      for i, name in enumerate(names)])
    entries = F.array(*[F.struct(F.lit(i + 1).alias("column_position"),
                                 F.lit(name).alias("column_name"),
                                 F.col(f"m{i}").alias("missing_count"))
                        for i, name in enumerate(names)])
    return counts.select("row_count", F.inline(entries))


def null_profile(df: DataFrame, nan_as_missing: bool = False) -> DataFrame:
    """Missing count and percentage for each column that has any, in column order.

    The percentage is ``100 * missing / rows`` rounded half away from zero to
    one place from the exact fraction. An empty input gives no rows.
    """
    return (missing_counts(df, nan_as_missing)
            .where(F.col("missing_count") > 0)
            .select(F.col("column_position").cast("int").alias("column_position"),
                    "column_name",
                    F.col("missing_count").cast("long").alias("missing_count"),
                    count_pct_1dp(F.col("missing_count"), F.col("row_count")).alias("missing_pct"))
            .orderBy("column_position"))


def table_null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, missing count and percentage for every column of one table."""
    return (missing_counts(df)
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("row_count").cast("long").alias("row_count"),
                    F.col("missing_count").cast("long").alias("missing_count"),
                    count_pct_1dp(F.col("missing_count"), F.col("row_count"))
                    .alias("missing_pct")))


def source_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`table_null_profile` of several tables, stacked."""
    profiles = [table_null_profile(df, name) for name, df in tables.items()]
    result = profiles[0]
    for profile in profiles[1:]:
        result = result.unionByName(profile)
    return result


def negative_count(df: DataFrame, column: str = "amount_charged") -> DataFrame:
    """Rows whose ``column`` is below zero; NULL when the column is absent."""
    if column not in df.columns:
        return df.sparkSession.range(1).select(
            F.lit(None).cast("long").alias("negative_charges"))
    return df.agg(F.count_if(F.col(column) < 0).cast("long").alias("negative_charges"))


def sentinel_count(billing: DataFrame, value: Decimal | str = PLACEHOLDER_CHARGE,
                   column: str = "amount_charged") -> DataFrame:
    """Rows whose ``column`` equals the placeholder ``value`` exactly, as decimals."""
    placeholder = F.lit(Decimal(str(value)))
    return billing.agg(F.count_if(F.col(column) == placeholder).cast("long")
                       .alias("sentinel_charges"))


def billing_defect_profile(billing: DataFrame,
                           placeholder: Decimal | str = PLACEHOLDER_CHARGE) -> DataFrame:
    """All billing defect counters in one pass; every count is 0 when nothing matches."""
    charged, by_patient, by_insurer = (F.col("amount_charged"), F.col("patient_paid"),
                                       F.col("insurance_paid"))
    overpaid = (charged.isNotNull() & by_patient.isNotNull() & by_insurer.isNotNull()
                & (by_patient + by_insurer > charged))
    counters = {
        "total_bills": F.lit(True),
        "null_charges": charged.isNull(),
        "null_patient_paid": by_patient.isNull(),
        "null_insurance_paid": by_insurer.isNull(),
        "null_patient_id": F.col("patient_id").isNull(),
        "null_bill_date": F.col("bill_date").isNull(),
        "negative_charges": charged < 0,
        "zero_charges": charged == 0,
        "sentinel_charges": charged == F.lit(Decimal(str(placeholder))),
        "overpaid_bills": overpaid,
    }
    return billing.agg(*[F.count_if(condition).cast("long").alias(name)
                         for name, condition in counters.items()])


def extract_contract_check(extract: DataFrame, patients: DataFrame,
                           required: list[str] | None = None) -> DataFrame:
    """One pass/fail row per check: each required column present, and one row per patient.

    Column checks read the schema; the row check compares two counts
    computed by Spark (the extract's rows and the patients table's rows).
    """
    spark = extract.sparkSession
    required = required or schemas.EXTRACT_COLUMNS
    present = set(extract.columns)
    column_checks = spark.createDataFrame(
        [(f"column:{name}", 1, 1 if name in present else 0) for name in required],
        "check_name string, expected bigint, actual bigint")
    counts = (patients.select(F.lit("expected").alias("side"))
              .unionByName(extract.select(F.lit("actual").alias("side")))
              .agg(F.count_if(F.col("side") == "expected").cast("long").alias("expected"),
                   F.count_if(F.col("side") == "actual").cast("long").alias("actual"))
              .select(F.lit("row_count").alias("check_name"), "expected", "actual"))
    return (column_checks.unionByName(counts)
            .withColumn("passed", F.col("expected") == F.col("actual")))


#: References between the tables: referring table and column, and the table whose first column is meant.
REFERENCES = [
    ("billing", "patient_id", "patients"), ("billing", "appointment_id", "appointments"),
    ("appointments", "patient_id", "patients"), ("appointments", "doctor_id", "doctors"),
    ("appointments", "department_id", "departments"), ("doctors", "department_id", "departments"),
]


def reference_integrity(tables: dict[str, DataFrame],
                        references: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Missing, dangling and resolved values of every reference between ``tables``.

    A referring column is counted per value first, so the join to the known ids
    has one row per value, however often a value occurs.
    """
    def check(table: str, column: str, target: str) -> DataFrame:
        values = tables[table].groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        known = tables[target].select(F.col(tables[target].columns[0]).alias("id")).distinct().withColumn("known", F.lit(True))
        absent, dangling = F.col("id").isNull(), F.col("id").isNotNull() & F.col("known").isNull()

        def rows(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

        return values.join(known, "id", "left").agg(
            rows(F.lit(True)).alias("row_count"), rows(absent).alias("missing"), rows(dangling).alias("dangling"),
            F.count_if(dangling).alias("dangling_ids"), rows(F.col("known")).alias("resolved")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(target).alias("target_table"), "*")

    return reduce(DataFrame.unionByName, [check(*reference) for reference in references or REFERENCES])


# -- the same results in portable SQL (DuckDB dialect), used by the tests --------

REFERENCE_INTEGRITY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{target}' AS target_table, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE {column} IS NULL) AS missing,
       COUNT(*) FILTER (WHERE {column} NOT IN (SELECT {target[:-1]}_id FROM {target})) AS dangling,
       COUNT(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT {target[:-1]}_id FROM {target})) AS dangling_ids,
       COUNT(*) FILTER (WHERE {column} IN (SELECT {target[:-1]}_id FROM {target})) AS resolved
FROM {table}""" for table, column, target in REFERENCES)

NEGATIVE_COUNT_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE amount_charged < 0) AS BIGINT) AS negative_charges FROM billing
"""

SENTINEL_COUNT_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE amount_charged = 99999.99) AS BIGINT) AS sentinel_charges
FROM billing
"""

BILLING_DEFECT_PROFILE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_bills,
       CAST(COUNT(*) FILTER (WHERE amount_charged IS NULL) AS BIGINT) AS null_charges,
       CAST(COUNT(*) FILTER (WHERE patient_paid IS NULL) AS BIGINT) AS null_patient_paid,
       CAST(COUNT(*) FILTER (WHERE insurance_paid IS NULL) AS BIGINT) AS null_insurance_paid,
       CAST(COUNT(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS null_patient_id,
       CAST(COUNT(*) FILTER (WHERE bill_date IS NULL) AS BIGINT) AS null_bill_date,
       CAST(COUNT(*) FILTER (WHERE amount_charged < 0) AS BIGINT) AS negative_charges,
       CAST(COUNT(*) FILTER (WHERE amount_charged = 0) AS BIGINT) AS zero_charges,
       CAST(COUNT(*) FILTER (WHERE amount_charged = 99999.99) AS BIGINT) AS sentinel_charges,
       CAST(COUNT(*) FILTER (WHERE amount_charged IS NOT NULL AND patient_paid IS NOT NULL
                     AND insurance_paid IS NOT NULL
                     AND patient_paid + insurance_paid > amount_charged) AS BIGINT)
           AS overpaid_bills
FROM billing
"""


def table_null_profile_sql(table: str, columns: list[str]) -> str:
    """Portable SQL computing :func:`table_null_profile` of one table."""
    parts = [f"""SELECT '{table}' AS table_name, '{c}' AS column_name,
       CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS missing_count,
       CAST(CAST((2000 * COUNT(*) FILTER (WHERE "{c}" IS NULL) + COUNT(*))
                 // (2 * COUNT(*)) AS DECIMAL(4,0))
            * 0.1 AS DECIMAL(4,1)) AS missing_pct
FROM {table}""" for c in columns]
    return "\nUNION ALL\n".join(parts)


SOURCE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    table_null_profile_sql(name, [f.name for f in schemas.TABLES[name].fields])
    for name in ("patients", "billing", "appointments"))


def _null_profile_sql() -> str:
    from wardflow.operators.extract import EXTRACT_SQL
    parts = [f"""SELECT {i + 1} AS column_position, '{c}' AS column_name,
       CAST(COUNT(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS missing_count,
       CAST(CAST((2000 * COUNT(*) FILTER (WHERE "{c}" IS NULL) + COUNT(*))
                 // (2 * COUNT(*)) AS DECIMAL(4,0))
            * 0.1 AS DECIMAL(4,1)) AS missing_pct
FROM extract""" for i, c in enumerate(schemas.EXTRACT_COLUMNS)]
    return (f"WITH extract AS ({EXTRACT_SQL.format(billing='billing')})\n"
            f"SELECT * FROM ({' UNION ALL '.join(parts)}) p\n"
            "WHERE missing_count > 0 ORDER BY column_position")


NULL_PROFILE_SQL = _null_profile_sql()


def duplicate_registrations(patients: DataFrame) -> DataFrame:
    """Second registrations of a person already on file.

    A patient is a repeat registration when a patient with a smaller id has
    exactly the same first name, last name, birth date and email (all four
    present; values compare exactly). One row per repeat registration with
    the id it repeats (the smallest id of the person) and how many
    registrations the person has. Identities are grouped first (partial
    aggregation), and only people with more than one registration are joined
    back to their rows.
    """
    identity = ["first_name", "last_name", "date_of_birth", "email"]
    present = patients.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
                             & F.col("date_of_birth").isNotNull() & F.col("email").isNotNull())
    people = (present.groupBy(*identity)
              .agg(F.min("patient_id").alias("first_registration_id"),
                   F.count(F.lit(1)).alias("registrations"))
              .where(F.col("registrations") > 1))
    return (present.select("patient_id", *identity).join(people, identity, "inner")
            .where(F.col("patient_id") != F.col("first_registration_id"))
            .select("patient_id", "first_registration_id", *identity, "registrations"))


DUPLICATE_REGISTRATIONS_SQL = """
SELECT patient_id, first_registration_id, first_name, last_name, date_of_birth, email,
       registrations
FROM (
    SELECT patient_id, first_name, last_name, date_of_birth, email,
           MIN(patient_id) OVER w AS first_registration_id, COUNT(*) OVER w AS registrations
    FROM patients
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND date_of_birth IS NOT NULL
      AND email IS NOT NULL
    WINDOW w AS (PARTITION BY first_name, last_name, date_of_birth, email)
) x
WHERE registrations > 1 AND patient_id <> first_registration_id
"""


def _contract_check_sql() -> str:
    from wardflow.operators.extract import EXTRACT_SQL
    columns = ", ".join(f"('{c}')" for c in schemas.EXTRACT_COLUMNS)
    return f"""
SELECT 'column:' || name AS check_name, CAST(1 AS BIGINT) AS expected,
       CAST(1 AS BIGINT) AS actual, true AS passed
FROM (VALUES {columns}) AS required(name)
UNION ALL
SELECT 'row_count', p.n, e.n, p.n = e.n
FROM (SELECT COUNT(*) AS n FROM patients) p,
     (SELECT COUNT(*) AS n FROM ({EXTRACT_SQL.format(billing="billing")}) x) e
"""


EXTRACT_CONTRACT_CHECK_SQL = _contract_check_sql()
