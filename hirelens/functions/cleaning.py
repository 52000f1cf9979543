"""Cleaning of the nine raw snapshot columns into the typed applications relation.

All expressions are built-in Spark functions, so cleaning stays inside
whole-stage code generation and runs wherever the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw column names as stored in the tables (the export's hyphens as underscores).
RAW_COLUMNS = [
    "filename", "role", "company", "salary", "application_date",
    "interview_date", "end_date", "status", "source_url",
]

# Header names the note app's CSV export writes, in export order.
EXPORT_HEADERS = [
    "filename", "role", "company", "salary", "application-date",
    "interview-date", "end-date", "status", "source-url",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

CLEAN_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType(), True),
    T.StructField("role", T.StringType(), True),
    T.StructField("company", T.StringType(), True),
    T.StructField("salary", T.LongType(), True),
    T.StructField("application_date", T.DateType(), True),
    T.StructField("interview_date", T.DateType(), True),
    T.StructField("end_date", T.DateType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("source_url", T.StringType(), True),
])

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# The Unicode space separators (general category Zs): U+0020, U+00A0, U+1680,
# U+2000 to U+200A, U+202F, U+205F and U+3000. Tabs and line breaks are not
# among them and survive trimming.
SPACE_SEPARATORS = (
    "          "
    "      　"
)

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing Unicode space separators."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(SPACE_SEPARATORS))


def clean_status(col: Column | str) -> Column:
    """Lower-case, then trim; unknown and empty values are kept as they are."""
    c = F.col(col) if isinstance(col, str) else col
    return trim_spaces(F.lower(c))


def parse_iso_date(col: Column | str) -> Column:
    """DATE for trimmed ``yyyy-MM-dd`` text naming a real day, else NULL."""
    t = trim_spaces(col)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_salary(col: Column | str) -> Column:
    """BIGINT for trimmed text of an optional sign and digits within 64 bits."""
    t = trim_spaces(col)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def cleaned_columns(prefix: str = "") -> list[Column]:
    """The nine cleaning expressions over raw columns (optionally prefixed)."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return [
        trim_spaces(c("filename")).alias("filename"),
        trim_spaces(c("role")).alias("role"),
        trim_spaces(c("company")).alias("company"),
        parse_salary(c("salary")).alias("salary"),
        parse_iso_date(c("application_date")).alias("application_date"),
        parse_iso_date(c("interview_date")).alias("interview_date"),
        parse_iso_date(c("end_date")).alias("end_date"),
        clean_status(c("status")).alias("status"),
        c("source_url").alias("source_url"),
    ]


def normalize_applications(raw: DataFrame) -> DataFrame:
    """Clean, type and rename raw snapshot rows; one output row per input row.

    Columns bind by name, so their order in ``raw`` does not matter and extra
    columns are dropped; a missing column raises an analysis error.
    """
    return raw.select(*cleaned_columns())


def _sql_trim(col: str) -> str:
    return f"trim({col}, '{SPACE_SEPARATORS}')"


def _sql_date(col: str) -> str:
    t = _sql_trim(col)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(TRY_STRPTIME({t}, '%Y-%m-%d') AS DATE) END")


def cleaned_select_sql(source: str, extra: str = "") -> str:
    """DuckDB SELECT that cleans the raw columns of ``source`` (reference SQL)."""
    sal = _sql_trim("salary")
    return f"""SELECT {extra}
  {_sql_trim('filename')} AS filename,
  {_sql_trim('role')} AS role,
  {_sql_trim('company')} AS company,
  CASE WHEN regexp_full_match({sal}, '[+-]?[0-9]+') THEN TRY_CAST({sal} AS BIGINT) END AS salary,
  {_sql_date('application_date')} AS application_date,
  {_sql_date('interview_date')} AS interview_date,
  {_sql_date('end_date')} AS end_date,
  trim(lower(status), '{SPACE_SEPARATORS}') AS status,
  source_url
FROM {source}"""


# Reference SQL (DuckDB) of the cleaned snapshot.
NORMALIZE_APPLICATIONS_SQL = cleaned_select_sql("job_applications")
