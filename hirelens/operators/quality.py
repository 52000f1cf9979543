"""Row-level validation of the raw snapshot: quarantine and a scorecard.

Every rule except ``repeated_row`` is a per-row expression. Repeats are found
by counting equal rows (partial aggregation); only rows that occur more than
once are joined back, on the nine values with null-safe keys, so that side is
small where repeats are few. The scorecard needs no join: it applies the rules
to each distinct row and adds up the rows behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.cleaning import RAW_COLUMNS, cleaned_columns, parse_iso_date, parse_salary, trim_spaces
from hirelens.functions.predicates import STAGES
from hirelens.functions.stats import share_tenths

# Rule names, as reported in ``issues`` and the scorecard.
RULES = [
    "bad_application_date", "bad_end_date", "bad_interview_date", "bad_salary",
    "end_before_application", "missing_application_date", "repeated_row", "unknown_status",
]


def _given(col: str) -> Column:
    """Raw value is neither NULL nor empty nor only spaces."""
    return F.col(col).isNotNull() & (trim_spaces(col) != "")


def row_issues(repeated: Column) -> Column:
    """Sorted names of the rules that a raw row breaks, given whether it occurs more than once."""
    status = trim_spaces(F.lower("status"))
    app = parse_iso_date("application_date")
    end = parse_iso_date("end_date")
    checks = {
        "unknown_status": status.isNull() | ~status.isin(STAGES),
        "bad_application_date": _given("application_date") & app.isNull(),
        "bad_interview_date": _given("interview_date") & parse_iso_date("interview_date").isNull(),
        "bad_end_date": _given("end_date") & end.isNull(),
        "bad_salary": _given("salary") & parse_salary("salary").isNull(),
        "end_before_application": app.isNotNull() & end.isNotNull() & (end < app),
        "missing_application_date": status.isNotNull() & (status != "open") & app.isNull(),
        "repeated_row": repeated,
    }
    return F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in sorted(checks)]))


def _counted_rows(raw: DataFrame) -> DataFrame:
    """Each distinct raw row with its number of copies."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def with_issues(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``issues``: sorted names of the rules each row breaks."""
    repeated = _counted_rows(raw).where(F.col("_copies") > 1).select(
        *[F.col(c).alias(f"_{c}") for c in RAW_COLUMNS], F.lit(True).alias("_repeated"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RAW_COLUMNS]
    joined = raw.select(*RAW_COLUMNS).join(repeated, same, "left")
    return joined.select(*RAW_COLUMNS, row_issues(F.col("_repeated").isNotNull()).alias("issues"))


def snapshot_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows breaking at least one rule, with their sorted rule names."""
    return with_issues(raw).where(F.size("issues") > 0)


def clean_passing_rows(raw: DataFrame) -> DataFrame:
    """Rows breaking no rule, cleaned as the applications relation."""
    return with_issues(raw).where(F.size("issues") == 0).select(*cleaned_columns())


def data_quality_summary(raw: DataFrame) -> DataFrame:
    """Rows failing each rule and their share of all raw rows (all eight rules)."""
    copies = F.col("_copies")
    flagged = _counted_rows(raw).select(copies, row_issues(copies > 1).alias("issues"))
    counts = flagged.agg(F.coalesce(F.sum(copies), F.lit(0)).alias("_total"), *[
        F.coalesce(F.sum(F.when(F.array_contains("issues", r), copies)), F.lit(0)).alias(r) for r in RULES])
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows_failing")) for r in RULES])
    return (counts.select("_total", F.inline(rows))
            .select("rule", "rows_failing",
                    F.coalesce(share_tenths("rows_failing", "_total"), F.lit(0.0)).alias("share_pct")))


def _issues_sql() -> str:
    from hirelens.functions.cleaning import SPACE_SEPARATORS, _sql_date

    zs = SPACE_SEPARATORS

    def given(c):
        return f"({c} IS NOT NULL AND trim({c}, '{zs}') <> '')"

    status = f"trim(lower(status), '{zs}')"
    app, end = _sql_date("application_date"), _sql_date("end_date")
    sal = f"trim(salary, '{zs}')"
    checks = {
        "bad_application_date": f"{given('application_date')} AND ({app}) IS NULL",
        "bad_end_date": f"{given('end_date')} AND ({end}) IS NULL",
        "bad_interview_date": f"{given('interview_date')} AND ({_sql_date('interview_date')}) IS NULL",
        "bad_salary": f"{given('salary')} AND (CASE WHEN regexp_full_match({sal}, '[+-]?[0-9]+') THEN TRY_CAST({sal} AS BIGINT) END) IS NULL",
        "end_before_application": f"({app}) IS NOT NULL AND ({end}) IS NOT NULL AND ({end}) < ({app})",
        "missing_application_date": f"{status} IS NOT NULL AND {status} <> 'open' AND ({app}) IS NULL",
        "repeated_row": "copies > 1",
        "unknown_status": f"{status} IS NULL OR {status} NOT IN ({', '.join(repr(s) for s in STAGES)})",
    }
    items = ", ".join(f"CASE WHEN {checks[r]} THEN '{r}' END" for r in RULES)
    cols = ", ".join(RAW_COLUMNS)
    return f"""WITH c AS (SELECT {cols}, count(*) OVER (PARTITION BY {cols}) AS copies FROM job_applications),
i AS (SELECT {cols}, list_filter([{items}], lambda x: x IS NOT NULL) AS issues FROM c)"""


# Reference SQL (DuckDB) of snapshot_quarantine.
SNAPSHOT_QUARANTINE_SQL = _issues_sql() + f" SELECT {', '.join(RAW_COLUMNS)}, issues FROM i WHERE len(issues) > 0"

# Reference SQL (DuckDB) of data_quality_summary.
DATA_QUALITY_SUMMARY_SQL = _issues_sql() + ", r(rule) AS (VALUES " + ", ".join(f"('{r}')" for r in RULES) + """)
SELECT rule, (SELECT count(*) FROM i WHERE list_contains(issues, rule))::BIGINT AS rows_failing,
  CASE WHEN (SELECT count(*) FROM i) > 0
       THEN round(100.0 * (SELECT count(*) FROM i WHERE list_contains(issues, rule)) / (SELECT count(*) FROM i), 1)
       ELSE 0 END::DOUBLE AS share_pct FROM r"""
