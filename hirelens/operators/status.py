"""Status shares and one-row campaign summaries.

Every operator here is one pass of partial (map-side) aggregation over the
cleaned rows, so a status or company holding a large share of rows costs no
more than any other; the only joins are against the five-row status domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.cleaning import NORMALIZE_APPLICATIONS_SQL
from hirelens.functions.dates import days_between
from hirelens.functions.predicates import KNOWN_STATUSES, count_where, is_submitted, is_submitted_any_date
from hirelens.functions.stats import share_tenths


def _known_status_counts(apps: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per group with a count column per known status (one aggregation)."""
    aggs = [count_where(F.col("status") == s).alias(s) for s in KNOWN_STATUSES]
    return apps.where(F.col("status").isin(KNOWN_STATUSES)).groupBy(*group_cols).agg(*aggs)


def _unpivot_shares(wide: DataFrame, group_cols: list[str]) -> DataFrame:
    """Turn per-status count columns into five ordered rows with shares."""
    total = sum((F.col(s) for s in KNOWN_STATUSES), F.lit(0))
    rows = F.array(*[
        F.struct(F.lit(s).alias("status"), F.lit(i + 1).alias("sort_order"), F.col(s).cast("long").alias("count"))
        for i, s in enumerate(KNOWN_STATUSES)
    ])
    return (wide.select(*group_cols, total.alias("_total"), F.inline(rows))
            .select(*group_cols, "status", "count", share_tenths("count", "_total").alias("percentage"), "sort_order"))


def status_overview(apps: DataFrame) -> DataFrame:
    """Count and share of each of the five known statuses, zero-filled, in lifecycle order.

    Unknown, empty and NULL statuses count nowhere, not even in the
    denominator; the share is NULL when no row has a known status.
    """
    aggs = [count_where(F.col("status") == s).alias(s) for s in KNOWN_STATUSES]
    wide = apps.agg(*aggs)
    return _unpivot_shares(wide, []).orderBy("sort_order").drop("sort_order")


def status_overview_by_company(apps: DataFrame) -> DataFrame:
    """Five status rows with shares per company that has a known-status row."""
    wide = _known_status_counts(apps, ["company"])
    return _unpivot_shares(wide, ["company"]).drop("sort_order")


def summary_stats(apps: DataFrame) -> DataFrame:
    """One row: first and latest application date over all rows and six status counts."""
    st = F.col("status")
    return apps.agg(
        F.min("application_date").alias("first_submission"),
        F.max("application_date").alias("latest_submission"),
        count_where(is_submitted_any_date()).cast("long").alias("total_submitted"),
        count_where(st == "rejected").cast("long").alias("total_rejected"),
        count_where(st == "ghosted").cast("long").alias("total_ghosted"),
        count_where(st == "interviewing").cast("long").alias("total_interviewing"),
        count_where(st == "waiting").cast("long").alias("total_waiting"),
        count_where(st == "open").cast("long").alias("total_open"),
    )


def kpis_from_summary(summary: DataFrame) -> DataFrame:
    """Add known-status total, campaign length and submissions per week to rows of ``summary_stats``."""
    total = (F.col("total_open") + F.col("total_waiting") + F.col("total_interviewing")
             + F.col("total_rejected") + F.col("total_ghosted"))
    duration = days_between("latest_submission", "first_submission")
    rate = F.when(duration > 0, F.col("total_submitted") / (duration / F.lit(7.0))).otherwise(F.lit(0.0))
    return summary.select(
        "*",
        total.cast("long").alias("total"),
        duration.alias("duration_days"),
        rate.cast("double").alias("submissions_per_week"),
    )


def campaign_kpis(apps: DataFrame) -> DataFrame:
    """Known-status total, campaign length in days and submissions per week."""
    return kpis_from_summary(summary_stats(apps)).select("total", "duration_days", "submissions_per_week")


# Labels of the nine KPI rows, in display order.
KPI_LABELS = ["Total", "First submission", "Latest submission", "Duration", "Submissions / week",
              "Waiting", "Interviewing", "Rejected", "Ghosted"]


def kpi_table(apps: DataFrame) -> DataFrame:
    """Nine ordered (metric, value) rows of the campaign, values as display text.

    The rate is printed with one decimal from its exact binary value, ties to
    even (Java's DecimalFormat, as ``format_number`` uses).
    """
    k = kpis_from_summary(summary_stats(apps))
    values = [
        F.col("total").cast("string"),
        F.date_format("first_submission", "yyyy-MM-dd"),
        F.date_format("latest_submission", "yyyy-MM-dd"),
        F.concat(F.col("duration_days").cast("string"), F.lit(" days")),
        F.expr("format_number(submissions_per_week, '0.0')"),
        F.col("total_waiting").cast("string"),
        F.col("total_interviewing").cast("string"),
        F.col("total_rejected").cast("string"),
        F.col("total_ghosted").cast("string"),
    ]
    rows = F.array(*[
        F.struct(F.lit(i + 1).cast("long").alias("sort_order"), F.lit(label).alias("metric"), v.alias("value"))
        for i, (label, v) in enumerate(zip(KPI_LABELS, values))
    ])
    return k.select(F.inline(rows)).orderBy("sort_order")


def company_summary_stats(apps: DataFrame) -> DataFrame:
    """Per company: rows, submissions, interviews, outcome counts and date range."""
    st = F.col("status")
    return apps.groupBy("company").agg(
        F.count(F.lit(1)).alias("applications"),
        count_where(is_submitted_any_date()).cast("long").alias("submitted"),
        count_where(F.col("interview_date").isNotNull()).cast("long").alias("interviews"),
        count_where(st == "rejected").cast("long").alias("rejected"),
        count_where(st == "ghosted").cast("long").alias("ghosted"),
        count_where(st == "open").cast("long").alias("open"),
        F.min("application_date").alias("first_application"),
        F.max("application_date").alias("last_application"),
    )


def interview_rate_by_company(apps: DataFrame) -> DataFrame:
    """Share of submitted applications that reached an interview, per company."""
    return (apps.where(is_submitted()).groupBy("company")
            .agg(F.count(F.lit(1)).alias("submitted"),
                 count_where(F.col("interview_date").isNotNull()).cast("long").alias("interviewed"))
            .withColumn("interview_rate", F.col("interviewed") / F.col("submitted")))


def funnel_conversion(apps: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Per value of ``key``, how far submissions got: answers, interviews and offers.

    Over submissions. responses: the employer answered (an interview date, a
    rejection or an offer). Rates divide by submissions, except
    interview_to_offer_rate, which divides offers after an interview by
    interviews and is NULL for a group that never interviewed. One
    partially aggregated group-by, so a very common key costs one row per
    task before the shuffle.
    """
    interviewed = F.col("interview_date").isNotNull()
    offer = F.col("status") == "offer"
    answered = interviewed | F.col("status").isin("rejected", "offer")
    counts = (apps.where(is_submitted()).groupBy(key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("submissions"),
        count_where(answered).cast("long").alias("responses"),
        count_where(interviewed).cast("long").alias("interviews"),
        count_where(offer).cast("long").alias("offers"),
        count_where(interviewed & offer).cast("long").alias("offers_after_interview")))
    n = F.col("submissions")
    return counts.select(
        key_name, "submissions", "responses", "interviews", "offers", "offers_after_interview",
        (F.col("responses") / n).alias("response_rate"),
        (F.col("interviews") / n).alias("interview_rate"),
        (F.col("offers") / n).alias("offer_rate"),
        F.when(F.col("interviews") > 0, F.col("offers_after_interview") / F.col("interviews"))
        .alias("interview_to_offer_rate"))


def company_funnel_conversion(apps: DataFrame) -> DataFrame:
    """Funnel conversion per company (rows without a company left out), for ranking employers."""
    return funnel_conversion(apps.where(F.col("company").isNotNull()), F.col("company"), "company")


def top_companies(apps: DataFrame, k: int = 20) -> DataFrame:
    """The k companies with the most submissions, ranked 1..k, ties by name.

    Counting aggregates partially before the shuffle; the ranking then runs
    over one row per company through a top-k sort (``orderBy().limit()``), so
    no task sees more than k rows per partition.
    """
    counts = (apps.where(is_submitted() & F.col("company").isNotNull())
              .groupBy("company").agg(F.count(F.lit(1)).alias("submissions")))
    top = counts.orderBy(F.desc("submissions"), F.asc("company")).limit(k)
    w = Window.orderBy(F.desc("submissions"), F.asc("company"))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "company", "submissions")


_APPS = f"apps AS ({NORMALIZE_APPLICATIONS_SQL})"

# Reference SQL (DuckDB) of summary_stats.
SUMMARY_STATS_SQL = f"""WITH {_APPS}
SELECT min(application_date) AS first_submission, max(application_date) AS latest_submission,
  count(*) FILTER (WHERE status IS NOT NULL AND status <> 'open')::BIGINT AS total_submitted,
  count(*) FILTER (WHERE status = 'rejected')::BIGINT AS total_rejected,
  count(*) FILTER (WHERE status = 'ghosted')::BIGINT AS total_ghosted,
  count(*) FILTER (WHERE status = 'interviewing')::BIGINT AS total_interviewing,
  count(*) FILTER (WHERE status = 'waiting')::BIGINT AS total_waiting,
  count(*) FILTER (WHERE status = 'open')::BIGINT AS total_open
FROM apps"""

# Reference SQL (DuckDB) of campaign_kpis.
CAMPAIGN_KPIS_SQL = f"""WITH s AS ({SUMMARY_STATS_SQL})
SELECT (total_open + total_waiting + total_interviewing + total_rejected + total_ghosted)::BIGINT AS total,
  (latest_submission - first_submission)::BIGINT AS duration_days,
  CASE WHEN (latest_submission - first_submission) > 0
       THEN total_submitted / ((latest_submission - first_submission) / 7.0::DOUBLE) ELSE 0.0 END::DOUBLE AS submissions_per_week
FROM s"""

# Reference SQL (DuckDB) of kpi_table.
KPI_TABLE_SQL = f"""WITH s AS ({SUMMARY_STATS_SQL}),
k AS (SELECT *, (total_open + total_waiting + total_interviewing + total_rejected + total_ghosted)::BIGINT AS total,
  (latest_submission - first_submission)::BIGINT AS d,
  CASE WHEN (latest_submission - first_submission) > 0
       THEN total_submitted / ((latest_submission - first_submission) / 7.0::DOUBLE) ELSE 0.0 END AS r FROM s)
SELECT * FROM (
  SELECT 1::BIGINT AS sort_order, 'Total' AS metric, CAST(total AS VARCHAR) AS value FROM k UNION ALL
  SELECT 2, 'First submission', strftime(first_submission, '%Y-%m-%d') FROM k UNION ALL
  SELECT 3, 'Latest submission', strftime(latest_submission, '%Y-%m-%d') FROM k UNION ALL
  SELECT 4, 'Duration', CAST(d AS VARCHAR) || ' days' FROM k UNION ALL
  SELECT 5, 'Submissions / week', printf('%.1f', r) FROM k UNION ALL
  SELECT 6, 'Waiting', CAST(total_waiting AS VARCHAR) FROM k UNION ALL
  SELECT 7, 'Interviewing', CAST(total_interviewing AS VARCHAR) FROM k UNION ALL
  SELECT 8, 'Rejected', CAST(total_rejected AS VARCHAR) FROM k UNION ALL
  SELECT 9, 'Ghosted', CAST(total_ghosted AS VARCHAR) FROM k) ORDER BY sort_order"""

# Reference SQL (DuckDB) of status_overview_by_company.
STATUS_OVERVIEW_BY_COMPANY_SQL = f"""WITH {_APPS},
domain(status) AS (VALUES ('open'),('waiting'),('interviewing'),('rejected'),('ghosted')),
comp AS (SELECT DISTINCT company FROM apps WHERE status IN ('open','waiting','interviewing','rejected','ghosted')),
cnt AS (SELECT company, status, count(*) AS n FROM apps WHERE status IN ('open','waiting','interviewing','rejected','ghosted') GROUP BY ALL),
grid AS (SELECT c.company, d.status, coalesce(n, 0) AS n FROM comp c CROSS JOIN domain d
         LEFT JOIN cnt ON cnt.company IS NOT DISTINCT FROM c.company AND cnt.status = d.status)
SELECT company, status, n::BIGINT AS count, round(100.0 * n / sum(n) OVER (PARTITION BY company), 1)::DOUBLE AS percentage FROM grid"""

# Reference SQL (DuckDB) of company_summary_stats.
COMPANY_SUMMARY_STATS_SQL = f"""WITH {_APPS}
SELECT company, count(*)::BIGINT AS applications,
  count(*) FILTER (WHERE status IS NOT NULL AND status <> 'open')::BIGINT AS submitted,
  count(interview_date)::BIGINT AS interviews,
  count(*) FILTER (WHERE status = 'rejected')::BIGINT AS rejected,
  count(*) FILTER (WHERE status = 'ghosted')::BIGINT AS ghosted,
  count(*) FILTER (WHERE status = 'open')::BIGINT AS open,
  min(application_date) AS first_application, max(application_date) AS last_application
FROM apps GROUP BY company"""

# Reference SQL (DuckDB) of interview_rate_by_company.
INTERVIEW_RATE_BY_COMPANY_SQL = f"""WITH {_APPS}
SELECT company, count(*)::BIGINT AS submitted, count(interview_date)::BIGINT AS interviewed,
  count(interview_date) / count(*)::DOUBLE AS interview_rate
FROM apps WHERE status IS NOT NULL AND status <> 'open' AND application_date IS NOT NULL GROUP BY company"""

# Reference SQL (DuckDB) of top_companies with the default k = 20.
TOP_COMPANIES_SQL = f"""WITH {_APPS},
c AS (SELECT company, count(*)::BIGINT AS submissions FROM apps
      WHERE status IS NOT NULL AND status <> 'open' AND application_date IS NOT NULL AND company IS NOT NULL GROUP BY company)
SELECT row_number() OVER (ORDER BY submissions DESC, company)::BIGINT AS rank, company, submissions
FROM c QUALIFY rank <= 20"""

def funnel_conversion_sql(source: str, key: str, extra_where: str = "") -> str:
    """Reference SQL (DuckDB) body of funnel_conversion over relation ``source`` grouped by ``key``."""
    return f"""c AS (SELECT {key}, count(*)::BIGINT AS submissions,
  count(*) FILTER (WHERE interview_date IS NOT NULL OR status IN ('rejected', 'offer'))::BIGINT AS responses,
  count(interview_date)::BIGINT AS interviews,
  count(*) FILTER (WHERE status = 'offer')::BIGINT AS offers,
  count(*) FILTER (WHERE status = 'offer' AND interview_date IS NOT NULL)::BIGINT AS offers_after_interview
  FROM {source} WHERE status IS NOT NULL AND status <> 'open' AND application_date IS NOT NULL {extra_where}
  GROUP BY {key})
SELECT *, responses / submissions::DOUBLE AS response_rate, interviews / submissions::DOUBLE AS interview_rate,
  offers / submissions::DOUBLE AS offer_rate,
  CASE WHEN interviews > 0 THEN offers_after_interview / interviews::DOUBLE END AS interview_to_offer_rate
FROM c"""


# Reference SQL (DuckDB) of company_funnel_conversion.
COMPANY_FUNNEL_CONVERSION_SQL = f"""WITH {_APPS},
{funnel_conversion_sql("apps", "company", "AND company IS NOT NULL")}"""
