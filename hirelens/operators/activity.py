"""Dated lifecycle events and the time series rolled up from them.

Every row gives zero to three events (submission, rejection, interview).
They are produced in one scan with ``inline`` over an array of three
structs, so the weekday, daily, weekly, monthly and timeline queries are all
roll-ups of the same event relation. Rolling windows run only after the
events are aggregated to one row per day (or per company and day), so an
unpartitioned window sees at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.cleaning import NORMALIZE_APPLICATIONS_SQL
from hirelens.functions.dates import iso_weekday, month_start, week_start, weekday_name
from hirelens.functions.predicates import count_where, is_interview, is_rejection, is_submitted

EVENT_TYPES = ["submission", "rejection", "interview"]


def lifecycle_events(apps: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Unpivot each application into dated submission, rejection and interview events.

    ``carry`` names columns of the application copied onto each of its events
    (for per-company roll-ups).
    """
    carry = carry or []
    events = F.array(
        F.struct(F.when(is_submitted(), F.col("application_date")).alias("event_date"),
                 F.lit("submission").alias("event_type")),
        F.struct(F.when(is_rejection(), F.col("end_date")).alias("event_date"),
                 F.lit("rejection").alias("event_type")),
        F.struct(F.when(is_interview(), F.col("interview_date")).alias("event_date"),
                 F.lit("interview").alias("event_type")),
    )
    return (apps.select(*carry, F.inline(events))
            .where(F.col("event_date").isNotNull()))


def _type_counts(types: list[str] | None = None) -> list:
    types = types or EVENT_TYPES
    names = {"submission": "submissions", "rejection": "rejections", "interview": "interviews"}
    return [count_where(F.col("event_type") == t).cast("long").alias(names[t]) for t in types]


def event_counts_by(apps: DataFrame, key, key_name: str, types: list[str] | None = None,
                    group_extra: list[str] | None = None) -> DataFrame:
    """Counts of each event type per bucket ``key`` of the event date."""
    ev = lifecycle_events(apps, carry=group_extra)
    if types is not None:
        ev = ev.where(F.col("event_type").isin(types))
    return ev.groupBy(*(group_extra or []), key.alias(key_name)).agg(*_type_counts(types))


def daily_event_counts(apps: DataFrame) -> DataFrame:
    """Submissions, rejections and interviews per day with at least one event."""
    return event_counts_by(apps, F.col("event_date"), "event_date")


def cumulative_timeline(apps: DataFrame) -> DataFrame:
    """Running totals of the three event types over every event date."""
    daily = daily_event_counts(apps)
    w = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "event_date",
        F.sum("submissions").over(w).cast("long").alias("cumulative_submissions"),
        F.sum("rejections").over(w).cast("long").alias("cumulative_rejections"),
        F.sum("interviews").over(w).cast("long").alias("cumulative_interviews"),
    )


def timeline_end_labels(apps: DataFrame) -> DataFrame:
    """The last point of the cumulative timeline: latest event date and each total.

    Computed as one global aggregate (no window, no sort); empty input gives
    no row.
    """
    ev = lifecycle_events(apps)
    return (ev.agg(F.max("event_date").alias("event_date"), *[
        c for c in _type_counts()])
        .where(F.col("event_date").isNotNull())
        .select("event_date",
                F.col("submissions").alias("cumulative_submissions"),
                F.col("rejections").alias("cumulative_rejections"),
                F.col("interviews").alias("cumulative_interviews")))


def _weekday_counts(apps: DataFrame, event_type: str) -> DataFrame:
    ev = lifecycle_events(apps).where(F.col("event_type") == event_type)
    return (ev.groupBy(iso_weekday("event_date").alias("sort_order"))
            .agg(F.count(F.lit(1)).alias("count"), F.min("event_date").alias("_any"))
            .select(weekday_name("_any").alias("weekday"), "count", "sort_order")
            .orderBy("sort_order"))


def rejections_by_weekday(apps: DataFrame) -> DataFrame:
    """Rejection events per ISO weekday of the end date."""
    return _weekday_counts(apps, "rejection")


def submissions_by_weekday(apps: DataFrame) -> DataFrame:
    """Submission events per ISO weekday of the application date."""
    return _weekday_counts(apps, "submission")


def weekday_activity(apps: DataFrame) -> DataFrame:
    """Submissions beside rejections per weekday, zero-filled, true ISO order."""
    ev = lifecycle_events(apps).where(F.col("event_type").isin("submission", "rejection"))
    return (ev.groupBy(iso_weekday("event_date").alias("sort_order"))
            .agg(*_type_counts(["submission", "rejection"]), F.min("event_date").alias("_any"))
            .select(weekday_name("_any").alias("weekday"), "submissions", "rejections", "sort_order")
            .orderBy("sort_order"))


def monthly_activity(apps: DataFrame) -> DataFrame:
    """Submissions by application month beside rejections by end month."""
    return (event_counts_by(apps, month_start("event_date"), "month", ["submission", "rejection"])
            .orderBy("month"))


def monthly_event_counts(apps: DataFrame) -> DataFrame:
    """All three event types per calendar month, interview-only months included."""
    return event_counts_by(apps, month_start("event_date"), "month").orderBy("month")


def weekly_activity(apps: DataFrame) -> DataFrame:
    """Events of each type per ISO week (starting Monday)."""
    return event_counts_by(apps, week_start("event_date"), "week_start").orderBy("week_start")


def rolling_28_day_submissions(apps: DataFrame) -> DataFrame:
    """Daily submissions with the trailing 28-day total (that day and 27 before)."""
    daily = event_counts_by(apps, F.col("event_date"), "event_date", ["submission"])
    day_no = F.unix_date("event_date").cast("long")
    w = Window.orderBy(day_no).rangeBetween(-27, 0)
    return daily.select("event_date", "submissions",
                        F.sum("submissions").over(w).cast("long").alias("trailing_28_days"))


def cumulative_timeline_by_company(apps: DataFrame) -> DataFrame:
    """Running totals of the three event types within each company.

    Events are first counted per (company, day); the running sums then run
    over at most one row per day per company.
    """
    daily = event_counts_by(apps, F.col("event_date"), "event_date", group_extra=["company"])
    w = (Window.partitionBy("company").orderBy("event_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "company", "event_date",
        F.sum("submissions").over(w).cast("long").alias("cumulative_submissions"),
        F.sum("rejections").over(w).cast("long").alias("cumulative_rejections"),
        F.sum("interviews").over(w).cast("long").alias("cumulative_interviews"),
    )


def application_bursts(apps: DataFrame, gap_days: int = 3) -> DataFrame:
    """Bursts of submission days separated by gaps longer than ``gap_days``.

    Works on one row per submission date, so the ordered window over dates is
    bounded by the number of calendar days, not by the number of rows.
    """
    daily = event_counts_by(apps, F.col("event_date"), "event_date", ["submission"])
    w = Window.orderBy("event_date")
    gap = F.datediff("event_date", F.lag("event_date").over(w))
    starts = daily.withColumn("_new", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0))
    runs = starts.withColumn("_burst", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("_burst").agg(
        F.min("event_date").alias("burst_start"), F.max("event_date").alias("burst_end"),
        F.count(F.lit(1)).alias("active_days"), F.sum("submissions").cast("long").alias("submissions"))
        .select("burst_start", "burst_end", "active_days", "submissions",
                (F.datediff("burst_end", "burst_start") + 1).cast("long").alias("days")))


def daily_open_backlog(apps: DataFrame, last_day: str = "2026-07-05") -> DataFrame:
    """Per calendar day up to ``last_day``: submitted rows still open, and submitted so far.

    Each submitted row that is ever open adds +1 on its application date and
    -1 on its end date (when the end is later); the counts are running sums of those per-day
    deltas over a gap-free calendar spine.
    """
    d = F.to_date(F.lit(last_day))
    closes_later = F.col("end_date") > F.col("application_date")
    opens_ever = F.col("end_date").isNull() | closes_later
    # Both deltas of a row come out of one scan; a row that never closes
    # later gives a NULL closing day, dropped below.
    row_deltas = F.array(
        F.struct(F.col("application_date").alias("day"), F.when(opens_ever, 1).otherwise(0).alias("d_open"),
                 F.lit(1).alias("d_sub")),
        F.struct(F.when(closes_later, F.col("end_date")).alias("day"), F.lit(-1).alias("d_open"),
                 F.lit(0).alias("d_sub")))
    deltas = (apps.where(is_submitted()).select(F.inline(row_deltas))
              .where(F.col("day").isNotNull() & (F.col("day") <= d))
              .groupBy("day").agg(F.sum("d_open").alias("d_open"), F.sum("d_sub").alias("d_sub")))
    # The first application date is the least day with a submission; a
    # closing day always follows its application date, so none comes earlier.
    # Reading both sums keeps this the same aggregate as the one joined below,
    # so adaptive execution reuses its shuffle instead of scanning again.
    first = deltas.agg(F.min(F.when((F.col("d_sub") > 0) & F.col("d_open").isNotNull(), F.col("day"))).alias("first"))
    spine = (first.where(F.col("first").isNotNull())
             .select(F.explode(F.sequence(F.col("first"), d)).alias("day")))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (spine.join(deltas, "day", "left")
            .select("day",
                    F.sum(F.coalesce("d_open", F.lit(0))).over(w).cast("long").alias("open_applications"),
                    F.sum(F.coalesce("d_sub", F.lit(0))).over(w).cast("long").alias("submitted_so_far")))


def application_cohorts(apps: DataFrame) -> DataFrame:
    """Outcome counts per monthly cohort of submissions (exact repeats once)."""
    st = F.col("status")
    sub = apps.dropDuplicates().where(is_submitted())
    return (sub.groupBy(month_start("application_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("submitted"),
        count_where(F.col("interview_date").isNotNull()).cast("long").alias("interviewed"),
        count_where(st == "rejected").cast("long").alias("rejected"),
        count_where(st == "ghosted").cast("long").alias("ghosted"),
        count_where(st == "offer").cast("long").alias("offers"))
        .withColumn("interview_rate", F.col("interviewed") / F.col("submitted")))


def stalled_applications(apps: DataFrame, as_of: str = "2026-07-05", min_days: int = 30) -> DataFrame:
    """Waiting applications with no end date, submitted more than ``min_days`` before ``as_of``."""
    days = F.datediff(F.to_date(F.lit(as_of)), F.col("application_date")).cast("long")
    return (apps.dropDuplicates()
            .where((F.col("status") == "waiting") & F.col("application_date").isNotNull()
                   & F.col("end_date").isNull() & (days > min_days))
            .select("filename", "company", "role", "application_date", days.alias("days_waiting")))


_APPS = f"apps AS ({NORMALIZE_APPLICATIONS_SQL})"

# Reference SQL (DuckDB) of daily_open_backlog with the default last day 2026-07-05.
DAILY_OPEN_BACKLOG_SQL = f"""WITH {_APPS},
s AS (SELECT application_date, end_date FROM apps WHERE status IS NOT NULL AND status <> 'open' AND application_date IS NOT NULL),
days AS (SELECT unnest(generate_series((SELECT min(application_date) FROM s), DATE '2026-07-05', INTERVAL 1 DAY))::DATE AS day
         WHERE (SELECT min(application_date) FROM s) <= DATE '2026-07-05')
SELECT day,
  (SELECT count(*) FROM s WHERE application_date <= day AND (end_date IS NULL OR end_date > day))::BIGINT AS open_applications,
  (SELECT count(*) FROM s WHERE application_date <= day)::BIGINT AS submitted_so_far
FROM days"""

# Reference SQL (DuckDB) of application_cohorts.
APPLICATION_COHORTS_SQL = f"""WITH {_APPS}, u AS (SELECT DISTINCT * FROM apps)
SELECT date_trunc('month', application_date)::DATE AS cohort_month, count(*)::BIGINT AS submitted,
  count(interview_date)::BIGINT AS interviewed, count(*) FILTER (WHERE status = 'rejected')::BIGINT AS rejected,
  count(*) FILTER (WHERE status = 'ghosted')::BIGINT AS ghosted, count(*) FILTER (WHERE status = 'offer')::BIGINT AS offers,
  count(interview_date) / count(*)::DOUBLE AS interview_rate
FROM u WHERE status IS NOT NULL AND status <> 'open' AND application_date IS NOT NULL GROUP BY 1"""

# Reference SQL (DuckDB) of stalled_applications with the defaults 2026-07-05 and 30 days.
STALLED_APPLICATIONS_SQL = f"""WITH {_APPS}, u AS (SELECT DISTINCT * FROM apps)
SELECT filename, company, role, application_date, (DATE '2026-07-05' - application_date)::BIGINT AS days_waiting
FROM u WHERE status = 'waiting' AND application_date IS NOT NULL AND end_date IS NULL
  AND DATE '2026-07-05' - application_date > 30"""
