"""Weeks in which the pace of submissions, rejections or interviews changed for good."""

from __future__ import annotations

from fractions import Fraction
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import week_start
from hirelens.operators.activity import lifecycle_events

# A further segment must save this many times the variance and the logarithm of the weeks.
PENALTY = 3
_SEGMENTS = "event_type string, start_week date, end_week date, weeks long, events long, events_per_week double"


def segments(weeks: list[int], events: list[int], penalty: float = PENALTY) -> list[tuple[int, int, int]]:
    """(first week, weeks, events) of the cheapest split of a series into steady segments.

    ``weeks`` are the numbers of the weeks that have ``events``, ascending; those
    between count 0. A segment costs the squared differences from its mean and a
    penalty that follows the noise, half the mean squared difference of
    neighbouring weeks. Of equally cheap splits, that with the longest last
    segment counts, then the longest before it.
    """
    # Runs of equal weeks. The squared differences are concave in a cut's place
    # inside a run, so the best cuts lie between runs.
    starts, values = [], []
    for week, count in zip(weeks, events):
        if starts and week > after and values[-1]:
            starts.append(after)
            values.append(0)
        if not starts or values[-1] != count:
            starts.append(week)
            values.append(count)
        after = week + 1
    bounds = [start - weeks[0] for start in starts] + [weeks[-1] + 1 - weeks[0]]
    n = bounds[-1]
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) if n > 1 else 0.0
    # Exact fractions, so that ties are ties. The sum of squares is the same for all splits.
    each = Fraction(penalty * noise * log(n))
    total = [0]
    for value, a, b in zip(values, bounds, bounds[1:]):
        total.append(total[-1] + value * (b - a))
    cost, came_from = [Fraction(0)], [0]
    for j in range(1, len(bounds)):
        least, i = min((cost[i] - Fraction((total[j] - total[i]) ** 2, bounds[j] - bounds[i]), i) for i in range(j))
        cost.append(least + each)
        came_from.append(i)
    found, j = [], len(bounds) - 1
    while j:
        i = came_from[j]
        found.append((weeks[0] + bounds[i], bounds[j] - bounds[i], total[j] - total[i]))
        j = i
    return found[::-1]


def _segment_series(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("week")
    monday = pd.Timestamp("1970-01-05").date()
    rows = []
    for first, weeks, events in segments(series["week"].tolist(), series["events"].tolist()):
        start = monday + pd.Timedelta(weeks=first).to_pytimedelta()
        end = start + pd.Timedelta(weeks=weeks - 1).to_pytimedelta()
        rows.append((series["event_type"].iloc[0], start, end, weeks, events, events / weeks))
    return pd.DataFrame(rows, columns=[field.split()[0] for field in _SEGMENTS.split(", ")])


def pace_changes(apps: DataFrame) -> DataFrame:
    """Segments of steady pace per event type, from its first to its last week with an event.

    Spark counts the events per week; the split of each series then works on one
    row per week. Columns: event_type, start_week, end_week, weeks, events, events_per_week.
    """
    # Weeks are numbered from Monday 5 January 1970.
    week = F.expr("CAST(floor(datediff(start, DATE '1970-01-05') / 7) AS BIGINT)")
    counts = lifecycle_events(apps).groupBy("event_type", week_start("event_date").alias("start")).agg(
        F.count("*").alias("events")).select("event_type", week.alias("week"), "events")
    return counts.groupBy("event_type").applyInPandas(_segment_series, _SEGMENTS)
