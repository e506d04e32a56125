"""As-of joins that enrich each row with the values effective on its date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.syntax import quoted

BUCKET_DAYS = 32
# Above this many bucketed periods, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_PERIODS = 200_000


def as_of_join(
    rows: DataFrame, periods: DataFrame, day: str, bucket_days: int = BUCKET_DAYS
) -> DataFrame:
    """Add the value columns of ``periods`` as of each row's ``day``. Rows before the first period get nulls.

    A period runs from its ``after`` date (exclusive, or unbounded if null) to the next period's date (inclusive).
    Identical periods are deduplicated, and conflicting periods with the same date raise ``ValueError``.

    A plain range join would compare every row with every period. Instead, each period is exploded into the date
    buckets it overlaps and equi-joined to the rows on that bucket. Dates are clamped so that each unbounded end
    of the date range maps to a single bucket.
    """
    periods = periods.distinct()
    min_day, max_day, n_periods, n_dates = periods.selectExpr(
        "coalesce(unix_date(min(after)), 0)",
        "coalesce(unix_date(max(after)), 0) + 1",
        "count(*)",
        "count(DISTINCT struct(after))",
    ).first()
    if n_dates < n_periods:
        raise ValueError("Two different periods begin after the same date")

    def bucket_sql(date: str, default_day: int) -> str:
        return f"(least(greatest(coalesce(unix_date({date}), {default_day}), {min_day}), {max_day}) - {min_day}) div {bucket_days}"

    # The unpartitioned window stays small because there is at most one period per date.
    intervals = periods.selectExpr(
        "* EXCEPT (after)",
        "after AS _after",
        "lead(after) OVER (ORDER BY after) AS _through",
    )
    bucket_range = (
        f"sequence({bucket_sql('_after', min_day)}, {bucket_sql('_through', max_day)})"
    )
    bucketed = intervals.selectExpr("*", f"explode({bucket_range}) AS _bucket")
    if 2 * n_periods + (max_day - min_day) // bucket_days <= MAX_BROADCAST_PERIODS:
        bucketed = F.broadcast(bucketed)
    day = quoted(day)
    in_period = f"{day} IS NOT NULL AND (_after IS NULL OR {day} > _after) AND (_through IS NULL OR {day} <= _through)"
    joined = rows.join(
        bucketed,
        F.expr(f"{bucket_sql(day, min_day)} = _bucket AND {in_period}"),
        "left",
    )
    return joined.drop("_after", "_through", "_bucket")
