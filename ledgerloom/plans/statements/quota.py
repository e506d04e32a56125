"""Schedule backlog fetches under the indicator vendor's daily quota. Each report period has its own queue."""

import heapq
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.syntax import sql_literal
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.operators.running import scan_slices, slice_by_range
from ledgerloom.plans.statements.vendor_fields import QUARTER_KEY

DAILY_QUOTA = 200

_ARRIVAL_KEY = ["period", "due_date"]
_ENTRY_KEY = ["due_date", "code", "report_date", "period"]


def build_fetch_schedule(entries: DataFrame, quota: int = DAILY_QUOTA) -> DataFrame:
    """Assign each entry a fetch date and slot in FIFO order, assuming every fetch succeeds.

    Slots are numbered consecutively, ``quota`` per day. An entry's slot is its queue position plus the number of
    earlier unused slots, which is a running maximum over the due dates. This avoids a day-by-day loop, and entries
    are numbered in parallel even when they are skewed toward a single deadline date.
    """
    sliced_entries = slice_by_range(
        entries.select(_ENTRY_KEY), _ARRIVAL_KEY, QUARTER_KEY
    )
    window_sql = "OVER (PARTITION BY period ORDER BY due_date)"
    daily_offsets = (
        aggregate_by_key(sliced_entries, _ARRIVAL_KEY, arrivals="count(*)")
        .selectExpr(*_ARRIVAL_KEY, f"sum(arrivals) {window_sql} - arrivals AS ahead")
        .selectExpr(
            *_ARRIVAL_KEY,
            f"ahead + max(unix_date(due_date) * {quota}L - ahead) {window_sql} AS first_slot",
        )
    )
    # ``daily_offsets`` has at most one row per period and calendar day, so it is safe to broadcast.
    return (
        scan_slices(sliced_entries, _ARRIVAL_KEY, QUARTER_KEY, place=("sum", "1"))
        .join(F.broadcast(daily_offsets), _ARRIVAL_KEY)
        .selectExpr(
            *_ENTRY_KEY,
            f"first_slot + place - 1 - unix_date(due_date) * {quota}L AS slots_waited",
        )
        .selectExpr(
            *_ENTRY_KEY,
            f"due_date + int(slots_waited div {quota}) AS served_date",
            f"int(slots_waited % {quota}) + 1 AS slot",
            f"int(slots_waited div {quota}) AS wait_days",
        )
    )


def simulate_retries(
    entries: DataFrame,
    completed_quarters: DataFrame,
    today: date,
    quota: int = DAILY_QUOTA,
) -> DataFrame:
    """Return each entry's attempt count through ``today`` and its load date, assuming a failed entry keeps its slot.

    An attempt succeeds on or after the quarter's ``completed_on`` date. Failures only delay the queue, so entries that
    :func:`build_fetch_schedule` schedules after ``today`` are never attempted. This limits the sequential step to at
    most ``quota`` entries per period and day, regardless of backlog size.
    """
    schedule = build_fetch_schedule(entries, quota)
    cutoff_day = (today - date(1970, 1, 1)).days

    def simulate_queue(queue: pd.DataFrame) -> pd.DataFrame:
        queue = queue.sort_values(["served_day", "slot"])
        ready_days = queue["ready_day"].fillna(cutoff_day + 1).astype(int)
        slot_available_days = [int(queue["due_day"].min())] * min(quota, len(queue))
        first_attempt_days, last_attempt_days = [], []
        for due_day, ready_day in zip(queue["due_day"].tolist(), ready_days.tolist()):
            first_attempt_days.append(max(due_day, slot_available_days[0]))
            last_attempt_days.append(max(first_attempt_days[-1], ready_day))
            heapq.heapreplace(slot_available_days, last_attempt_days[-1] + 1)
        return queue[_ENTRY_KEY].assign(
            first_try=first_attempt_days, last_try=last_attempt_days
        )

    eligible_entries = (
        schedule.where(f"served_date <= {sql_literal(today)}")
        .join(completed_quarters, QUARTER_KEY, "left")
        .selectExpr(
            *_ENTRY_KEY,
            "slot",
            "unix_date(served_date) AS served_day",
            "unix_date(due_date) AS due_day",
            "unix_date(completed_on) AS ready_day",
        )
    )
    attempts_schema = "due_date date, code string, report_date date, period string, first_try int, last_try int"
    simulated_entries = (
        eligible_entries.groupBy("period")
        .applyInPandas(simulate_queue, attempts_schema)
        .selectExpr(
            *_ENTRY_KEY,
            f"greatest(least(last_try, {cutoff_day}) - first_try + 1, 0) AS attempts",
            f"IF(last_try <= {cutoff_day}, date_from_unix_date(last_try), NULL) AS loaded_date",
        )
    )
    unattempted_entries = schedule.where(
        f"served_date > {sql_literal(today)}"
    ).selectExpr(*_ENTRY_KEY, "0 AS attempts")
    return simulated_entries.unionByName(unattempted_entries, allowMissingColumns=True)
