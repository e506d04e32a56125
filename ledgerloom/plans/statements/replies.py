"""Validate and pivot the indicator vendor's replies. Three calls per code and quarter form one quarterly row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_day
from ledgerloom.functions.syntax import sql_literal_list
from ledgerloom.operators.joins import join_per_key_aggregate
from ledgerloom.operators.per_key import latest_per_key, aggregate_by_key
from ledgerloom.plans.statements.units import typed_columns
from ledgerloom.plans.statements.vendor_fields import (
    INDICATOR_CALLS,
    INDICATOR_COLUMNS,
    QUARTER_KEY,
)

CALL_KEY = [*QUARTER_KEY, "call_no"]
VALUE_KEY = [*QUARTER_KEY, "indicator"]
FETCH_ORDER = ["fetched_at", "fetch_id"]
IS_VALID = "error_code = 0 AND size(indicators) > 0 AND size(indicators) = size(vals)"
# A quarter key with more replies than this is skewed. Only the largest are tracked, to keep the broadcast small.
CROWDED_QUARTER_REPLIES = 10_000
MAX_SKEWED_QUARTERS = 10_000

_FETCH_STRUCT_SQL = "struct(fetched_at, fetch_id)"
_FETCH_STAMP_SQL = f"array({', '.join(f'max(IF(call_no = {call_no}, {_FETCH_STRUCT_SQL}, NULL))' for call_no in INDICATOR_CALLS)})"


def valid_replies(replies: DataFrame) -> DataFrame:
    """Return the successful, non-empty replies that have as many values as indicator names."""
    return replies.filter(IS_VALID)


def find_rejected_replies(replies: DataFrame) -> DataFrame:
    """Return the distinct invalid replies, with the rejection reason and whether the same call later succeeded."""
    reason_sql = """CASE
        WHEN error_code != 0 THEN 'vendor_error'
        WHEN (size(indicators) > 0 AND size(vals) > 0) IS NOT TRUE THEN 'empty'
        WHEN size(indicators) != size(vals) THEN 'length_mismatch' END"""
    rejected = (
        replies.selectExpr(*CALL_KEY, *FETCH_ORDER, f"{reason_sql} AS reason")
        .filter("reason IS NOT NULL")
        .distinct()
    )
    latest_valid_fetches = aggregate_by_key(
        valid_replies(replies), CALL_KEY, last_valid=f"max({_FETCH_STRUCT_SQL})"
    )
    return join_per_key_aggregate(rejected, latest_valid_fetches, CALL_KEY).selectExpr(
        "fetch_id",
        *CALL_KEY,
        "reason",
        f"coalesce(last_valid > {_FETCH_STRUCT_SQL}, false) AS recovered",
    )


def completed_quarters(replies: DataFrame) -> DataFrame:
    """Return the (code, report_date) pairs with a valid reply to every call, and the UTC date each became complete."""
    first_fetch_aggs = {
        f"call_{call_no}": f"min(IF(call_no = {call_no}, fetched_at, NULL))"
        for call_no in INDICATOR_CALLS
    }
    completed_at_sql = f"greatest({', '.join(first_fetch_aggs)})"
    return (
        aggregate_by_key(valid_replies(replies), QUARTER_KEY, **first_fetch_aggs)
        .dropna(subset=list(first_fetch_aggs))
        .selectExpr(*QUARTER_KEY, f"{utc_day(completed_at_sql)} AS completed_on")
    )


def build_quarterly_rows(
    replies: DataFrame, columns: Sequence[str] = INDICATOR_COLUMNS
) -> DataFrame:
    """Build one wide row per completed quarter from the latest valid reply to each call."""
    return pivot_call_values(extract_call_values(replies, columns), columns)


def extract_call_values(
    replies: DataFrame, columns: Sequence[str] = INDICATOR_COLUMNS
) -> DataFrame:
    """Extract each valid reply's values into ``texts`` in column order, to avoid shuffling the indicator names."""
    when_clauses = " ".join(
        f"WHEN {call_no} THEN {_indicator_values_sql(list(fields))}"
        for call_no, fields in _get_fields_by_call(columns).items()
    )
    return valid_replies(replies).selectExpr(
        *CALL_KEY, *FETCH_ORDER, f"CASE call_no {when_clauses} END AS texts"
    )


def pivot_call_values(
    call_values: DataFrame,
    columns: Sequence[str] = INDICATOR_COLUMNS,
    stamped: bool = False,
) -> DataFrame:
    """Pivot :func:`extract_call_values` output to wide rows, merging the three calls in one aggregation instead of two joins.

    ``stamped`` adds ``fetch_stamp``, which identifies the three source replies of each row.
    """
    fields_by_call = _get_fields_by_call(columns)
    stamp_agg = {"fetch_stamp": _FETCH_STAMP_SQL} if stamped else {}
    latest_aggs = {
        f"call_{call_no}": f"max_by(texts, IF(call_no = {call_no}, {_FETCH_STRUCT_SQL}, NULL))"
        for call_no in fields_by_call
    }
    # concat returns null if any call is missing.
    merged = aggregate_by_key(
        call_values, QUARTER_KEY, **latest_aggs, **stamp_agg
    ).selectExpr(*QUARTER_KEY, *stamp_agg, f"concat({', '.join(latest_aggs)}) AS texts")
    ordered_columns = [
        column for fields in fields_by_call.values() for column in fields.values()
    ]
    return typed_columns(
        merged.filter("texts IS NOT NULL"), ordered_columns
    ).selectExpr(*QUARTER_KEY, *columns, *stamp_agg)


def _get_fields_by_call(columns: Sequence[str]) -> dict[int, dict[str, str]]:
    return {
        call_no: {
            indicator: column
            for indicator, column in fields.items()
            if column in columns
        }
        for call_no, fields in INDICATOR_CALLS.items()
    }


def _indicator_values_sql(indicators: Sequence[str]) -> str:
    """Build SQL for a reply's values of ``indicators``, null where missing. Most replies are in order and skip the lookup."""
    names_sql = f"CAST(array({sql_literal_list(indicators)}) AS array<string>)"
    lookup_sql = f"transform({names_sql}, name -> get(vals, int(array_position(indicators, name)) - 1))"
    return f"IF(indicators = {names_sql}, vals, {lookup_sql})"


def get_latest_values(replies: DataFrame) -> DataFrame:
    """Return one row per code, quarter and indicator, with the raw value from the latest valid reply that contains it.

    Replies are repartitioned by quarter key before exploding duplicates their key and timestamp for every value. A
    skewed key would cause a straggler task, so its replies are instead exploded and partially aggregated map-side.
    """
    skewed_counts = aggregate_by_key(replies, QUARTER_KEY, n_replies="count(*)").filter(
        f"n_replies > {CROWDED_QUARTER_REPLIES}"
    )
    top_skewed = skewed_counts.orderBy(F.desc("n_replies"), *QUARTER_KEY).limit(
        MAX_SKEWED_QUARTERS
    )
    skewed_keys = F.broadcast(
        top_skewed.selectExpr("code AS crowded_code", "report_date AS crowded_date")
    )
    valid_rows = valid_replies(replies)
    join_condition = F.expr("code <=> crowded_code AND report_date <=> crowded_date")
    non_skewed_rows = valid_rows.join(
        skewed_keys, join_condition, "left_anti"
    ).repartition(*QUARTER_KEY)
    return _explode_latest_values(non_skewed_rows).union(
        _explode_latest_values(
            valid_rows.join(skewed_keys, join_condition, "left_semi")
        )
    )


def _explode_latest_values(valid_rows: DataFrame) -> DataFrame:
    indicator_values = valid_rows.selectExpr(
        *QUARTER_KEY,
        *FETCH_ORDER,
        "inline(arrays_zip(indicators, vals)) (indicator, raw_value)",
    )
    return latest_per_key(
        indicator_values.filter("indicator IS NOT NULL"), VALUE_KEY, FETCH_ORDER
    )
