"""Parse the statement vendor's JSON documents. Each lists, per item, one value for every fiscal quarter it covers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.dates import fiscal_quarter_end
from ledgerloom.functions.documents import parse_strict_json
from ledgerloom.functions.numbers import parse_decimal
from ledgerloom.functions.securities import code_from_file_name
from ledgerloom.functions.syntax import sql_literal, sql_literal_list, map_lookup
from ledgerloom.operators.per_key import latest_per_key, aggregate_by_key
from ledgerloom.plans.statements.replies import FETCH_ORDER
from ledgerloom.plans.statements.units import typed_columns
from ledgerloom.plans.statements.vendor_fields import (
    PLACEHOLDERS,
    QUARTER_KEY,
    STATEMENT_COLUMNS,
    STATEMENT_ITEMS,
)
from ledgerloom.workspace import materialize

# The keys of the quarterly section that describe its columns rather than an item.
DATE_AXIS_KEY = "Fiscal Year"
HEADER_KEYS = (DATE_AXIS_KEY, "Preliminary")

_BODY_TYPE = "struct<financials struct<quarterly map<string, {item_type}>>>"
_IS_USABLE = f"size(quarterly) > {len(HEADER_KEYS)} AND map_contains_key(quarterly, {sql_literal(DATE_AXIS_KEY)})"
_MONTHS_SQL = f"quarterly[{sql_literal(DATE_AXIS_KEY)}]"
_TRIMMED_KEYS_SQL = "transform(map_keys(quarterly), key -> trim(key))"


def _parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each body's quarterly section into ``quarterly``, which is null if the section is missing.

    Nearly all bodies match the expected schema and are parsed once. The rest fall back to per-item parsing, so that
    a non-array item does not invalidate the whole document.
    """
    parsed_sql = parse_strict_json("body", _BODY_TYPE.format(item_type="array<string>"))
    fallback_sql = parse_strict_json("body", _BODY_TYPE.format(item_type="string"))
    parse_items_sql = "section -> transform_values(section, (key, item) -> from_json(item, 'array<string>'))"
    sections_sql = f"coalesce({parsed_sql}.financials.quarterly, transform({fallback_sql}.financials.quarterly, {parse_items_sql}))"
    # Exploding prevents Catalyst from duplicating the JSON parsing in downstream filters.
    return documents.selectExpr(
        *FETCH_ORDER,
        f"{code_from_file_name('file_name')} AS code",
        "body",
        f"explode_outer({sections_sql}) AS quarterly",
    )


def parse_valid_documents(documents: DataFrame) -> DataFrame:
    """Return the quarterly section of every document that is valid JSON and has a date axis and items."""
    return _parse_documents(documents).filter(_IS_USABLE).drop("body")


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest valid document for each code. An invalid document never supersedes a valid one."""
    return latest_per_key(parse_valid_documents(documents), ["code"], FETCH_ORDER)


def get_latest_required_items(documents: DataFrame) -> DataFrame:
    """Like :func:`get_latest_documents`, but prune to the date axis and the required items before the shuffle."""
    is_required_sql = f"(key, texts) -> key = {sql_literal(DATE_AXIS_KEY)} OR trim(key) IN ({sql_literal_list(STATEMENT_ITEMS)})"
    pruned_sql = f"map_filter(quarterly, {is_required_sql}) AS quarterly"
    return latest_per_key(
        parse_valid_documents(documents).selectExpr(*FETCH_ORDER, "code", pruned_sql),
        ["code"],
        FETCH_ORDER,
    )


def scan_documents(documents: DataFrame) -> DataFrame:
    """Report each document's status, item and quarter counts, and whether it is the latest valid one for its code."""
    status_sql = f"""CASE
        WHEN {_IS_USABLE} THEN 'usable'
        WHEN quarterly IS NOT NULL THEN 'no_items'
        WHEN {parse_strict_json("body", "string")} IS NOT NULL THEN 'no_quarterly'
        ELSE 'not_json' END"""
    items_sql = (
        f"array_except(map_keys(quarterly), array({sql_literal_list(HEADER_KEYS)}))"
    )
    document_stats = materialize(
        _parse_documents(documents).selectExpr(
            *FETCH_ORDER,
            "code",
            f"{status_sql} AS status",
            f"IF({_IS_USABLE}, size({items_sql}), NULL) AS item_count",
            f"IF({_IS_USABLE}, coalesce(array_size({_MONTHS_SQL}), 0), NULL) AS quarter_count",
        )
    )
    latest_fetches = aggregate_by_key(
        document_stats.filter("status = 'usable'"),
        ["code"],
        fetch_id="max_by(fetch_id, struct(fetched_at, fetch_id))",
    ).selectExpr("fetch_id", "true AS is_current")
    return document_stats.join(latest_fetches, "fetch_id", "left").selectExpr(
        "fetch_id",
        "code",
        "status",
        "item_count",
        "quarter_count",
        "coalesce(is_current, false) AS is_current",
    )


def pivot_statement_items(
    valid_documents: DataFrame,
    columns: Sequence[str] = STATEMENT_COLUMNS,
    source: Sequence[str] = ("fetch_id",),
) -> DataFrame:
    """Pivot statement items into one wide row per code and quarter, with the ``source`` columns of its document.

    All values in a row come from the latest document that covers the quarter, using its last entry for that quarter.
    Fiscal months map to the calendar quarter that contains them; items missing from a document become null.
    """
    item_by_column = {column: item for item, column in STATEMENT_ITEMS.items()}
    items_sql = f"CAST(array({sql_literal_list(item_by_column[column] for column in columns)}) AS array<string>)"
    quarterly_rows = (
        valid_documents.selectExpr("*", f"{_TRIMMED_KEYS_SQL} AS keys")
        .selectExpr(
            "code",
            *FETCH_ORDER,
            f"{_MONTHS_SQL} AS months",
            f"transform({items_sql}, item -> get(map_values(quarterly), int(array_position(keys, item)) - 1)) AS lists",
        )
        .selectExpr("code", *FETCH_ORDER, "lists", "posexplode(months) AS (pos, month)")
        .selectExpr(
            "code",
            f"{fiscal_quarter_end('month')} AS report_date",
            *FETCH_ORDER,
            "pos",
            "transform(lists, list -> get(list, pos)) AS texts",
        )
        .filter("report_date IS NOT NULL")
    )
    latest_rows = latest_per_key(quarterly_rows, QUARTER_KEY, [*FETCH_ORDER, "pos"])
    return typed_columns(latest_rows, columns).selectExpr(
        *QUARTER_KEY, *columns, *source
    )


def explode_item_values(valid_documents: DataFrame) -> DataFrame:
    """Return one row per item and position on the date axis, with the vendor's raw fiscal month and value."""
    return (
        valid_documents.selectExpr("code", "quarterly", f"{_MONTHS_SQL} AS months")
        .selectExpr("code", "months", "explode(quarterly) AS (key, texts)")
        .filter(f"key NOT IN ({sql_literal_list(HEADER_KEYS)})")
        .selectExpr("code", "key", "texts", "posexplode(months) AS (pos, fiscal_month)")
        .selectExpr(
            "code",
            "trim(key) AS item",
            "pos",
            "fiscal_month",
            "get(texts, pos) AS raw_value",
        )
    )


def find_missing_items(valid_documents: DataFrame) -> DataFrame:
    """Return the required items missing from each document, an early sign that the vendor renamed an item."""
    missing_items_sql = (
        f"array_except(array({sql_literal_list(STATEMENT_ITEMS)}), {_TRIMMED_KEYS_SQL})"
    )
    return valid_documents.selectExpr(
        "fetch_id", f"explode({missing_items_sql}) AS item", "code"
    ).selectExpr("*", f"{map_lookup('item', STATEMENT_ITEMS)} AS column_name")


def summarize_value_quality(item_values: DataFrame) -> DataFrame:
    """Count the missing, placeholder, numeric and rejected (unparseable) values for each item."""
    counts = aggregate_by_key(
        item_values.selectExpr(
            "item", "raw_value", f"{parse_decimal('raw_value')} AS number"
        ),
        ["item"],
        n_values="count(*)",
        n_missing="count_if(raw_value IS NULL)",
        n_placeholder=f"count_if(raw_value IN ({sql_literal_list(PLACEHOLDERS)}))",
        n_numeric="count(number)",
        n_zero="count_if(number = 0)",
    )
    return counts.selectExpr(
        "* EXCEPT (n_zero)",
        "n_values - n_missing - n_placeholder - n_numeric AS n_rejected",
        "n_zero",
    )
