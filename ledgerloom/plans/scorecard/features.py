"""Behavioural account features over 1, 3, 6 and 12-month lookback windows. Month 12 is the most recent.

Each account's history is a single row, so the features are column expressions that need no shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.numbers import round_half_up
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.operators.wide import wide_select
from ledgerloom.sources.schemas import MONTHLY_AMOUNTS, MONTHLY_FLAGS, MONTHS

LOOKBACK_MONTHS = (1, 3, 6, 12)
RATIO_DECIMALS = 9

HAS_CREDIT_LIMIT = "loan_amount > 0"
HAS_ALL_MONTHS = " AND ".join(
    f"{column} IS NOT NULL" for column in MONTHLY_AMOUNTS + MONTHLY_FLAGS
)


def _sum_sql(measure: str, months: Iterable[int]) -> str:
    return f"({' + '.join(f'{measure}_{month}' for month in months)})"


def _min_max_sql(function: str, exprs: Sequence[str]) -> str:
    return exprs[0] if len(exprs) == 1 else f"{function}({', '.join(exprs)})"


def _max_delinquency_sql(months: Sequence[int]) -> str:
    when_clauses = (
        f"WHEN {' OR '.join(f'delq{s}_{month} = 1' for month in months)} THEN {s}"
        for s in (3, 2, 1)
    )
    return f"CASE {' '.join(when_clauses)} ELSE 0 END"


def _payment_ratio_sql(months: Sequence[int]) -> str:
    """Build SQL for total payments divided by total opening balances. The ratio is 1 if nothing is owed."""
    balance_sql = _sum_sql("os", (month - 1 for month in months))
    return f"IF({balance_sql} > 0, {_sum_sql('payment', months)} / {balance_sql}, 1D)"


# Each builder takes the months of a lookback window and returns a SQL expression.
_COUNT_SQL_BUILDERS = {
    "max_delq": _max_delinquency_sql,
    "m0_freq": lambda months: _sum_sql("delq1", months),
    "m1_freq": lambda months: _sum_sql("delq2", months),
    "m2_freq": lambda months: _sum_sql("delq3", months),
    "increase_urate": lambda months: " + ".join(
        f"int(spend_{month} > spend_{month - 1})" for month in months[1:]
    ),
}
_RATIO_SQL_BUILDERS = {
    "max_urate": lambda months: f"{_min_max_sql('greatest', [f'spend_{month}' for month in months])} / loan_amount",
    "avg_urate": lambda months: f"{_sum_sql('spend', months)} / loan_amount / {len(months)}",
    "max_pay": lambda months: _min_max_sql(
        "greatest", [_payment_ratio_sql([month]) for month in months]
    ),
    "min_pay": lambda months: _min_max_sql(
        "least", [_payment_ratio_sql([month]) for month in months]
    ),
    "avg_pay": _payment_ratio_sql,
}


def _build_lookback_features(builders: dict) -> dict[str, str]:
    exprs = {
        f"{prefix}_{n}m": build(MONTHS[-n:])
        for prefix, build in builders.items()
        for n in LOOKBACK_MONTHS
    }
    # Skip empty expressions: a one-month window has no month-on-month increases to count.
    return {name: sql for name, sql in exprs.items() if sql}


COUNT_FEATURES = _build_lookback_features(_COUNT_SQL_BUILDERS)
# Round so that floating-point error cannot push a ratio that equals a cut point into the wrong bin.
RATIO_FEATURES = {
    name: round_half_up(sql, RATIO_DECIMALS)
    for name, sql in _build_lookback_features(_RATIO_SQL_BUILDERS).items()
}
FEATURES = (*COUNT_FEATURES, *RATIO_FEATURES)


def compute_account_features(
    accounts: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute features for eligible accounts: those with a credit limit and a complete history."""
    return derive_features(
        accounts.filter(f"{HAS_CREDIT_LIMIT} AND {HAS_ALL_MONTHS}"),
        ["account_id", "label"],
        features,
    )


def derive_features(
    accounts: DataFrame, passthrough_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols`` and the requested features. Accounts must have a non-zero credit limit."""
    definitions = COUNT_FEATURES | RATIO_FEATURES
    return wide_select(
        accounts,
        dict.fromkeys(passthrough_cols)
        | {name: definitions[name] for name in features},
    )


def filter_labelled(accounts: DataFrame) -> DataFrame:
    """Keep only accounts labelled good (0) or bad (1)."""
    return accounts.filter("label IN (0, 1)")


def build_monthly_panel(accounts: DataFrame) -> DataFrame:
    """Unpivot to one row per account and month, with trailing three-month features. Missing values stay null."""
    month_structs = ", ".join(
        f"struct(spend_{m} AS spend, payment_{m} AS payment, os_{m - 1} AS opening_balance, "
        f"{_max_delinquency_sql([m])} AS delq_stage, spend_{m} / IF({HAS_CREDIT_LIMIT}, loan_amount, NULL) AS urate)"
        for m in MONTHS
    )

    def trailing_exprs(field: str) -> list[str]:
        return [f"get(months, pos - {lag}).{field}" for lag in (2, 1, 0)]

    urate_sum, paid, owed = (
        f"({' + '.join(trailing_exprs(field))})"
        for field in ("urate", "payment", "opening_balance")
    )
    return (
        wide_select(
            accounts, {"account_id": "account_id", "months": f"array({month_structs})"}
        )
        # With a non-outer explode, Catalyst would add a non-empty filter and evaluate the array twice.
        .selectExpr("*", "posexplode_outer(months) AS (pos, month)").selectExpr(
            "account_id",
            "pos + 1 AS month_no",
            "month.*",
            f"IF(pos >= 2, greatest({', '.join(trailing_exprs('delq_stage'))}), NULL) AS max_delq_3m",
            f"{urate_sum} / 3 AS avg_urate_3m",
            f"CASE WHEN {owed} > 0 THEN {paid} / {owed} WHEN {paid} + {owed} IS NOT NULL THEN 1D END AS avg_pay_3m",
        )
    )


def pivot_statements_to_accounts(statements: DataFrame) -> DataFrame:
    """Pivot monthly statements (one row per account and ``month_no``) into one history row per account.

    The input must have ``label``, ``loan_amount``, ``spend``, ``payment``, ``os`` and ``delq1`` to ``delq3``. Month 0
    only supplies the first opening balance. Columns for missing months are null.
    """
    name_parts = {
        column: column.rpartition("_") for column in MONTHLY_AMOUNTS + MONTHLY_FLAGS
    }
    pivot_aggs = {
        column: f"max(IF(month_no = {month}, {measure}, NULL))"
        for column, (measure, _, month) in name_parts.items()
    }
    latest_aggs = {
        column: f"max_by({column}, month_no)" for column in ("label", "loan_amount")
    }
    return aggregate_by_key(statements, ["account_id"], **latest_aggs, **pivot_aggs)
