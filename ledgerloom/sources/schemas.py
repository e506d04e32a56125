"""Explicit schemas for all input tables, avoiding the extra file scan of schema inference."""

MONTHS = range(1, 13)
MONTHLY_AMOUNTS = (
    *(f"spend_{month}" for month in MONTHS),
    *(f"payment_{month}" for month in MONTHS),
    *(f"os_{month}" for month in (0, *MONTHS)),
)
MONTHLY_FLAGS = tuple(f"delq{stage}_{month}" for stage in (1, 2, 3) for month in MONTHS)

# Messages also contain a binary thumbnail. No job needs it, so it is omitted from the schema and never read.
MESSAGE_LIST = """
    array<struct<from_id string, to_id string, msg_type int, content string, sent_epoch bigint, file_path string>>"""

SCHEMAS = {
    # The listed securities, one row per code.
    "stock": "code string, ipo_date date",
    # Manually maintained lists of codes, also used as the strategies' stock pools.
    "watch_lists": "list_id bigint, code string",
    # Disclosure dates of each statement and any correction to it, stored as strings.
    "disclosure_calendar": """
        code string, cb_type string, actual_disclosure_date string, supplementary_disclosure_date string,
        report_date date""",
    # The indicator vendor's responses, as parallel name and value arrays. Rows with the same fetch_id are duplicates.
    "indicator_vectors": """
        fetch_id bigint, code string, report_date date, call_no int, fetched_at timestamp, error_code int,
        indicators array<string>, vals array<string>""",
    # The statement vendor's JSON downloads. Each file name starts with the security code.
    "statement_docs": "fetch_id bigint, file_name string, fetched_at timestamp, body string",
    # Price file records: the unadjusted and adjusted close, and seven unadjusted fair values.
    "price_fair": """
        line_no bigint, code string, price_date string, price double, price_f double, f_factor double,
        bps_stock double, dividend_stock double, projected_fcf double, median_ps double, lynch_value double,
        graham_number double, epv double""",
    # Adjusted daily quotes. Rows with the same code and date are duplicates.
    "daily_bars": "code string, bar_date date, open_price double, close_price double, paused boolean",
    # Records from the bank's export, one per submitted loan.
    "loan_details": """
        line_no bigint, cust_id bigint, loan_type string, loan_term int, start_date string, end_date string,
        loan_amt double, undisbursed_amt double, business_type_code string, business_type_name string,
        credit_ind string, interest_rate double, repay_way int, pay_way int, interest_payment int, marriage int,
        marriage_interpret string, edu_level int, monthly_income double, job string, industry string, rural int,
        external_ind string, credit_level int, gender string, age int""",
    # One row per credit account; label 1 means it defaulted later. os is the outstanding balance at month end.
    "behaviour_accounts": ", ".join(
        ["account_id bigint", "label int", "loan_amount double"]
        + [f"{column} double" for column in MONTHLY_AMOUNTS]
        + [f"{column} int" for column in MONTHLY_FLAGS]
    ),
    # The event queue of all bot connections (ports). Rows with the same event_id are duplicates.
    "bot_events": f"""
        event_id bigint, received_at timestamp, port bigint, event_type bigint, pid int, request_id string,
        code int, error_text string, messages {MESSAGE_LIST},
        contacts array<struct<
            contact_id string, nickname string, remark string, sex int, owner_id string, member_count int,
            members array<struct<member_id string, nickname string>>>>,
        member_change struct<group_id string, joiners array<string>, leavers array<string>>""",
    # The commands that callers asked the bots to send. Callers may reuse a request_id.
    "bot_requests": """
        call_id bigint, request_id string, port bigint, sent_at timestamp, request_type bigint, target_id string,
        at_ids string, body string, file_path string, group_id string""",
    # Lookup table of event type names.
    "event_codes": "event_type bigint, event_name string",
}
