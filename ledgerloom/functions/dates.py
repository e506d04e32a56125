"""Date and timestamp expressions, all independent of the session time zone."""

MAX_EPOCH_SECONDS = 253_402_300_799


def parse_iso_date(text: str) -> str:
    """Parse a valid date in strict YYYY-MM-DD format. Any other input returns null."""
    return rf"CASE WHEN {text} RLIKE r'\A(?!0000)\d\d\d\d-\d\d-\d\d\z' THEN try_cast({text} AS date) END"


def fiscal_quarter_end(text: str) -> str:
    """Return the last day of the calendar quarter containing the month YYYY-MM, or null for any other input."""
    year = f"try_cast(left({text}, 4) AS int)"
    quarter_end_month = f"int((try_cast(right({text}, 2) AS int) + 2) div 3 * 3)"
    is_valid_month = rf"{text} RLIKE r'\A(?!0000)\d\d\d\d-(0[1-9]|1[0-2])\z'"
    return f"CASE WHEN {is_valid_month} THEN last_day(make_date({year}, {quarter_end_month}, 1)) END"


def report_period(report_date: str) -> str:
    """Format a report date as month and day, such as ``0331``."""
    return f"date_format({report_date}, 'MMdd')"


def disclosable_report_dates(as_of_date: str) -> str:
    """Return the four report dates that can be disclosed on ``as_of_date``: last year-end and this year's Q1 to Q3."""
    year = f"year({as_of_date})"
    return (
        f"array(make_date({year} - 1, 12, 31), make_date({year}, 3, 31), "
        f"make_date({year}, 6, 30), make_date({year}, 9, 30))"
    )


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def from_epoch_seconds(seconds: str) -> str:
    """Convert Unix epoch seconds to a timestamp. Values outside the years 1970 to 9999 return null."""
    return f"timestamp_seconds(CASE WHEN {seconds} BETWEEN 0 AND {MAX_EPOCH_SECONDS} THEN {seconds} END)"


def milliseconds_between(start: str, end: str) -> str:
    """Return the whole milliseconds elapsed from timestamp ``start`` to the later timestamp ``end``."""
    return f"((unix_micros({end}) - unix_micros({start})) div 1000)"
