"""Numeric expressions that return null instead of NaN, infinity or an error."""

DECIMAL_PATTERN = r"\A *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def parse_decimal(text: str) -> str:
    """Parse a decimal number with optional sign, exponent and surrounding spaces. Any other input returns null.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal.
    """
    return f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN {finite_or_null(f'try_cast({text} AS double)')} END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null if the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def relative_change(value: str, base: str) -> str:
    """Return ``(value - base) / base``, or null if ``base`` is zero."""
    return safe_divide(f"{value} - {base}", base)


def percent_to_fraction(value: str) -> str:
    """Convert a percentage to a fraction, e.g. 12.5 to 0.125."""
    return f"({value} / 100)"


def millions_to_units(value: str) -> str:
    """Convert an amount in millions to units. Vendors use 0 for "not reported", so 0 becomes null."""
    return finite_or_null(f"nullif({value}, 0) * 1e6")


def round_half_up(value: str, decimals: int) -> str:
    """Round to ``decimals`` places, with ties rounded away from zero.

    Spark's ``round`` converts every double to a decimal string first, so it is used only for large values. Other values
    are scaled by a factor inflated by two ULPs (units in the last place), so that a decimal tie whose floating-point
    representation is slightly too small still rounds up.
    """
    scale = 10.0**decimals
    rounded = f"rint(({value}) * {scale * (1 + 2.0**-51)!r}D) / {scale!r}D"
    return (
        f"IF(abs({value}) < {1e11 / scale!r}D, {rounded}, round({value}, {decimals}))"
    )


def deterministic_uniform(key: str, seed: int) -> str:
    """Hash ``key`` and ``seed`` to a pseudorandom number in [0, 1), so task retries produce the same value."""
    return f"(shiftrightunsigned(xxhash64({key}, {seed}), 11) / {2.0**53!r}D)"
