"""Helpers for security codes in ``NNNNNN.EX`` format: six digits, a dot and the exchange."""


def vendor_symbol(code: str) -> str:
    """Convert a code to the statement vendor's symbol format, e.g. ``004711.SZ`` to ``SZSE:004711``."""
    return f"concat(right({code}, 2), 'SE:', left({code}, 6))"


def code_from_file_name(file_name: str) -> str:
    """Extract the security code from the start of a landed file's name."""
    return f"left({file_name}, 9)"
