"""Parse raw text into keys, dates, numbers and documents. Invalid input yields null, not errors."""

from __future__ import annotations

ZIP_DIGITS = 5

_DIGITS_ONLY_PATTERN = r"\A[0-9]+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def normalize_zip(raw: str) -> str:
    """Trim and zero-pad a ZIP code. Longer codes are not truncated; non-digit input yields null."""
    trimmed = f"trim({raw})"
    padded = f"lpad({trimmed}, greatest(length({trimmed}), {ZIP_DIGITS}), '0')"
    return f"IF({trimmed} RLIKE r'{_DIGITS_ONLY_PATTERN}', {padded}, NULL)"


def extract_zip(text: str) -> str:
    """Extract the first sequence of five or more ASCII digits without truncating it."""
    return f"regexp_substr({text}, '[0-9]{{{ZIP_DIGITS},}}')"


def parse_iso_date(text: str) -> str:
    """Parse a valid YYYY-MM-DD date, ignoring leading and trailing spaces."""
    return f"IF(trim({text}) RLIKE r'{_ISO_DATE_PATTERN}', try_cast(trim({text}) AS DATE), NULL)"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({number}) < double('infinity'), {number}, NULL)"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal number. A plain cast would also accept '12d', 'NaN' and hex."""
    return f"IF(trim({text}) RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"
