"""Parse raw string columns, passed by name, into typed values. Missing and invalid values become null.

Values are validated against a pattern before casting. Results are therefore independent of ANSI
mode and the session time zone, and values that Spark's lenient casts would accept (`NaN`, `1.5d`,
a bare time of day interpreted as today) are rejected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY = "decimal(18,2)"

_INTEGER = r"[+-]?\d++(?:\.\d*+)?"
_REAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_STANDARD_MONEY = r"[$]-?\d++\.\d\d"
_STANDARD_TIME = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_ZONED_TIME = r"\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d?:\d\d?(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)"
_ZONELESS_TIME = (
    r"\d{4}(?:-\d\d?(?:-\d\d?(?:[ T]\d\d?(?::\d\d?(?::\d\d?(?:\.\d+)?)?)?)?)?)?"
)
_MONTH = r"\d\d/\d{4}"


def _full_match(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def _full_match_padded(text: str, pattern: str) -> str:
    return _full_match(text, rf"[ \t\r\n]*+{pattern}[ \t\r\n]*+")


def _parse_integral(text: str, sql_type: str) -> Column:
    # Fast path: the cast is lenient only at the ends of a string, so typical values can skip the much slower regex.
    has_digit_at_both_ends = (
        f"{text} >= '0' AND {text} < ':' AND substr({text}, -1) BETWEEN '0' AND '9'"
    )
    return expr(f"""try_cast(CASE
            WHEN {has_digit_at_both_ends} AND NOT contains({text}, '.') THEN {text}
            WHEN {_full_match_padded(text, _INTEGER)} THEN substring_index({text}, '.', 1)
        END AS {sql_type})""")


def read_id(text: str) -> Column:
    """Parse a 64-bit integer, truncating any fractional part: `5812.0` becomes 5812."""
    return _parse_integral(text, "bigint")


def read_integer(text: str) -> Column:
    """Parse a 32-bit integer, truncating any fractional part: `-1.9` becomes -1."""
    return _parse_integral(text, "int")


def read_real(text: str) -> Column:
    """Parse a number with an optional sign and exponent as a double."""
    return expr(
        f"CASE WHEN {_full_match_padded(text, _REAL)} THEN try_cast({text} AS double) END"
    )


def read_money(text: str) -> Column:
    """Parse an amount such as `$-1,234.50`, rounding to cents with ties away from zero."""
    number = f"replace(replace({text}, '$'), ',')"
    # Check the magnitude first, because exact rounding of a value like 1e-999999999 would stall the task.
    magnitude = f"width_bucket(abs(try_cast({number} AS double)), 1e-3, 1e17, 1)"
    return expr(f"""try_cast(CASE
            WHEN {_full_match(text, _STANDARD_MONEY)} THEN substr({text}, 2)
            WHEN {_full_match_padded(number, _REAL)} THEN CASE {magnitude} WHEN 0 THEN '0' WHEN 1 THEN {number} END
        END AS {MONEY})""")


def read_time(text: str) -> Column:
    """Parse a timestamp with year precision or finer. Values without a time zone are treated as UTC."""
    # A time zone lookup doubles the cost of the cast, so append the suffix only if the session is not in UTC.
    utc_suffix = "if(current_timezone() IN ('UTC', 'Etc/UTC'), '', 'Z')"
    return expr(f"""try_cast(CASE
            WHEN {_full_match(text, _STANDARD_TIME)} THEN {text} || {utc_suffix}
            WHEN {_full_match_padded(text, _ZONED_TIME)} THEN {text}
            WHEN {_full_match_padded(text, _ZONELESS_TIME)} THEN string(try_cast({text} AS timestamp_ntz)) || 'Z'
        END AS timestamp_ltz)""")


def read_month(text: str) -> Column:
    """Parse a strict MM/yyyy string as the first day of that month."""
    year_month = f"right({text}, 4) || '-' || left({text}, 2)"
    return expr(
        f"CASE WHEN {_full_match(text, _MONTH)} THEN try_cast({year_month} AS date) END"
    )


def read_flag(text: str) -> Column:
    """Parse yes/no as a boolean, ignoring case and surrounding spaces."""
    return expr(
        f"CASE lower(trim({text})) WHEN 'no' THEN false WHEN 'yes' THEN true END"
    )


def read_name(text: str) -> Column:
    """Trim surrounding spaces. A value containing only spaces becomes an empty string, not null."""
    return expr(f"CASE WHEN {text} != '' THEN trim({text}) END")


def read_plain(text: str) -> Column:
    """Return the string unchanged, or null if it is empty."""
    return expr(f"nullif({text}, '')")


# Readers that can reject non-empty input as invalid.
FALLIBLE_READERS = frozenset(
    {read_id, read_integer, read_real, read_money, read_time, read_month, read_flag}
)
