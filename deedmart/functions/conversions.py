"""Safe casts for exported strings: invalid values return null instead of raising an error.

Spark's own casts are more lenient than the export format. They accept dates without a time, tabs
around numbers and non-ASCII digits, so each cast is guarded by a regex.
"""

WHOLE_NUMBER = "decimal(38,0)"

_TIMESTAMP = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

_MANTISSA = r"(?:\d++\.?+\d*+|\.\d++)"
_SCIENTIFIC = rf"(?=[0.]*+[1-9]){_MANTISSA}[eE][+-]?0*\d{{1,5}}"
_NUMBER = rf"^ *+[+-]?+(?:{_MANTISSA}|{_SCIENTIFIC}) *+\z"
# Values treated as zero that the cast rejects (0e99) or would expand digit by digit (1e-99999999).
_ZERO = rf"^ *+[+-]?+(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d++|{_MANTISSA}[eE]-\d++) *+\z"


def to_timestamp(text: str) -> str:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a local time, ignoring the session time zone."""
    return f"if({text} RLIKE r'{_TIMESTAMP}', try_cast({text} AS timestamp_ntz), NULL)"


def to_number(text: str, decimal_type: str = WHOLE_NUMBER) -> str:
    """Parse a number, rounding half away from zero; null if it overflows ``decimal_type``."""
    return (
        f"try_cast(CASE WHEN {text} RLIKE r'{_NUMBER}' THEN {text}"
        f" WHEN {text} RLIKE r'{_ZERO}' THEN '0' END AS {decimal_type})"
    )


def is_fractional(text: str) -> str:
    """Check the digits of a valid numeric string for a fractional part. Exact at any precision."""
    digits = rf"replace(regexp_extract({text}, r'[\d.]+', 0), '.', '')"
    n_significant = f"length(trim(TRAILING '0' FROM {digits}))"
    n_integer_digits = rf"length(regexp_extract({text}, r'^[ +-]*(\d*)', 1))"
    exponent = rf"cast(regexp_extract({text}, r'[eE](.*)', 1) AS double)"
    return (
        f"CASE WHEN contains({text}, 'e') OR contains({text}, 'E')"
        f" THEN {n_significant} > greatest({n_integer_digits} + {exponent}, 0)"
        f" ELSE contains({text}, '.') AND NOT endswith(trim(TRAILING '0 ' FROM {text}), '.') END"
    )


def day_of(timestamp: str) -> str:
    """Return the date of a local timestamp."""
    return f"cast({timestamp} AS date)"


def period_start(period: str, timestamp: str) -> str:
    """Truncate a local timestamp to the first day of its ``month`` or ``quarter``."""
    return f"trunc({day_of(timestamp)}, '{period}')"
