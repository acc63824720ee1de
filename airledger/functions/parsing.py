"""Parsers that convert raw strings to typed values without failing on bad input.

Each parser takes a SQL expression for a string and returns a SQL expression for the parsed value,
for use in ``selectExpr`` or ``expr``. Malformed input yields null. The format is validated first
because Spark's casts are more permissive, accepting '2002' as a date or '1e3' as a number.
Common formats take a fast path using byte comparisons; the rest fall back to a regex.
"""

from collections.abc import Mapping

UNKNOWN_TAIL = "UNKNOW"

_PARSERS_PER_METHOD = 10

# Java regular expressions. Dates and numbers may be padded with spaces, but HHMM times may not.
INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+) *\z"
HHMM_PATTERN = r"\A(?:[01]\d|2[0-3])[0-5]\d\z"
_ISO_DATE_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d *\z"
_ALT_DATE_PATTERN = (
    r"\A *(?:(?!0000)(\d{4})(\d\d)(\d\d)|(\d\d?)/(\d\d?)/(?!0000)(\d{4})) *\z"
)


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether `text` matches the regex `pattern`. Null input yields null."""
    return f"({text} RLIKE r'{pattern}')"


def build_select_exprs(exprs: Mapping[str, str]) -> list[str]:
    """Build ``selectExpr`` arguments from a mapping of column names to parser expressions.

    Spark generates one method per projection, and with thirty parsers it is too large for the JVM
    to JIT-compile. Subexpression elimination evaluates a repeated expression once, in its own
    method, so wide projections reference each expression twice. This halves their cost regardless
    of the session configuration.
    """
    is_wide = len(exprs) > _PARSERS_PER_METHOD
    return [
        f"{f'least({sql}, {sql})' if is_wide else sql} AS {name}"
        for name, sql in exprs.items()
    ]


def empty_as_null(text: str) -> str:
    return f"if({text} = '', NULL, {text})"


def parse_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd, yyyyMMdd or M/d/yyyy format."""
    return f"""try_cast(CASE
        WHEN {matches_pattern(text, _ISO_DATE_PATTERN)} THEN {text}
        WHEN {matches_pattern(text, _ALT_DATE_PATTERN)}
            THEN regexp_replace({text}, r'{_ALT_DATE_PATTERN}', '$1$6-$2$4-$3$5')
    END AS date)"""


def parse_integer(text: str, kind: str = "int") -> str:
    """Parse an optionally signed integer that fits SQL type `kind`: '007' is 7, '15.00' is null."""
    # A digit at both ends rules out padding, in which case the cast is as strict as the regex.
    is_unpadded = (
        f"{text} >= '0' AND {text} < ':' AND contains('0123456789', substr({text}, -1))"
    )
    return f"""CASE WHEN {is_unpadded} OR {matches_pattern(text, INTEGER_PATTERN)}
        THEN try_cast({text} AS {kind})
    END"""


def parse_id(text: str) -> str:
    """Parse a 32-bit carrier or airport ID and widen it to bigint, the warehouse key type."""
    return f"CAST({parse_integer(text)} AS bigint)"


def parse_measure(text: str) -> str:
    """Parse minutes or miles as a smallint, rounding to two places before truncating."""
    return _measure_sql(text, decimal=text)


def parse_unrounded_measure(text: str) -> str:
    """Parse like `parse_measure`, but truncate without rounding: '5.996' is 5, not 6."""
    return _measure_sql(
        text, decimal=f"concat(substring_index(trim({text}), '.', 1), '.0')"
    )


def _measure_sql(text: str, decimal: str) -> str:
    # Fast path: nearly all values look like '15.00', with no padding and nothing to round.
    return f"""CASE
        WHEN {text} >= '+' AND endswith({text}, '.00')
            THEN try_cast(try_cast({text} AS double) AS smallint)
        WHEN {matches_pattern(text, DECIMAL_PATTERN)}
            THEN try_cast(try_cast({decimal} AS decimal(9, 2)) AS smallint)
    END"""


def parse_small_count(text: str) -> str:
    """Parse a measure in the range 0 to 255."""
    return f"if(shiftright({parse_measure(text)}, 8) = 0, {parse_measure(text)}, NULL)"


def parse_flag(text: str) -> str:
    """Parse a decimal with absolute value below 10 as a boolean, where nonzero is true."""
    return f"""CASE
        WHEN {text} = '0.00' THEN false
        WHEN {matches_pattern(text, DECIMAL_PATTERN)} THEN try_cast({text} AS decimal(3, 2)) <> 0
    END"""


def parse_hhmm(text: str) -> str:
    """Parse a four-digit HHMM time as minutes after midnight. '2400' and '930' yield null."""
    minutes = f"int({text}) div 100 * 60 + int({text}) % 100"
    return f"CASE WHEN {matches_pattern(text, HHMM_PATTERN)} THEN CAST({minutes} AS smallint) END"


def is_invalid_hhmm(text: str) -> str:
    """Check whether `text` is non-empty but not a valid HHMM time. The result is never null."""
    return (
        f"coalesce({text} <> '' AND NOT {matches_pattern(text, HHMM_PATTERN)}, false)"
    )


def normalize_midnight(text: str) -> str:
    """Replace the source's '2400' midnight value with '0000'."""
    return f"if({text} = '2400', '0000', {text})"


def parse_tail(text: str) -> str:
    """Return the tail number unchanged, or null if it is empty or the source's placeholder."""
    return f"if({text} IN ('', '{UNKNOWN_TAIL}'), NULL, {text})"


def hash_key(*parts: str) -> str:
    """Build a hash key that is deterministic across runs and engines.

    The key is the last eight bytes of the SHA-256 of the non-null parts joined by '|', read as a
    signed integer.
    """
    concat_args = ", ".join(f"CAST({part} AS string)" for part in parts)
    key = f"CAST(conv(substr(sha2(concat_ws('|', {concat_args}), 256), 49), 16, -10) AS bigint)"
    # The key is never null. Mark it non-nullable so joins don't rehash each row for a null check.
    return f"coalesce({key}, 0)"
