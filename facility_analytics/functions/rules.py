"""Cleaning and formatting rules as Spark column expressions.

Each function takes and returns a :class:`pyspark.sql.Column`, so a whole cleaning job is one
``select`` that stays inside whole-stage code generation.  ANSI mode is assumed to be on, so every
conversion of feed text uses a ``try_`` form or a guarding pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters (the same explicit class works in Java regex and in RE2).
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# The same characters as a plain set, for trimming without a regular expression.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Feed values that mean "no value" once stripped; the match is exact and case-sensitive.
NULL_MARKERS = ["", "N/A", "Not Available"]

# The 55 state codes the API accepts: the 50 states, DC, GU, MP, PR and VI (AS is not accepted).
VALID_STATES = [
    "AK", "AL", "AR", "AZ", "CA", "CO", "CT", "DC", "DE", "FL", "GA", "GU", "HI", "IA", "ID",
    "IL", "IN", "KS", "KY", "LA", "MA", "MD", "ME", "MI", "MN", "MO", "MP", "MS", "MT", "NC",
    "ND", "NE", "NH", "NJ", "NM", "NV", "NY", "OH", "OK", "OR", "PA", "PR", "RI", "SC", "SD",
    "TN", "TX", "UT", "VA", "VI", "VT", "WA", "WI", "WV", "WY",
]

# Comparison-to-national classes and their keywords, tested in this order on the lower-cased text;
# the first class with a contained keyword wins ("more days than average" is therefore Same).
COMPARISON_KEYWORDS = [
    ("Better", ["fewer", "better", "lower"]),
    ("Same", ["average", "same", "no different"]),
    ("Worse", ["more", "worse", "higher"]),
    ("Not Available", ["not available", "too small", "not applicable"]),
]

# Plain or exponent decimal notation with an optional sign; rejects commas, letters, nan and inf.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Identifier rules of the query API.
FACILITY_ID_PATTERN = r"^[A-Z0-9]{6,10}$"
MEASURE_ID_PATTERN = r"^[A-Za-z0-9_]{1,50}$"

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (``trim`` of spaces alone leaves tabs and line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def stripped_value(c: Column | str, max_len: int | None = None) -> Column:
    """Stripped text with the null markers as NULL, cut to ``max_len`` characters."""
    s = F.when(~_col(c).isin(*NULL_MARKERS), _col(c))
    return F.substring(s, 1, max_len) if max_len else s


def clean_text(c: Column | str, max_len: int | None = None) -> Column:
    """Strip, turn the null markers into NULL, then cut to ``max_len`` characters."""
    return stripped_value(strip(c), max_len)


def has_value(c: Column | str) -> Column:
    """Whether cleaned text is not NULL (itself NULL for NULL)."""
    return ~strip(c).isin(*NULL_MARKERS)


def fallback(primary: Column | str, secondary: Column | str) -> Column:
    """The primary field unless it is missing or exactly empty, judged before cleaning."""
    p = _col(primary)
    return F.when(p.isNull() | (p == ""), _col(secondary)).otherwise(p)


def parse_number(text: Column) -> Column:
    """A decimal value of number-shaped text, exact to 18 places; NULL for anything else."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,18)"))


def finite_double(text: Column) -> Column:
    """The double value of number-shaped text when it is finite; NULL otherwise."""
    d = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def truncated_int(text: Column) -> Column:
    """A finite number truncated toward zero, NULL outside the int range."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double").try_cast("int"))


def rounded_decimal(text: Column, precision: int, scale: int) -> Column:
    """A finite number rounded half up to ``scale`` places; NULL when it does not fit."""
    return F.round(parse_number(text), scale).try_cast(f"decimal({precision},{scale})")


def emergency_flag(text: Column) -> Column:
    """First letter Y or N in any case gives 'Y' or 'N'; anything else NULL."""
    first = F.upper(F.substring(text, 1, 1))
    return F.when(first.isin("Y", "N"), first)


def parse_date(text: Column) -> Column:
    """Month/day/year, else year-month-day, one- or two-digit month and day, four-digit year."""
    mdy = F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "M/d/yyyy"))
    ymd = F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(text, "yyyy-M-d"))
    return F.coalesce(mdy, ymd)


def comparison_class(text: Column, keywords=COMPARISON_KEYWORDS) -> Column:
    """Map a free comparison phrase to Better, Same, Worse or Not Available by ordered keywords."""
    low = F.lower(text)
    out = None
    for label, words in keywords:
        cond = None
        for w in words:
            hit = low.contains(w)
            cond = hit if cond is None else cond | hit
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def round_half_up_avg(total: Column, n: Column) -> Column:
    """Exact mean of integers rounded half up to two places as decimal(4,2); NULL when ``n`` is 0.

    ``floor((200 * total + n) / (2 * n)) / 100`` in integers, so the result does not depend on
    how a double mean would round.
    """
    num = F.lit(200) * total + n
    den = F.lit(2) * n
    hundredths = F.floor(num / den)
    value = hundredths.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")
    return F.when(n > 0, value.cast("decimal(4,2)"))


def utc_wall_time(ts: Column | str) -> Column:
    """The UTC wall time of an instant as ``timestamp_ntz``, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def ntz_literal(dt) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of the session time zone."""
    return F.lit(dt.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _micros_since_epoch(ntz: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ntz)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end`` (both ``timestamp_ntz``).

    This is the whole seconds of ``end`` minus the whole seconds of ``start``, so 0.9 s to
    1.1 s counts 1; NULL when either side is NULL.
    """
    one = F.lit(1_000_000)
    a = _micros_since_epoch(_col(start))
    b = _micros_since_epoch(_col(end))
    return (((b - F.pmod(b, one)) - (a - F.pmod(a, one))) / one).cast("bigint")


def title_case(c: Column | str) -> Column:
    """Upper-case a letter that begins the text or follows white space or a hyphen; lower the rest."""
    parts = F.split(_col(c), rf"(?<={WHITE_SPACE}|-)")
    fixed = F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(_col(c).isNotNull(), F.array_join(fixed, ""))


def display_phone(c: Column | str) -> Column:
    """Ten digits, or eleven starting with 1, as '(XXX) XXX-XXXX'; other phones unchanged."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    ten = F.when(F.length(digits) == 10, digits).when(
        (F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)
    )
    formatted = F.format_string("(%s) %s-%s", F.substring(ten, 1, 3), F.substring(ten, 4, 3), F.substring(ten, 7, 4))
    return F.when(ten.isNotNull(), formatted).otherwise(_col(c))
