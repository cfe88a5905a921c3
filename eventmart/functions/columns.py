"""Column-level building blocks.

Everything here returns a ``Column`` made of built-in Spark functions, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Spreadsheet and CSV spellings of a missing value. A text value equal to one of
# these, exactly and case-sensitively, is read as null; nothing is stripped first.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace as Python's str.isspace() sees it, 29 code points: tab to
# carriage return, the information separators U+001C to U+001F, space, next line,
# no-break space, ogham space mark, the spaces U+2000 to U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITESPACE_CHARS = "".join(chr(cp) for cp in WHITESPACE_CODE_POINTS)
# The same set as a regular-expression class with \x{...} escapes, which Java and
# RE2 both accept (used by the equivalent SQL).
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{cp:x}}}" for cp in WHITESPACE_CODE_POINTS) + "]"

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Anything else ("1,250", "$120", "10%") is not.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str) -> Column:
    """Null when the text equals one of ``NULL_TOKENS``; otherwise the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (``str.strip`` semantics).

    Plain ``trim`` removes only spaces, while raw names also carry tabs, newlines and
    no-break spaces. ``trim`` with the whole whitespace set does the job without a
    regular expression, and it is applied only when the first or last character is
    whitespace, so the common unpadded value is passed through untouched.
    """
    c = _col(c)
    at_edge = F.substring(c, 1, 1).isin(*WHITESPACE_CHARS) | \
        F.substring(c, -1, 1).isin(*WHITESPACE_CHARS)
    return F.when(at_edge, F.trim(c, F.lit(WHITESPACE_CHARS))).otherwise(c)


def parse_number(c: Column | str) -> Column:
    """Text to double when, ignoring outer whitespace, it is a plain decimal number.

    The pattern guard matters: Spark alone would accept ``'5d'`` and reject nothing
    that a spreadsheet would call text, and ``NaN`` spellings are nulls already. A
    number too large for a double is null rather than infinite.
    """
    s = strip_whitespace(c)
    number = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_event_date(c: Column | str) -> Column:
    """Text to date from ``yyyy-MM-dd`` or ``M/d/yyyy``; impossible days become null.

    Each format is guarded by a digit-count pattern, and ``try_to_date`` rejects days
    that do not exist (``2023-02-30``) instead of rolling them over.
    """
    c = _col(c)
    return F.coalesce(
        F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd")),
        F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy")),
    )


def round_half_away(c: Column | str, places: int = 0) -> Column:
    """Round halves away from zero, as SQL ``ROUND`` does on the decimal text of a value."""
    return F.round(_col(c), places)


def round_half_even(c: Column | str, places: int = 0) -> Column:
    """Nearest integer to ``x * 10**places``, ties to even, divided by ``10**places``.

    This is NumPy's ``rint`` convention. ``bround`` rounds the decimal text
    instead and disagrees on values such as 0.125 stored in binary.
    """
    scale = 10.0**places
    if places == 0:
        return F.rint(_col(c))
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Dashboard division: 0 when the denominator is 0 or null, otherwise the quotient."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(n.cast("double") / d)


def fold_ascii(c: Column | str) -> Column:
    """Lower-case A-Z only; accented and other letters keep their case."""
    return F.translate(_col(c), _UPPER, _LOWER)


def sql_like(value: Column | str, pattern: Column | str) -> Column:
    """SQL ``LIKE`` with ``%`` and ``_``, A-Z case-insensitive, backslash literal.

    ``pattern`` may be a column, so one plan can match many saved requests. Spark's
    ``like`` treats backslash as its escape character; doubling every backslash makes
    each one literal. Null on either side gives null, which a filter treats as false.
    """
    if isinstance(pattern, str):
        if pattern == "%":
            return _col(value).isNotNull()
        pattern = F.lit(pattern)
    escaped = F.regexp_replace(fold_ascii(pattern), r"\\", r"\\\\")
    return F.like(fold_ascii(value), escaped)


# Exact decimal type for sums and means that are rounded afterwards. Summing
# doubles leaves errors that depend on the order rows arrive in, so a true tie
# (a mean of exactly 0.15875) could round either way depending on partitioning.
# Aggregating the values' decimal form is exact and order-independent.
EXACT_DECIMAL = "decimal(28,8)"


def exact(c: Column | str) -> Column:
    """The value as an exact decimal (its shortest decimal text), for exact aggregation."""
    return _col(c).try_cast(EXACT_DECIMAL)


def exact_sum(c: Column | str) -> Column:
    """Exact sum, as a decimal; cast to double only for output."""
    return F.sum(exact(c))


def _beyond_exact(c: Column | str) -> Column:
    """The value where it is too large for the exact decimal type, otherwise null."""
    return F.when(exact(c).isNull(), _col(c))


def exact_total(c: Column | str) -> Column:
    """Sum as a double, exact and the same whatever the row order for values below 1e20.

    Larger values are added up as doubles, so none drops out of the total.
    """
    return _added(exact_sum(c), F.sum(_beyond_exact(c)))


def _added(exact_part: Column, large: Column) -> Column:
    total = exact_part.cast("double")
    return F.when(large.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + large)


def split_sum(c: Column | str, name: str) -> list[Column]:
    """A sum to be summed or compared again: ``<name>_exact``, and ``<name>_large`` for values of 1e20 and more.

    The functions below read the two columns. Without large values their results are exact,
    otherwise they are worked out in doubles.
    """
    return [exact_sum(c).alias(f"{name}_exact"), F.sum(_beyond_exact(c)).alias(f"{name}_large")]


def split_again(name: str) -> list[Column]:
    """Sums of split sums, split in the same way."""
    return [F.sum(f"{name}_{part}").alias(f"{name}_{part}") for part in ("exact", "large")]


def split_total(name: str, window: WindowSpec | None = None) -> Column:
    """A split sum as a double, or the total of those in a window."""
    parts = [F.col(f"{name}_{part}") for part in ("exact", "large")]
    return _added(*(parts if window is None else [F.sum(p).over(window) for p in parts]))


def split_mean(name: str, window: WindowSpec) -> Column:
    """The mean of split sums in a window, rounded half away from zero to a whole number."""
    present = F.count(F.coalesce(F.col(f"{name}_large"), F.col(f"{name}_exact").cast("double"))).over(window)
    return (F.when(F.count(f"{name}_large").over(window) > 0, F.round(split_total(name, window) / present, 0))
            .otherwise(F.round(F.avg(f"{name}_exact").over(window), 0).cast("double")))


def split_mean_even(name: str, count: Column, places: int) -> Column:
    """Aggregate: the sum of split sums over ``count``, rounded half to even as ``rounded_mean_even`` does."""
    whole, large = F.sum(f"{name}_exact"), F.sum(f"{name}_large")
    # These types leave twenty decimals in the quotient; means of decimals have twelve.
    mean = F.round(F.try_divide(whole.try_cast("decimal(26,8)"), count.try_cast("decimal(11,0)")), 12)
    plain = F.bround(_added(whole, large) / F.nullif(count, F.lit(0)), places)
    return F.coalesce(F.when(large.isNull(), F.bround(mean, places).cast("double")), plain)


def split_share(name: str) -> Column:
    """A split sum in percent of the total of all rows (of a bounded result), to 2 places."""
    every = Window.partitionBy()
    return (F.when(F.count(f"{name}_large").over(every) > 0,
                   F.round(F.try_divide(100 * split_total(name), split_total(name, every)), 2))
            .otherwise(F.round(F.try_divide(100 * F.col(f"{name}_exact"), F.sum(f"{name}_exact").over(every)), 2)
                       .cast("double")))


def split_change(name: str, order: str) -> tuple[Column, Column]:
    """Change of a split sum from the row before it in ``order``, absolute and in percent to 2 places."""
    window = Window.orderBy(order)
    now, before = F.col(f"{name}_exact"), F.lag(f"{name}_exact").over(window)
    large = F.col(f"{name}_large").isNotNull() | F.lag(f"{name}_large").over(window).isNotNull()
    plain = _added(before, F.lag(f"{name}_large").over(window))
    return (F.when(large, split_total(name) - plain).otherwise((now - before).cast("double")),
            F.when(large, F.round(F.try_divide(100 * (split_total(name) - plain), plain), 2))
            .otherwise(F.round(F.try_divide(100 * (now - before), before), 2).cast("double")))


def utc_date(c: Column | str) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86_400).cast("int"))


def _mean(c: Column | str, rounded: Column, plain: Column) -> Column:
    """The exactly rounded mean, or the plain one where a value is too large for it."""
    return F.when(F.count(_beyond_exact(c)) > 0, plain).otherwise(rounded.cast("double"))


def rounded_mean(c: Column | str, places: int = 0) -> Column:
    """Exact mean rounded half away from zero, as a double; null over no values."""
    return _mean(c, F.round(F.avg(exact(c)), places), F.round(F.avg(_col(c)), places))


def rounded_mean_even(c: Column | str, places: int = 0) -> Column:
    """Exact mean rounded half to even, as a double; null over no values."""
    return _mean(c, F.bround(F.avg(exact(c)), places), F.bround(F.avg(_col(c)), places))
