"""Column helpers shared by the operators.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number, as a price feed writes it: optional sign,
# digits with an optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Words that name a non-finite number (NaN and the infinities).
NONFINITE_PATTERN = r"^[+-]?(?i)(nan|inf|infinity)\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}\z"

# Decimal places that a double keeps of prices, ratios and percentages without noise.
NOISE_PLACES = 9
# Every character that counts as white space.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

MICROS_PER_DAY = 86_400_000_000


def col(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero on the decimal value of a double."""
    return F.round(col(c), scale)


def round_clean(c: Column | str, scale: int) -> Column:
    """Round half up what a computed double stands for.

    Arithmetic on doubles leaves noise in the last binary digits, so a result that should
    end on a half may lie just below it (39.17 against 40.0 is -2.075 %).  Rounding to
    ``NOISE_PLACES`` first removes the noise; the rule is the same for every magnitude.
    """
    return F.round(F.round(col(c), NOISE_PLACES), scale)


def ratio(numerator: Column, denominator: Column, scale: int, factor: int = 1) -> Column:
    """numerator / denominator x factor, rounded; callers guard against a zero denominator."""
    return round_clean(numerator / denominator * float(factor), scale)


def pct_change(price: Column, base: Column, scale: int = 2) -> Column:
    """(price - base) / base x 100, rounded; callers guard against a zero base."""
    return round_clean((price - base) / base * 100.0, scale)


def trimmed(c: Column | str) -> Column:
    """Text without outer white space of any kind."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def is_finite(c: Column | str) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_number(text: Column | str) -> Column:
    """Trimmed text parsed as a finite decimal or exponent number, else NULL.

    Thousands separators, words, '.', '' and numbers that overflow a double are
    all NULL.
    """
    t = trimmed(text)
    value = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & is_finite(value), value)


def number_status(text: Column | str) -> Column:
    """Why a numeric text fails: 'not numeric', 'not finite', or NULL when it parses.

    NaN and infinity words and numbers too large for a double are 'not finite';
    anything else that is not a plain number is 'not numeric'.
    """
    t = trimmed(text)
    value = t.try_cast("double")
    return (F.when(t.rlike(NUMBER_PATTERN),
                   F.when(is_finite(value), F.lit(None).cast("string"))
                   .otherwise(F.lit("not finite")))
            .when(t.rlike(NONFINITE_PATTERN), F.lit("not finite"))
            .otherwise(F.lit("not numeric")))


def strict_iso_date(text: Column | str) -> Column:
    """Date from text written exactly yyyy-MM-dd, else NULL.

    The pattern fixes the layout; the cast then rejects impossible dates such as
    2026-02-30.  A plain cast is several times cheaper than a formatted parse.
    """
    t = col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def iso_date_or_month(text: Column | str) -> Column:
    """yyyy-MM-dd as that date, yyyy-MM as the first day of the month, else NULL."""
    t = col(text)
    return (F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))
            .when(t.rlike(ISO_MONTH_PATTERN), F.concat(t, F.lit("-01")).try_cast("date")))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_compact_stamp(ts: Column | str) -> Column:
    """An instant in UTC as yyyyMMdd_HHmmss, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    secs_of_day = F.pmod(F.floor(micros / 1_000_000), F.lit(86_400))
    hh = F.lpad(F.floor(secs_of_day / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(secs_of_day, F.lit(3600)) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs_of_day, F.lit(60)).cast("string"), 2, "0")
    return F.concat(F.date_format(utc_date(ts), "yyyyMMdd"), F.lit("_"), hh, mm, ss)


def strip_underscores(c: Column | str) -> Column:
    """Remove leading and trailing '_' characters."""
    return F.regexp_replace(col(c), r"^_+|_+$", "")


def empty_to_null(c: Column | str) -> Column:
    """NULL for an empty string, the value otherwise."""
    c = col(c)
    return F.when(c != F.lit(""), c)
