"""Column expressions shared by every job.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and ANSI mode never
throws: casts are ``try_cast`` and ratios are ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time layout: yyyy-MM-dd, optionally followed by a space or T and
# HH:mm, optionally :ss and a fraction.  Anything else is not a valid time.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\z"
# A decimal number with digits on at least one side of the point.
MONEY_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

DELIVERED = "delivered"
CANCELED = "canceled"
REVIEW_SCORE_TEXTS = ["1", "2", "3", "4", "5"]
MICROS_PER_DAY = 86_400_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; other white space is kept."""
    return F.nullif(_col(c), F.lit(""))


def parse_time(c: Column | str) -> Column:
    """Zone-less time text to ``timestamp_ntz``; NULL unless the text has the
    accepted layout and names a real instant (so ``2021-02-30`` is NULL)."""
    text = _col(c)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def valid_time(c: Column | str) -> Column:
    """True when the text is a valid time as defined by :func:`parse_time`."""
    return parse_time(c).isNotNull()


def to_cents(c: Column | str) -> Column:
    """Exact integer cents from decimal text, or NULL.

    The text must be a finite, non-negative decimal number (exponents allowed)
    with a whole number of cents.  Nothing is rounded: the digits themselves
    are moved by the exponent, so ``1.005`` and ``1.00000000000000001`` are
    NULL however many digits they have.
    """
    text = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    mantissa = F.regexp_extract(text, r"^[+-]?([0-9.]*)", 1)
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1)
    moved = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int")).cast("bigint")
    digits = F.ltrim(F.replace(mantissa, F.lit("."), F.lit("")), F.lit("0"))
    kept = F.rtrim(digits, F.lit("0"))
    decimals = F.length(F.regexp_extract(mantissa, r"\.([0-9]*)$", 1)) - (F.length(digits) - F.length(kept))
    zeros = F.lit(2) + moved - decimals
    cents = F.concat(kept, F.repeat(F.lit("0"), F.least(zeros, F.lit(20)).cast("int"))).try_cast("bigint")
    value = F.when(kept == "", F.lit(0).cast("bigint")).when(~text.startswith("-") & (zeros >= 0), cents)
    return F.when(text.rlike(MONEY_PATTERN), value)


def purchase_year(ts: Column | str) -> Column:
    return F.date_format(_col(ts), "yyyy")


def purchase_month(ts: Column | str) -> Column:
    return F.date_format(_col(ts), "yyyy-MM")


def eligible_delivery(status, purchase_ts, delivered_ts, estimated_ts) -> Column:
    """1 when the order was delivered with three valid times, was not delivered
    before it was bought, and was not promised for a day before the purchase
    day; else 0, never NULL."""
    status, p, d, e = map(_col, (status, purchase_ts, delivered_ts, estimated_ts))
    ok = (
        (status == DELIVERED)
        & p.isNotNull()
        & d.isNotNull()
        & e.isNotNull()
        & (d >= p)
        & (F.to_date(e) >= F.to_date(p))
    )
    return F.when(ok, F.lit(1)).otherwise(F.lit(0))


def is_late(eligible, delivered_ts, estimated_ts) -> Column:
    """1 or 0 for eligible orders by calendar date (23:59:59 on the promised
    day is on time); NULL for ineligible orders."""
    eligible, d, e = map(_col, (eligible, delivered_ts, estimated_ts))
    late = F.when(F.to_date(d) > F.to_date(e), F.lit(1)).otherwise(F.lit(0))
    return F.when(eligible == 1, late)


def _micros_of_day(ts: Column) -> Column:
    seconds = F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)
    return (F.hour(ts).cast("bigint") * F.lit(3_600_000_000) + F.minute(ts).cast("bigint") * F.lit(60_000_000)
            + seconds.cast("bigint"))


def elapsed_micros(start_ts, end_ts) -> Column:
    """Wall-clock microseconds between two zone-less times.

    Computed from calendar days and time-of-day fields, so the result never
    depends on the session time zone (a difference of zone-less times taken
    through a daylight-saving zone would lose or gain an hour).
    """
    start, end = _col(start_ts), _col(end_ts)
    days = F.date_diff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * F.lit(86_400_000_000) + _micros_of_day(end) - _micros_of_day(start)


def delivery_days(eligible, purchase_ts, delivered_ts) -> Column:
    """Elapsed days from purchase to delivery as a fraction, for eligible
    orders only; exact to the microsecond before the single division."""
    eligible, p, d = map(_col, (eligible, purchase_ts, delivered_ts))
    return F.when(eligible == 1, elapsed_micros(p, d) / F.lit(MICROS_PER_DAY))


def calendar_days(start_ts, end_ts) -> Column:
    """Whole calendar days from the date of ``start_ts`` to that of ``end_ts``."""
    return F.date_diff(F.to_date(_col(end_ts)), F.to_date(_col(start_ts))).cast("bigint")


def category_label(english, native) -> Column:
    """English category name, else the native one, else ``Unknown``."""
    return F.coalesce(_col(english), _col(native), F.lit("Unknown"))


def delivered_value(status, value) -> Column:
    """Mask a measure to delivered orders."""
    return F.when(_col(status) == DELIVERED, _col(value))


def delivery_group(late) -> Column:
    """``Late`` or ``On time`` for an eligible order's lateness flag."""
    return F.when(_col(late) == 1, F.lit("Late")).otherwise(F.lit("On time"))


def pct(numerator, denominator) -> Column:
    """100 x numerator / denominator as a double; NULL on a zero denominator."""
    return F.try_divide(F.lit(100) * _col(numerator), _col(denominator)).cast("double")


def ratio(numerator, denominator) -> Column:
    return F.try_divide(_col(numerator), _col(denominator)).cast("double")


def brl(cents) -> Column:
    """Cents to currency units as a double."""
    return (_col(cents) / F.lit(100)).cast("double")
