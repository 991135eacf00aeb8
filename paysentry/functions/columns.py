"""Scalar column expressions.

Money is handled in integer cents wherever a result must be exact: amounts carry
two decimals, so ``round(amount * 100)`` recovers the exact cent value, sums of
cents never lose precision, and rounding rules (half away from zero, half up,
half to even) are applied with integer division instead of floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The producer's wall-clock format for event times.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Exactly four-two-two digits, a blank, two-two-two digits: zero-padded fields,
# no fraction, no zone, no 'T'.
_STRICT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(num: Column, den: Column) -> Column:
    """Exact integral division of longs (SQL ``div``), truncating toward zero."""
    return F.call_function("div", num, den)


def strict_event_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; anything else is NULL.

    The shape check rejects ISO 'T' forms, fractions, unpadded fields and bare
    digits; the cast then rejects impossible calendar dates. An
    explicit ``+00:00`` offset makes the result independent of the session time
    zone.
    """
    t = _col(text)
    return F.when(
        t.rlike(_STRICT_TIME_SHAPE),
        F.concat(t, F.lit("+00:00")).try_cast("timestamp"),
    )


def epoch_day(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 UTC of a timestamp."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(86400))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(epoch_day(ts).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """The first instant of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))


def finite_amount(amount: Column | str) -> Column:
    """The amount, with NaN and infinities treated as missing."""
    a = _col(amount)
    return F.when(~F.isnan(a) & (F.abs(a) != F.lit(float("inf"))), a)


def amount_cents(amount: Column | str) -> Column:
    """Exact integer cents of a finite two-decimal amount; NULL otherwise."""
    return F.round(finite_amount(amount) * F.lit(100)).cast("long")


def rounded_mean(sum_cents: Column | str, n: Column | str) -> Column:
    """Mean amount from a cent sum and a count of amounts.

    The mean in cents is rounded half away from zero with integer arithmetic,
    ``sign(s) * ((2|s| + n) div 2n)``, then returned in currency units. NULL when
    ``n`` is 0 or NULL.
    """
    s, n_ = _col(sum_cents).cast("long"), _col(n).cast("long")
    q = int_div(F.abs(s) * F.lit(2) + n_, n_ * F.lit(2))
    return F.when(n_ > 0, (F.signum(s).cast("long") * q) / F.lit(100.0))


def seeded_uniform(seed: int, rule: str, key: Column | str) -> Column:
    """A repeatable draw in [0, 1) for one row and rule.

    The first eight hex digits of ``md5('<seed>:<rule>:<key>')`` divided by 2^32.
    Unlike ``rand(seed)`` it does not depend on partitioning or row order, and
    any engine with MD5 reproduces it.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{rule}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def standin_probability(amount: Column | str) -> Column:
    """A deterministic stand-in fraud score, ``least(cents / 600000, 1.0)``.

    It is a test input for alert routing and metric code, not a model: larger
    amounts score higher and 6000.00 or more scores 1.0. NULL for missing,
    NaN or infinite amounts.
    """
    c = amount_cents(amount)
    # least() skips NULLs, so a missing amount is kept missing explicitly.
    return F.when(c.isNotNull(), F.least(c.cast("double") / F.lit(600000.0), F.lit(1.0)))


def risk_percent(amount: Column | str) -> Column:
    """The stand-in score as a percentage, ``cents / 6000`` rounded half up
    (away from zero) to two decimals on its exact value, capped at 100."""
    c = amount_cents(amount)
    hundredths = F.signum(c).cast("long") * int_div(F.abs(c) * F.lit(2) + F.lit(60), F.lit(120))
    return F.when(c.isNotNull(), F.least(hundredths / F.lit(100.0), F.lit(100.0)))


def proxy_average(amount: Column | str, factor_percent: int = 95) -> Column:
    """History-free stand-in for the 30-day average: ``factor`` times the amount.

    Computed exactly in cents, ``factor_percent * cents / 100`` rounded half to
    even on the magnitude with the sign restored, then in currency units. NULL
    for missing, NaN or infinite amounts.
    """
    c = amount_cents(amount)
    scaled = F.abs(c) * F.lit(factor_percent)
    q = int_div(scaled, F.lit(100))
    rem = scaled - q * F.lit(100)
    rounded = (F.when(rem > 50, q + 1)
               .when((rem == 50) & (F.pmod(q, F.lit(2)) == 1), q + 1)
               .otherwise(q))
    return (F.signum(c).cast("long") * rounded) / F.lit(100.0)


def risk_level(probability: Column | str, high: float = 0.9, alert: float = 0.5) -> Column:
    """``HIGH`` above ``high``, ``MEDIUM`` above ``alert``, else ``LOW``.

    Both bounds are strict; NULL and NaN probabilities are ``LOW``.
    """
    p = _col(probability)
    valid = p.isNotNull() & ~F.isnan(p)
    return (F.when(valid & (p > F.lit(high)), F.lit("HIGH"))
            .when(valid & (p > F.lit(alert)), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def money_text(amount: Column | str) -> Column:
    """``$`` and the amount with thousands commas and two decimals, rounded
    half up first so that the display does not depend on banker's rounding."""
    a = _col(amount)
    body = F.format_number(F.abs(F.round(a, 2)), 2)
    return F.concat(F.when(a < 0, F.lit("-$")).otherwise(F.lit("$")), body)


def percent_text(value: Column | str) -> Column:
    """A percentage with exactly two decimals and a ``%`` sign."""
    return F.format_string("%.2f%%", F.round(_col(value), 2))


def shortest_percent_text(probability: Column | str) -> Column:
    """``100 * p`` rounded to two decimals in shortest form, then ``%``:
    0.962 gives ``96.2%`` and 1.0 gives ``100.0%``. NULL stays NULL."""
    return F.concat(F.round(_col(probability) * F.lit(100), 2).cast("string"), F.lit("%"))
