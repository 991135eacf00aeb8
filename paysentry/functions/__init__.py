"""Column expressions shared by every operator.

All helpers build JVM-side expressions (no Python UDFs), so they stay inside
whole-stage code generation and push down where Spark can push them.
"""

from paysentry.functions.columns import (
    EVENT_TIME_FORMAT,
    amount_cents,
    epoch_day,
    finite_amount,
    hour_start,
    money_text,
    percent_text,
    proxy_average,
    risk_level,
    risk_percent,
    rounded_mean,
    seeded_uniform,
    shortest_percent_text,
    standin_probability,
    strict_event_time,
    utc_date,
)

__all__ = [
    "EVENT_TIME_FORMAT",
    "amount_cents",
    "epoch_day",
    "finite_amount",
    "hour_start",
    "money_text",
    "percent_text",
    "proxy_average",
    "risk_level",
    "risk_percent",
    "rounded_mean",
    "seeded_uniform",
    "shortest_percent_text",
    "standin_probability",
    "strict_event_time",
    "utc_date",
]
