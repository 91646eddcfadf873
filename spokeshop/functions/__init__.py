"""Column expressions shared by the shop jobs; all are built-in Spark functions."""

from spokeshop.functions.columns import (
    canonical_text,
    days_between,
    email_domain,
    key_text,
    line_amount,
    phone_normal_form,
    plain_phone_digits,
    to_cost,
    trim_space,
    valid_personal_id,
    wall_clock_instant,
    wall_clock_micros,
)

__all__ = [
    "canonical_text",
    "days_between",
    "email_domain",
    "key_text",
    "line_amount",
    "phone_normal_form",
    "plain_phone_digits",
    "to_cost",
    "trim_space",
    "valid_personal_id",
    "wall_clock_instant",
    "wall_clock_micros",
]
