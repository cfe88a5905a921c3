"""Column expressions shared by every operator; all are built-in Spark functions."""

from eventmart.functions.columns import (
    NULL_TOKENS,
    WHITESPACE_CLASS,
    exact,
    exact_sum,
    exact_total,
    fold_ascii,
    null_tokens_to_null,
    parse_event_date,
    parse_number,
    round_half_away,
    round_half_even,
    rounded_mean,
    rounded_mean_even,
    safe_div,
    split_again,
    split_change,
    split_mean,
    split_mean_even,
    split_share,
    split_sum,
    split_total,
    sql_like,
    strip_whitespace,
    utc_date,
)

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE_CLASS",
    "exact",
    "exact_sum",
    "exact_total",
    "fold_ascii",
    "null_tokens_to_null",
    "parse_event_date",
    "parse_number",
    "round_half_away",
    "round_half_even",
    "rounded_mean",
    "rounded_mean_even",
    "safe_div",
    "split_again",
    "split_change",
    "split_mean",
    "split_mean_even",
    "split_share",
    "split_sum",
    "split_total",
    "sql_like",
    "strip_whitespace",
    "utc_date",
]
