"""Column and array helpers, all built from Spark's own expressions so they
stay inside generated code and Catalyst can see through them."""

from tessera.functions.arrays import (
    contains_value,
    elements_above,
    exact_sum,
    integer_mean,
    integer_mean_fahrenheit,
    to_fahrenheit,
)
from tessera.functions.columns import (
    compact_date_text,
    delay_class,
    digits_to_int,
    int_div,
    parse_date,
    parse_timestamp,
    register_sql_function,
    shorten,
)

__all__ = [
    "compact_date_text",
    "contains_value",
    "delay_class",
    "digits_to_int",
    "elements_above",
    "exact_sum",
    "int_div",
    "integer_mean",
    "integer_mean_fahrenheit",
    "parse_date",
    "parse_timestamp",
    "register_sql_function",
    "shorten",
    "to_fahrenheit",
]
