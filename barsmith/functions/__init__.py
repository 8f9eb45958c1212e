"""Column expressions used by the operators. None of them is a Python UDF."""

from barsmith.functions.numbers import (
    double_order_bits,
    format_price,
    format_tick_line,
    positive_finite,
    to_exact_decimal,
)
from barsmith.functions.payload import (
    canonical_json,
    first_quote_fast,
    is_json_object,
    parse_payload,
    parsed_payloads,
    quote_columns,
)
from barsmith.functions.text import strip_ws
from barsmith.functions.times import (
    day_key,
    epoch_to_minute,
    minute_number,
    parse_date_bound,
    parse_tick_minute,
    to_local_time,
    utc_date,
)

__all__ = [
    "canonical_json", "day_key", "first_quote_fast", "parsed_payloads", "double_order_bits", "epoch_to_minute", "format_price",
    "format_tick_line", "is_json_object", "minute_number", "parse_date_bound", "parse_payload",
    "parse_tick_minute", "positive_finite", "quote_columns", "strip_ws", "to_exact_decimal", "to_local_time",
    "utc_date",
]
