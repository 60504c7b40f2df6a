"""Column expressions: literal parsing, cleaning, rounding, time and labels."""

from reelscope.functions.cleaning import clean_boolean, clean_date, clean_double, clean_integer, is_integer_text
from reelscope.functions.labels import label_names, label_value, set_label
from reelscope.functions.literals import parse_python_literal, python_literal_to_json, strip_outer_quotes
from reelscope.functions.numeric import (
    decade_label,
    ieee_divide,
    month_name_padded,
    nan_to_null,
    round_half_away,
    rounded_ratio,
)
from reelscope.functions.timefmt import epoch_micros, iso8601_to_epoch_seconds, micros_to_timestamp

__all__ = [
    "clean_boolean", "clean_date", "clean_double", "clean_integer", "is_integer_text",
    "label_names", "label_value", "set_label",
    "parse_python_literal", "python_literal_to_json", "strip_outer_quotes",
    "decade_label", "ieee_divide", "month_name_padded", "nan_to_null", "round_half_away", "rounded_ratio",
    "epoch_micros", "iso8601_to_epoch_seconds", "micros_to_timestamp",
]
