"""Column expressions shared by the operators."""

from flumen.functions.keys import (
    day_label,
    epoch_millis,
    epoch_seconds,
    hour_label,
    hour_start,
    render_record,
    second_key,
    seeded_long,
    seeded_uniform,
    time_offset_key,
    truncate_micros,
)
from flumen.functions.text import (
    decoded,
    file_lines,
    has_line_break,
    is_blank,
    is_hidden_file,
    is_valid_utf8,
    tokens,
    value_lines,
)

__all__ = [
    "day_label",
    "decoded",
    "epoch_millis",
    "epoch_seconds",
    "file_lines",
    "has_line_break",
    "hour_label",
    "hour_start",
    "is_blank",
    "is_hidden_file",
    "is_valid_utf8",
    "render_record",
    "second_key",
    "seeded_long",
    "seeded_uniform",
    "time_offset_key",
    "tokens",
    "truncate_micros",
    "value_lines",
]
