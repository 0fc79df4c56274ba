"""Column expressions shared by the jobs. All of them run inside the JVM."""

from tradeloom.functions.expressions import (
    all_matches,
    as_column,
    first_match,
    named,
    translate_code,
    with_computed,
)
from tradeloom.functions.money import AMOUNT, TOTAL, times, total
from tradeloom.functions.text import fold_ascii_case
from tradeloom.functions.timestamps import elapsed_ms, epoch_micros, millisecond_text

__all__ = [
    "AMOUNT",
    "TOTAL",
    "all_matches",
    "as_column",
    "elapsed_ms",
    "epoch_micros",
    "first_match",
    "fold_ascii_case",
    "millisecond_text",
    "named",
    "times",
    "total",
    "translate_code",
    "with_computed",
]
