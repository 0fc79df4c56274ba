"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

``timestampdiff``, ``unix_micros`` and ``date_format`` convert these values through the session time zone, which
shifts any that fall in a daylight-saving gap. Subtraction and casts to string do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def elapsed_ms(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in whole milliseconds, truncated toward zero."""
    return expr(f"({end} - {start}) DIV INTERVAL '0.001' SECOND")


def epoch_micros(timestamp: str) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return expr(
        f"({timestamp} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"
    )


def millisecond_text(timestamp: str) -> Column:
    """Format a timestamp as 23 characters, such as ``2020-03-05 17:04:09.120``, truncated to milliseconds."""
    text = f"CAST({timestamp} AS string)"
    return expr(
        f"concat(split_part({text}, '.', 1), '.', rpad(split_part({text}, '.', 2), 3, '0'))"
    )
