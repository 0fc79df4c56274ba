"""Text comparison helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate


def fold_ascii_case(text: Column) -> Column:
    """Uppercase ASCII letters only; ``upper`` would also case-fold accented letters."""
    return translate(text, ascii_lowercase, ascii_uppercase)
