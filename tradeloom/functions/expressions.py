"""Ordered rule matching and other expression builders. An expression is a Column or a SQL string."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    create_map,
    expr,
    inline_outer,
    lit,
    struct,
    try_element_at,
    when,
)

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a SQL string to a Column, or return an existing Column unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def named(**expressions: Expression) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select`` or ``agg``."""
    return [
        (
            expr(f"{expression} AS {name}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def with_computed(df: DataFrame, **expressions: Expression) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    The optimiser inlines projected expressions into downstream filters and lambdas, where they would run once
    per reference or even once per array element. Generator output is not inlined.
    """
    return df.select("*", inline_outer(array(struct(*named(**expressions)))))


def first_match(
    rules: Mapping[str, Expression], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``otherwise``. A null condition does not match."""
    matches = [when(as_column(condition), label) for label, condition in rules.items()]
    return coalesce(*matches, lit(otherwise))


def all_matches(rules: Mapping[str, Expression]) -> Column:
    """Return an array of the labels of all matching rules, in rule order."""
    return array_compact(
        array(
            *[when(as_column(condition), label) for label, condition in rules.items()]
        )
    )


def translate_code(code: Expression, mapping: Mapping[str, object]) -> Column:
    """Look up ``code`` in ``mapping``, returning null if it is null or unmapped."""
    lookup_map = create_map(
        *[lit(item) for item in chain.from_iterable(mapping.items())]
    )
    return try_element_at(lookup_map, as_column(code))
