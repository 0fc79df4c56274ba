"""Train/holdout splitting and classifier evaluation."""

from pyspark.sql import DataFrame

from tradeloom.functions import named

FOLDS = 5


def holdout_predicate(key_col: str) -> str:
    """Return a SQL predicate that holds out one key in five, keeping all rows of a trade or extract in one split."""
    return f"{key_col} % {FOLDS} = 0"


def evaluate_accuracy(
    holdout_df: DataFrame, label_col: str, prediction_col: str
) -> dict[str, object]:
    """Return the holdout row count and accuracy. The accuracy is None if the holdout set is empty."""
    metrics = named(
        held_out_rows="count(*)",
        held_out_accuracy=f"avg(CAST({label_col} <=> {prediction_col} AS int))",
    )
    return holdout_df.agg(*metrics).first().asDict()
