"""Single-pass approximate aggregations. Tasks shuffle fixed-size sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradeloom.functions import named

# Cap the number of scan tasks, because a single task merges all of their sketches for a group.
MAX_SCAN_TASKS = 16_384

# 2 ** 14 registers give distinct counts a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# This many counters keep the frequency error below 0.2 percent of the total row count.
FREQUENCY_COUNTERS = 1_500
# Midway between the 1 percent that must be reported and the 0.5 percent that must not.
HEAVY_HITTER_THRESHOLD = 0.0075


def approx_distinct_expr(column: str) -> str:
    """Build SQL for a HyperLogLog distinct count. Values are hashed because the sketch skips empty strings."""
    hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
    return f"hll_sketch_estimate(hll_sketch_agg({hashed}, {DISTINCT_SKETCH_BITS}))"


def find_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's non-null values that account for roughly 1 percent or more of ``all_rows``."""
    num_candidates = int(2 / HEAVY_HITTER_THRESHOLD)
    sketches = {
        column: f"approx_top_k({column}, {num_candidates}, {FREQUENCY_COUNTERS})"
        for column in columns
    }
    return (
        df.coalesce(MAX_SCAN_TASKS)
        .agg(*named(all_rows="count(*)", **sketches))
        .unpivot("all_rows", list(columns), "column_nm", "frequent")
        .selectExpr(
            "all_rows", "column_nm", "inline(frequent) AS (key_value, estimated_rows)"
        )
        .filter(
            f"key_value IS NOT NULL AND estimated_rows >= {HEAVY_HITTER_THRESHOLD} * all_rows"
        )
    )
