"""The product hierarchy, which arrives flattened into five level columns.

Matching an id against any of a product's levels would require a nested-loop join. Exploding the levels into
rows first allows an equi-join.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, explode

from tradeloom.catalog import job
from tradeloom.functions import all_matches, first_match
from tradeloom.operators.joins import join, lookup
from tradeloom.sources import Inputs

LEVEL_COLUMNS = [f"rss_product_lvl{level}_id" for level in range(1, 6)]
PATH_EXPR = f"array({', '.join(LEVEL_COLUMNS)})"


def get_ancestor_pairs(products: DataFrame) -> DataFrame:
    """Return one row per product and distinct ``ancestor_id`` on its path, with that ancestor's first ``level_no``."""
    return (
        products.selectExpr(
            "rss_product_id",
            f"{PATH_EXPR} AS path",
            f"explode(array_distinct({PATH_EXPR})) AS ancestor_id",
        )
        .filter("ancestor_id IS NOT NULL")
        .selectExpr(
            "rss_product_id",
            "ancestor_id",
            "CAST(array_position(path, ancestor_id) AS int) AS level_no",
        )
    )


def alias_as_ancestors(products: DataFrame) -> DataFrame:
    """Select the product id, depth and name as ``ancestor_id``, ``ancestor_depth`` and ``ancestor_nm``."""
    return products.selectExpr(
        "rss_product_id AS ancestor_id",
        "product_hierarchy_depth AS ancestor_depth",
        "product_nm AS ancestor_nm",
    )


def build_family_flags(products: DataFrame, families: Mapping[str, str]) -> DataFrame:
    """Return the products under any of the named family roots, with one boolean membership column per family."""
    family_roots = alias_as_ancestors(products).filter(
        col("ancestor_nm").isin(*families.values())
    )
    return (
        join(get_ancestor_pairs(products), family_roots, ["ancestor_id"])
        .groupBy("rss_product_id")
        .agg(
            *[
                bool_or(col("ancestor_nm") == name).alias(flag)
                for flag, name in families.items()
            ]
        )
    )


def find_hierarchy_violations(products: DataFrame) -> DataFrame:
    """Return one row per product and violation, from row-level checks and comparisons with its ancestors' paths."""
    depth_col = "product_hierarchy_depth"
    id_at_depth = f"if({depth_col} BETWEEN 1 AND {len(LEVEL_COLUMNS)}, {PATH_EXPR}[{depth_col} - 1], NULL)"
    row_checks = all_matches(
        {
            "no_depth": f"{depth_col} IS NULL",
            "wrong_depth": f"{depth_col} IS NOT NULL AND NOT {id_at_depth} <=> rss_product_id",
            "level_gap": " OR ".join(
                f"{parent} IS NULL AND {child} IS NOT NULL"
                for parent, child in zip(LEVEL_COLUMNS, LEVEL_COLUMNS[1:])
            ),
        }
    )
    path_checks = first_match(
        {
            "unknown_ancestor": "ancestor_path IS NULL",
            "path_mismatch": " OR ".join(
                f"place > {index} AND path[{index}] <> ancestor_path[{index}]"
                for index in range(len(LEVEL_COLUMNS) - 1)
            ),
        }
    )
    levels = products.selectExpr(
        "rss_product_id",
        f"{PATH_EXPR} AS path",
        f"posexplode({PATH_EXPR}) AS (place, ancestor_id)",
    )
    ancestor_paths = products.selectExpr(
        "rss_product_id AS ancestor_id", f"{PATH_EXPR} AS ancestor_path"
    )
    path_violations = (
        lookup(
            levels.filter("ancestor_id IS NOT NULL"), ancestor_paths, ["ancestor_id"]
        )
        .select("rss_product_id", path_checks.alias("problem"))
        .filter("problem IS NOT NULL")
        .distinct()
    )
    return products.select(
        "rss_product_id", explode(row_checks).alias("problem")
    ).unionByName(path_violations)


@job
def product_ancestor_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product-to-ancestor bridge table from the five level columns for reports to join on."""
    products = Inputs(spark, data_dir)["product_tree"]
    return lookup(
        get_ancestor_pairs(products), alias_as_ancestors(products), ["ancestor_id"]
    )


@job
def product_tree_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product hierarchy violations that cause missed rules or ties in grid inheritance."""
    return find_hierarchy_violations(Inputs(spark, data_dir)["product_tree"])
