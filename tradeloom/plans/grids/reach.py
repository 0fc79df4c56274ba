"""Join rules to products: a direct rule covers its own product, and an inheritable rule covers that product's subtree.

A rule's owner (``holder_id``) is the product it is defined on. A few top-level owners are ancestors of nearly all
products, so the join fans out on a handful of keys. To avoid this skew, the work is partitioned by product.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, expr

from tradeloom.operators.groups import repartition_across_cores
from tradeloom.operators.joins import fits_broadcast, join, semi_join, lookup
from tradeloom.plans.products.hierarchy import LEVEL_COLUMNS, PATH_EXPR
from tradeloom.session import get_shuffle_partitions
from tradeloom.sources import materialize

RULE_OWNER_KEY = ["holder_id", "inherited"]

# Number of top hierarchy levels whose rule owners have many descendants and are treated as skewed keys.
WIDE_LEVELS = 2


def with_rule_owner(rules: DataFrame) -> DataFrame:
    """Rename each rule's product ID to ``holder_id`` and convert ``with_children`` to a boolean ``inherited``."""
    return rules.filter("with_children IN ('Y', 'N')").selectExpr(
        "rss_product_id AS holder_id",
        "with_children = 'Y' AS inherited",
        "* EXCEPT (rss_product_id, with_children)",
    )


def select_product_paths(products: DataFrame) -> DataFrame:
    """Select the product ID and hierarchy level columns needed to match rules."""
    return products.select("rss_product_id", *LEVEL_COLUMNS)


def prune_direct_rules(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop direct rules whose owner is not among the products in ``targets``.

    A published grid has direct rules for every product, so pruning avoids shuffling most of it downstream.
    """
    products = materialize(targets.select("rss_product_id").distinct())
    direct_rules = semi_join(
        rules.filter("NOT inherited"), products, {"holder_id": "rss_product_id"}
    )
    return rules.filter("inherited").unionByName(direct_rules)


def join_applicable_rules(
    targets: DataFrame,
    rules: DataFrame,
    extra_keys: Sequence[str] = (),
    where: str | None = None,
) -> DataFrame:
    """Join rows containing a product and its hierarchy levels to each applicable rule exactly once.

    Matches must also agree on ``extra_keys`` and satisfy ``where``. If the rules are small enough, they are
    broadcast and the targets are partitioned by product, so later per-product steps need no shuffle. Otherwise,
    skewed owners are salted by product and their rules are replicated for each salt value in use.
    """
    join_keys = [*RULE_OWNER_KEY, *extra_keys]
    if fits_broadcast(rules):
        exploded = _explode_rule_owners(
            repartition_across_cores(targets, "rss_product_id")
        )
        return join(exploded, broadcast(rules), join_keys, where=where).drop("place")
    num_salts = get_shuffle_partitions(targets.sparkSession)
    salt_expr = f"if(place BETWEEN 1 AND {WIDE_LEVELS}, 1 + pmod(xxhash64(rss_product_id), {num_salts}), 0)"
    exploded = _explode_rule_owners(targets).withColumn("salt", expr(salt_expr))
    owner_salts = (
        exploded.filter("salt > 0")
        .groupBy(*RULE_OWNER_KEY)
        .agg(collect_set("salt").alias("salts"))
    )
    salted_rules = lookup(rules, materialize(owner_salts), RULE_OWNER_KEY).selectExpr(
        "* EXCEPT (salts)",
        "explode(array_append(coalesce(salts, array()), 0L)) AS salt",
    )
    # Force a sort-merge join: Spark underestimates exploded row counts, and broadcasting the products
    # would leave each high-fan-out rule to a single task.
    return join(
        exploded, salted_rules.hint("merge"), [*join_keys, "salt"], where=where
    ).drop("place", "salt")


def _explode_rule_owners(targets: DataFrame) -> DataFrame:
    """Emit one row for the product itself (``place`` 0) and one per distinct ID in its hierarchy path."""
    owners_expr = f"posexplode(concat(array(rss_product_id), array_distinct({PATH_EXPR}))) AS (place, holder_id)"
    return (
        targets.selectExpr(f"* EXCEPT ({', '.join(LEVEL_COLUMNS)})", owners_expr)
        .filter("holder_id IS NOT NULL")
        .withColumn("inherited", expr("place > 0"))
    )
