"""Resolve grid rules defined at any level of the product hierarchy into per-product rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tradeloom.catalog import job
from tradeloom.functions import first_match
from tradeloom.operators.groups import find_skewed_keys
from tradeloom.operators.joins import join, lookup
from tradeloom.plans.grids.reach import (
    RULE_OWNER_KEY,
    with_rule_owner,
    select_product_paths,
    join_applicable_rules,
)
from tradeloom.sources import Inputs

# Each grid's key columns in addition to system, product and period. PRE grids hold the rates before repricing.
ADJUSTMENT_GRIDS = {
    "ADJUSTMENT": ["cc_code"],
    "ADJUSTMENT_PRE": ["cc_code"],
}
RISK_GRIDS = {
    "RISK": ["src_risk_cd"],
    "RISK_CCY": ["src_risk_cd", "src_ccy_cd"],
    "RISK_CCY_PRE": ["src_risk_cd", "src_ccy_cd"],
    "RISK_CCY_CHANNEL": ["src_risk_cd", "src_ccy_cd", "etrade_flag"],
}
RISK_CODES = RISK_GRIDS["RISK_CCY_CHANNEL"]

# Adjustment rules for a product conflict only if they match on all of these columns.
CONFLICT_KEY = ["start_dt", "end_dt", "cc_code", "grid_nm", "src_system_cd"]
# Rules with the same owner and conflict key form a rule group and always get the same outcome.
RULE_DEDUP_KEY = [*RULE_OWNER_KEY, *CONFLICT_KEY]
# If any rule group exceeds this size, precedence is resolved on deduplicated rules and then joined back.
MAX_CLAIM_RULES = 10_000

# An inheritable rule's priority is its owner's hierarchy depth. Direct rules outrank any depth.
DIRECT_RULE_PRIORITY = 2**31


def _get_grid_rules(rate_grid: DataFrame, grids: dict[str, list[str]]) -> DataFrame:
    return with_rule_owner(
        rate_grid.filter(col("grid_nm").isin(*grids)).filter(
            "src_system_cd IS NOT NULL"
        )
    )


def get_adjustment_rules(rate_grid: DataFrame) -> DataFrame:
    """Return the rules of both adjustment grids with their owner columns."""
    return _get_grid_rules(rate_grid, ADJUSTMENT_GRIDS).drop(*RISK_CODES)


def get_risk_rules(rate_grid: DataFrame) -> DataFrame:
    """Return the rules of the four risk grids with their owner columns. Codes outside a grid's key are set to null."""
    grids_by_code = {
        code: [grid for grid, codes in RISK_GRIDS.items() if code in codes]
        for code in RISK_CODES
    }
    code_columns = {
        code: when(col("grid_nm").isin(grids), col(code))
        for code, grids in grids_by_code.items()
    }
    return (
        _get_grid_rules(rate_grid, RISK_GRIDS).withColumns(code_columns).drop("cc_code")
    )


def deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate adjustment rules on ``RULE_DEDUP_KEY``, keeping the minimum multiplier."""
    return rules.groupBy(*RULE_DEDUP_KEY).agg(F.min("multiplier").alias("multiplier"))


def prioritize_rules(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Add each adjustment rule's priority as ``strength``.

    Rules with null keys and inheritable rules with an unknown owner depth are dropped.
    """
    depths = products.select("rss_product_id", "product_hierarchy_depth")
    priority_expr = (
        f"if(inherited, product_hierarchy_depth, {DIRECT_RULE_PRIORITY}) AS strength"
    )
    rules_with_depth = lookup(
        rules.dropna(subset=RULE_DEDUP_KEY), depths, {"holder_id": "rss_product_id"}
    )
    return rules_with_depth.selectExpr(*rules.columns, priority_expr).filter(
        "strength IS NOT NULL"
    )


def resolve_rule_precedence(
    targets: DataFrame, ranked_rules: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join products to their candidate rules and add the ``outcome`` of each match.

    The highest-priority rules per product and conflict key are 'applied'. The rest are 'overridden' by a direct
    rule or 'shadowed' by a deeper owner's rule. Each window partition contains at most six rule groups.
    """
    max_priority = F.max("strength").over(
        Window.partitionBy("rss_product_id", *CONFLICT_KEY)
    )
    outcome_conditions = {
        "applied": "strength = strongest",
        "overridden": f"strongest = {DIRECT_RULE_PRIORITY}",
    }
    return (
        join_applicable_rules(targets, ranked_rules, extra_keys)
        .withColumn("strongest", max_priority)
        .withColumn("outcome", first_match(outcome_conditions, otherwise="shadowed"))
        .drop("strength", "strongest")
    )


def get_inherited_rules(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Return the inherited adjustment rules that are applied to each product."""
    return resolve_rule_precedence(
        select_product_paths(products), prioritize_rules(rules, products)
    ).filter("inherited AND outcome = 'applied'")


def resolve_adjustments(
    rate_grid: DataFrame, products: DataFrame, *carried: str
) -> DataFrame:
    """Resolve the adjustment grids per product as the unchanged direct rules plus the applied inherited rules.

    ``carried`` lists additional rule columns to pass through.
    """
    rules = get_adjustment_rules(rate_grid)
    if find_skewed_keys(rules, RULE_DEDUP_KEY, MAX_CLAIM_RULES) is None:
        inherited_rules = get_inherited_rules(rules, products)
    else:
        inherited_rules = join(
            get_inherited_rules(deduplicate_rules(rules), products).drop("multiplier"),
            rules,
            RULE_DEDUP_KEY,
        )
    direct_rules = rules.filter("NOT inherited").withColumnRenamed(
        "holder_id", "rss_product_id"
    )
    columns = [
        "grid_nm",
        "src_system_cd",
        "rss_product_id",
        "cc_code",
        "start_dt",
        "end_dt",
        "multiplier",
        "inherited",
    ]
    return direct_rules.select(*carried, *columns).unionByName(
        inherited_rules.select(*carried, *columns)
    )


def expand_risk_rules(
    rules: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the risk rules expanded per applicable product, and the direct rules for IDs not in the hierarchy."""
    direct_rules = (
        rules.filter("NOT inherited")
        .withColumnRenamed("holder_id", "rss_product_id")
        .drop("inherited")
    )
    unmatched_rules = join(
        direct_rules, products.select("rss_product_id"), ["rss_product_id"], "left_anti"
    )
    return (
        join_applicable_rules(select_product_paths(products), rules).drop(
            *RULE_OWNER_KEY
        ),
        unmatched_rules,
    )


def resolve_risk(rate_grid: DataFrame, products: DataFrame, *carried: str) -> DataFrame:
    """Resolve the risk grids per product as the distinct union of direct and inherited rules, without overrides.

    ``carried`` lists additional rule columns to pass through.
    """
    columns = [
        "grid_nm",
        "src_system_cd",
        "rss_product_id",
        "start_dt",
        "end_dt",
        *RISK_CODES,
        "multiplier",
    ]
    matched_rules, unmatched_rules = expand_risk_rules(
        get_risk_rules(rate_grid).distinct(), products
    )
    return (
        matched_rules.distinct().unionByName(unmatched_rules).select(*carried, *columns)
    )


@job
def grid_adjustment_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve both adjustment grids: a product inherits its deepest ancestor's rules unless it has its own.

    Rules tied on depth and duplicate rules are all retained.
    """
    inputs = Inputs(spark, data_dir)
    return resolve_adjustments(inputs["rate_grid"], inputs["product_tree"])


@job
def grid_risk_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the four risk grids as the distinct union of each product's direct and inherited rules."""
    inputs = Inputs(spark, data_dir)
    return resolve_risk(inputs["rate_grid"], inputs["product_tree"])
