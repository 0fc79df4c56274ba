"""Reports for grid maintainers: rule coverage, conflicts and repricing changes."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import job
from tradeloom.functions import first_match, named
from tradeloom.operators.joins import union_all
from tradeloom.operators.overlaps import count_conflicts
from tradeloom.operators.periods import IS_NON_EMPTY_PERIOD, find_skewed_period_keys
from tradeloom.plans.grids.reach import RULE_OWNER_KEY, select_product_paths
from tradeloom.plans.grids.resolve import (
    RULE_DEDUP_KEY,
    RISK_CODES,
    get_adjustment_rules,
    deduplicate_rules,
    prioritize_rules,
    resolve_rule_precedence,
    get_inherited_rules,
    get_risk_rules,
    expand_risk_rules,
)
from tradeloom.sources import Inputs, materialize


def summarize_rule_coverage(rate_grid: DataFrame, products: DataFrame) -> DataFrame:
    """Count the products covered by each inheritable adjustment rule, broken down by outcome."""
    ranked_rules = prioritize_rules(
        deduplicate_rules(get_adjustment_rules(rate_grid)), products
    )
    outcomes = resolve_rule_precedence(
        select_product_paths(products), ranked_rules
    ).select(*RULE_DEDUP_KEY, "outcome")
    return (
        union_all([outcomes, ranked_rules.select(*RULE_DEDUP_KEY)])
        .filter("inherited")
        .groupBy(
            "grid_nm",
            "src_system_cd",
            *named(rss_product_id="holder_id"),
            "cc_code",
            "start_dt",
            "end_dt",
        )
        .agg(
            *named(
                reached="count(outcome)",
                overridden="count_if(outcome = 'overridden')",
                shadowed="count_if(outcome = 'shadowed')",
                applied="count_if(outcome = 'applied')",
            )
        )
    )


def find_risk_conflicts(rate_grid: DataFrame, products: DataFrame) -> DataFrame:
    """Find resolved risk-grid keys that have overlapping periods with different multipliers.

    Skew is detected before expansion: a resolved key gets its rules from at most six owners, so it can only
    have many periods if one of those owners does.
    """
    key_columns = ["grid_nm", "src_system_cd", *RISK_CODES]
    rules = get_risk_rules(rate_grid).filter(
        f"holder_id IS NOT NULL AND multiplier IS NOT NULL AND {IS_NON_EMPTY_PERIOD}"
    )
    skewed_keys = find_skewed_period_keys(rules, [*RULE_OWNER_KEY, *key_columns])
    if skewed_keys is not None:
        rules = rules.distinct()
        skewed_keys = materialize(
            union_all(expand_risk_rules(skewed_keys, products)).distinct()
        )
    resolved = union_all(expand_risk_rules(rules, products))
    return count_conflicts(
        resolved, ["rss_product_id", *key_columns], "multiplier", skewed_keys
    ).select(
        "grid_nm",
        "src_system_cd",
        "rss_product_id",
        *RISK_CODES,
        "pair_count",
        "first_conflict_dt",
    )


def find_repricing_changes(rate_grid: DataFrame, products: DataFrame) -> DataFrame:
    """Find keys whose minimum multiplier differs between the two resolved adjustment grids."""
    deduplicated_rules = deduplicate_rules(
        get_adjustment_rules(rate_grid).dropna(subset=RULE_DEDUP_KEY)
    )
    inherited_rules = get_inherited_rules(deduplicated_rules, products)
    direct_rules = deduplicated_rules.filter("NOT inherited").withColumnRenamed(
        "holder_id", "rss_product_id"
    )
    change_type = first_match(
        {"added": "pre_multiplier IS NULL", "removed": "multiplier IS NULL"},
        otherwise="changed",
    )
    return (
        union_all([direct_rules, inherited_rules])
        .groupBy("src_system_cd", "rss_product_id", "cc_code", "start_dt", "end_dt")
        .agg(
            *named(
                multiplier="min(multiplier) FILTER (WHERE grid_nm = 'ADJUSTMENT')",
                pre_multiplier="min(multiplier) FILTER (WHERE grid_nm = 'ADJUSTMENT_PRE')",
            )
        )
        .filter("NOT multiplier <=> pre_multiplier")
        .withColumn("change_type", change_type)
    )


@job
def grid_rule_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products for which each inheritable adjustment rule is applied, overridden or shadowed."""
    inputs = Inputs(spark, data_dir)
    return summarize_rule_coverage(inputs["rate_grid"], inputs["product_tree"])


@job
def grid_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resolved risk-grid keys with different multipliers on the same day, which make lookups ambiguous."""
    inputs = Inputs(spark, data_dir)
    return find_risk_conflicts(inputs["rate_grid"], inputs["product_tree"])


@job
def grid_repricing_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the multipliers added, removed or changed by repricing for each product, currency and period."""
    inputs = Inputs(spark, data_dir)
    return find_repricing_changes(inputs["rate_grid"], inputs["product_tree"])
