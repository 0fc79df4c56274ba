"""Near-duplicate detection: MinHash LSH with tensored banding, verified by exact Jaccard similarity.

Documents with identical shingle sets are deduplicated first, and the rest are hashed into LSH buckets. A bucket
may hold a third of the corpus, so its pairs are never enumerated. Instead, each member is compared with the bucket's
hub (its most representative member), and matches are merged into connected components. This resolves most buckets.

If a bucket still spans several components, any missing edge must involve a minority member, one outside the largest
component. Two exact bounds prune nearly all of these candidates, and the rest are verified on the full shingle sets.
In the end, any two members of a bucket are either in the same component or known not to match.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradeloom.functions import named
from tradeloom.llm.batches import make_batch_udf
from tradeloom.llm.columns import sanitize_utf8
from tradeloom.llm.components import merge_components, relabel
from tradeloom.llm.membership import filter_by_ids, exclude_by_ids
from tradeloom.llm.minhash import SHINGLE_SET_SCHEMA, SKETCH_SCHEMA, MinHashConfig
from tradeloom.operators.groups import repartition_across_cores
from tradeloom.operators.joins import join, semi_join, lookup
from tradeloom.sources.scratch import materialize

# Approximate number of minority members per bucket processed in the first round, and the growth factor per round.
# Their matches often merge components, so the remaining minority members need no comparison.
OUTSIDERS_PER_ROUND = 256


def near_duplicate_components(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Rows with a null or
    blank text or a null id match nothing and are kept. Duplicate rows get the same result, and different texts
    with the same id form a single graph node. Other columns are ignored.
    """
    texts = docs.select(*named(id=col(id_column), text=sanitize_utf8(text_column)))
    sketch_udf = make_batch_udf(docs.sparkSession, config.sketches, SKETCH_SCHEMA)
    sketches = materialize(
        texts.select("id", sketch_udf(col("text")).alias("sketch")).select(
            "id", "sketch.*"
        )
    )
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("digest")
        .agg(*named(id="min(id)", halves="first(halves)"))
    )
    shared_keys = _find_shared_half_keys(distinct_sets)
    star_edges = _build_star_edges(shared_keys)
    shingle_udf = make_batch_udf(
        docs.sparkSession, config.shingle_sets, SHINGLE_SET_SCHEMA
    )
    candidates = filter_by_ids(texts, texts["id"], shared_keys.select("id")).distinct()
    sets = materialize(
        candidates.select("id", shingle_udf(col("text")).alias("found")).select(
            "id", "found.*"
        )
    )

    empty_labels = star_edges.selectExpr("spoke AS node", "hub AS root").limit(0)
    initial_pairs = star_edges.selectExpr("*", "spoke AS component", "hub AS other")
    labels = merge_components(
        empty_labels, _confirmed(initial_pairs, sets, config.percent)
    )
    labels = _resolve_components(
        _find_unresolved_sets(shared_keys, star_edges, labels),
        labels,
        sets,
        config.percent,
    )
    components = relabel(
        distinct_sets.selectExpr("digest", "id AS component"), "component", labels
    )
    component_expr = "if(id IS NULL, NULL, coalesce(component, id))"
    return lookup(sketches.drop("halves"), components, ["digest"]).select(
        col("id").alias(id_column),
        "n_shingles",
        *named(component_id=component_expr, kept=f"id <=> {component_expr}"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicate_components` keeps, with all their columns.

    Rows that share an id are kept or dropped together.
    """
    texts = docs.select(*named(id=col(id_column), text=col(text_column)))
    duplicate_ids = (
        near_duplicate_components(texts, config, "id").filter("NOT kept").select("id")
    )
    return exclude_by_ids(docs, docs[id_column], materialize(duplicate_ids.distinct()))


def _find_shared_half_keys(distinct_sets: DataFrame) -> DataFrame:
    """Return the sets with at least two shared ``halves``, and the summed frequency of those keys as ``typicality``.

    Two sets share a bucket key only if they share both of its half keys, so most documents need no bucket key.
    """
    half_keys = distinct_sets.selectExpr("id", "explode(halves) AS half")
    collisions = join(
        half_keys, half_keys.groupBy("half").count().filter("count > 1"), ["half"]
    )
    shared_keys = collisions.groupBy("id").agg(
        *named(halves="collect_set(half)", typicality="sum(count)")
    )
    return materialize(shared_keys.filter("size(halves) > 1"))


def _build_star_edges(shared_keys: DataFrame) -> DataFrame:
    """Return the distinct edges between each bucket's ``hub`` and every other member (``spoke``)."""
    keys_expr = "flatten(transform(halves, (one, at) -> transform(slice(halves, 1, at), other -> one ^ other)))"
    members = repartition_across_cores(shared_keys, "id").selectExpr(
        f"explode({keys_expr}) AS bucket", "id", "typicality"
    )
    hubs = members.groupBy("bucket").agg(
        *named(hub="max(struct(typicality, id)).id", size="count(*)")
    )
    spokes = members.selectExpr("bucket", "id AS spoke")
    edges = join(spokes, hubs.filter("size > 1"), ["bucket"], where="spoke <> hub")
    return materialize(edges.select("spoke", "hub").distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the component ids of the pairs whose exact Jaccard similarity meets the threshold.

    Hubs are joined last: the rows are wide by then, so adaptive query execution detects and splits a skewed hub.
    """
    joined = join(pairs, sets.selectExpr("id", "shingles AS mine"), {"spoke": "id"})
    joined = join(joined, sets.selectExpr("id", "shingles AS theirs"), {"hub": "id"})
    is_match = _meets_jaccard_threshold(
        "size(array_intersect(mine, theirs))", "size(mine) + size(theirs)", percent
    )
    return joined.filter(is_match).select("component", "other")


def _find_unresolved_sets(
    shared_keys: DataFrame, star_edges: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the sets whose ``component`` shares a bucket with another component."""
    cross_edges = relabel(relabel(star_edges, "spoke", labels), "hub", labels).filter(
        "spoke <> hub"
    )
    labelled = relabel(
        shared_keys.selectExpr("id", "halves", "id AS component"), "component", labels
    )
    return semi_join(
        labelled,
        cross_edges.selectExpr("explode(array(spoke, hub)) AS component"),
        ["component"],
    )


def _resolve_components(
    pending: DataFrame, labels: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Find all matches of the minority sets in ``pending``, in growing batches, and return the updated labels."""
    batch_size = OUTSIDERS_PER_ROUND
    while not (members := _prune_by_overlap_bound(pending, sets, percent)).isEmpty():
        minority = materialize(
            _find_minority_sets(members).selectExpr(
                "id", f"pmod(xxhash64(id), crowd) < {batch_size} AS due"
            )
        )
        batch = minority.filter("due")
        pairs = _generate_candidate_pairs(
            join(members, batch, ["id"], "left_semi"), members, percent
        )
        labels = merge_components(labels, _confirmed(pairs, members, percent))
        if minority.filter("NOT due").isEmpty():
            break
        remaining = (
            join(members, batch, ["id"], "left_anti")
            .select(*pending.columns)
            .distinct()
        )
        pending = relabel(remaining, "component", labels)
        sets = members
        batch_size = batch_size * OUTSIDERS_PER_ROUND
    return labels


def _prune_by_overlap_bound(
    pending: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Keep the pending sets whose ``max_overlap`` (shingles shared with any other component) allows a match.

    This bound needs no pairwise comparison. It prunes the cases that would make a bucket quadratic: documents that
    share only a common passage, and large near-duplicate clusters that resemble each other but miss the threshold.
    """
    joined = materialize(join(pending, sets.select("id", "shingles", "parity"), ["id"]))
    if joined.isEmpty():
        return joined
    shingles = joined.selectExpr("id", "component", "explode(shingles) AS shingle")
    shared = (
        shingles.groupBy("shingle")
        .agg(*named(crosses="min(component) < max(component)"))
        .filter("crosses")
    )
    overlaps = (
        join(shingles, shared, ["shingle"], "left_semi")
        .groupBy("id")
        .agg(*named(max_overlap="count(*)"))
    )
    return materialize(
        join(
            joined,
            overlaps,
            ["id"],
            where=f"100 * max_overlap >= {percent}L * size(shingles)",
        )
    )


def _find_minority_sets(members: DataFrame) -> DataFrame:
    """Return sets outside the largest component of a half key; ``crowd`` is the max minority count of those keys."""
    half_keys = members.selectExpr("explode(halves) AS half", "id", "component")
    sizes = half_keys.groupBy("half", "component").count()
    largest = sizes.groupBy("half").agg(
        *named(main="max(struct(count, component))", crowd="sum(count) - max(count)")
    )
    minority = join(
        half_keys,
        largest.filter("crowd > 0"),
        ["half"],
        where="component <> main.component",
    )
    return minority.groupBy("id").agg(*named(crowd="max(crowd)"))


def _generate_candidate_pairs(
    minority: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Pair each minority set with the sets of other components that share a bucket and may meet the threshold.

    Each pair is emitted once, under its smallest shared half key. Every bit that differs between two parity bitmaps
    implies a shingle found in only one of the sets, which bounds their overlap.
    """
    fields = "struct(id, component, halves, parity, max_overlap, size(shingles) AS n)"
    hamming_dist = "aggregate(zip_with(one.parity, other.parity, (a, b) -> bit_count(a ^ b)), 0, (sum, n) -> sum + n)"
    shared_keys = "array_intersect(one.halves, other.halves)"
    conditions = [
        "one.component <> other.component",
        _meets_jaccard_threshold(
            "least(one.max_overlap, other.max_overlap)", "one.n + other.n", percent
        ),
        f"half <= array_min({shared_keys}) AND size({shared_keys}) > 1",
        _meets_jaccard_threshold(
            f"(one.n + other.n - {hamming_dist}) DIV 2", "one.n + other.n", percent
        ),
    ]
    pairs = join(
        members.selectExpr("explode(halves) AS half", f"{fields} AS one"),
        minority.selectExpr("explode(halves) AS half", f"{fields} AS other"),
        ["half"],
        where=" AND ".join(conditions),
    )
    return pairs.selectExpr(
        "one.id AS spoke",
        "other.id AS hub",
        "one.component",
        "other.component AS other",
    )


def _meets_jaccard_threshold(overlap: str, total_size: str, percent: int) -> str:
    """Build an integer-only SQL predicate for the Jaccard threshold from two sets' overlap and summed sizes."""
    return f"{100 + percent}L * ({overlap}) >= {percent}L * ({total_size})"
