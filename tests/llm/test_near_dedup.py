import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    WORD,
    documents,
    apply_random_edits,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows
from tradeloom.llm import near_dedup
from tradeloom.llm.components import merge_components
from tradeloom.llm.jobs import near_duplicates
from tradeloom.llm.minhash import MinHashConfig
from tradeloom.llm.near_dedup import drop_near_duplicates, near_duplicate_components


def shingles(text: str | None) -> set[str]:
    words = WORD.findall((text or "").encode().lower().decode())
    return (
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        return 100 * len(left & right) >= threshold_pct * (
            len(left) + len(right) - len(left & right)
        )

    roots = find_component_roots(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def test_components_match_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "OUTSIDERS_PER_ROUND", 12)
    rng = random.Random(1)
    base_text = prose(rng, 200)
    shared_passage = prose(rng, 150)
    edit_chain = [prose(rng, 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    # Sharing 8 of 10 shingles is exactly at the similarity threshold; 7 of 9 is just below it.
    boundary_texts = [
        " ".join(f"{word}{i}" for i in range(n))
        for word, n in [("p", 12), ("P", 14), ("q", 11), ("q", 13)]
    ]
    corpus = [
        *texts,
        *boundary_texts,
        *edit_chain,
        *(apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(120)),
        *(f"{shared_passage} {prose(rng, rng.randint(5, 60))}" for _ in range(60)),
        *("É b c", "é b c"),
    ]
    rng.shuffle(corpus)
    assert_same_rows(
        near_duplicate_components(documents(spark, corpus)),
        brute_force_near_duplicates(dict(enumerate(corpus)), 80),
    )


def test_separates_large_similar_clusters_without_comparing_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(2)
    pair_counts = []
    original_confirmed = near_dedup._confirmed
    text_a = prose(rng, 300)
    text_b = " ".join([*text_a.split()[:255], prose(rng, 45)])
    corpus = [
        apply_random_edits(rng, base_text, 1)
        for base_text in (text_a, text_b)
        for _ in range(500)
    ]
    monkeypatch.setattr(
        near_dedup,
        "_confirmed",
        lambda *args: pair_counts.append(args[0].count()) or original_confirmed(*args),
    )
    components_df = near_duplicate_components(documents(spark, corpus))
    assert_same_rows(
        components_df.groupBy("component_id").count(), [(0, 500), (500, 500)]
    )
    assert sum(pair_counts) < 10 * len(corpus)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    assert_same_rows(
        near_duplicates(spark, sample_dir), brute_force_near_duplicates(texts, 85)
    )


def test_keeps_blank_texts_and_null_ids_and_treats_duplicate_rows_consistently(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (4, "A  b"),
        (4, "A  b"),
        (None, "a b"),
    ]
    docs = documents(
        spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [row for row in rows if row[0] != 4]
    )


def test_half_key_collision_rate_matches_false_negative_assumptions():
    config = MinHashConfig(80)
    texts = [
        " ".join(f"w{pair_id}.{i}" for i in range(num_words))
        for pair_id in range(2000)
        for num_words in (84, 104)
    ]
    half_keys = config.sketches(pa.array(texts)).field("halves").to_pylist()
    match_counts = [
        len(set(left) & set(right))
        for left, right in zip(half_keys[::2], half_keys[1::2])
    ]
    assert sum(match_counts) / len(match_counts) / config.half_keys == pytest.approx(
        0.8**4, abs=0.01
    )
    assert sum(count < 2 for count in match_counts) <= 1


def test_merges_components_of_long_chain_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(10**6), 400)
    edges = [*zip(nodes[:200], nodes[1:200]), *((10**7, node) for node in nodes[200:])]
    empty_labels_df = spark.range(0).selectExpr("id AS node", "id AS root")
    labels_df = merge_components(
        empty_labels_df, spark.createDataFrame(edges, "a bigint, b bigint").coalesce(2)
    )
    assert_same_rows(
        labels_df,
        [
            pair
            for pair in find_component_roots([*nodes, 10**7], edges).items()
            if pair[0] != pair[1]
        ],
    )
