import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    LANGUAGES,
    collect_sorted_by_id,
    documents,
    prose,
    read_sample_rows,
)
from tradeloom.llm.jobs import language_predictions
from tradeloom.llm.language import (
    drop_undetermined,
    model_words,
    train_language_model,
    with_language,
)
from tradeloom.llm.lattice import Lattice

PIECES = [b"a", b"b", b"ab", b"ba", b"aa", b"abab", b"bbb"]
WORDS = [b"a", b"abab", b"bbbbaab", b"ab", b"aababba"]


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[piece_id]) :])
    ]


@pytest.fixture(scope="module")
def probabilities() -> np.ndarray:
    return np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T


@pytest.fixture(scope="module")
def model(spark, piece_model):
    rng = random.Random(1)
    rows = [(prose(rng, 80, lang), lang) for lang in LANGUAGES for _ in range(20)]
    rows += [(None, "xx"), ("1 2 3", "xx"), (prose(rng, 80), None)]
    docs = documents(
        spark, [text for text, _ in rows], langs=[lang for _, lang in rows]
    )
    return train_language_model(docs, piece_model, bytes_per_language=6000)


def test_forward_algorithm_sums_over_all_segmentations(probabilities):
    expected = [
        np.log(
            sum(
                probabilities[path].prod(axis=0)
                for path in enumerate_segmentations(word)
            )
        )
        for word in WORDS
    ]
    assert np.allclose(
        Lattice(PIECES, probabilities).log_likelihoods(pa.array(WORDS)), expected
    )


def test_expected_counts_weight_segmentations_by_probability(probabilities):
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, counts):
        path_probs = {
            tuple(path): probabilities[path, 1].prod()
            for path in enumerate_segmentations(word)
        }
        for path, prob in path_probs.items():
            np.add.at(expected, list(path), count * prob / sum(path_probs.values()))
    assert np.allclose(
        Lattice(PIECES, probabilities).expected_counts(pa.array(WORDS), counts, 1),
        expected,
    )


def test_long_word_does_not_underflow():
    lattice = Lattice([b"a"], np.array([[1e-9]]))
    assert lattice.log_likelihoods(pa.array([b"a" * 500]))[0, 0] == pytest.approx(
        500 * math.log(1e-9)
    )


def test_word_splitting_covers_entire_text():
    actual = model_words(
        pa.array(["", " Ab\xa0é\n", "x" * 2500 + " y", " "])
    ).to_pylist()
    assert actual == [
        [],
        [b" ab", " é".encode()],
        [b" " + b"x" * 1023, b"x" * 1024, b"x" * 453, b" y"],
        [],
    ]


def test_predicts_dominant_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    rows = [(prose(rng, 6, lang), lang) for lang in LANGUAGES for _ in range(30)]
    rows += [
        (prose(rng, 2000, "en") + prose(rng, 20_000, "de"), "de"),
        (prose(rng, 9, "ru").upper(), "ru"),
    ]
    predictions = collect_sorted_by_id(
        with_language(documents(spark, [text for text, _ in rows]), model)
    )
    assert model.languages == sorted(LANGUAGES)
    assert [row["lang_pred"] for row in predictions] == [lang for _, lang in rows]


def test_only_texts_without_letters_are_undetermined(spark, model, texts):
    docs = documents(spark, texts)
    predictions = collect_sorted_by_id(with_language(docs, model))
    for row in predictions:
        has_letters = any(character.isalpha() for character in row["text"] or "")
        assert (
            (row["lang_pred"] in LANGUAGES and 0.33 < row["score"] <= 1)
            if has_letters
            else row["lang_pred"] == "und"
        )
    filtered_df = drop_undetermined(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert [row["doc_id"] for row in collect_sorted_by_id(filtered_df)] == [
        row["doc_id"] for row in predictions if row["score"] > 0.5
    ]


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, piece_model
):
    docs = documents(spark, ["words", "12"], langs=[None, None])
    model = train_language_model(docs, piece_model)
    assert [
        row["lang_pred"] for row in collect_sorted_by_id(with_language(docs, model))
    ] == ["und", "und"]
    assert [row.text for row in drop_undetermined(docs, model).collect()] == ["words"]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    predictions = collect_sorted_by_id(language_predictions(spark, sample_dir))
    assert [row["held_out"] for row in predictions] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in sorted(labels)
    ]
    match_counts = Counter(
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    )
    assert match_counts[True] >= 0.98 * match_counts.total()
