import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    LANGUAGES,
    WORD,
    collect_sorted_by_id,
    documents,
    prose,
    read_sample_rows,
)
from tradeloom.llm.jobs import quality_verdicts
from tradeloom.llm.quality import (
    QualityRules,
    drop_low_quality,
    jensen_shannon_distance,
    build_language_references,
    quality_report,
)


def reference_quality_counts(text: str | None) -> dict:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def make_low_quality_texts(rng: random.Random) -> list[str]:
    return [
        prose(rng, 200).upper(),
        "### ".join(prose(rng, 200).split()),
        " ".join(word for word in prose(rng, 600).split() if len(word) > 5),
        " ".join(str(rng.randrange(1000)) for _ in range(200)),
    ]


@pytest.fixture(scope="module")
def clean() -> list[tuple[str, str]]:
    rng = random.Random(2)
    return [
        (prose(rng, rng.choice([12, 40, 150, 900]), lang), lang)
        for lang in LANGUAGES
        for _ in range(30)
    ]


def test_quality_counts_match_reference_implementation(spark, texts):
    ngram = "a b c d e "
    boundary_cases = [
        ngram * 2 + " ".join(map(str, range(filler_count))) for filler_count in (39, 40)
    ]
    texts = [
        *texts,
        *boundary_cases,
        "x\nx\n \n \nx\r\nx",
        "a a a a a a",
        "ab c d e f a bc d e f",
    ]
    for row, text in zip(
        collect_sorted_by_id(quality_report(documents(spark, texts))),
        texts,
        strict=True,
    ):
        assert row.items() >= reference_quality_counts(text).items()
        assert not (row["base_failed"] and row["kept"])


def test_filter_keeps_only_prose_despite_low_quality_duplicates_and_wrong_language_labels(
    spark, clean
):
    rng = random.Random(3)
    low_quality_texts = make_low_quality_texts(rng)
    valid_rows = [
        *clean,
        *((prose(rng, 400, "de"), label) for label in ("en", None, "rare")),
    ]
    rows = [
        *valid_rows,
        *(
            (text, "en")
            for text in [None, "", *low_quality_texts, *low_quality_texts[:1] * 60]
        ),
    ]
    ids = [None, 1, 1, *range(3, len(rows) - 1), 1]
    docs_df = documents(
        spark, [text for text, _ in rows], ids, [lang for _, lang in rows]
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter((row.text, row.lang) for row in filtered_df.collect()) == Counter(
        valid_rows
    )


def test_trusted_references_reject_entirely_low_quality_corpus(spark, clean):
    trusted_df = documents(
        spark, [text for text, _ in clean], langs=[lang for _, lang in clean]
    )
    rules = QualityRules(references=build_language_references(trusted_df))
    assert not any(
        row["kept"]
        for row in collect_sorted_by_id(
            quality_report(
                documents(spark, make_low_quality_texts(random.Random(4))), rules
            )
        )
    )


def test_uses_per_language_references_for_hundreds_of_languages(spark):
    # The languages and their vocabularies are synthetic.
    rng, rows = random.Random(5), []

    def make_random_words(count: int) -> list[str]:
        return ["".join(rng.choices("ghijklmnopqrstuvwxyz", k=6)) for _ in range(count)]

    for lang_index in range(300):
        common_words = make_random_words(24)
        rows += [
            (
                " ".join(rng.sample(common_words * 2 + make_random_words(12), 60)),
                f"l{lang_index}",
                True,
            )
            for _ in range(10)
        ]
        rows.append((" ".join(make_random_words(60)), f"l{lang_index}", False))
    texts, langs, expected = map(list, zip(*rows))
    assert [
        row["kept"]
        for row in collect_sorted_by_id(
            quality_report(documents(spark, texts, langs=langs))
        )
    ] == expected


def test_rejects_prose_dominated_by_long_numbers_but_allows_phone_number(spark, clean):
    # The numbers and hex strings are synthetic.
    rng = random.Random(6)
    number_groups = [
        ["".join(rng.choices(digits, k=256)) for _ in range(6)]
        for digits in ("0123456789", "0123456789abcdef")
    ]
    low_quality_rows = [
        (" ".join([prose(rng, 150), *numbers]), "en") for numbers in number_groups
    ]
    valid_rows = [*clean, (f"{prose(rng, 150)} Call 02025550143.", "en")]
    texts, langs = map(list, zip(*valid_rows, *low_quality_rows))
    actual = [
        row["kept"]
        for row in collect_sorted_by_id(
            quality_report(documents(spark, texts, langs=langs))
        )
    ]
    assert actual == [True] * len(valid_rows) + [False] * len(low_quality_rows)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(lit(a), lit(b)) for a, b in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_quality_verdicts_agree_with_sample_corpus_labels(spark, sample_dir):
    report = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(quality_verdicts(spark, sample_dir))
    }
    for doc in read_sample_rows(sample_dir, "documents"):
        assert (
            report[doc["doc_id"]].items()
            >= reference_quality_counts(doc["text"]).items()
        )
    labeled_rows = [
        (label["quality"], report[label["doc_id"]])
        for label in read_sample_rows(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labeled_rows
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
