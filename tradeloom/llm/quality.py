"""Document quality filtering based on per-language character class and common word distributions.

A language reference holds both histograms. A document is rejected if either of its histograms exceeds a
length-adjusted Jensen-Shannon distance from the reference. Two base rules apply first: a minimum word count and
a maximum percentage of words in repeated n-grams.

References are fitted on the unfiltered input corpus, so they must be robust to outliers: documents are
deduplicated by content, and each character class uses its median share across documents.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    median,
    regexp_count,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tradeloom.functions import named, with_computed
from tradeloom.llm.columns import WHITE_SPACE, text_or_empty, split_words
from tradeloom.llm.membership import exclude_by_ids
from tradeloom.operators.joins import semi_join
from tradeloom.sources.scratch import materialize

# Character classes counted within words. Histograms append two more: other special characters and plain letters.
CHARACTER_CLASSES = {
    "upper case": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "prose punctuation": r".,;:'\x22()\-\p{Pi}\p{Pf}、。，",
}
PLAIN_LETTERS = r"a-z\p{Ll}\p{Lm}\p{Lo}\p{M}"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
# Phone numbers have up to 15 digits, and card numbers up to 19.
MAX_NUMBER_LENGTH = 19

COMMON_WORDS = 24
# Minimum number of distinct documents required to fit a language's reference.
MIN_REFERENCE_DOCUMENTS = 10

_REFERENCES_SCHEMA = "array<struct<lang:string, words:array<string>, word_shares:array<double>, class_shares:array<double>>>"


@dataclass(frozen=True)
class LanguageReference:
    """A language's common word and character class distributions. The last word share covers all other words."""

    lang: str | None
    words: Sequence[str]
    word_shares: Sequence[float] = ()
    class_shares: Sequence[float] = ()


@dataclass(frozen=True)
class DistanceLimit:
    """A distance threshold of ``sqrt(distance ** 2 + noise / n)`` for a histogram of ``n`` items.

    ``noise`` accounts for sampling variance in short texts. The check is skipped below ``min_items``.
    """

    distance: float
    noise: float
    min_items: int

    def used_share(self, distance: Column, item_count: Column) -> Column:
        """Return the ratio of the distance to its threshold; values above 1 fail the check."""
        threshold = sqrt(self.distance**2 + self.noise / greatest(item_count, lit(1)))
        return when(item_count >= self.min_items, distance / threshold).otherwise(0.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Sample size is measured in word characters for ``classes`` and in words for ``words``.

    Set ``references`` from :func:`build_language_references` to compare against a trusted corpus instead of the input.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    classes: DistanceLimit = DistanceLimit(distance=0.16, noise=10.0, min_items=30)
    words: DistanceLimit = DistanceLimit(distance=0.25, noise=8.0, min_items=30)
    references: Sequence[LanguageReference] | None = None


def quality_report(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Return the id, counts, ``base_failed``, ``kept`` and both distances for each input row. No text is shuffled.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    repeated 5-grams. Null text has no words and fails, and a null language is treated as a separate language.
    A document too far from its declared language is scored against the nearest one, reported as ``reference_lang``,
    so a wrong label alone does not reject it. If its language has no reference, the word distribution check is
    skipped; with no references at all, only the base rules apply. Duplicate rows get the same result. Other columns
    are ignored.
    """
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return _apply_quality_rules(
        _select_keyed_docs(docs, id_column, text_column, lang_column), rules
    ).select(
        col("key.id").alias(id_column),
        *(col(name).cast("bigint") for name in count_columns),
        *(
            "base_failed",
            "kept",
            "fit.class_distance",
            "fit.word_distance",
            "fit.reference_lang",
        ),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`quality_report` marks as ``kept``, preserving all columns."""
    rejected_keys = (
        _apply_quality_rules(
            _select_keyed_docs(docs, id_column, text_column, lang_column), rules
        )
        .filter("NOT kept")
        .select("key")
    )
    return exclude_by_ids(
        docs,
        _row_key(docs, id_column, text_column, lang_column),
        materialize(rejected_keys.distinct()),
    )


def build_language_references(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> list[LanguageReference]:
    """Fit language references on ``docs`` for use in scoring other corpora."""
    return _fit_references(
        _select_keyed_docs(docs, id_column, text_column, lang_column), QualityRules()
    )[0]


def jensen_shannon_distance(distribution: Column, reference: Column) -> Column:
    """Compute the Jensen-Shannon distance, from 0 to 1, between two arrays that each sum to 1."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q)) / 2).otherwise(0.0)

    terms = zip_with(
        distribution, reference, lambda p, q: half_kl_term(p, q) + half_kl_term(q, p)
    )
    return sqrt(
        greatest(aggregate(terms, lit(0.0), lambda acc, term: acc + term), lit(0.0))
    )


def _row_key(
    docs: DataFrame, id_column: str, text_column: str, lang_column: str
) -> Column:
    return struct(
        *named(
            id=docs[id_column], content=xxhash64(docs[lang_column], docs[text_column])
        )
    )


def _select_keyed_docs(
    docs: DataFrame, id_column: str, text_column: str, lang_column: str
) -> DataFrame:
    key = _row_key(docs, id_column, text_column, lang_column)
    return docs.select(
        *named(
            key=key,
            text=text_or_empty(text_column),
            lang=docs[lang_column].cast("string"),
        )
    )


def _apply_quality_rules(df: DataFrame, rules: QualityRules) -> DataFrame:
    if rules.references is None:
        references, profiles = _fit_references(df, rules)
    else:
        references = rules.references
        profiles = _compute_profiles(df, rules.references, rules)
    passes_rules = expr("NOT base_failed AND coalesce(fit.used_share <= 1, true)")
    return _with_best_fit(profiles, references, rules).withColumn("kept", passes_rules)


def _fit_references(
    df: DataFrame, rules: QualityRules
) -> tuple[list[LanguageReference], DataFrame]:
    """Fit language references and return them with the document profiles. Scans the text twice."""
    common_words = _find_common_words(df)
    profiles = materialize(_compute_profiles(df, common_words.values(), rules))
    valid_profiles = with_computed(
        profiles.filter("NOT base_failed"),
        listed=get(_filter_references_by_lang(common_words.values()), 0)["words"],
    )
    shares = valid_profiles.select(
        "lang",
        "key.content",
        "class_shares",
        _word_shares(col("listed")).alias("word_shares"),
    )
    # Round to limit the number of distinct values the exact median holds in memory.
    medians = [
        median(F.round(col("class_shares")[i], 4))
        for i in range(len(CHARACTER_CLASSES) + 1)
    ]
    means = [F.round(avg(get("word_shares", i)), 6) for i in range(COMMON_WORDS)]
    language_stats = (
        materialize(shares)
        .filter("word_shares IS NOT NULL")
        .distinct()
        .groupBy("lang")
        .agg(
            *named(
                documents="count(*)",
                classes=array(*medians),
                words=array_compact(array(*means)),
            )
        )
        .filter(f"documents >= {MIN_REFERENCE_DOCUMENTS}")
    )
    references = [
        LanguageReference(
            row.lang,
            common_words[row.lang].words,
            _append_remainder_share(row.words),
            _append_remainder_share(row.classes),
        )
        for row in language_stats.collect()
    ]
    return references, profiles


def _find_common_words(df: DataFrame) -> Mapping[str | None, LanguageReference]:
    """Find the most frequent words in each language.

    Each task ranks its own counts first, so a language's window partition holds ``COMMON_WORDS`` rows per task.
    Languages with too few documents for a reference are excluded to avoid collecting spurious labels to the driver.
    """
    word_counts = (
        df.select("lang", explode(split_words(col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = (
        word_counts.withColumn("rank", rank)
        .filter(f"rank <= {COMMON_WORDS}")
        .groupBy("lang")
        .agg(*named(words="sort_array(collect_list(word))"))
    )
    eligible_languages = (
        df.groupBy("lang").count().filter(f"count >= {MIN_REFERENCE_DOCUMENTS}")
    )
    rows = semi_join(top_words, eligible_languages, ["lang"], null_safe=True).collect()
    return {row.lang: LanguageReference(row.lang, row.words) for row in rows}


def _append_remainder_share(shares: Sequence[float]) -> list[float]:
    total = max(sum(shares), 1.0)
    return [share / total for share in (*shares, total - sum(shares))]


def _compute_profiles(
    df: DataFrame, references: Iterable[LanguageReference], rules: QualityRules
) -> DataFrame:
    """Compute the per-document metrics used by the quality rules, then drop the text."""
    vocabulary = sorted(
        set(chain.from_iterable(reference.words for reference in references))
    )
    df = with_computed(
        df,
        words=split_words(col("text")),
        marks=_extract_special_chars("text"),
        lines=_split_non_blank_lines("text"),
    )
    df = with_computed(
        df,
        n_words=size("words"),
        word_chars=length(array_join("words", "")),
        n_symbols=regexp_count("marks", lit(f"[{SYMBOLS}]")),
        n_dup_lines="size(lines) - size(array_distinct(lines))",
        windows=_window_hashes(col("words")),
        common=F.filter("words", lambda word: word.isin(vocabulary)),
    )
    class_counts = _count_char_classes(col("word_chars"), col("marks"))
    word_count_expr = "struct(word, size(common) - size(array_remove(common, word)))"
    df = with_computed(
        df,
        n_repeat_words=_count_repeated_words(col("windows")),
        class_shares=array(
            *(count / greatest("word_chars", lit(1)) for count in class_counts)
        ),
        word_counts=f"map_from_entries(transform(array_distinct(common), word -> {word_count_expr}))",
    )
    base_failed = f"n_words < {rules.min_words} OR 100L * n_repeat_words > {rules.max_repeat_percent}L * n_words"
    profiles = df.drop("text", "words", "marks", "lines", "windows", "common")
    return profiles.withColumn("base_failed", expr(base_failed))


def _with_best_fit(
    profiles: DataFrame, references: Sequence[LanguageReference], rules: QualityRules
) -> DataFrame:
    """Add ``fit``: distances to the declared language if within the thresholds, otherwise to the nearest language."""

    def compute_distances(reference: Column) -> Column:
        common_shares = _word_shares(reference["words"])
        word_shares = array_append(
            common_shares,
            aggregate(common_shares, lit(1.0), lambda acc, share: acc - share),
        )
        return struct(
            jensen_shannon_distance(
                col("class_shares"), reference["class_shares"]
            ).alias("class_distance"),
            jensen_shannon_distance(word_shares, reference["word_shares"]).alias(
                "word_distance"
            ),
            reference["lang"].alias("reference_lang"),
        )

    def score_fit(fit: Column) -> Column:
        class_ratio = rules.classes.used_share(fit["class_distance"], col("word_chars"))
        word_ratio = rules.words.used_share(fit["word_distance"], col("n_words"))
        max_ratio = greatest(class_ratio, when(size("own_reference") > 0, word_ratio))
        fields = ("class_distance", "word_distance", "reference_lang")
        return struct(
            max_ratio.alias("used_share"), *(fit[name].alias(name) for name in fields)
        )

    def find_nearest(candidates: Column) -> Column:
        return array_min(transform(transform(candidates, compute_distances), score_fit))

    profiles = with_computed(
        profiles, own_reference=_filter_references_by_lang(references)
    )
    profiles = with_computed(profiles, stated=find_nearest(col("own_reference")))
    best_fit = when(expr("stated.used_share <= 1"), col("stated")).otherwise(
        find_nearest(_references_to_literal(references))
    )
    return with_computed(profiles, fit=best_fit)


def _references_to_literal(references: Iterable[LanguageReference]) -> Column:
    """Embed the references as a JSON literal, which Spark parses once during query planning."""
    return from_json(lit(json.dumps(list(map(asdict, references)))), _REFERENCES_SCHEMA)


def _filter_references_by_lang(references: Iterable[LanguageReference]) -> Column:
    return F.filter(
        _references_to_literal(references),
        lambda reference: reference["lang"].eqNullSafe(col("lang")),
    )


def _word_shares(vocabulary: Column) -> Column:
    n_words = greatest("n_words", lit(1))
    return transform(
        vocabulary,
        lambda word: coalesce(try_element_at("word_counts", word), lit(0)) / n_words,
    )


def _extract_special_chars(text_column: str) -> Column:
    """Strip whitespace and plain letters, leaving a few percent of the text that is cheap to classify.

    Valid prose can contain phone and account numbers, so only the first digit of such a number is retained. In
    runs of digits and hex letters longer than ``MAX_NUMBER_LENGTH``, every digit is retained.
    """
    long_hex_pattern = rf"(\p{{N}}[\p{{N}}a-f]{{{MAX_NUMBER_LENGTH},}})"
    number_pattern = r"(\p{N})[\p{N}a-f]*"
    return translate(
        regexp_replace(
            text_column,
            f"[{WHITE_SPACE}{PLAIN_LETTERS}]+|{long_hex_pattern}|{number_pattern}",
            "$1$2",
        ),
        "abcdef",
        "",
    )


def _count_char_classes(word_chars: Column, special_chars: Column) -> list[Column]:
    """Return counts for each of ``CHARACTER_CLASSES``, then other special characters, then plain letters."""
    class_counts = [
        regexp_count(special_chars, lit(f"[{char_class}]"))
        for char_class in CHARACTER_CLASSES.values()
    ]
    other_count = regexp_count(
        special_chars, lit(f"[^{''.join(CHARACTER_CLASSES.values())}]")
    )
    return [*class_counts, other_count, word_chars - length(special_chars)]


def _split_non_blank_lines(text_column: str) -> Column:
    return F.filter(
        split(text_column, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )


def _window_hashes(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return transform(
        start_words,
        lambda word, i: xxhash64(
            word, *(words[i + n] for n in range(1, REPEAT_WINDOW))
        ),
    )


def _count_repeated_words(ngram_hashes: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting keeps this fast for highly repetitive text."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(ngrams, i - 1)["hash"], get(ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(REPEAT_WINDOW), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    sorted_ngrams = sort_array(
        transform(
            ngram_hashes,
            lambda ngram_hash, i: struct(ngram_hash.alias("hash"), i.alias("start")),
        )
    )
    # Transforming a single-element array binds the value to a lambda variable, so it is evaluated only once.
    repeated_count = transform(
        transform(array(sorted_ngrams), find_duplicate_starts), count_covered_words
    )[0]
    return when(size(array_distinct(ngram_hashes)) == size(ngram_hashes), 0).otherwise(
        repeated_count
    )
