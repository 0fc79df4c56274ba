"""Language identification using unigram models that marginalise over all segmentations of a text.

All languages share the vocabulary of a public tokenizer, and each has its own piece probabilities, learnt by
expectation maximisation (EM). No piece spans two words, so a text's likelihood is the product of its word
likelihoods, and both training and scoring operate on distinct words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode_outer, expr, get, lit

from tradeloom.functions import named
from tradeloom.llm.batches import (
    make_batch_udf,
    get_utf8_buffers,
    lengths_to_offsets,
    iter_slices,
)
from tradeloom.llm.columns import sanitize_utf8
from tradeloom.llm.lattice import Lattice
from tradeloom.llm.piece_model import SPACE_MARKER, PieceModel
from tradeloom.sources.scratch import materialize

UNDETERMINED = "und"

TRAINING_BYTES_PER_LANGUAGE = 8 * 2**20
EM_ITERATIONS = 3
# Probability mass spread uniformly over all pieces, so that no text has zero likelihood in any language.
SMOOTHING = 0.01
# Bounds the size of the broadcast model, which has one vocabulary-sized column per language.
MAX_LANGUAGES = 512
# Longer runs without whitespace are split into several words.
MAX_WORD_BYTES = 1024
# Approximate lattice batch size: bytes of words times number of languages.
LATTICE_CELLS = 2**19

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has shape ``(len(pieces), len(languages))``."""

    languages: list[str]
    pieces: list[bytes]
    probabilities: np.ndarray

    @cached_property
    def lattice(self) -> Lattice:
        return Lattice(self.pieces, self.probabilities)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior probability under a uniform prior."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            log_probs = self.log_likelihoods(texts)
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            labels[has_letter] = np.array(self.languages, object)[
                log_probs.argmax(axis=1)
            ][has_letter]
            scores = has_letter / np.exp(
                log_probs - log_probs.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        words = model_words(texts)
        dict_encoded = words.flatten().dictionary_encode()
        batches = iter_slices(
            dict_encoded.dictionary, LATTICE_CELLS // len(self.languages)
        )
        word_scores = np.concatenate(
            [
                np.zeros((0, len(self.languages))),
                *map(self.lattice.log_likelihoods, batches),
            ]
        )
        text_idx = pc.list_parent_indices(words).to_numpy()
        word_idx = dict_encoded.indices.to_numpy()
        return np.stack(
            [
                np.bincount(text_idx, column[word_idx], len(texts))
                for column in word_scores.T
            ],
            axis=1,
        )


def train_language_model(
    docs: DataFrame,
    vocabulary: PieceModel,
    text_column: str = "text",
    lang_column: str = "lang",
    bytes_per_language: int = TRAINING_BYTES_PER_LANGUAGE,
    iterations: int = EM_ITERATIONS,
) -> LanguageModel:
    """Train on labelled rows whose text contains a letter. Duplicate rows are counted each time.

    Languages with more than ``bytes_per_language`` of text are downsampled to about that size by selecting whole
    documents by text hash. With no eligible rows, the model has no languages and always predicts 'und'.
    """
    labelled = docs.select(
        *named(lang=col(lang_column).cast("string"), text=sanitize_utf8(text_column))
    )
    labelled = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    labelled = labelled.withColumn(
        "lot", expr("shiftrightunsigned(xxhash64(text), 11) / pow(2, 53)")
    )
    sample_fraction_expr = (
        f"greatest(min(lot), {bytes_per_language} / sum(octet_length(text)))"
    )
    fractions = dict(
        sorted(
            labelled.groupBy("lang")
            .agg(expr(sample_fraction_expr))
            .take(MAX_LANGUAGES + 1)
        )
    )
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(f"{lang_column} has more than {MAX_LANGUAGES} values")

    pieces = _build_byte_vocabulary(vocabulary)
    model = LanguageModel(
        list(fractions), pieces, np.full((len(pieces), len(fractions)), 1 / len(pieces))
    )
    if not fractions:
        return model
    lang_idx = (array_position(lit(model.languages), col("lang")) - 1).cast("int")
    sample = labelled.withColumn("language", lang_idx).filter(
        col("lot") <= get(lit([*fractions.values()]), lang_idx)
    )
    split_udf = make_batch_udf(docs.sparkSession, model_words, "array<binary>")
    words = sample.select(
        "language", explode_outer(split_udf(col("text"))).alias("word")
    )
    word_counts = materialize(words.groupBy("language", "word").count())
    for _ in range(iterations):
        model = _run_em_step(model, word_counts)
    return model


def with_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score`` (0 to 1), predicted solely from each row's full text.

    Null texts and texts without letters get 'und' with score 0. Ties go to the language whose name sorts first.
    """
    prediction = _predict_language(docs, model, text_column)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def drop_undetermined(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows of ``docs`` whose language prediction scores above ``min_score``.

    A model with no languages cannot score texts, so only texts without letters are dropped in that case.
    """
    if not model.languages:
        return docs.filter(col(text_column).rlike(_LETTER_PATTERN))
    return docs.filter(_predict_language(docs, model, text_column)["score"] > min_score)


def model_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into the model's input words: lowercase UTF-8 bytes, each prefixed with one space."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.string())))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(" ", words.filter(is_nonempty), "")
    )
    text_starts = offsets[
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    ]
    if len(long_word_idx := np.flatnonzero(np.diff(offsets) > MAX_WORD_BYTES)):
        offsets = np.union1d(
            offsets,
            np.concatenate(
                [
                    np.arange(offsets[i], offsets[i + 1], MAX_WORD_BYTES)
                    for i in long_word_idx
                ]
            ),
        )
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    prefixed_words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, text_starts).astype(np.int32), prefixed_words
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    predict_udf = make_batch_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double"
    )
    return predict_udf(sanitize_utf8(text_column))


def _build_byte_vocabulary(vocabulary: PieceModel) -> list[bytes]:
    texts = (text.replace(SPACE_MARKER, " ") for text in vocabulary.text_scores())
    return sorted(
        {text.encode() for text in texts if text == text.lower()}
        | {bytes([byte]) for byte in range(256)}
    )


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration over ``word_counts``, which has a ``count`` per ``language`` and ``word``."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_idx in pc.unique(batch["language"]).to_pylist():
                group = batch.filter(pc.equal(batch["language"], lang_idx))
                counts = broadcast_model.value.lattice.expected_counts(
                    group["word"], group["count"].to_numpy(), lang_idx
                )
                pieces = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "piece": pieces,
                        "language": np.full(len(pieces), lang_idx),
                        "n": counts[pieces],
                    }
                )

    expected_counts = word_counts.mapInArrow(
        compute_expected_counts, "piece bigint, language bigint, n double"
    )
    totals = (
        expected_counts.groupBy("piece", "language")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    piece_counts = np.zeros_like(model.probabilities)
    piece_counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    smoothed_probs = (1 - SMOOTHING) * piece_counts / piece_counts.sum(
        axis=0
    ) + SMOOTHING / len(piece_counts)
    return LanguageModel(model.languages, model.pieces, smoothed_probs)
