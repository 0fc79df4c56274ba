"""Parity tests for encoding, decoding and token counting against the sentencepiece library."""

import random
from dataclasses import replace
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    field,
    build_sentencepiece_model_bytes,
    read_sample_rows,
)
from tradeloom.llm.jobs import document_token_counts, encoded_documents
from tradeloom.llm.piece_codec import (
    ParityError,
    PieceCodec,
    build_tokenizer,
    decode_pieces,
    encode_pieces,
)
from tradeloom.llm.piece_model import Algorithm, PieceModel
from tradeloom.llm.token_counts import TokenCounter, with_token_counts

NORMALISERS = {
    "collapsing": b"",
    "exact": field(4, 0),
    "no leading space": field(3, 0) + field(4, 0),
    "compatibility forms": SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    + b"".join(field(number, 1) for number in (3, 4, 5)),
}


def load_reference_processor(model: PieceModel) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.serialized)


def make_small_model(
    algorithm: Algorithm, byte_fallback: bool, normaliser: str, seed: int = 0
) -> PieceModel:
    """Build a small model with random scores, so a merge can outrank the merges that produce its parts."""
    rng = random.Random(seed)
    candidates = [
        prefix + "".join(suffix)
        for size in (1, 2, 3)
        for prefix in "▁abc"
        for suffix in product("abc", repeat=size)
    ]
    pieces = [*"▁abc", *rng.sample(candidates, 90)]
    scores = {piece: -rng.uniform(1, 12) for piece in pieces}
    return PieceModel.parse(
        build_sentencepiece_model_bytes(
            scores, algorithm, byte_fallback, NORMALISERS[normaliser]
        )
    )


def make_random_texts(max_length: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices("aaabbbccc  é中\tａ", k=rng.randint(0, max_length)))
        for _ in range(300)
    ]


def test_edge_case_ids_and_counts_match_sentencepiece(spark, piece_model, texts):
    reference = load_reference_processor(piece_model)
    encoded_df = encode_pieces(
        with_token_counts(documents(spark, texts), piece_model), piece_model
    )
    for row, text in zip(
        collect_sorted_by_id(
            decode_pieces(encoded_df, piece_model, text_column="decoded")
        ),
        texts,
        strict=True,
    ):
        assert row["token_ids"] == reference.encode(text or "")
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["decoded"] == reference.decode(row["token_ids"])
        assert row["round_trip"] == ("▁" not in (text or ""))


def test_sample_corpus_ids_and_counts_match_sentencepiece(
    spark, piece_model, sample_dir
):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = load_reference_processor(piece_model).encode(
        [doc["text"] for doc in docs]
    )
    encoded = collect_sorted_by_id(encoded_documents(spark, sample_dir))
    assert [row["token_ids"] for row in encoded] == expected and all(
        row["round_trip"] for row in encoded
    )
    counts = [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(document_token_counts(spark, sample_dir))
    ]
    assert counts == [
        (len(doc["text"].encode()), len(ids), len(ids) > 4096)
        for doc, ids in zip(docs, expected)
    ]


def test_rebuilt_tokenizer_matches_sentencepiece_on_full_texts(piece_model, texts):
    tokenizer = build_tokenizer(piece_model)
    reference = load_reference_processor(piece_model)
    for text in filter(None, texts):
        ids = tokenizer.encode(text).ids
        assert ids == reference.encode(text) and tokenizer.decode(
            ids
        ) == reference.decode(ids)


@pytest.mark.parametrize(
    ("algorithm", "byte_fallback", "normaliser"),
    list(product([1, 2], [0, 1], NORMALISERS)),
)
def test_codec_matches_sentencepiece_across_model_variants(
    algorithm, byte_fallback, normaliser
):
    model = make_small_model(algorithm, byte_fallback, normaliser)
    texts = make_random_texts(8)
    codec = PieceCodec(model, verify=False)
    reference = load_reference_processor(model)
    ids = codec.encode(pa.array(texts))
    for actual, expected in zip(ids.to_pylist(), reference.encode(texts)):
        # Unigram segmentations with the same pieces have equal scores, so rounding breaks the tie.
        assert actual == expected or (
            algorithm == Algorithm.UNIGRAM and sorted(actual) == sorted(expected)
        )
    assert codec.decode(ids).to_pylist() == [
        reference.decode(sequence) for sequence in ids.to_pylist()
    ]


def test_decode_matches_sentencepiece_and_maps_invalid_ids_to_unknown(
    spark, piece_model
):
    rng = random.Random(6)
    reference = load_reference_processor(piece_model)
    sequences = [
        [rng.randrange(rng.choice([3, 259, 32_000])) for _ in range(rng.randint(0, 9))]
        for _ in range(300)
    ]
    ids_df = spark.createDataFrame(
        enumerate([*sequences, None, [None, -1, 32_000]]),
        "doc_id int, token_ids array<int>",
    )
    decoded = [
        row["text"]
        for row in collect_sorted_by_id(decode_pieces(ids_df.coalesce(1), piece_model))
    ]
    assert decoded == [
        reference.decode(sequence) for sequence in [*sequences, [], [0, 0, 0]]
    ]


def test_full_word_cache_does_not_change_token_ids(piece_model, texts, monkeypatch):
    monkeypatch.setattr("tradeloom.llm.batches.WordMemo.MAX_BYTES", 2000)
    codec = PieceCodec(piece_model)
    reference = load_reference_processor(piece_model)
    for text in texts[1:60] * 2:
        assert codec.encode(pa.array([text])).to_pylist() == [reference.encode(text)]


def test_sentencepiece_mismatch_raises_parity_error():
    model, other_model = (
        make_small_model(Algorithm.BPE, True, "exact", seed) for seed in (0, 1)
    )
    with pytest.raises(ParityError):
        PieceCodec(replace(model, serialized=other_model.serialized)).encode(
            pa.array(make_random_texts(20))
        )


def test_rejects_truncated_and_unsupported_models(piece_model):
    with pytest.raises(ValueError, match="cut off"):
        PieceModel.parse(piece_model.serialized[:-1])
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(
            piece_model.serialized + field(1, field(1, b"<tool>") + field(3, 4))
        )
    with pytest.raises(ValueError, match="byte-pair"):
        TokenCounter(make_small_model(Algorithm.UNIGRAM, True, "exact"))


@pytest.mark.parametrize(
    ("byte_fallback", "normaliser"), list(product([0, 1], NORMALISERS))
)
def test_token_counter_matches_sentencepiece_across_bpe_variants(
    byte_fallback, normaliser
):
    model = make_small_model(Algorithm.BPE, byte_fallback, normaliser, len(normaliser))
    texts = make_random_texts(120)
    counts = TokenCounter(model, chunk_chars=5, look_back=2)(pa.array(texts))
    assert counts.to_pylist() == list(
        map(len, load_reference_processor(model).encode(texts))
    )


@pytest.mark.parametrize(("chunk_chars", "look_back"), [(1, 0), (7, 0), (64, 3)])
def test_counts_are_independent_of_chunk_size_lookback_and_cache_resets(
    piece_model, texts, monkeypatch, chunk_chars, look_back
):
    monkeypatch.setattr("tradeloom.llm.token_counts.MAX_TRANSITIONS", 10)
    counter = TokenCounter(piece_model, chunk_chars, look_back)
    for batch in (texts[1:100], texts[100:-1]):
        assert counter(pa.array(batch)).to_pylist() == list(
            map(len, load_reference_processor(piece_model).encode(batch))
        )
