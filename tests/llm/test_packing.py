import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents, read_sample_rows
from tests.support import assert_same_rows
from tradeloom.llm.corpus import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from tradeloom.llm.jobs import packing_layout
from tradeloom.llm.packing import (
    assemble_sequences,
    pack_chunks,
    plan_best_fit,
    tokenize_into_chunks,
)


def reference_best_fit_sizes(lengths: list[int], capacity: int) -> list[int]:
    """Pack chunks one at a time using best-fit decreasing and return the sorted sequence sizes."""
    sequence_sizes: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit_size = max(
            (size for size in sequence_sizes if size + length <= capacity), default=None
        )
        if best_fit_size is not None:
            sequence_sizes.remove(best_fit_size)
        sequence_sizes.append((best_fit_size or 0) + length)
    return sorted(sequence_sizes)


def reference_token_chunks(
    texts: dict[int, str | None], tokenizer_file: str, capacity: int
) -> list[tuple]:
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    chunks = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def assert_best_fit(packed_chunks: list[dict], capacity: int) -> None:
    sequence_sizes = Counter()
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_sizes[chunk["sequence_id"]]
        sequence_sizes[chunk["sequence_id"]] += chunk["length"]
    assert sorted(sequence_sizes.values()) == reference_best_fit_sizes(
        [chunk["length"] for chunk in packed_chunks], capacity
    )


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_reference_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 60)
    histogram = {
        rng.randint(1, capacity): rng.choice([1, 2, 7, 90]) for _ in range(seed)
    }
    packed_chunks = [
        {
            "length": slots.length,
            "sequence_id": slots.first_sequence + slot_index // slots.per_sequence,
            "offset": slots.first_offset
            + slot_index % slots.per_sequence * slots.length,
        }
        for slots in plan_best_fit(histogram, capacity)
        for slot_index in range(slots.pieces)
    ]
    assert Counter(chunk["length"] for chunk in packed_chunks) == histogram
    assert_best_fit(packed_chunks, capacity)


def test_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(1)
    assert (
        len(
            plan_best_fit(
                {length: rng.randrange(10**9) for length in range(1, 4097)}, 4096
            )
        )
        < 30_000
    )


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_full_text_encoding(spark, texts, tokenizer):
    chunks_df = tokenize_into_chunks(
        documents(spark, texts),
        resolve_tokenizer_path(tokenizer),
        end_id=1,
        capacity=50,
    )
    assert_same_rows(
        chunks_df, reference_token_chunks(dict(enumerate(texts)), tokenizer, 50)
    )


def test_packing_is_best_fit_and_preserves_all_chunks_including_duplicates(
    spark, texts, monkeypatch
):
    monkeypatch.setattr("tradeloom.llm.packing.RANK_BLOCKS", 40)
    docs = documents(
        spark,
        [*texts[:-1], *["flood"] * 90],
        ids=[None, *range(1, len(texts) - 1), *[7] * 90],
    )
    chunks_df = tokenize_into_chunks(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), end_id=1, capacity=64
    ).selectExpr("*", "'x' AS number")
    packed_df = pack_chunks(chunks_df, 64)
    assert_same_rows(packed_df.select(*chunks_df.columns), chunks_df)
    rows = packed_df.toArrow().sort_by("offset").to_pylist()
    expected_sequences = defaultdict(bytes)
    assert_best_fit(rows, 64)
    for chunk in rows:
        expected_sequences[chunk["sequence_id"]] += chunk["ids"]
    assert_same_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"),
        list(expected_sequences.items()),
    )


@pytest.mark.parametrize("length", ["NULL", "0", "65"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        pack_chunks(
            spark.sql(
                f"SELECT 1 AS doc_id, 0 AS piece, CAST({length} AS bigint) AS length"
            ),
            64,
        )


def test_packs_sample_corpus_with_correct_checksums(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    layout = packing_layout(spark, sample_dir).toArrow()
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in reference_token_chunks(
            texts, WORD_TOKENIZER_FILE, 4096
        )
    ]
    assert_same_rows(layout.drop_columns(["sequence_id", "offset"]), expected)
    assert_best_fit(layout.to_pylist(), 4096)
