"""Best-fit bin packing of tokenised documents into training sequences.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
Best-fit decreasing needs only the chunk lengths, so it is planned on their histogram, whose size is independent of
the corpus size. Each chunk is then assigned a slot in the plan by its rank among chunks of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)
from tokenizers import Tokenizer

from tradeloom.functions import named
from tradeloom.llm.batches import (
    WordMemo,
    make_batch_udf,
    to_token_id_array,
    lengths_to_offsets,
    configure_tokenizer_threads,
)
from tradeloom.llm.columns import sanitize_utf8
from tradeloom.operators.running import with_row_numbers
from tradeloom.sources.scratch import materialize

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
# Token ids are stored as little-endian unsigned 32-bit integers in a single binary value.
TOKEN_ID_BYTES = 4
# Approximate number of rank bins for the range join with the plan, so each chunk is compared with few allocations.
RANK_BLOCKS = 2**15

_WHITE_SPACE_PROBE = " Ab  cd\t\te\nf,\r\n 1\x0b2\x0c's é "


class SlotAllocation(NamedTuple):
    """Placement of ``pieces`` chunks of the same ``length``, in rank order.

    Each sequence from ``first_sequence`` onwards holds ``per_sequence`` chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split into chunks of ``capacity`` tokens; the last may be shorter.

    Returns one row per chunk: the id, zero-based ``piece`` index, ``start`` in the document, ``length`` and ``ids``.
    A null or empty text yields only ``end_id``. Duplicate rows yield duplicate chunks. Other columns are ignored.
    """
    chunker = _TokenChunker(
        Path(tokenizer_path).read_text(encoding="utf-8"), end_id, capacity
    )
    chunk_udf = make_batch_udf(docs.sparkSession, chunker, "array<binary>")
    chunks = docs.select(
        *named(id=col(id_column), pieces=chunk_udf(sanitize_utf8(text_column)))
    )
    return chunks.selectExpr("id", "posexplode_outer(pieces) AS (piece, ids)").select(
        col("id").alias(id_column),
        *named(
            piece="piece",
            start=f"piece * {capacity}L",
            length=f"length(ids) DIV {TOKEN_ID_BYTES}",
            ids="ids",
        ),
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, id_column: str = "doc_id"
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset``, replacing those columns and keeping the rest.

    Chunks of equal ``length`` are assigned slots in order of id and ``piece``, so the result is deterministic.
    Only these keys are ranked; the payload is shuffled once, to join it with its assignment.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    payload = struct(chunks.drop("sequence_id", "offset")["*"])
    keys = named(
        row_no=monotonically_increasing_id(),
        length="length",
        id=col(id_column),
        piece="piece",
    )
    keyed = materialize(chunks.select(*keys, payload.alias("row")))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keyed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    bin_size = sum(histogram.values()) // RANK_BLOCKS + 1
    slots = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(slots.T), SlotAllocation._fields)
    ).selectExpr(
        "*",
        f"explode(sequence(first_rank DIV {bin_size}, (first_rank + pieces - 1) DIV {bin_size})) AS block",
    )
    ranked = with_row_numbers(keyed.drop("row"), ["length"], ["id", "piece"], "number")
    assignments = (
        ranked.withColumn("block", expr(f"(number - 1) DIV {bin_size}"))
        .join(broadcast(plan), ["length", "block"])
        .withColumn("place", expr("number - 1 - first_rank"))
        .filter("place >= 0 AND place < pieces")
        .selectExpr(
            "row_no",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )
    return (
        keyed.select("row_no", "row")
        .join(assignments, "row_no")
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the chunk ``offsets`` for an attention mask."""
    ordered = packed.groupBy("sequence_id").agg(
        *named(pieces="array_sort(collect_list(struct(offset, ids)))")
    )
    return ordered.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.offset AS offsets",
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Plan a best-fit decreasing packing of ``histogram[length]`` chunks of each length.

    Identically filled sequences are tracked as one run. Each length adds at most two runs, and all but its last
    allocation at least halve a run's free space, so the plan has O(capacity * log(capacity)) entries.
    """
    plan: list[SlotAllocation] = []
    # Runs are (free space, first sequence id, sequence count) tuples. The last one holds the unused sequences.
    runs = [(capacity, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            free, first_id, n_sequences = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(free // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    n_filled * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free,
                )
            )
            rank += n_filled * per_sequence
            insort(runs, (free - per_sequence * length, first_id, n_filled))
            if n_filled < n_sequences:
                insort(runs, (free, first_id + n_filled, n_sequences - n_filled))
    return plan


class _TokenChunker:
    """Tokenises an Arrow array of texts into one list of chunks per text."""

    def __init__(self, tokenizer_json: str, end_id: int, capacity: int):
        self.tokenizer_json = tokenizer_json
        self.end_id = end_id
        self.capacity = capacity

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        unsplit_texts = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32), texts
        )
        encoded = self._memo(
            pc.ascii_split_whitespace(texts)
            if self._drops_white_space
            else unsplit_texts
        )
        token_offsets = encoded.offsets.to_numpy()
        ids = np.insert(
            encoded.values.to_numpy(), token_offsets[1:], self.end_id
        ).astype("<u4")
        doc_offsets = token_offsets + np.arange(len(token_offsets))
        chunk_starts = [
            range(start, end, self.capacity)
            for start, end in zip(doc_offsets, doc_offsets[1:])
        ]
        offsets = (
            np.array(
                [*(pos for starts in chunk_starts for pos in starts), len(ids)],
                np.int32,
            )
            * TOKEN_ID_BYTES
        )
        chunks = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, chunk_starts))).astype(np.int32), chunks
        )

    def _encode(self, texts: list[str]) -> pa.ListArray:
        return to_token_id_array(
            [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )

    @cached_property
    def _drops_white_space(self) -> bool:
        """Whether the tokenizer treats whitespace only as a delimiter, so texts can be encoded word by word."""
        has_spaces = any(
            len(tok.content.split()) != 1
            for tok in self._tokenizer.get_added_tokens_decoder().values()
        )
        ids_by_word = self._encode(_WHITE_SPACE_PROBE.split())
        return not has_spaces and ids_by_word.values.equals(
            self._encode([_WHITE_SPACE_PROBE]).values
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        configure_tokenizer_threads()
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordMemo:
        return WordMemo(self._encode)
