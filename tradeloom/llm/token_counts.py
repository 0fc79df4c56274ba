"""Compute exact token counts with a finite-state transducer, without materializing tokens.

Texts are split into chunks that run through the transducer in parallel. A chunk's entry state is not known
in advance, so each chunk produces a state map from entry state to exit state and emitted token count. A
parallel prefix scan composes the maps (Mytkowicz et al., "Data-Parallel Finite-State Machines", 2014).
As a result, one long text is processed as fast as many short ones.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeloom.llm.batches import make_batch_udf, lengths_to_offsets
from tradeloom.llm.columns import sanitize_utf8
from tradeloom.llm.piece_codec import build_normaliser
from tradeloom.llm.piece_model import Algorithm, PieceModel
from tradeloom.llm.transducer import START_STATE, CountingTransducer

CHUNK_CHARS = 256
# Number of preceding characters used to predict a chunk's entry state.
LOOKBACK = 16
# A worker rebuilds its transducer after compiling more than this many transitions, to bound memory usage.
MAX_TRANSITIONS = 1_000_000


def with_token_counts(
    docs: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    count_column: str = "n_tokens",
) -> DataFrame:
    """Add or replace a column with each text's token count under a BPE ``model``, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens. Rows are counted independently, so no shuffle is needed.
    """
    count_udf = make_batch_udf(docs.sparkSession, TokenCounter(model), "bigint")
    return docs.withColumn(count_column, count_udf(sanitize_utf8(text_column)))


class _StateMaps(NamedTuple):
    """One row per chunk and entry state, sorted by ``entries``, which packs both into a single integer."""

    entries: np.ndarray
    exits: np.ndarray
    emitted: np.ndarray


def _pack_entry_keys(chunk_ids: np.ndarray, states: np.ndarray | int) -> np.ndarray:
    return chunk_ids << 32 | states


class TokenCounter:
    """Counts the tokens of each text in an Arrow array."""

    def __init__(
        self,
        model: PieceModel,
        chunk_chars: int = CHUNK_CHARS,
        look_back: int = LOOKBACK,
    ):
        scores = model.text_scores()
        if (
            model.algorithm != Algorithm.BPE
            or not set("".join(scores)) <= scores.keys()
        ):
            raise ValueError(
                "Counting needs a byte-pair model in which every character of a piece is a piece"
            )
        self.model = model
        self.chunk_chars = chunk_chars
        self.look_back = min(look_back, chunk_chars)
        self._transducer: CountingTransducer | None = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._transducer is None or len(self._transducer) > MAX_TRANSITIONS:
            self._transducer = CountingTransducer(self.model)
        normalised = self._normalise(texts.to_pylist())
        offsets = lengths_to_offsets(list(map(len, normalised)))
        chunks_per_text = np.maximum(1, -(-np.diff(offsets) // self.chunk_chars))
        first_chunks = lengths_to_offsets(chunks_per_text)[:-1]
        text_ids = np.repeat(np.arange(len(normalised)), chunks_per_text)
        starts = (
            offsets[text_ids]
            + (np.arange(len(text_ids)) - first_chunks[text_ids]) * self.chunk_chars
        )
        ends = np.minimum(starts + self.chunk_chars, offsets[text_ids + 1])
        has_next = ends < offsets[text_ids + 1]

        maps = self._state_maps(
            self._transducer.symbols("".join(normalised)), starts, ends, has_next
        )
        totals = _compose_to_end(maps, has_next)
        return pa.array(
            totals[
                np.searchsorted(
                    maps.entries, _pack_entry_keys(first_chunks, START_STATE)
                )
            ]
        )

    def _normalise(self, texts: list[str]) -> list[str]:
        if self.model.character_map or self.model.collapses_spaces:
            return list(map(build_normaliser(self.model).normalize_str, texts))
        return [
            " " + text if text and self.model.adds_leading_space else text
            for text in texts
        ]

    def _state_maps(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        has_next: np.ndarray,
    ):
        """Run each chunk from its predicted entry state and from any other exit state of the previous chunk."""
        has_prev = np.append(False, has_next[:-1])
        predicted, _ = self._run(
            symbols,
            starts - has_prev * self.look_back,
            starts,
            np.full(len(starts), START_STATE),
        )
        pending = _pack_entry_keys(np.arange(len(starts)), predicted)
        visited: set[int] = set()
        results = []
        while len(pending):
            chunk_ids = pending >> 32
            exits, emitted = self._run(
                symbols, starts[chunk_ids], ends[chunk_ids], pending & 0xFFFFFFFF
            )
            results.append((pending, exits, emitted))
            visited.update(pending.tolist())
            next_entries = _pack_entry_keys(chunk_ids + 1, exits)[has_next[chunk_ids]]
            pending = np.fromiter(set(next_entries.tolist()) - visited, np.int64)
        columns = [np.concatenate(parts) for parts in zip(*results)]
        order = np.argsort(columns[0])
        return _StateMaps(*(column[order] for column in columns))

    def _run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray,
    ):
        """Return the exit state and emitted token count of each span, advancing all spans in lockstep."""
        order = np.argsort(starts - ends, kind="stable")
        offsets = starts[order]
        neg_lengths = (starts - ends)[order]
        states = states[order]
        totals = np.zeros(len(order), np.int64)
        for step in range(-neg_lengths[0]):
            active = slice(np.searchsorted(neg_lengths, -step))
            states[active], emitted = self._transducer.step(
                states[active], symbols[offsets[active] + step]
            )
            totals[active] += emitted
        inverse_order = np.argsort(order)
        return states[inverse_order], totals[inverse_order]


def _compose_to_end(maps: _StateMaps, has_next: np.ndarray) -> np.ndarray:
    """Count the tokens from each entry to the end of its text. Each iteration composes twice as many chunks."""
    chunk_ids = maps.entries >> 32
    end = len(chunk_ids)
    successors = np.where(
        has_next[chunk_ids],
        np.searchsorted(maps.entries, _pack_entry_keys(chunk_ids + 1, maps.exits)),
        end,
    )
    successors = np.append(successors, end)
    totals = np.append(maps.emitted, 0)
    while (successors != end).any():
        successors, totals = successors[successors], totals + totals[successors]
    return totals
