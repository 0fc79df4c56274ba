"""SentencePiece encoding and decoding, with the model converted for the ``tokenizers`` library.

The converted tokenizer encodes batches in parallel using ``spark.task.cpus`` threads. By default, its output is
verified against the ``sentencepiece`` library, so a mismatch cannot silently produce incorrect token ids.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from tradeloom.llm.batches import (
    WordMemo,
    make_batch_udf,
    get_utf8_buffers,
    to_token_id_array,
    lengths_to_offsets,
    configure_tokenizer_threads,
)
from tradeloom.llm.columns import sanitize_utf8
from tradeloom.llm.piece_model import SPACE_MARKER, Algorithm, PieceKind, PieceModel

# 0xFE and 0xFF are both invalid in UTF-8, so byte 0xFF is mapped to 0xFE, freeing it to mark control pieces.
_CONTROL_SENTINEL = b"\xff"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDCFF), "\N{REPLACEMENT CHARACTER}"
) | {0xDCFF: None}


class ParityError(RuntimeError):
    """Raised when the converted tokenizer and the ``sentencepiece`` library produce different token ids."""


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_column: str = "text", verify: bool = True
) -> DataFrame:
    """Tokenize the text, adding or replacing ``token_ids`` and ``round_trip`` (true if decoding is lossless).

    Null or empty text produces no ids. BOS and EOS ids are not added, and their literal forms are encoded as
    plain text. With ``verify``, any mismatch with the ``sentencepiece`` library raises :class:`ParityError`.
    """
    codec = PieceCodec(model, verify)
    encode_udf = make_batch_udf(
        docs.sparkSession,
        codec.encode_and_check,
        "token_ids array<int>, round_trip boolean",
    )
    encoded = encode_udf(sanitize_utf8(text_column))
    return docs.withColumns(
        {"token_ids": encoded["token_ids"], "round_trip": encoded["round_trip"]}
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode token ids, adding or replacing ``text_column``. A null array decodes to an empty string.

    Control ids are skipped, null and out-of-range ids are treated as unknown, and each invalid byte becomes U+FFFD.
    """
    decode_udf = make_batch_udf(df.sparkSession, PieceCodec(model).decode, "string")
    return df.withColumn(
        text_column,
        decode_udf(coalesce(col(ids_column), array()).cast("array<bigint>")),
    )


def build_normaliser(model: PieceModel) -> normalizers.Normalizer:
    """Build a normaliser that applies the model's character map and whitespace rules, then escapes spaces."""
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.collapses_spaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        )
    if model.adds_leading_space:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer that reproduces the model's token ids. It can also be saved as a ``tokenizer.json``."""
    tokenizer = Tokenizer(
        _build_unigram_model(model)
        if model.algorithm == Algorithm.UNIGRAM
        else _build_bpe_model(model)
    )
    tokenizer.normalizer = build_normaliser(model)
    decoder_steps = [
        decoders.Replace(SPACE_MARKER, " "),
        decoders.ByteFallback(),
        decoders.Fuse(),
    ]
    tokenizer.decoder = decoders.Sequence(
        [*decoder_steps, decoders.Strip(" ", left=int(model.adds_leading_space))]
    )
    return tokenizer


def _build_unigram_model(model: PieceModel) -> models.Unigram:
    """Build a Unigram model, penalizing control and byte pieces so they never match literal text."""
    penalty_score = 32 * (min(model.text_scores().values()) - 10)
    vocab = [
        (piece.text, piece.score if piece.kind == PieceKind.NORMAL else penalty_score)
        for piece in model.pieces
    ]
    return models.Unigram(vocab, model.unknown_id, model.byte_fallback)


def _build_bpe_model(model: PieceModel) -> models.BPE:
    """Build a BPE model with a merge for each pair of pieces that forms a third, ranked by the merged score.

    SentencePiece breaks ties by taking the leftmost pair, so runs of spaces merge from left to right.
    Ranking the longer left piece first reproduces that.
    """
    scores = model.text_scores()
    merges = sorted(
        (-score, -split_idx, text[:split_idx], text[split_idx:])
        for text, score in scores.items()
        for split_idx in range(1, len(text))
        if text[:split_idx] in scores and text[split_idx:] in scores
    )
    return models.BPE(
        {piece.text: token_id for token_id, piece in enumerate(model.pieces)},
        [merge[2:] for merge in merges],
        unk_token=model.pieces[model.unknown_id].text,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


class PieceCodec:
    """Encodes and decodes Arrow arrays. Lookup tables are built lazily in the process that uses them."""

    def __init__(self, model: PieceModel, verify: bool = True):
        self.model = model
        self.verify = verify

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._memo(
            _pretokenize(texts.cast(pa.string()), self._words_are_independent)
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self.model.pieces)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.model.unknown_id)
        sequence_offsets = lengths_to_offsets(
            pc.list_value_length(sequences).to_numpy()
        )
        if self.model.adds_leading_space or self.model.collapses_spaces:
            self._unspace_openings(ids, sequence_offsets)
        data, byte_offsets = get_utf8_buffers(self._surfaces.take(ids))
        spans = zip(
            byte_offsets[sequence_offsets[:-1]], byte_offsets[sequence_offsets[1:]]
        )
        return pa.array(
            [_decode_utf8(data[start:end].tobytes()) for start, end in spans],
            pa.string(),
        )

    def encode_and_check(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids and whether they decode back to the original text."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(self.decode(ids), texts)], ["token_ids", "round_trip"]
        )

    def _encode_words(self, prefixed_words: list[str]) -> pa.ListArray:
        words = [word[1:] for word in prefixed_words]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        if self.verify and ids != (
            reference_ids := self._original.encode(words, num_threads=1)
        ):
            word, actual, expected = next(
                entry
                for entry in zip(words, ids, reference_ids)
                if entry[1] != entry[2]
            )
            raise ParityError(
                f"{word[:200]!r} gives {actual[:50]}, but sentencepiece gives {expected[:50]}"
            )
        return to_token_id_array(ids)

    def _unspace_openings(self, ids: np.ndarray, sequence_offsets: np.ndarray) -> None:
        """Remap each sequence's leading ids in place to surface forms without the prefix space added by encoding."""
        for start, end in zip(sequence_offsets, sequence_offsets[1:]):
            for i in range(start, end):
                piece = self.model.pieces[ids[i]]
                ids[i] += len(self.model.pieces)
                if piece.kind != PieceKind.CONTROL and not (
                    self.model.collapses_spaces and piece.text == SPACE_MARKER
                ):
                    break

    @cached_property
    def _words_are_independent(self) -> bool:
        """Whether encoding each word separately produces the same ids as encoding the whole text."""
        model = self.model
        has_multiword_pieces = any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in model.text_scores()
        )
        preserves_word_boundaries = model.collapses_spaces == bool(model.character_map)
        return (
            model.adds_leading_space
            and preserves_word_boundaries
            and not has_multiword_pieces
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Lookup table of decoded bytes for all pieces, followed by their start-of-text variants."""

        def decode_piece(text: str, kind: PieceKind, is_leading: bool) -> bytes:
            if kind == PieceKind.BYTE:
                return bytes.fromhex(text[3:5]).replace(_CONTROL_SENTINEL, b"\xfe")
            if kind == PieceKind.NORMAL:
                return (
                    text.removeprefix(SPACE_MARKER * is_leading)
                    .replace(SPACE_MARKER, " ")
                    .encode()
                )
            return (
                self.model.unknown_surface.encode()
                if kind == PieceKind.UNKNOWN
                else _CONTROL_SENTINEL
            )

        return pa.array(
            [
                decode_piece(text, kind, is_leading)
                for is_leading in (False, True)
                for text, _, kind in self.model.pieces
            ]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        configure_tokenizer_threads()
        return build_tokenizer(self.model)

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model.serialized)

    @cached_property
    def _memo(self) -> WordMemo:
        return WordMemo(self._encode_words)


def _pretokenize(texts: pa.Array, split_on_spaces: bool) -> pa.ListArray:
    """Prefix each text with a space and optionally split it before each run of spaces, except a lone trailing one."""
    data, offsets = get_utf8_buffers(pc.binary_join_element_wise(" ", texts, ""))
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        is_space = data == ord(" ")
        is_boundary[1:-1] = (
            is_space[1:] & ~is_space[:-1] & (data[:-1] != SPACE_MARKER.encode()[-1])
        )
        is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, offsets).astype(np.int32), words
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
