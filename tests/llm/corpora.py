"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Language code -> (stop words, syllables used to generate all other words).
LANGUAGES = {
    "en": ("the of and to in is that it", "th er on an ing tion ly ble st wh"),
    "de": ("der die und zu den ist nicht mit", "sch ein ung keit ach ü ö pf ge ber"),
    "ru": ("и в не на что он как это", "ско про ени ова ста ный ра ли ть по"),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id row key hash word bits size position number count rank part listed_id text_sha256 depth".split()

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    stop_words, syllables = (vocab.split() for vocab in LANGUAGES[lang])

    def generate_word() -> str:
        return (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )

    sentence_lengths = [12] * (num_words // 12) + [num_words % 12]
    return " ".join(
        " ".join(generate_word() for _ in range(length)).capitalize() + "."
        for length in sentence_lengths
        if length
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(5)
    fragments = [
        *"aab c.,'=-1é中😀▁\n\t\r\x00\x0b\xa0́ İΣ",
        "  ",
        "'s",
        "the",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ]
    return [
        *(
            None,
            "",
            " ",
            "\n",
            "a",
            " a",
            "a ",
            "a  b",
            "12 345",
            "same text",
            "same text",
            "same \t\n text",
        ),
        *(" " * length + "x" + " " * length for length in (2, 14, 15, 16, 17, 33, 700)),
        *(unit * 3001 for unit in ("a", "ab", "=", "中", "word ")),
        *("".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(150)),
        *(prose(rng, 200, lang) for lang in LANGUAGES),
        prose(rng, 30_000),
    ]


def documents(spark: SparkSession, texts, ids=None, langs=None) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions. Default ids start at 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["en"] * len(texts) if langs is None else langs, pa.string()),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(id_column).to_pylist()


def build_sentencepiece_model_bytes(
    scores: dict[str, float],
    algorithm: int,
    byte_fallback: bool,
    normaliser: bytes = b"",
) -> bytes:
    """Manually serialise a SentencePiece model protobuf containing the given pieces."""
    special_pieces = [
        ("<unk>", 2),
        ("<s>", 3),
        ("</s>", 3),
        *((f"<0x{byte:02X}>", 6) for byte in range(256 * byte_fallback)),
    ]
    pieces = [
        *((text, 0.0, piece_type) for text, piece_type in special_pieces),
        *((text, score, 1) for text, score in scores.items()),
    ]
    encoded_pieces = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    return (
        b"".join(encoded_pieces)
        + field(2, field(3, algorithm) + field(35, byte_fallback))
        + field(3, normaliser)
    )


def field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
