"""Jobs that apply each operator, with its production parameters, to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length

from tradeloom.functions import named
from tradeloom.llm.columns import text_or_empty
from tradeloom.llm.corpus import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    read_table,
    resolve_tokenizer_path,
)
from tradeloom.llm.exact_dedup import find_duplicate_groups
from tradeloom.llm.language import train_language_model, with_language
from tradeloom.llm.main_text import extract_main_text
from tradeloom.llm.minhash import MinHashConfig
from tradeloom.llm.near_dedup import near_duplicate_components
from tradeloom.llm.packing import (
    EOS_TOKEN_ID,
    SEQUENCE_TOKENS,
    pack_chunks,
    tokenize_into_chunks,
)
from tradeloom.llm.piece_codec import encode_pieces
from tradeloom.llm.piece_model import PieceModel
from tradeloom.llm.quality import quality_report
from tradeloom.llm.sharding import assign_shards, content_position, estimate_row_size
from tradeloom.llm.token_counts import with_token_counts


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, returning the retained id and the group size for each document."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), MinHashConfig(percent)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, distances from the corpus's own language references, and quality verdict."""
    return quality_report(read_table(spark, data_dir, "documents"))


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    is_held_out = expr("crc32(CAST(doc_id AS string)) % 4 = 2")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = train_language_model(
        docs.filter("NOT held_out"), _load_sentencepiece_model(tokenizer_dir)
    )
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag documents longer than a training sequence."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_bytes", octet_length(text_or_empty("text"))
    )
    return with_token_counts(docs, _load_sentencepiece_model(tokenizer_dir)).selectExpr(
        "doc_id",
        "CAST(n_bytes AS bigint)",
        "n_tokens",
        f"n_tokens > {SEQUENCE_TOKENS} AS over_limit",
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as verified SentencePiece ids and report whether they decode to the original text."""
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"),
        _load_sentencepiece_model(tokenizer_dir),
    )
    return encoded.selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS bigint) AS n_tokens",
        "round_trip",
        "token_ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_into_chunks(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    return pack_chunks(
        chunks.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def shard_layout(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard and slot, with a checksum in place of its text. Identical texts share a shard.

    The sharding strategy (``law``) balances shards by size in bytes. It gives no guarantee about assignments
    after a shard is added, so ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *named(
            size=estimate_row_size("text"),
            text_crc32=crc32(text_or_empty("text")),
            position=content_position("text"),
        ),
    )
    return assign_shards(
        docs, shards, col("size"), col("position"), col("doc_id")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def _load_sentencepiece_model(tokenizer_dir: str | None) -> PieceModel:
    return PieceModel.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
