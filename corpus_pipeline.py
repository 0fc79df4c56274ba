"""Pipeline that filters, deduplicates, tokenises and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and fits any models or statistics it needs on its input documents.
Every stage except the last returns the retained documents with their schema unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.llm.corpus import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    read_table,
    resolve_tokenizer_path,
)
from tradeloom.llm.exact_dedup import drop_exact_duplicates
from tradeloom.llm.language import drop_undetermined, train_language_model
from tradeloom.llm.near_dedup import drop_near_duplicates
from tradeloom.llm.packing import EOS_TOKEN_ID, pack_chunks, tokenize_into_chunks
from tradeloom.llm.piece_model import PieceModel
from tradeloom.llm.quality import drop_low_quality
from tradeloom.sources.scratch import new_scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or unlike any language in the corpus."""
    return drop_low_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose predicted language has a probability of 0.5 or less."""
    return drop_undetermined(
        docs,
        train_language_model(
            docs, PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
        ),
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, including fully duplicated rows, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.8 on five-word shingles and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4,096-token sequence."""
    return pack_chunks(
        tokenize_into_chunks(
            docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), EOS_TOKEN_ID
        )
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to a new directory under ``out_dir``, named after the stage, and read
    back as the next stage's input. ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or new_scratch_folder(spark, "corpus").path
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}.parquet")
        docs = read_table(spark, out_dir, name)
    return docs
