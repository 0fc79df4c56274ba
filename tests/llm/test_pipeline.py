import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import LANGUAGES, documents, apply_random_edits, prose
from tests.support import executed_plans
from tradeloom.llm.__main__ import JOBS, main
from tradeloom.llm.corpus import read_table


def test_pipeline_drops_expected_documents_per_stage_and_packs_the_rest(
    spark, tmp_path
):
    rng = random.Random(1)
    clean_rows = [
        (prose(rng, 240, lang), lang) for lang in LANGUAGES for _ in range(15)
    ] + [(prose(rng, 9000), None)]
    # Combining accents share a character class with plain letters, but accent-only text contains no actual letters.
    accents = " ".join(chr(0x300 + i) * 4 for i in range(12))
    expected_drops = {
        "quality_rules": [
            None,
            "",
            "too short",
            "again and " * 99,
            prose(rng, 200).upper(),
        ],
        "language_id": [accents],
        "exact_dedup": [clean_rows[0][0], clean_rows[1][0].replace(" ", "\t ")],
        "near_dedup": [
            apply_random_edits(rng, clean_rows[2][0], 2),
            clean_rows[3][0].lower(),
        ],
    }
    rows = [
        *clean_rows,
        *((text, "en") for texts in expected_drops.values() for text in texts),
    ]
    docs_df = documents(
        spark, [text for text, _ in rows], langs=[lang for _, lang in rows]
    )
    docs_df.union(docs_df.where("doc_id = 5")).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    dropped_range_end = len(clean_rows)
    for stage, texts in expected_drops.items():
        dropped_range_end += len(texts)
        stage_df = read_table(spark, str(tmp_path / "stages"), stage)
        assert stage_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in stage_df.collect()} == {
            *range(len(clean_rows)),
            *range(dropped_range_end, len(rows)),
        }
    assert sorted(row.doc_id for row in packed_df.where("piece = 0").collect()) == list(
        range(len(clean_rows))
    )
    assert packed_df.where(
        "offset + length > 4096 OR length(ids) <> 4 * length"
    ).isEmpty()


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    columns_by_table = {
        "documents": ["doc_id", "text", "lang"],
        "pages": ["page_id", "url", "html"],
    }
    for table, columns in columns_by_table.items():
        schema = pa.schema(zip(columns, [pa.int64(), pa.string(), pa.string()]))
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job", ["exact_duplicates", "quality_verdicts", "shard_layout"]
)
def test_cli_writes_one_row_per_document_without_python_workers(
    spark, sample_dir, out_dir, job
):
    with executed_plans(spark) as plans:
        main([job, "--data-dir", sample_dir, "--out-dir", out_dir])
    assert plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "\n".join(plans)
    )
    assert (
        spark.read.parquet(out_dir).count()
        == read_table(spark, sample_dir, "documents").count()
    )


@pytest.mark.parametrize("job", JOBS)
def test_jobs_handle_invalid_utf8(spark, tmp_path, job):
    # The text intentionally contains an invalid UTF-8 byte.
    malformed_df = spark.sql(
        "SELECT 1L AS id, concat('caf', CAST(X'E9' AS string), ' au lait') AS text, 'fr' AS other"
    )
    malformed_df.toDF("doc_id", "text", "lang").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    malformed_df.toDF("page_id", "html", "url").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert len(JOBS[job](spark, str(tmp_path)).collect()) == 1
