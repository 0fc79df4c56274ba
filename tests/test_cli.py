import inspect
from datetime import date

import pytest

from tests.support import assert_matches_reference_sql, assert_same_rows
from tradeloom.catalog import get_all_jobs
from tradeloom.cli import OPTIONS, main
from tradeloom.sources import Warehouse


def test_help_lists_all_jobs_and_every_parameter_has_an_option(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    for name, job in get_all_jobs().items():
        assert name in help_text
        assert inspect.signature(job).parameters.keys() <= {
            "spark",
            "data_dir",
            "out_dir",
            "pace",
            *OPTIONS,
        }


def test_report_is_printed_or_written_under_job_name(spark, dirty_dir, out_dir, capsys):
    main(["unknown_members", "--data-dir", dirty_dir])
    assert "structured_product" in capsys.readouterr().out
    main(
        [
            "trade_store_as_of",
            "--data-dir",
            dirty_dir,
            "--out-dir",
            out_dir,
            "--first-day",
            "2020-11-15",
        ]
    )
    dates_df = (
        Warehouse(spark, out_dir)["trade_store_as_of"]
        .read()
        .select("as_of_dt")
        .distinct()
    )
    assert_same_rows(dates_df, [(date(2021, 1, 1),)])


def test_output_tables_persist_after_scratch_table_cleanup(spark, dirty_dir, out_dir):
    main(["trade_identity_assign", "--data-dir", dirty_dir, "--out-dir", out_dir])
    main(
        [
            "stream_batch_admission",
            "--data-dir",
            dirty_dir,
            "--out-dir",
            out_dir,
            "--files-per-batch",
            "1",
        ]
    )
    warehouse = Warehouse(spark, out_dir)
    assert_matches_reference_sql(
        warehouse["trade_identity_assign"].read(), dirty_dir, "trade_identity_assign"
    )
    assert_matches_reference_sql(
        warehouse["current_verdicts"].read(), dirty_dir, "stream_batch_admission"
    )
