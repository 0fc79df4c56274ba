"""Test that each model outperforms a naive baseline on held-out data without dropping rows."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean, median

import pytest

from tests.support import assert_same_rows, run_reference_sql, collect_rows, run_sql
from tradeloom.plans.models.channel import channel_category_model
from tradeloom.plans.models.duration import step_duration_model
from tradeloom.plans.models.product import unmapped_product_suggest
from tradeloom.sources import Warehouse

# Maps each classifier to its labeling job and the sentinel value for unlabeled rows.
CLASSIFIERS = {
    channel_category_model: ("trade_channel_classify", " "),
    unmapped_product_suggest: ("trade_product_map", 1),
}

TIMED_RUNS_SQL = """
    SELECT extract_id, step_nm, started_at, row_cnt, (epoch_us(ended_at) - epoch_us(started_at)) // 1000
    FROM etl_log
    WHERE extract_id IS NOT NULL AND step_nm IS NOT NULL AND row_cnt >= 0 AND ended_at >= started_at
"""
VALID_TRADE = {"src_system_cd": "TOME", "error_cd": "0"}


def split(job, data_dir: str) -> tuple[list, list[tuple]]:
    """Return the training labels and the (key, timestamp, label) of each held-out or unlabeled row."""
    labeling_job, unknown_label = CLASSIFIERS[job]
    train_labels, scoring_rows = [], []
    for key, timestamp, *_, label in collect_rows(
        run_reference_sql(data_dir, labeling_job)
    ):
        if key is None or label is None:
            continue
        if key % 5 and label != unknown_label:
            train_labels.append(label)
        else:
            scoring_rows.append((key, timestamp, label))
    return train_labels, scoring_rows


@pytest.mark.parametrize("job", CLASSIFIERS)
def test_classifier_beats_majority_class_baseline_by_ten_points(
    spark, sample_dir, out_dir, job
):
    train_labels, scoring_rows = split(job, sample_dir)
    predictions = collect_rows(job(spark, sample_dir, out_dir))
    assert_same_rows([row[:3] for row in predictions], scoring_rows)
    held_out = [row[2:4] for row in predictions if row[2] != CLASSIFIERS[job][1]]
    ((majority_label, _),) = Counter(train_labels).most_common(1)
    accuracy = mean(label == prediction for label, prediction in held_out)
    assert len(held_out) >= 500
    assert accuracy >= mean(label == majority_label for label, _ in held_out) + 0.1
    (report,) = Warehouse(spark, out_dir).reports(job.__name__)
    assert report == {
        "held_out_rows": len(held_out),
        "held_out_accuracy": pytest.approx(accuracy),
    }


@pytest.mark.parametrize("job", CLASSIFIERS)
def test_classifier_predicts_known_label_for_every_dirty_row(spark, dirty_dir, job):
    train_labels, scoring_rows = split(job, dirty_dir)
    predictions = collect_rows(job(spark, dirty_dir))
    assert_same_rows([row[:3] for row in predictions], scoring_rows)
    assert {row[3] for row in predictions} <= set(train_labels)


def test_held_out_labels_do_not_leak_into_training(spark, make_inputs):
    train_trade = {
        **VALID_TRADE,
        "rss_trade_sk": 1,
        "src_book_id": "one",
        "src_comment": "VOIX",
        "src_security_id": "S",
    }
    held_out_trade = {
        **train_trade,
        "rss_trade_sk": 5,
        "src_book_id": "two",
        "src_comment": "",
        "src_e_trade_ind": "RFQ",
    }
    mapping = {"xref_type": "PLAIN", "src_system_cd": "TOME"}
    channel = {
        "src_system_cd": "TOME",
        "src_e_trade_ind": "RFQ",
        "e_trade_ind_category": "Electronic (Sales)",
    }
    data_dir = make_inputs(
        landing_lake=[train_trade]
        + [{**held_out_trade, "is_processed_trade": "N"}] * 9,
        product_xref=[
            {**mapping, "src_sys_product_id": "one", "rss_product_id": 7},
            {**mapping, "src_sys_product_id": "two", "rss_product_id": 8},
        ],
        ref_data=[{"ref_type": "CHANNEL", **channel}],
    )
    assert [
        row[2:4] for row in collect_rows(channel_category_model(spark, data_dir))
    ] == [("E", "V")] * 9
    assert [
        row[2:4] for row in collect_rows(unmapped_product_suggest(spark, data_dir))
    ] == [(8, 7)] * 9


@pytest.mark.parametrize("job", [*CLASSIFIERS, step_duration_model])
def test_predictions_are_null_without_training_data(spark, make_inputs, job):
    started_at = datetime(2020, 1, 1)
    log_row = {
        "extract_id": 5,
        "step_nm": "a",
        "row_cnt": 1,
        "started_at": started_at,
        "ended_at": started_at + timedelta(1),
    }
    data_dir = make_inputs(
        landing_lake=[{**VALID_TRADE, "rss_trade_sk": 5}], etl_log=[log_row]
    )
    assert [row[-1] for row in collect_rows(job(spark, data_dir))] == [None]


def test_duration_error_is_at_most_half_of_step_median_baseline(
    spark, sample_dir, out_dir
):
    def absolute_log_error(predicted: float, actual: int) -> float:
        return abs(math.log((predicted + 1) / (actual + 1)))

    train_durations = defaultdict(list)
    for extract_id, step, _, _, duration_ms in collect_rows(
        run_sql(sample_dir, TIMED_RUNS_SQL)
    ):
        if extract_id % 5:
            train_durations[step].append(duration_ms)
    predictions = step_duration_model(spark, sample_dir, out_dir).collect()
    model_error = median(
        absolute_log_error(row.predicted_ms, row.actual_ms) for row in predictions
    )
    baseline_error = median(
        absolute_log_error(median(train_durations[row.step_nm]), row.actual_ms)
        for row in predictions
        if train_durations[row.step_nm]
    )
    assert len(predictions) >= 200 and model_error <= baseline_error / 2
    (report,) = Warehouse(spark, out_dir).reports("step_duration_model")
    assert report["median_log_error"] == pytest.approx(model_error, rel=0.05)


def test_predicts_finite_duration_for_every_dirty_run(spark, dirty_dir):
    predictions = collect_rows(step_duration_model(spark, dirty_dir))
    assert_same_rows(
        [row[:-1] for row in predictions],
        run_sql(dirty_dir, f"{TIMED_RUNS_SQL} AND extract_id % 5 = 0"),
    )
    assert all(0 <= row[-1] < math.inf for row in predictions)
