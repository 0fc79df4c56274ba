"""Predicts a load step's duration from its row count.

Duration follows a power law in the row count, so each step gets a log-log linear regression. The coefficients
are derived from aggregates computed in a single pass over the log, regardless of the number of steps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from tradeloom.catalog import job
from tradeloom.functions import named
from tradeloom.operators.joins import lookup
from tradeloom.plans.control.run_log import with_duration
from tradeloom.plans.models.holdout import holdout_predicate
from tradeloom.sources import Inputs, Warehouse

LOG_ROWS = "log1p(row_cnt)"
LOG_MS = "log1p(actual_ms)"

# How strongly each step's slope is shrunk toward the overall slope, which dominates for steps with few runs.
SHRINKAGE = 2.0
# Upper bound on log-scale predictions. exp(MAX_LOG_MS) exceeds any possible timestamp difference.
MAX_LOG_MS = 40


def get_training_runs(run_log: DataFrame) -> DataFrame:
    """Return the log entries that are usable for training, with their ``actual_ms``."""
    runs = (
        with_duration(run_log)
        .filter("row_cnt >= 0")
        .dropna(subset=["extract_id", "step_nm", "actual_ms"])
    )
    return runs.select("extract_id", "step_nm", "started_at", "row_cnt", "actual_ms")


def fit_duration_model(runs: DataFrame) -> DataFrame:
    """Compute the regression ``moments`` per step, plus an overall row with a null ``step_nm``."""
    moments = (
        f"struct(avg({LOG_ROWS}) AS mean_rows, avg({LOG_MS}) AS mean_ms, "
        f"regr_sxx({LOG_MS}, {LOG_ROWS}) AS spread, regr_sxy({LOG_MS}, {LOG_ROWS}) AS comovement)"
    )
    return runs.rollup("step_nm").agg(*named(moments=moments))


def with_predicted_ms(runs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_ms``. Unseen steps fall back to the overall fit; an empty model yields null."""
    overall_moments = model.filter("step_nm IS NULL").select("moments").scalar()
    overall_slope = f"overall.comovement / (overall.spread + {SHRINKAGE})"
    slope = (
        f"(own.comovement + {SHRINKAGE} * {overall_slope}) / (own.spread + {SHRINKAGE})"
    )
    predicted_log_ms = f"own.mean_ms + {slope} * ({LOG_ROWS} - own.mean_rows)"
    return (
        lookup(runs, model, ["step_nm"])
        .withColumn("overall", overall_moments)
        .withColumn("own", coalesce("moments", "overall"))
        .selectExpr(
            *runs.columns,
            f"if(own IS NULL, NULL, expm1(least(greatest({predicted_log_ms}, 0), {MAX_LOG_MS}))) AS predicted_ms",
        )
    )


@job
def step_duration_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Model each load step's duration from its row count, to plan load windows and detect slow runs.

    Writes the model to ``step_duration_model``, returns predictions for the holdout extracts, and reports
    their median absolute log error.
    """
    warehouse = Warehouse(spark, out_dir)
    runs = get_training_runs(Inputs(spark, data_dir)["etl_log"])
    is_holdout = expr(holdout_predicate("extract_id"))
    model = warehouse["step_duration_model"].replace(
        fit_duration_model(runs.filter(~is_holdout))
    )
    predictions = with_predicted_ms(runs.filter(is_holdout), model)
    metrics = named(
        held_out_rows="count(*)",
        median_log_error=f"percentile_approx(abs(log1p(predicted_ms) - {LOG_MS}), 0.5)",
    )
    warehouse.report("step_duration_model", predictions.agg(*metrics).first().asDict())
    return predictions
