"""Physical-plan properties that keep the jobs cheap at scale."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from stationcast.plans import forest, observations, requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_pushes_line_filter_and_broadcasts_headers(spark, sf001):
    plan = _plan(observations.parsed_lines(spark, sf001).filter("reason IS NULL"))
    assert "GreaterThanOrEqual(line_no,10)" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cap_is_a_bounded_top_n(spark, sf001):
    plan = _plan(observations.ingest_capped_observations(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_request_jobs_read_only_needed_columns(spark, sf001):
    plan = _plan(requests.approx_distinct_request_conditions(spark, sf001))
    assert "requested_at" not in plan and "channel" not in plan
    plan = _plan(observations.observation_split(spark, sf001))
    assert re.findall(r"ReadSchema: struct<([^>]*)>", plan) == ["file_path:string,line_no:int"]


def test_parse_runs_in_one_generated_stage(spark, sf001):
    df = observations.parsed_lines(spark, sf001).filter("reason IS NULL").select(
        "file_path", "line_no", (F.col("temperature") - F.col("pressure")).alias("residual")
    )
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final
    generators = re.findall(r"(\*\(\d+\) )?Generate inline", final)
    assert generators and all(g for g in generators)
    assert re.search(r"\*\(\d+\) Project \[[^\]]*AS residual", final)
    assert "BatchEvalPython" not in final and "ArrowEvalPython" not in final


def test_downstream_jobs_read_the_stored_typed_table(spark, sf001):
    plan = _plan(observations.baseline_error_by_station(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("raw" not in s for s in schemas)
    assert "PartitionFilters: [isnotnull(table" in plan


def test_forest_scoring_has_no_python_step(spark, sf001):
    plan = _plan(forest.model_roundtrip_scoring(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_station_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = _plan(observations.baseline_error_by_station(spark, sf001))
    assert "partial_" in plan


ALL_JOBS = {
    observations: (
        "ingest_station_exports", "quarantine_rejected_lines", "observation_count", "observation_label_range",
        "fill_observation_defaults", "ingest_capped_observations", "observation_split", "sentinel_readings",
        "reject_reasons_by_station", "linear_baseline_residuals", "baseline_error_metrics",
        "baseline_error_by_station", "baseline_residual_histogram", "approx_residual_quantiles",
    ),
    requests: (
        "dedupe_requests", "fill_request_defaults", "serve_baseline_predictions", "rain_baseline_requests",
        "request_counts_by_station_day", "request_counts_by_station_hour", "request_counts_by_state",
        "request_quality_report", "approx_distinct_request_conditions", "approx_request_lag_quantiles",
    ),
    forest: (
        "train_temperature_forest", "forest_holdout_residuals", "forest_error_metrics", "forest_error_by_station",
        "forest_error_by_hour_month", "model_roundtrip_scoring", "score_condition_requests",
        "request_scorer_mix_by_day", "temperature_diagnostics_report",
    ),
}
