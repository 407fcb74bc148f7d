"""Reference SQL for the jobs whose result SQL states exactly (DuckDB dialect).

Each statement reads the input tables as views named ``stations``,
``export_lines``, ``file_deliveries`` and ``condition_requests``.  Jobs whose
result is approximate, random or model-dependent have no entry; their tests
check laws and brute-force results instead.
"""

from __future__ import annotations

from stationcast.plans import current, drift, observations, requests


def reference_sql() -> dict[str, str]:
    return {
        "ingest_station_exports": observations.INGESTED_OBSERVATIONS_SQL,
        "quarantine_rejected_lines": observations.REJECTED_LINES_SQL,
        "observation_count": observations.OBSERVATION_COUNT_SQL,
        "observation_label_range": observations.OBSERVATION_LABEL_RANGE_SQL,
        "fill_observation_defaults": observations.LENIENT_OBSERVATIONS_SQL,
        "sentinel_readings": observations.SENTINEL_READINGS_SQL,
        "reject_reasons_by_station": observations.REJECT_REASONS_BY_STATION_SQL,
        "linear_baseline_residuals": observations.LINEAR_BASELINE_RESIDUALS_SQL,
        "baseline_error_metrics": observations.BASELINE_ERROR_METRICS_SQL,
        "baseline_error_by_station": observations.BASELINE_ERROR_BY_STATION_SQL,
        "baseline_residual_histogram": observations.BASELINE_RESIDUAL_HISTOGRAM_SQL,
        "upsert_current_observations": current.CURRENT_OBSERVATIONS_SQL,
        "current_observation_changes": current.CURRENT_OBSERVATION_CHANGES_SQL,
        "request_training_drift": drift.REQUEST_TRAINING_DRIFT_SQL,
        "station_month_coverage": current.STATION_MONTH_COVERAGE_SQL,
        "missing_station_hours": current.MISSING_STATION_HOURS_SQL,
        "temperature_by_hour_month": current.TEMPERATURE_BY_HOUR_MONTH_SQL,
        "dedupe_requests": requests.DISTINCT_REQUESTS_SQL,
        "fill_request_defaults": requests.FILLED_REQUESTS_SQL,
        "serve_baseline_predictions": requests.SERVED_LINEAR_BASELINE_SQL,
        "rain_baseline_requests": requests.SERVED_RAIN_BASELINE_SQL,
        "request_counts_by_station_day": requests.REQUEST_COUNTS_BY_STATION_DAY_SQL,
        "request_counts_by_station_hour": requests.REQUEST_COUNTS_BY_STATION_HOUR_SQL,
        "request_counts_by_state": requests.REQUEST_COUNTS_BY_STATE_SQL,
        "request_quality_report": requests.REQUEST_QUALITY_REPORT_SQL,
    }
