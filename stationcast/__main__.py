"""Run one job from the command line and write its result as Parquet.

    python -m stationcast JOB INPUT_DIR OUTPUT_PATH [--checkpoint-dir DIR]

``JOB`` is the name of a job function in ``stationcast.plans`` (for example
``ingest_station_exports`` or ``forest_error_metrics``); ``INPUT_DIR`` holds
the ``<table>.parquet`` inputs.  Submit it with ``spark-submit`` to run on a
cluster; the session's ``spark.checkpoint.dir`` (or ``--checkpoint-dir``)
must then name shared storage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stationcast.plans import (
    current,
    drift,
    files,
    forest,
    model_versions,
    observations,
    requests,
    station_forests,
    yearly_files,
)

PLAN_MODULES = (observations, files, current, forest, station_forests, model_versions, requests, drift, yearly_files)


def find_job(name: str):
    for module in PLAN_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stationcast", description="Run a stationcast job.")
    parser.add_argument("job")
    parser.add_argument("input_dir")
    parser.add_argument("output_path")
    parser.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"stationcast-{args.job}").getOrCreate()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    job(spark, args.input_dir).write.mode("errorifexists").parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
