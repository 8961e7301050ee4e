"""Run a report job from the command line and store its result.

    python -m panelcast JOB TABLES_FOLDER OUTPUT_FOLDER [--seed SEED] [--out MODEL_FOLDER]

JOB is a function name of :mod:`panelcast.jobs` (for example
``training_matrix`` or ``forecast_quality``); the result is written as parquet
to OUTPUT_FOLDER, which must not exist yet.  ``forecast_from_files`` takes a
folder of tab-separated report files in place of tables.  The forecast jobs
split by SEED and save their model in MODEL_FOLDER.  The session comes from
``spark-submit`` and must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from panelcast import jobs


def runnable_jobs() -> dict:
    """Job functions of (spark, folder) defined in :mod:`panelcast.jobs`."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    available = runnable_jobs()
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--seed", type=int, help="seed of the holdout split")
    parser.add_argument("--out", help="new folder for the model and tables that the job saves")
    args = parser.parse_args(argv)
    options = {name: value for name in ("seed", "out") if (value := getattr(args, name)) is not None}
    if unknown := options.keys() - inspect.signature(available[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no --{min(unknown)}")
    spark = SparkSession.builder.appName(f"panelcast-{args.job}").getOrCreate()
    available[args.job](spark, args.tables, **options).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
