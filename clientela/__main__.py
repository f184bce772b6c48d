"""Run one job from the command line and write its result as Parquet.

    python -m clientela loyalty_audience /data/tables /data/out/loyalty \
        --param as_of="2025-09-15 09:30:00"

``--param name=value`` passes a job parameter (strings; ``a,b`` for lists).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from clientela import runner

LIST_PARAMS = {"cnpjs", "campaign_types", "accounts"}


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(runner, inspect.isfunction)
        if fn.__module__ == runner.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="clientela", description="Run a clientela job over a folder of tables.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the {table}.parquet inputs")
    parser.add_argument("output", help="where to write the result (Parquet)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = value.split(",") if name in LIST_PARAMS else value
    for int_param in ("days", "inactive_days", "min_purchases"):
        if int_param in params:
            params[int_param] = int(params[int_param])
    spark = SparkSession.builder.appName(f"clientela-{args.job}").getOrCreate()
    jobs[args.job](spark, args.data_dir, **params).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
