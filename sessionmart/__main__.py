"""Run one job from the command line.

    python -m sessionmart sessions.monthly_channel_revenue /data/tables
    python -m sessionmart prices.upsert_fetched_prices /data/tables --output /data/out/prices

The job is ``<module>.<function>`` of ``sessionmart.jobs``; it reads the
tables under the data folder.  With ``--output`` the result is written there
as Parquet (the folder must not exist yet); otherwise some rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession


def job_catalog() -> dict[str, str]:
    """Every job of ``sessionmart.jobs`` as ``module.function`` with the first line of its docstring."""
    import sessionmart.jobs as jobs

    catalog = {}
    for info in pkgutil.iter_modules(jobs.__path__):
        module = importlib.import_module(f"sessionmart.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"] \
                    and all(inspect.signature(fn).parameters[p].default is not inspect.Parameter.empty
                            for p in params[2:]):
                catalog[f"{info.name}.{name}"] = (fn.__doc__ or "").strip().splitlines()[0]
    return catalog


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sessionmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job as <module>.<function>, e.g. sessions.first_last_channel")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    if args.list:
        for name, doc in sorted(job_catalog().items()):
            print(f"{name:45s} {doc}")
        return
    if not args.job or not args.data_dir:
        parser.error("give a job and a data folder, or --list")

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"sessionmart.jobs.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"sessionmart {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
