"""Run one warehouse job from the command line.

    python -m quotehouse JOB FOLDER [--out PATH] [--show N] [--warehouse PATH] [--master URL]

JOB is any job of ``quotehouse.plans.jobs`` taking (spark, folder), for
example ``mart_daily_trading``, ``run_checks`` or ``ingest_prices``; FOLDER
holds the landed tables. The result is written as Parquet to PATH, or shown.
"""

from __future__ import annotations

import argparse
import inspect

from quotehouse.plans import jobs
from quotehouse.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters.values())
        required = [p for p in params if p.default is inspect.Parameter.empty]
        returns = inspect.signature(fn).return_annotation
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and len(required) == 2 \
                and [p.name for p in params[:2]] == ["spark", "root"] and returns == "DataFrame":
            names.append(name)
    return names


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quotehouse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--warehouse", help="folder of stored tables that the job continues from")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=None if not args.master else 8)
    job = getattr(jobs, args.job)
    options = {"warehouse": args.warehouse} if args.warehouse else {}
    if options and "warehouse" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no warehouse")
    result = job(spark, args.folder, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
