"""Run one job from the command line.

    python -m orderlens courier_scorecard /data/delivery --output /out/scorecard
    python -m orderlens customer_spend /data/restaurant --show 20
    spark-submit --py-files orderlens.zip orderlens/__main__.py hourly_volume /data/delivery

The job's result is written as parquet to a new ``--output`` folder (the run stops if
that folder already exists, so nothing is overwritten) or, without it, its first
``--show`` rows are printed. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens import jobs
from orderlens.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="new folder to write the result to as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job name from --list and a data folder")

    spark = build_session(f"orderlens-{args.job}")
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
