"""Run one job from the command line.

    spark-submit --py-files cardpulse.zip cardpulse/__main__.py customer_profiles /data/folder
    python -m cardpulse customer_profiles /data/folder --show 20

The job writes its tables under ``spark.checkpoint.dir`` and the command
prints where, with the result's row count (and some rows with ``--show``).
"""

from __future__ import annotations

import argparse
import inspect

from cardpulse.plans import jobs
from cardpulse.session import build_session, shared_dir


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardpulse", description="Run a cardpulse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = build_session(app=f"cardpulse-{args.job}")
    result = getattr(jobs, args.job)(spark, args.folder)
    print(f"{args.job}: {result.count()} rows; outputs under {shared_dir(spark)}/{args.job}")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
