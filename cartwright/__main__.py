"""Run one job from the command line or spark-submit.

    python -m cartwright JOB DATA_DIR [--output PATH] [--show N]

Without ``--output`` the result is counted and its first rows printed; with
it, the result is written as Parquet to PATH (replacing what is there).
"""

from __future__ import annotations

import argparse
import inspect

from cartwright import jobs, session


def job_names() -> list[str]:
    """Every job: public functions of ``jobs`` taking (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartwright", description="Run one warehouse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding one Parquet dataset per raw table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = session.builder(f"cartwright-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        print(f"{result.count()} rows")
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
