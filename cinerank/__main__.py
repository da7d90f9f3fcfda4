"""Run one job from the command line.

    python -m cinerank <job> <tables_dir> [--output PATH] [--show N]
    python -m cinerank --list

The job's result is written as Parquet to ``--output`` (a new folder), or its
first rows are printed. Checkpoint and warehouse folders come from the usual
Spark settings (``spark.checkpoint.dir``, ``spark.sql.warehouse.dir``), e.g.
passed with ``spark-submit --conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from cinerank.plans import backtests, catalog_merge, components, discovery, explanations, recommend, reports, scoring, tags, training


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, tables_dir), with every other
    parameter optional, and return a DataFrame."""
    jobs = {}
    for module in (reports, tags, scoring, components, training, recommend, explanations, backtests, discovery, catalog_merge):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "tables_dir"]
                    and all(p.default is not p.empty for p in params[2:])
                    and sig.return_annotation in ("DataFrame", DataFrame)):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinerank", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:34s} {(inspect.getdoc(jobs[name]) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir (see --list)")
    from cinerank.session import build_session
    spark = build_session()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
