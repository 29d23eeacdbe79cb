"""Run one job from the command line and write or show its result.

    python -m feedlink correlate_enrich_publish /data/tables --show 5
    python -m feedlink latest_attributes /data/tables --out /data/out/attributes
"""

from __future__ import annotations

import argparse
import inspect

from feedlink.plans import attributes, correlate, events, formats, generate, reports, state_queries
from feedlink.session import get_session
from feedlink.streaming import jobs as stream_jobs

MODULES = [correlate, formats, attributes, state_queries, reports, events, generate, stream_jobs]


def available_jobs() -> dict:
    """Every public job function ``(spark, folder, ...) -> DataFrame``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="feedlink", description="Run a feedlink job over a folder of tables.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables", help="folder holding the landed topic tables")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    parser.add_argument("--out", default=None, help="write the result as Parquet here (a new folder)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = get_session(args.master)
    df = jobs[args.job](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()
