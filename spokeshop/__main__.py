"""Run one shop job from the command line and write its result as Parquet.

    spark-submit --py-files spokeshop.zip spokeshop/__main__.py JOB TABLE_FOLDER OUTPUT_FOLDER

``python -m spokeshop --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from spokeshop.plans import analytics, changes, checks, history, insights, loading, reports, rules, suite, workshop
from spokeshop.session import build_session
from spokeshop.streaming import requests, views

MODULES = [reports, rules, checks, changes, loading, analytics, history, insights, suite, workshop, requests, views]


def jobs() -> dict:
    """Every public job of the plans and streaming modules that takes (spark, path)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "path"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spokeshop", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    spark = build_session()
    available[args.job](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
