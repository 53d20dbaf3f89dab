"""Run one job over a folder of tables and write its result as Parquet.

    python -m repcube JOB TABLES OUT [--set NAME=VALUE ...] [--cores N]
    python -m repcube --list
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from typing import Callable

from .plans import audits, catalog, cells, hierarchy, history, ingest, keys, labels, metrics_run, orchestrate, people
from .plans import projects, publish, reach, recent_changes, retention, stored_people

MODULES = (
    cells, metrics_run, people, audits, catalog, keys, hierarchy, labels, ingest, publish, retention, orchestrate, history,
    projects, reach, recent_changes, stored_people,
)


def jobs() -> dict:
    """Public functions of the job modules taking ``(spark, root)`` (other parameters defaulted) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and defaulted and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def settings(pairs: list[str], job: Callable) -> dict:
    """The job's parameters from ``NAME=VALUE`` texts; a value that isn't JSON is taken as text."""
    known = list(inspect.signature(job).parameters)[2:]
    found = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in known:
            raise ValueError(f"{name!r} is none of the job's settings: {', '.join(known) or 'it has none'}")
        try:
            found[name] = json.loads(value)
        except ValueError:
            found[name] = value
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m repcube", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job, such as date=2021-02-22 or store_root=/shared/store")
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not (args.tables and args.out):
        parser.error("give a job from --list, a folder of tables and an output folder")
    try:
        chosen = settings(args.set, available[args.job])
    except ValueError as error:
        parser.error(str(error))
    from .session import local_session

    spark = local_session(cores=args.cores)
    available[args.job](spark, args.tables, **chosen).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
