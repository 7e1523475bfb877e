"""Command line: list the jobs, or run one over a table folder.

    python -m tabulark list
    python -m tabulark run JOB LOCATION [--show N] [--output PATH] [--master URL] [--partitions N]

``--output`` writes the full result as Parquet (to shared storage on a cluster); otherwise the
first N rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import tabulark.plans


def jobs() -> dict:
    """Public jobs of the plan modules: functions taking (spark, location) first."""
    found = {}
    for info in pkgutil.iter_modules(tabulark.plans.__path__):
        if info.name == "common":
            continue
        mod = importlib.import_module(f"tabulark.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "location"] and not name.endswith("_job"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabulark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("location")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--partitions", type=int, default=8)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    from tabulark.session import build_session

    spark = build_session(master=None if args.master == "cluster" else args.master, shuffle_partitions=args.partitions)
    result = registry[args.job](spark, args.location)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
