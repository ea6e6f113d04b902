"""Command-line runner for the jobs.

    python -m eventide list
    python -m eventide run events_per_year /data/events --show 20
    python -m eventide run latest_event_version /data/events --out /data/latest
    python -m eventide run refresh_event_table /data/events --target /data/event-table

``--target`` names the folder in which a job keeps the tables that it maintains itself. ``run``
executes a job over the tables of a data folder and either shows its first rows or
writes the whole result as Parquet to ``--out`` (a folder this tool creates; an existing
folder it did not write is refused).
"""

from __future__ import annotations

import argparse
import sys

from eventide.plans import (
    actors, approx, archives, conflicts, conversions, formats, graphs, history, line_quality,
    linkage, loading, migration, models, nested, places, refresh, timing, tone, volume,
)

MODULES = [volume, tone, actors, places, line_quality, timing, approx, nested, formats,
           archives, loading, refresh, history, migration, conflicts, linkage,
           graphs, models, conversions]


def jobs() -> dict:
    """Every public job of the plan modules: functions whose first two parameters are
    ``spark`` and ``data_dir``."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and code is not None
                    and getattr(fn, "__module__", None) == module.__name__
                    and code.co_varnames[:2] == ("spark", "data_dir")):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job; returns the exit code."""
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    run.add_argument("--out", help="write the whole result as Parquet to this folder")
    run.add_argument("--target", help="folder of the tables that the job itself maintains")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    kept = {}
    if args.target:
        if "out_dir" not in table[args.job].__code__.co_varnames:
            parser.error(f"{args.job} maintains no tables; use --out for its result")
        kept["out_dir"] = args.target

    from eventide.session import build_session
    from eventide.sources.storage import write_owned

    spark = build_session(master=args.master)
    result = table[args.job](spark, args.data_dir, **kept)
    if args.out:
        write_owned(lambda mode: result.write.mode(mode).parquet(args.out), args.out,
                    f"job-output:{args.job}")
        print(f"wrote {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
