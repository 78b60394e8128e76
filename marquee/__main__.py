"""Run one job from the command line.

    python -m marquee JOB TABLES [--out PATH] [--show N] [--master URL]
    python -m marquee recommendations_for_key TABLES --key 42
    python -m marquee --list

``TABLES`` is the folder holding ``<table>.parquet``.  The result is written
as Parquet to ``--out`` (an existing folder is an error) or shown.  Streaming
jobs run to the end of the available input; ``--every`` keeps them running
with that trigger interval instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marquee.plans import audience, clicklog, clicks, explore, history, recommend, store, streams

MODULES = (clicks, history, streams, recommend, store, audience, clicklog, explore)


def jobs() -> dict:
    """Every public job function of the plans, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = {p.name for p in params[2:] if p.default is inspect.Parameter.empty}
            # Jobs take (spark, tables); a user key is the only other argument the runner supplies.
            if [p.name for p in params[:2]] == ["spark", "tables"] and required <= {"key"}:
                found[name] = fn
    return found


def describe(available: dict) -> str:
    """One line per job: its name and the first line of its docstring."""
    width = max(len(name) for name in available)
    lines = []
    for name in sorted(available):
        doc = (available[name].__doc__ or "").strip().splitlines()
        lines.append(f"{name.ljust(width)}  {doc[0] if doc else ''}")
    return "\n".join(lines)


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print(describe(available))
        return 0
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--every", help="keep a streaming job running with this trigger, e.g. '5 seconds'")
    parser.add_argument("--key", help="the typed user key, for recommendations_for_key")
    args = parser.parse_args(argv)

    from marquee.session import build_session
    from marquee.streaming.jobs import Trigger

    spark = build_session(app_name=f"marquee-{args.job}", master=args.master)
    job = available[args.job]
    kwargs = {}
    if "key" in inspect.signature(job).parameters:
        if args.key is None:
            parser.error(f"{args.job} needs --key")
        kwargs["key"] = args.key
    if args.every:
        if "trigger" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} is not a streaming job")
        kwargs["trigger"] = Trigger(args.every)
    result = job(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
