"""Run one job from the command line.

    python -m flumen list
    python -m flumen run <job> <base_dir> [--out <folder>] [--show N] [--master local[8]]

``base_dir`` holds the stored tables as ``<name>.parquet``. With ``--out`` the
result is written there as Parquet (the folder must not exist yet); otherwise
the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from flumen.plans import audits, batches, cells, generate, live, profiles, records, streams, words

MODULES = [audits, batches, cells, generate, live, profiles, records, streams, words]


def jobs() -> dict:
    """Every public job of ``flumen.plans``: functions of (spark, base_dir) with other options defaulted."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            named = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if named == ["spark", "base_dir"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m flumen")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m flumen list`", file=sys.stderr)
        return 2

    from flumen.session import build_session

    spark = build_session(args.master)
    result = registry[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
