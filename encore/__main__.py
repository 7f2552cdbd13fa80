"""Run one job from the command line and write its result as Parquet.

    python -m encore JOB DATA_DIR OUT_DIR [--members a,b,c] [--warehouse DIR]
                     [--master local[8]] [--option key=value ...]

JOB is any job of ``encore.plans`` (``python -m encore --list`` shows them).
DATA_DIR holds the input tables; OUT_DIR must not exist yet. ``--option``
passes further keyword arguments (time_of_day=night, genre=rock, seed=7, k=5).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from encore.plans import catalog, features, history, loads, playlists, recommend, releases, streams
from encore.session import build_session

MODULES = (history, catalog, features, recommend, releases, playlists, streams, loads)


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def _value(text: str):
    lowered = text.lower()
    if lowered in ("true", "false"):
        return lowered == "true"
    if lowered == "none":
        return None
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m encore", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--members", help="comma-separated listeners of the group")
    parser.add_argument("--warehouse", help="folder written by full_history_load")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--option", action="append", default=[], help="key=value passed to the job")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        print("\n".join(sorted(table)))
        return 0
    if not (args.job and args.data_dir and args.out_dir) or args.job not in table:
        parser.error(f"give a job (one of: {', '.join(sorted(table))}), a data folder and an output folder")
    fn = table[args.job]
    params = inspect.signature(fn).parameters
    kwargs = dict(option.split("=", 1) for option in args.option)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if args.members:
        kwargs["members"] = args.members.split(",")
    if args.warehouse:
        kwargs["warehouse"] = args.warehouse
    unknown = [k for k in kwargs if k not in params]
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(unknown)}")
    spark = build_session(args.master)
    fn(spark, args.data_dir, **kwargs).write.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
