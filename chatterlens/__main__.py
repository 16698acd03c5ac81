"""Run one named job and write its result.

    python -m chatterlens <job> <base_dir> <output_dir> [--format parquet] [--mode overwrite]
    python -m chatterlens --list

``base_dir`` holds the raw tables as ``<table>.parquet``. Submit with
``spark-submit -m chatterlens ...`` or any launcher that sets the master.
"""

from __future__ import annotations

import argparse
import inspect

from chatterlens.plans import delivery, learners, posts, reports, sentiment, trends, weblogs

MODULES = [posts, sentiment, trends, weblogs, learners, reports, delivery]


def jobs() -> dict:
    """Every public job of the plan modules: functions taking ``(spark, base, ...)``."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chatterlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="overwrite")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name}: {(inspect.getdoc(available[name]) or '').splitlines()[0]}")
        return
    if args.job not in available or not args.base_dir or not args.output_dir:
        parser.error("give a known job, a base folder and an output folder (see --list)")
    from chatterlens.session import build_session

    spark = build_session()
    available[args.job](spark, args.base_dir).write.mode(args.mode).format(args.format).save(args.output_dir)


if __name__ == "__main__":
    main()
