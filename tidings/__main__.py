"""Run one named job over a folder of tables and write its result as Parquet.

    python -m tidings JOB ROOT OUT [--master local[*]] [--partitions 8]
    python -m tidings --list
"""

from __future__ import annotations

import argparse

from tidings.plans import live, moods, posts, text_topic, timeline, topics, upkeep

MODULES = (text_topic, posts, timeline, topics, live, moods, upkeep)


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidings", description="Run a named job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder with one <table>.parquet per input table")
    parser.add_argument("out", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    parser.add_argument("--partitions", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.root or not args.out:
        parser.error("give a job from --list, a table folder and an output path")
    from tidings.session import build_session

    spark = build_session(args.master, args.partitions)
    available[args.job](spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
