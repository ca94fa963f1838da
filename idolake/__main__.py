"""Command line: run a named query over a folder of landing tables.

    python -m idolake list
    python -m idolake run genre_performance s3://bucket/landing [--out PATH] [--show N]

``run`` prints the first rows, or writes the whole result as Parquet to
``--out`` (overwriting it).  The master and other settings come from
spark-submit or the environment, as with any Spark application.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import queries as batch_queries
from .plans import tracing, tracking
from .streaming import jobs as stream_queries


def named_queries() -> dict:
    """Every public ``(spark, root)`` function of the query modules."""
    found = {}
    for module in (batch_queries, tracing, tracking, stream_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m idolake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("query")
    run.add_argument("root", help="folder of <table>.parquet landing tables")
    run.add_argument("--out", help="write the result as Parquet here (overwrites)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    found = named_queries()
    if args.command == "list":
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.query not in found:
        print(f"unknown query {args.query!r}; see 'list'", file=sys.stderr)
        return 2
    from .session import build_session

    spark = build_session()
    result = found[args.query](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
