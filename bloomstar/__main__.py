"""Run one named query from the command line.

    python -m bloomstar QUERY EXPORTS_DIR [--out PATH] [--show N] [--master URL]

QUERY is a function of ``bloomstar.plans.jobs`` (``python -m bloomstar --list``
shows them).  With ``--out`` the result is written there as Parquet
(replacing it); otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bloomstar.plans import jobs


def query_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m bloomstar", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("exports_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in query_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.query not in query_names() or not args.exports_dir:
        parser.error("give a query name (see --list) and the folder holding the exports")

    from bloomstar.session import build_session

    spark = build_session(args.master)
    result = getattr(jobs, args.query)(spark, args.exports_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.query} to {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
