"""Command line: build the warehouse or run one published query.

    python -m civicledger build  <raw_dir> <out_dir>
    python -m civicledger query  <name> <raw_dir> [--out <folder>] [--show N]
    python -m civicledger list

``build`` writes every Silver and Gold table partitioned by load and prints
the row counts and any data-quality failures; ``query`` runs a published
query and either writes it as parquet or shows its first rows.
"""

from __future__ import annotations

import argparse
import inspect

from civicledger.plans import jobs
from civicledger.plans.build import build_warehouse
from civicledger.session import build_session


def published_queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="civicledger")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build")
    b.add_argument("raw_dir")
    b.add_argument("out_dir")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("raw_dir")
    q.add_argument("--out")
    q.add_argument("--show", type=int, default=20)
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(published_queries().items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {summary}")
        return
    spark = build_session()
    if args.command == "build":
        result = build_warehouse(spark, args.raw_dir, args.out_dir)
        for row in result.row_counts.orderBy("table_name", "ingestion_id").toLocalIterator():
            print(*row, sep="\t")
        result.quality_failures.show(truncate=False)
    else:
        df = published_queries()[args.name](spark, args.raw_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
