"""Command-line entry points for the layer refreshes and the reports.

    python -m tripmart landing  --root R --ledger L --raw-template T --zones Z
    python -m tripmart silver   --root R
    python -m tripmart gold     --root R [--database D]
    python -m tripmart merge    --root R --ledger L
    python -m tripmart report   NAME --tables DIR --out PATH

``--raw-template`` names each entry's raw file with ``{load_id}``, ``{feed}``,
``{year}``, ``{month:02d}`` and ``{file_name}``.  The session comes from
``spark-submit`` or the environment; nothing here sets cluster options.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _counts(rows) -> None:
    for name, n in rows:
        print(f"{name}\t{n}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmart")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("landing", help="land the planned trip files in order, then the zone lookup")
    p.add_argument("--root", required=True)
    p.add_argument("--ledger", required=True, help="Parquet table of the load plan")
    p.add_argument("--raw-template", required=True)
    p.add_argument("--zones", required=True, help="zone lookup CSV")
    p = sub.add_parser("silver", help="rebuild the clean trip tables and conformed zones")
    p.add_argument("--root", required=True)
    p = sub.add_parser("gold", help="build the consolidated trips, facts and dimension, then publish")
    p.add_argument("--root", required=True)
    p.add_argument("--database")
    p = sub.add_parser("merge", help="merge newly landed files into silver and refresh touched gold partitions")
    p.add_argument("--root", required=True)
    p.add_argument("--ledger", required=True)
    p = sub.add_parser("report", help="write one report computed from a folder of landed tables")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    from tripmart.plans import incremental, landing, layers
    from tripmart.plans.layers import Layout
    from tripmart.sources import readers

    spark = SparkSession.builder.appName(f"tripmart-{args.command}").getOrCreate()
    if args.command == "report":
        from tripmart.plans import analytics, reports

        fn = getattr(reports, args.name, None) or getattr(analytics, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name!r}")
        fn(spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return 0
    layout = Layout(args.root)
    if args.command == "landing":
        ledger = readers.read_ledger(spark, args.ledger)
        template = args.raw_template

        def path_for(e):
            return template.format(load_id=e.load_id, feed=e.feed, year=e.year, month=e.month, file_name=e.file_name)

        _counts(landing.refresh_bronze(spark, ledger, path_for, args.zones, layout))
    elif args.command == "silver":
        _counts(layers.refresh_silver(spark, layout))
    elif args.command == "gold":
        _counts(layers.refresh_gold(spark, layout, args.database))
    elif args.command == "merge":
        incremental.merge_new_landings(spark, readers.read_ledger(spark, args.ledger), layout)
        incremental.refresh_gold_incremental(spark, layout)
    return 0


if __name__ == "__main__":
    sys.exit(main())
