"""Command line for scheduled runs: ``spark-submit -m vidpulse <command> ...`` or ``python -m vidpulse``.

Commands:
  refresh {silver,gold,all} RAW OUT     rebuild tables under OUT from the raw tables in RAW
  ingest RAW BRONZE STATE BATCH_ID      one resumable ingest run of polls and feed pages
  query NAME RAW OUT                    write one query's result as Parquet to OUT
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from vidpulse.plans import (
    activity, gold, history, ingest, people, quality, refresh, reports, silver, timeline, validation, workflow,
)
from vidpulse.schemas import ENTITY_CURVES, ENTITY_STATS, ENTITY_VISITORS
from vidpulse.sources.tables import read_table

def _takes_folder(fn) -> bool:
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "base_dir"]


# Every job or query that reads the raw tables from a folder, by function name.
QUERIES = {
    name.removeprefix("query_"): fn
    for module in (silver, gold, reports, activity, timeline, validation, ingest, refresh, quality, history, people, workflow)
    for name, fn in vars(module).items()
    if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_") and _takes_folder(fn)
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="vidpulse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh")
    p.add_argument("layer", choices=["silver", "gold", "all"])
    p.add_argument("raw")
    p.add_argument("out")
    p.add_argument("--as-of")
    p = sub.add_parser("ingest")
    p.add_argument("raw")
    p.add_argument("bronze")
    p.add_argument("state")
    p.add_argument("batch_id", type=int)
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("raw")
    p.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"vidpulse-{args.command}").getOrCreate()
    if args.command == "refresh":
        job = {"silver": refresh.refresh_silver, "gold": refresh.refresh_gold, "all": refresh.refresh_all_layers}
        kwargs = {} if args.layer == "silver" else {"as_of": args.as_of}
        job[args.layer](spark, args.raw, args.out, **kwargs).show(truncate=False)
    elif args.command == "ingest":
        for table, entity in (("stat_polls", ENTITY_STATS), ("curve_polls", ENTITY_CURVES)):
            polls = read_table(spark, args.raw, table)
            ingest.ingest_snapshots_run(spark, polls, entity, args.bronze, f"{args.state}/{entity}", args.batch_id)
        pages = read_table(spark, args.raw, "feed_pages")
        ingest.ingest_feed_run(spark, pages, args.bronze, f"{args.state}/{ENTITY_VISITORS}", args.batch_id)
    else:
        if args.name not in QUERIES:
            parser.error(f"unknown query {args.name}")
        QUERIES[args.name](spark, args.raw).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
