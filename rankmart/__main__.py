"""Command line: ``python -m rankmart <command> ...`` (run with spark-submit on a cluster).

Commands:

* ``ingest``  load landed response files into the warehouse's raw tables
* ``model``   rebuild and write the star schema from the raw tables
* ``report``  run the four named reports on the written star, one CSV each
* ``elt``     ingest, model, report and export in one job
* ``stream``  load landed files as they arrive (checkpointed)
* ``sql``     run a SQL text over the raw and star tables
"""

from __future__ import annotations

import argparse

from rankmart.functions.dates import REPORT_END, REPORT_START
from rankmart.plans import pipeline as P
from rankmart.plans.ingest import ingest
from rankmart.plans.star import read_star
from rankmart.session import build_session
from rankmart.sources.tables import RawTables, Warehouse
from rankmart.streaming.ingest import run_to_completion, stream_ingest


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rankmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    defaults = P.ReportParams()

    def command(name, landed=False):
        p = sub.add_parser(name)
        p.add_argument("--warehouse", required=True, help="warehouse root folder")
        p.add_argument("--seed", help="folder of existing raw tables (<name>.parquet), read only")
        if landed:
            p.add_argument("--landed", required=True, help="landed responses (Parquet)")
        if name in ("model", "report", "elt", "sql"):
            p.add_argument("--calendar-start", default=REPORT_START, help="first reporting day")
            p.add_argument("--calendar-end", default=REPORT_END, help="last reporting day")
        if name in ("report", "elt"):
            p.add_argument("--top3-year", type=int, default=defaults.top3_year)
            p.add_argument("--ranking-start", default=defaults.ranking_start)
            p.add_argument("--ranking-end", default=defaults.ranking_end)
            p.add_argument("--teams-year", type=int, default=defaults.teams_year)
        return p

    command("ingest", landed=True)
    command("model")
    command("report")
    command("elt", landed=True)
    stream = command("stream")
    stream.add_argument("--landing", required=True, help="folder where landed files arrive")
    stream.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    stream.add_argument("--continuous", action="store_true",
                        help="keep running instead of stopping when caught up")
    sql = command("sql")
    sql.add_argument("--query", required=True)
    sql.add_argument("--out", help="write the result here as CSV")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    seed = RawTables.read(spark, args.seed) if args.seed else None
    warehouse = Warehouse(args.warehouse, seed)
    params = None
    if args.command in ("report", "elt"):
        params = P.ReportParams(top3_year=args.top3_year, ranking_start=args.ranking_start,
                                ranking_end=args.ranking_end, teams_year=args.teams_year)
    if args.command == "ingest":
        ingest(spark, spark.read.parquet(args.landed), warehouse)
    elif args.command == "model":
        P.build_and_write_star(spark, warehouse.raw(spark), warehouse,
                               args.calendar_start, args.calendar_end)
    elif args.command == "report":
        star = read_star(spark, warehouse.star_path, args.calendar_start, args.calendar_end)
        P.run_reports(star, warehouse, P.named_reports(params)).show(truncate=False)
    elif args.command == "elt":
        P.elt_run(spark, spark.read.parquet(args.landed), warehouse, args.calendar_start,
                  args.calendar_end, params).show(truncate=False)
    elif args.command == "stream":
        query = stream_ingest(spark, args.landing, warehouse, args.checkpoint,
                              available_now=not args.continuous)
        run_to_completion(query)
    elif args.command == "sql":
        star = read_star(spark, warehouse.star_path, args.calendar_start, args.calendar_end)
        P.sql_report(spark, args.query, warehouse.raw(spark), star, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
