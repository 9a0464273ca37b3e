"""Command line: run the scheduled jobs against a tables folder.

    python -m isotherm cycle --tables DIR --warehouse DIR [--out DIR]
    python -m isotherm etl --tables DIR --warehouse DIR [--seed-csv FILE]
    python -m isotherm train --tables DIR --models DIR [--horizons 3 6]
    python -m isotherm predict --tables DIR --models DIR --warehouse DIR
    python -m isotherm business-report --tables DIR --out DIR
    python -m isotherm quick-export --tables DIR --out DIR
    python -m isotherm heat-report --tables DIR --out DIR
    python -m isotherm stream-ingest --kind current --landing DIR --warehouse DIR --checkpoint DIR

Without a cluster the jobs run on a local session; with ``spark-submit`` they
use the submitted session and its settings.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    if "PYSPARK_GATEWAY_PORT" in os.environ:  # set by spark-submit, which brings master and settings
        return SparkSession.builder.getOrCreate()
    from isotherm.session import local_session
    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="isotherm")
    sub = parser.add_subparsers(dest="command", required=True)
    cycle = sub.add_parser("cycle", help="load, train, score and report, or finish a cycle that failed")
    cycle.add_argument("--tables", required=True)
    cycle.add_argument("--warehouse", required=True)
    cycle.add_argument("--out")
    etl = sub.add_parser("etl", help="seed cities if empty and load landed batches")
    etl.add_argument("--tables", required=True)
    etl.add_argument("--warehouse", required=True)
    etl.add_argument("--seed-csv")
    train = sub.add_parser("train", help="train, validate and save the temperature models")
    train.add_argument("--tables", required=True)
    train.add_argument("--models", required=True)
    train.add_argument("--horizons", type=int, nargs="+", default=[3, 6])
    predict = sub.add_parser("predict", help="score each city's latest readings and store them")
    predict.add_argument("--tables", required=True)
    predict.add_argument("--models", required=True)
    predict.add_argument("--warehouse", required=True)
    for name in ("business-report", "quick-export", "heat-report"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
    stream = sub.add_parser("stream-ingest", help="load landed responses continuously")
    stream.add_argument("--kind", choices=["current", "forecast"], required=True)
    stream.add_argument("--landing", required=True)
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--interval", default="10 minutes")
    args = parser.parse_args(argv)
    spark = _session()

    if args.command == "cycle":
        from isotherm.plans.cycle import production_cycle
        production_cycle(spark, args.tables, args.warehouse, report_dir=args.out).show(truncate=False)
    elif args.command == "etl":
        from isotherm.plans.catalog import Warehouse
        from isotherm.plans.load import run_etl
        from isotherm.sources.seed import read_seed_csv
        from isotherm.sources.tables import WeatherTables
        t = WeatherTables(spark, args.tables)
        seed = read_seed_csv(spark, args.seed_csv) if args.seed_csv else t.city_seed
        run_etl(Warehouse(spark, args.warehouse), seed, t.current_payloads,
                t.forecast_payloads).show(truncate=False)
    elif args.command == "train":
        from isotherm.models.gbt import metrics_frame, train_horizon
        from isotherm.plans.training import training_set
        results = [r for r in (train_horizon(spark, training_set(spark, args.tables, h), h, args.models)
                               for h in args.horizons) if r is not None]
        metrics_frame(spark, results).show(truncate=False)
    elif args.command == "predict":
        from isotherm.models.scoring import score_predictions
        score_predictions(spark, args.tables, args.models, args.warehouse).show()
    elif args.command == "business-report":
        from isotherm.plans.accuracy import business_case_export
        business_case_export(spark, args.tables, args.out).show(truncate=False)
    elif args.command == "quick-export":
        from isotherm.plans.forecasts import quick_export
        quick_export(spark, args.tables, args.out).show(truncate=False)
    elif args.command == "heat-report":
        from isotherm.plans.observations import heat_daily
        heat_daily(spark, args.tables, args.out).show()
    elif args.command == "stream-ingest":
        from isotherm.streaming.ingest import start_ingest
        start_ingest(spark, args.kind, args.landing, args.warehouse, args.checkpoint,
                     interval=args.interval).awaitTermination()


if __name__ == "__main__":
    main()
