"""Command line: run a named report, a flow or a stream on a Spark cluster.

    spark-submit ratingflow/__main__.py report top_movies_by_genre --root /data/raw --out /data/reports/genre
    spark-submit ratingflow/__main__.py flow full_refresh --root /data/raw --out /data/out [--format csv]
    spark-submit ratingflow/__main__.py stream ratings_to_silver --source /data/incoming/ratings \\
        --out /data/silver/ratings --checkpoint /data/_progress/ratings [--continuous]

The session comes from ``spark-submit`` (master, memory, ``spark.checkpoint.dir``);
nothing here fixes a master or a log level.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ratingflow import jobs
from ratingflow.plans import flows
from ratingflow.sources.schemas import RAW_TABLES
from ratingflow.streaming import jobs as streaming

STREAMS = {
    "ratings_to_silver": ("ratings", streaming.ratings_to_silver),
    "tags_to_silver": ("tags", streaming.tags_to_silver),
    "movie_vote_stats": ("ratings", streaming.movie_vote_stats),
    "daily_rating_counts": ("ratings", streaming.daily_rating_counts),
    "top_rated": ("ratings", streaming.top_rated),
    "upload_ratings_parse": ("csv_lines", streaming.upload_ratings_parse),
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="ratingflow")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report", help="compute a named report and store it as Parquet")
    r.add_argument("name")
    r.add_argument("--root", required=True, help="folder holding <table>.parquet raw tables")
    r.add_argument("--out", required=True)
    f = sub.add_parser("flow", help="run bronze_to_silver, silver_to_gold, silver_to_recommendations or full_refresh")
    f.add_argument("name", choices=["bronze_to_silver", "silver_to_gold", "silver_to_recommendations", "full_refresh"])
    f.add_argument("--root", help="raw tables (bronze_to_silver, full_refresh) or silver folder (others)")
    f.add_argument("--out", required=True)
    f.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="raw table format")
    s = sub.add_parser("stream", help="run a streaming job")
    s.add_argument("name", choices=sorted(STREAMS))
    s.add_argument("--source", required=True, help="folder where raw Parquet files arrive")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True, help="durable progress location")
    s.add_argument("--continuous", action="store_true", help="keep running instead of draining once")
    return p.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName(f"ratingflow-{args.name}").getOrCreate()
    if args.command == "report":
        getattr(jobs, args.name)(spark, args.root).write.mode("overwrite").parquet(args.out)
    elif args.command == "flow":
        if args.name == "bronze_to_silver":
            flows.bronze_to_silver(spark, args.root, args.out, args.format).show(truncate=False)
        elif args.name == "silver_to_gold":
            flows.silver_to_gold(spark, args.root, args.out).show(truncate=False)
        elif args.name == "silver_to_recommendations":
            run = flows.silver_to_recommendations(spark, args.root, args.out)
            print(f"rmse={run.rmse} train_rows={run.train_rows} test_rows={run.test_rows} scored_rows={run.scored_rows}")
        else:
            flows.full_refresh(spark, args.root, args.out, args.format).show(truncate=False)
    else:
        table, job = STREAMS[args.name]
        stream = streaming.read_stream(spark, args.source, RAW_TABLES[table])
        query = job(stream, args.out, args.checkpoint, available_now=not args.continuous)
        if args.continuous:
            query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
