"""Run a feedlens job from the command line (also works with spark-submit).

    python -m feedlens run --tables /data/landed --output /data/out/run
    spark-submit feedlens/__main__.py ingest --tables s3://bucket/landed --output s3://bucket/out/ingest

The session comes from the environment (master, spark.checkpoint.dir and other settings
are passed to spark-submit as usual). Each run writes to a new folder in --output. To finish a
run that was stopped, pass its folder as --output with --resume.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from feedlens.plans import archive, coordination, dates, engagement, features, feed_run, ingest, lengths
from feedlens.plans import prediction, profile, sentiment, topics, words

JOBS = {
    "run": (feed_run.feed_analysis_run, "landed responses to post table, reports, word counts and scaled features"),
    "ingest": (ingest.ingest_feed_responses, "validate responses, quarantine invalid ones, write the numbered post table"),
    "current-posts": (archive.current_posts, "collapse the snapshot archive to the latest state of each post"),
    "merge": (archive.merge_feed_posts, "upsert posts of landed responses into the post table of the archive"),
    "comment-report": (engagement.comment_activity_report, "comment counts, shares, top posts and permalinks"),
    "date-report": (dates.posting_date_report, "posts per date, per creation-time string and per month"),
    "length-report": (lengths.text_length_report, "description length statistics, longest posts, histogram"),
    "profile": (profile.post_profile_report, "column types and null counts, shapes, missing messages"),
    "word-counts": (words.description_word_count_job, "description word counts and word-cloud records"),
    "history": (archive.post_state_history, "every state of every post with the time it was valid"),
    "sentiment": (sentiment.sentiment_analysis_job, "learn sentiment from emojis and score every post"),
    "comment-prediction": (prediction.comment_prediction_job, "learn which description words draw comments"),
    "topics": (topics.post_topics_job, "group posts into topics by their words"),
    "coordinated-pages": (coordination.coordinated_pages_job, "groups of pages that post the same messages at the same time"),
    "features": (features.bag_of_words_feature_job, "bag-of-words vectors, hash split and min-max scaling"),
}


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), help="; ".join(f"{k}: {v[1]}" for k, v in JOBS.items()))
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet tables; responses may be JSON files in its folder feed_responses")
    parser.add_argument("--output", required=True, help="folder the job writes its outputs to")
    parser.add_argument("--resume", action="store_true", help="finish the run whose folder is --output")
    parser.add_argument("--update", action="store_true", help="merge: start from the newest post table in --output")
    args = parser.parse_args(argv)
    if args.update and args.job != "merge":
        parser.error("--update is for merge")
    spark = SparkSession.builder.appName(f"feedlens-{args.job}").getOrCreate()
    job, _ = JOBS[args.job]
    result = job(spark, args.tables, output_dir=args.output, resume=args.resume, **({"update": True} if args.update else {}))
    print(f"{args.job}: {result.count()} rows written under {args.output}")
    return args.output


if __name__ == "__main__":
    main()
