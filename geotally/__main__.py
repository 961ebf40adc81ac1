"""Command-line entry for the batch jobs: ``python -m geotally <job> ...`` or ``spark-submit``.

Examples::

    python -m geotally word-count corpus/ out/counts
    python -m geotally word-count-sharded corpus/ out/counts3 --shards 3
    python -m geotally country-tag-count photos/ boxes.parquet out/tag_counts
    python -m geotally top-tags photos/ boxes.parquet out/top8 8
    python -m geotally top-tags-guarded photos/ boxes.parquet out/top8 8 --on-malformed drop
    python -m geotally top-tags-two-stage photos/ boxes.parquet stage/ out/top8 8
    python -m geotally rank-stage stage/ out/top3 3

Outputs are refused when they already exist.  The session comes from
``spark-submit`` (or a local one when run directly); set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from geotally.plans import jobs
from geotally.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="geotally", description="Word and tag frequency jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)

    wc = sub.add_parser("word-count", help="count words; write word<TAB>n sorted by word")
    wc.add_argument("input")
    wc.add_argument("output")

    wcs = sub.add_parser("word-count-sharded", help="word count as sorted files with disjoint words")
    wcs.add_argument("input")
    wcs.add_argument("output")
    wcs.add_argument("--shards", type=int, default=3)

    ctc = sub.add_parser("country-tag-count", help="lenient tag counts per country; write 'country tag<TAB>n'")
    ctc.add_argument("input")
    ctc.add_argument("boxes")
    ctc.add_argument("output")

    for name, text in (
        ("top-tags", "top K tags per country, lenient policy"),
        ("top-tags-guarded", "top K tags per country, guarded policy"),
    ):
        p = sub.add_parser(name, help=text)
        p.add_argument("input")
        p.add_argument("boxes")
        p.add_argument("output")
        p.add_argument("k")
        if name == "top-tags-guarded":
            p.add_argument("--on-malformed", choices=["fail", "drop"], default="fail")

    two = sub.add_parser("top-tags-two-stage", help="guarded top K per country through a saved stage")
    two.add_argument("input")
    two.add_argument("boxes")
    two.add_argument("stage")
    two.add_argument("output")
    two.add_argument("k")
    two.add_argument("--on-malformed", choices=["fail", "drop"], default="fail")

    rank = sub.add_parser("rank-stage", help="rank a saved stage again, for any K")
    rank.add_argument("stage")
    rank.add_argument("output")
    rank.add_argument("k")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"geotally {args.job}")
    if args.job == "word-count":
        jobs.word_count_job(spark, args.input, args.output)
    elif args.job == "word-count-sharded":
        jobs.word_count_sharded_job(spark, args.input, args.output, args.shards)
    elif args.job == "country-tag-count":
        jobs.country_tag_count_job(spark, args.input, args.boxes, args.output)
    elif args.job == "top-tags":
        jobs.top_tags_job(spark, args.input, args.boxes, args.output, args.k)
    elif args.job == "top-tags-guarded":
        jobs.top_tags_guarded_job(spark, args.input, args.boxes, args.output, args.k, args.on_malformed)
    elif args.job == "top-tags-two-stage":
        jobs.top_tags_two_stage_job(spark, args.input, args.boxes, args.stage, args.output, args.k, args.on_malformed)
    elif args.job == "rank-stage":
        jobs.rank_stage(spark, args.stage, args.output, args.k)
    return 0


if __name__ == "__main__":
    sys.exit(main())
