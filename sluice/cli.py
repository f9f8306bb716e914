"""Command-line entry for the main jobs, for use with ``spark-submit`` or
``python -m sluice``.

    python -m sluice clean STAGING PUBLISHED [--archive DIR]
    python -m sluice dedupe PUBLISHED FILE...
    python -m sluice sweep-dir FOLDER PUBLISHED
    python -m sluice word-count OUT SOURCE...
    python -m sluice watch STAGING PUBLISHED JOURNAL [--archive DIR] [--once]
    python -m sluice ingest OUT CHECKPOINT (--brokers HOST:PORT | --archive-topic DIR) [--once]
"""

from __future__ import annotations

import argparse
import sys

from sluice.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sluice", description="File ingestion and text counts on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("clean", help="publish each staged file: header, then sorted distinct body")
    c.add_argument("staging")
    c.add_argument("published")
    c.add_argument("--archive", help="move each source here after its publish")
    d = sub.add_parser("dedupe", help="drop line one, keep first occurrences, one file per source")
    d.add_argument("published")
    d.add_argument("files", nargs="+")
    s = sub.add_parser("sweep-dir", help="dedupe every regular file of a folder")
    s.add_argument("folder")
    s.add_argument("published")
    w = sub.add_parser("word-count", help="write (word,count) lines for all sources")
    w.add_argument("out")
    w.add_argument("sources", nargs="+")
    wa = sub.add_parser("watch", help="clean files as they arrive in a staging folder")
    wa.add_argument("staging")
    wa.add_argument("published")
    wa.add_argument("journal")
    wa.add_argument("--archive")
    wa.add_argument("--once", action="store_true", help="process what is there, then stop")
    i = sub.add_parser("ingest", help="run the notification-driven ingestion stream")
    i.add_argument("out")
    i.add_argument("checkpoint")
    src = i.add_mutually_exclusive_group(required=True)
    src.add_argument("--brokers")
    src.add_argument("--archive-topic")
    i.add_argument("--topic", default="ingest-notices")
    i.add_argument("--once", action="store_true")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"sluice-{args.command}")
    if args.command == "clean":
        from sluice.plans.clean import clean_staged_files
        rows = clean_staged_files(spark, args.staging, args.published, archive_dir=args.archive)
        print(f"published {rows.select('path').distinct().count()} files")
    elif args.command == "dedupe":
        from sluice.plans.files import dedupe_text_files
        _, codes = dedupe_text_files(spark, args.files, args.published)
        for r in codes.collect():
            print(f"{r.code}\t{r.path}")
    elif args.command == "sweep-dir":
        from sluice.plans.files import process_directory
        for r in process_directory(spark, args.folder, args.published).collect():
            print(f"{r.code}\t{r.lines_written}\t{r.name}")
    elif args.command == "word-count":
        from sluice.plans.files import word_count_to_text
        print(f"{word_count_to_text(spark, args.sources, args.out).count()} words")
    elif args.command == "watch":
        from sluice.plans.sweeps import watch_staging
        watch_staging(spark, args.staging, args.published, args.journal, args.archive,
                      stop=lambda: args.once)
    elif args.command == "ingest":
        from sluice.plans.ingest import stream_ingest
        from sluice.sources.topics import read_topic_stream
        records = read_topic_stream(spark, topics=[args.topic], bootstrap_servers=args.brokers,
                                    archive_path=args.archive_topic)
        trigger = {"availableNow": True} if args.once else {"processingTime": "2 seconds"}
        stream_ingest(records, args.out, args.checkpoint, trigger=trigger).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
