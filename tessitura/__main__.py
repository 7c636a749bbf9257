"""Command line for the main jobs, for use with ``spark-submit`` or ``python -m tessitura``.

Examples::

    spark-submit --py-files tessitura.zip tessitura/__main__.py classify-genres \
        --tracks 'hdfs:///songs/tracks/9*' --song-id track_id --newest-by loaded_at --out hdfs:///songs/genres
    python -m tessitura count-words --src /data/books --dest /data/out/counts
    python -m tessitura report genre_counts --tables /data/tables --out /data/out/genre_counts
"""

from __future__ import annotations

import argparse

from tessitura.session import build_session
from tessitura.sources.sinks import write_snapshot


def _reports():
    from tessitura.plans import (curation, features, genre_models, genre_studies, genres, history, points, predictions, sound,
                                 terms, words)
    from tessitura.streaming import predictions as stream_predictions, tracks as stream_tracks, words as stream_words
    modules = (curation, features, genre_models, genre_studies, genres, history, points, predictions, sound, terms, words,
               stream_predictions, stream_tracks, stream_words)
    names = {}
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "tables_dir"):
                    names[name] = fn
    return names


def main(argv=None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="tessitura")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("classify-genres", help="train and compare the three genre classifiers")
    c.add_argument("--tracks", required=True, nargs="+", help="track files, folders or globs")
    c.add_argument("--out", required=True)
    c.add_argument("--format", default="parquet", choices=["parquet", "tsv"])
    c.add_argument("--song-id", help="column that identifies a song; without it every row is a song")
    c.add_argument("--newest-by", help="column that tells the newest of a song's rows")
    t = sub.add_parser("count-terms", help="count songs by first artist term")
    t.add_argument("--songs", required=True, nargs="+", help="song files, folders or globs")
    t.add_argument("--out", required=True)
    t.add_argument("--format", default="tsv", choices=["parquet", "tsv"])
    h = sub.add_parser("holdout", help="train and test the example classifiers on LIBSVM files")
    h.add_argument("--two-class", required=True, nargs="+", help="files for the trees and naive Bayes")
    h.add_argument("--three-class", required=True, nargs="+", help="files for the perceptron")
    h.add_argument("--out", required=True)
    w = sub.add_parser("count-words", help="count the words of text files")
    w.add_argument("--src", required=True)
    w.add_argument("--dest", required=True, help="new folder for (word,count) lines")
    r = sub.add_parser("report", help="run one named report over a folder of tables")
    r.add_argument("name")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True, help="table folder; the result is written as a new version")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "classify-genres":
        from tessitura.plans.genre_models import classify_genres_job
        classify_genres_job(spark, args.tracks, args.out, args.format, args.song_id, args.newest_by).show(truncate=False)
    elif args.command == "count-terms":
        from tessitura.plans.terms import count_terms_in_files
        count_terms_in_files(spark, args.songs, args.out, args.format).show(truncate=False)
    elif args.command == "holdout":
        from tessitura.plans.points import holdout_files
        holdout_files(spark, args.two_class, args.three_class, args.out).show(truncate=False)
    elif args.command == "count-words":
        from tessitura.plans.words import count_words_in_files
        count_words_in_files(spark, args.src, args.dest)
    else:
        reports = _reports()
        if args.name not in reports:
            parser.error(f"unknown report {args.name}; choose from {', '.join(sorted(reports))}")
        print(write_snapshot(reports[args.name](spark, args.tables), args.out))


if __name__ == "__main__":
    main()
