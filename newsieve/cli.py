"""Command-line interface: one subcommand per batch job, plus ``stream`` and ``report`` (for :mod:`newsieve.plans`)."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from inspect import getdoc, getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from newsieve import schemas
from newsieve.functions.distance import REDUNDANCY_THRESHOLD_PCT
from newsieve.jobs.article_files import DEFAULT_SHARDS, shard_files, validate_files
from newsieve.jobs.index import (
    FixedIndexError,
    IncompleteIndexError,
    StoredIndex,
    UnorderedIndexError,
    search_index,
    search_index_boolean,
)
from newsieve.jobs.reprints import deduplicate_corpus
from newsieve.jobs.resumable import ResumableSearch
from newsieve.jobs.search import run_search
from newsieve.jobs.trigram_index import TrigramIndex, search_wildcards
from newsieve.operators.baselines import RANKING_DEPTH
from newsieve.operators.discovery import profile_json_fields
from newsieve.operators.profiles import PROFILES, STANDARD
from newsieve.operators.reprints import REPRINT_THRESHOLD_PCT, detect_reprints
from newsieve.operators.search import RESULTS_PER_QUERY
from newsieve.plans import (
    batch_jobs,
    corpus,
    models,
    quality,
    ranking,
    requests,
    streams,
    variants,
)
from newsieve.session import build_session
from newsieve.sources.article_json import BadLineError
from newsieve.sources.files import SharedPath
from newsieve.sources.lines import read_analyzer, read_lines, read_query_lines
from newsieve.sources.tables import write_table
from newsieve.sql import run_script
from newsieve.streaming.launch import (
    STREAM_JOBS,
    MissingInputError,
    SideInputs,
    run_stream_job,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: report
    for module in (
        batch_jobs,
        corpus,
        ranking,
        variants,
        quality,
        requests,
        streams,
        models,
    )
    for name, report in getmembers(module, isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _percentage(text: str) -> int:
    if not text.isdecimal() or int(text) > 100:
        raise ArgumentTypeError(f"{text!r} is not a whole number from 0 to 100")
    return int(text)


def _named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not (name.isidentifier() and path):
        raise ArgumentTypeError(f"{text!r} is not NAME=PATH")
    return name, path


_USER_ERRORS = (
    BadLineError,
    FileExistsError,
    FixedIndexError,
    IncompleteIndexError,
    MissingInputError,
    UnorderedIndexError,
)

_OPTIONS = {
    "name": {"choices": sorted(REPORTS), "metavar": "NAME", "help": "see list-reports"},
    "job": {"choices": list(STREAM_JOBS), "help": "the streaming job"},
    "--landing": {"required": True, "help": "folder in which the feed's files arrive"},
    "--standing-queries": {"help": "query file, for alerts and top-results"},
    "--from-index": {"help": "index folder, for answers, late-answers and top-results"},
    "--change-landing": {
        "help": "folder in which the change feed's files arrive, for late-answers"
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '1 minute' or so",
    },
    "--horizon": {
        "metavar": "INTERVAL",
        "help": "forget delivered keys after '7 days' or so; fail on later rows",
    },
    "--data": {"required": True, "help": "archive folder holding <table>.parquet"},
    "--queries": {"required": True, "help": "text file with one query per line"},
    "--patterns": {
        "required": True,
        "help": "text file with one wildcard pattern per line",
    },
    "--script": {
        "required": True,
        "help": "file of SQL that names its tables in braces",
    },
    "--tables": {
        "type": _named_path,
        "nargs": "*",
        "default": [],
        "metavar": "NAME=PATH",
        "help": "Parquet tables",
    },
    "--article-files": {
        "required": True,
        "nargs": "+",
        "help": "files, folders or globs; one JSON article per line",
    },
    "--articles": {"required": True, "help": "Parquet table of parsed articles"},
    "--changes": {"required": True, "help": "Parquet table of article changes"},
    "--index": {"required": True, "help": "index folder"},
    "--output": {"required": True, "help": "folder to write to"},
    "--stopwords": {
        "help": "text file with one stop word per line (default: a common English list)"
    },
    "--profile": {
        "choices": list(PROFILES),
        "default": STANDARD.name,
        "help": "what to count (default: %(default)s)",
    },
    "--results": {
        "type": _positive,
        "default": RESULTS_PER_QUERY,
        "help": "per query (default: %(default)s)",
    },
    "--hits": {
        "type": _positive,
        "default": RANKING_DEPTH,
        "help": "per query (default: %(default)s)",
    },
    "--threshold-pct": {
        "type": _percentage,
        "default": REDUNDANCY_THRESHOLD_PCT,
        "help": "title distance below which a result is redundant (default: %(default)s)",
    },
    "--reprint-pct": {
        "type": int,
        "choices": range(1, 51),
        "metavar": "1..50",
        "default": REPRINT_THRESHOLD_PCT,
        "help": "title distance below which an article is a reprint (default: %(default)s)",
    },
    "--strict": {"action": "store_true", "help": "fail on the first bad line"},
    "--updatable": {
        "action": "store_true",
        "help": "key the index by article id, so that it can follow changes",
    },
    "--shards": {
        "type": _positive,
        "default": DEFAULT_SHARDS,
        "help": "how many (default: %(default)s)",
    },
    "--groups": {
        "type": _positive,
        "default": ResumableSearch.groups,
        "help": "commits (default: %(default)s)",
    },
}


def _read_articles(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.ARTICLES).parquet(args.articles)


def _search(spark: SparkSession, args: Namespace) -> None:
    """Run a query file against article files and write one ranking file per query."""
    run_search(
        spark,
        args.queries,
        args.article_files,
        args.output,
        stopwords=args.stopwords,
        profile=PROFILES[args.profile],
        limit=args.results,
        threshold_pct=args.threshold_pct,
        fail_on_bad_lines=args.strict,
    )


def _resumable_search(spark: SparkSession, args: Namespace) -> None:
    """Run a query file against an article table; rerun to resume after an interruption."""
    queries = read_query_lines(spark, args.queries)
    analyzer = read_analyzer(spark, args.stopwords)
    ResumableSearch(
        _read_articles(spark, args), queries, analyzer, args.output, args.groups
    ).run()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Write a table of malformed, incomplete or duplicate article lines."""
    validate_files(spark, args.article_files, args.output, fail=args.strict)


def _shard(spark: SparkSession, args: Namespace) -> None:
    """Distribute article lines evenly across shards."""
    shard_files(spark, args.article_files, args.output, args.shards)


def _build_index(spark: SparkSession, args: Namespace) -> None:
    """Build an inverted index of an article table, overwriting any existing index in the folder."""
    build = StoredIndex.build_updatable if args.updatable else StoredIndex.build
    build(_read_articles(spark, args), read_analyzer(spark, args.stopwords), args.index)


def _update_index(spark: SparkSession, args: Namespace) -> None:
    """Apply a table of changes to an updatable index."""
    StoredIndex(spark, args.index).apply_changes(
        spark.read.schema(schemas.ARTICLE_CHANGES).parquet(args.changes)
    )


def _search_index(spark: SparkSession, args: Namespace) -> None:
    """Run a query file against a stored index and write the hits as a table."""
    search_index(spark, args.index, args.queries, args.output, args.hits)


def _search_boolean(spark: SparkSession, args: Namespace) -> None:
    """Run a file of Boolean queries (AND, OR, NOT and parentheses) against a stored index."""
    results = search_index_boolean(
        spark, args.index, args.queries, args.output, args.results
    )
    if error_count := results.filter("problem IS NOT NULL").count():
        print(
            f"newsieve: {error_count} lines could not be read; see the column 'problem'",
            file=sys.stderr,
        )


def _build_trigram_index(spark: SparkSession, args: Namespace) -> None:
    """Build a trigram index of the full raw text of an article table, overwriting any existing index in the folder."""
    TrigramIndex.build(_read_articles(spark, args), args.index)


def _update_trigram_index(spark: SparkSession, args: Namespace) -> None:
    """Upsert a table of articles into a trigram index; articles with no text are deleted from it."""
    TrigramIndex(spark, args.index).update(_read_articles(spark, args))


def _search_wildcards(spark: SparkSession, args: Namespace) -> None:
    """Search a trigram index for wildcard patterns (* and ?) and write the matching documents as a table."""
    search_wildcards(spark, args.index, args.patterns, args.output)


def _collapse_reprints(spark: SparkSession, args: Namespace) -> None:
    """Remove reprints from an article table; also write the near-duplicate title pairs and per-article decisions."""
    deduplicate_corpus(_read_articles(spark, args), args.output, args.reprint_pct)


def _screen_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Match the upserts in a change table to archived articles with near-duplicate titles and write the result."""
    changes = spark.read.schema(schemas.ARTICLE_CHANGES).parquet(args.changes)
    write_table(
        detect_reprints(changes, _read_articles(spark, args), args.reprint_pct),
        args.output,
    )


def _discover_fields(spark: SparkSession, args: Namespace) -> None:
    """Write a table of all JSON paths and types in article files, flagging those that would be dropped on load."""
    write_table(profile_json_fields(read_lines(spark, args.article_files)), args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL script with the text analysis, term weight and title distance functions, and write the result."""
    script = SharedPath(spark, args.script).read_text()
    tables = {name: spark.read.parquet(path) for name, path in args.tables}
    write_table(
        run_script(spark, script, read_analyzer(spark, args.stopwords), **tables),
        args.output,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job to update its tables from new files in the landing folder."""
    inputs = SideInputs(
        spark,
        args.stopwords,
        args.standing_queries,
        args.from_index,
        args.horizon,
        args.change_landing,
    )
    run_stream_job(args.job, args.landing, args.output, inputs, args.every)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one report on an archive and write its rows as a Parquet table."""
    write_table(REPORTS[args.name](spark, args.data), args.output)


_COMMANDS = {
    "search": (
        _search,
        "--queries --article-files --output --stopwords --profile --results --threshold-pct --strict",
    ),
    "resumable-search": (
        _resumable_search,
        "--queries --articles --output --stopwords --groups",
    ),
    "validate": (_validate, "--article-files --output --strict"),
    "shard": (_shard, "--article-files --output --shards"),
    "build-index": (_build_index, "--articles --index --stopwords --updatable"),
    "update-index": (_update_index, "--changes --index"),
    "search-index": (_search_index, "--index --queries --output --hits"),
    "search-boolean": (_search_boolean, "--index --queries --output --results"),
    "build-trigram-index": (_build_trigram_index, "--articles --index"),
    "update-trigram-index": (_update_trigram_index, "--articles --index"),
    "search-wildcards": (_search_wildcards, "--index --patterns --output"),
    "collapse-reprints": (_collapse_reprints, "--articles --output --reprint-pct"),
    "screen-arrivals": (
        _screen_arrivals,
        "--changes --articles --output --reprint-pct",
    ),
    "discover-fields": (_discover_fields, "--article-files --output"),
    "sql": (_sql, "--script --tables --output --stopwords"),
    "stream": (
        _stream,
        "job --landing --output --stopwords --standing-queries --from-index --change-landing --every --horizon",
    ),
    "report": (_report, "name --data --output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="newsieve", description="Ranked, non-redundant search over news archives."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=getdoc(handler), description=getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser(
        "list-reports", help="Show the reports and what each is for."
    ).set_defaults(run=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        print(
            "\n".join(f"{name}: {getdoc(report)}" for name, report in REPORTS.items())
        )
        return 0
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except _USER_ERRORS as error:
        print(f"newsieve: {error}", file=sys.stderr)
        return 1
    return 0
