"""Command-line interface. Run with `python -m codelore <command>` or through spark-submit."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from codelore.models.configured import get_chat_model, get_embedder
from codelore.operators.chain import TEMPLATE
from codelore.operators.chunking import MAX_WORDS
from codelore.operators.notebooks import EXCLUDED_NAMES
from codelore.operators.retrieval import DEFAULT_K
from codelore.plans.answering import answer_requests
from codelore.plans.indexing import prepare_approximate_search, search_index
from codelore.plans.ingest import ingest_folder_tree, ingest_text_folder
from codelore.plans.refresh import refresh_codebase_index, sync_from_table
from codelore.session import get_session
from codelore.sources.tables import read_validated_parquet
from codelore.streaming.answers import answer_stream
from codelore.streaming.knowledge import sync_index_stream
from codelore.streaming.runner import read_stream

_QUERY_MODULES = (
    "ingest",
    "changes",
    "indexing",
    "search",
    "answering",
    "evaluation",
    "feedback",
    "monitoring",
    "traces",
    "streams",
)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of `codelore.queries`, keyed by name."""
    modules = (
        importlib.import_module(f"codelore.queries.{name}") for name in _QUERY_MODULES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    spark = get_session(dict(setting.split("=", 1) for setting in options.conf))
    options.run(spark, options).show(truncate=60)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest notebook exports and build or update the index."""
    index = refresh_codebase_index(
        spark,
        options.entries,
        options.exports,
        options.table,
        options.feed,
        options.index,
        get_embedder(spark),
        excluded=options.exclude,
        max_words=options.max_words,
        strict=options.strict,
    )
    return index.rows.groupBy("vector_source").count()


def _index_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest a folder tree, or a flat folder if --pattern is given, and build or sync the index."""
    locations = options.folder, options.table
    ingest_kwargs = {"max_words": options.max_words, "strict": options.strict}
    if options.pattern:
        ingest_text_folder(spark, *locations, pattern=options.pattern, **ingest_kwargs)
    else:
        ingest_folder_tree(spark, *locations, excluded=options.exclude, **ingest_kwargs)
    return _sync_table(spark, options)


def _sync_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build or sync the index from a named chunk table."""
    locations = options.table, options.feed or f"{options.index}/feed", options.index
    index = sync_from_table(spark, *locations, get_embedder(spark))
    return index.rows.groupBy("embedder_id", "vector_source").count()


def _sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply unprocessed change feed files to the index."""
    feed = read_stream(spark, options.feed, "chunk_feed")
    index = sync_index_stream(
        feed, options.index, get_embedder(spark), options.checkpoint
    )
    return index.rows.groupBy("vector_source").count()


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Give the index cells or posting lists, which syncs then keep and --approximate needs."""
    index = prepare_approximate_search(spark, options.index, get_embedder(spark))
    return (
        index.postings.sizes
        if index.postings
        else index.cells.centres.table.df.drop("centre")
    )


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Preview the chunks nearest to the query text."""
    search_args = options.text, options.hits, options.approximate
    name, hits = search_index(spark, options.index, get_embedder(spark), *search_args)
    print(f"index: {name}")
    return hits


def _answer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer a folder of chat requests. With --checkpoint, skip those already answered."""
    args = options.index, get_embedder(spark), get_chat_model(spark), options.output
    kwargs = {
        "template": options.template,
        "k": options.hits,
        "approximate": options.approximate,
    }
    if options.checkpoint:
        requests = read_stream(spark, options.requests, "chat_requests")
        return answer_stream(
            requests, *args, options.checkpoint, resumable=True, **kwargs
        )
    requests = read_validated_parquet(spark, options.requests, "chat_requests")
    return answer_requests(requests, *args, resumable=True, **kwargs)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a folder containing the standard tables."""
    result = get_builtin_queries()[options.name](spark, options.data)
    if not options.output:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="codelore")
    parser.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *required: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    refresh = add_command(
        "refresh", _refresh, "entries", "exports", "table", "feed", "index"
    )
    index_files = add_command("index-files", _index_files, "folder", "table", "index")
    index_files.add_argument("--pattern")
    for command in (refresh, index_files):
        command.add_argument(
            "--exclude", nargs="*", default=EXCLUDED_NAMES, metavar="NAME"
        )
        command.add_argument("--max-words", type=int, default=MAX_WORDS)
        command.add_argument("--strict", action="store_true")

    for command in (
        index_files,
        add_command("sync-table", _sync_table, "table", "index"),
    ):
        command.add_argument(
            "--feed", help="where changes are recorded; INDEX/feed by default"
        )
    add_command("sync", _sync, "feed", "index", "checkpoint")
    add_command("prepare", _prepare, "index")

    search = add_command("search", _search, "index")
    search.add_argument("text")
    answer = add_command("answer", _answer, "requests", "index", "output")
    answer.add_argument("--checkpoint")
    answer.add_argument("--template", default=TEMPLATE)
    for command in (search, answer):
        command.add_argument("--hits", type=int, default=DEFAULT_K)
        command.add_argument("--approximate", action="store_true")

    query = add_command("query", _query, "data")
    query.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query.add_argument("--output")
    return parser
