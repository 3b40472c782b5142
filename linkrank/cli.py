"""Score, report on and export link graphs with Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from linkrank import jobs
from linkrank.graph import Graph
from linkrank.operators import hits, pagerank, trust
from linkrank.plans import (
    graph_tables,
    models,
    rank_reports,
    rankings,
    streams,
    structure,
    text_files,
)
from linkrank.scratch import scratch_scope
from linkrank.session import build_session
from linkrank.sources.audit import audit_lines, read_numbered_lines
from linkrank.sources.crawl import Crawl
from linkrank.sources.graph_store import GraphStore
from linkrank.sources.snapshots import SnapshotTable
from linkrank.sources.text import TextInput, load_edge_list_graph, load_tagged_graph
from linkrank.streaming import ingest, live_graph, monitors

logger = logging.getLogger(__name__)

LOADERS = {"edge_list": load_edge_list_graph, "tagged": load_tagged_graph}

SCORERS = {
    "pagerank": pagerank.pagerank,
    "pagerank-cumulative": pagerank.cumulative_pagerank,
    "pagerank-gated": pagerank.gated_pagerank,
    "pagerank-converged": pagerank.converged_pagerank,
    "pagerank-normalized": pagerank.normalized_pagerank,
    "trustrank": trust.trustrank,
    "hits": jobs.named_hits,
    "hits-ranking": jobs.rank_by_authority,
    "hits-mutual": hits.mutual_hits,
    "salsa": hits.salsa,
}

REPORTS = {
    "in-degrees": jobs.report_in_degrees,
    "pagerank": jobs.report_pagerank,
    "trustrank": jobs.report_trustrank,
    "authority": jobs.report_authority,
    "top-pages": jobs.report_top_pages,
}

STREAMS = {
    "edge-lists": ingest.EdgeListIngest,
    "graph-export": ingest.GraphExport,
    "link-state": live_graph.LinkState,
    "in-degrees": live_graph.InDegreeReport,
    "pagerank": live_graph.PageRankRefresh,
    "churn": monitors.LinkChurn,
    "bursts": monitors.LinkBursts,
    "exchanges": monitors.LinkExchanges,
    "new-pages": monitors.NewPages,
    "trust-leaks": monitors.TrustLeakAlerts,
}

# The crawl table behind each table argument of a streaming job.
STREAM_TABLES = {"links": "web_links", "pages": "web_pages", "reviews": "page_reviews"}

QUERIES = {
    name: function
    for module in (
        text_files,
        graph_tables,
        rankings,
        rank_reports,
        structure,
        models,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Options that are handed to a scorer or report under the same name, if given.
TUNING_OPTIONS = {
    "iterations": (int, "number of iterations"),
    "iteration_limit": (int, "square-root HITS runs one iteration fewer than this"),
    "reset_prob": (float, "chance that the surfer starts afresh"),
    "threshold": (float, "rank above which a page sends in gated PageRank"),
    "tolerance": (float, "relative error at which converged PageRank stops"),
    "seed": (int, "seed of the random trust priors"),
    "k": (int, "length of the top list"),
}


class UsageError(Exception):
    """The options do not fit the chosen job."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linkrank").setLevel(logging.INFO)
    spark = build_session(settings=dict(args.conf))
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except UsageError as error:
        parser.error(str(error))
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"linkrank: {error}\n")
    finally:
        spark.stop()


def build_parser() -> argparse.ArgumentParser:
    """The parser; ``args.run(spark, args)`` carries out what it has parsed."""
    parser = argparse.ArgumentParser(prog="linkrank", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; wins over the recommended ones",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, epilog: str | None = None) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.removeprefix("_"),
            help=run.__doc__,
            description=run.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        return added

    for run, choices in ((_score, SCORERS), (_report, REPORTS)):
        options = command(run, _format_choices(choices))
        options.add_argument("name", choices=choices, metavar="name", help="see below")
        _add_text_options(options, list(LOADERS))
        for name, (kind, meaning) in TUNING_OPTIONS.items():
            options.add_argument(_format_flag(name), type=kind, help=meaning)
    _add_text_options(command(_load), list(LOADERS))
    _add_text_options(command(_export), ["tagged"])
    command(_compact).add_argument(
        "store", help="folder of a graph store that no job is writing"
    )

    options = command(_audit)
    options.add_argument("input", help="text file, folder or glob")
    options.add_argument(
        "output", help="folder for the summary and the malformed lines"
    )
    options.add_argument("--format", choices=LOADERS, default="edge_list")

    options = command(_query, _format_choices(QUERIES))
    options.add_argument("name", choices=QUERIES, metavar="name", help="see below")
    options.add_argument("crawl", help="folder with the Parquet tables of a crawl")
    options.add_argument(
        "output", help="folder for the result and whatever else is written"
    )

    options = command(_stream, _format_choices(STREAMS))
    options.add_argument("name", choices=STREAMS, metavar="name", help="see below")
    options.add_argument(
        "inbox", help="folder in which text files or Parquet events land"
    )
    options.add_argument("output", help="folder for the job's tables and checkpoint")
    options.add_argument(
        "--crawl", help="folder with the tables that the job starts from"
    )
    options.add_argument(
        "--interval", help='such as "5 minutes"; by default stop when caught up'
    )
    return parser


def _add_text_options(options: argparse.ArgumentParser, formats: Sequence[str]) -> None:
    options.add_argument("input", help="text file, folder or glob")
    options.add_argument("output", help="folder to write to")
    options.add_argument("--format", choices=formats, default=formats[0])
    options.add_argument(
        "--quarantine", help="folder for malformed lines; without it they fail"
    )
    options.add_argument(
        "--strict", action="store_true", help="fail on any bad line or link"
    )
    options.add_argument(
        "--separator", default="\t", help="between the fields of an edge list"
    )
    options.add_argument("--comment", help="skip edge-list lines that start with this")


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the pages in text files and publish the scores."""
    scorer = SCORERS[args.name]
    tuning = _get_tuning_params(scorer, args)
    graph = _load_graph(spark, args)
    with jobs.timed(spark, args.name):
        scores = scorer(graph, **tuning)
    _publish(scores, args.output)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a report on text files to a folder of headerless CSV files."""
    report = REPORTS[args.name]
    tuning = _get_tuning_params(report, args)
    report(_load_graph(spark, args), args.output, **tuning)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish text files as a vertex table and an edge table."""
    jobs.publish_graph(_load_graph(spark, args), args.output)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge tagged files into a graph store."""
    jobs.export_tagged_files(spark, _build_text_input(args), args.output)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold a graph store's segments together, and print the folders that can then be deleted."""
    for folder in GraphStore(spark, args.store).compact():
        print(folder)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count per file the lines that would load, be skipped or fail."""
    inputs = {args.format: read_numbered_lines(spark, args.input)}
    summary = audit_lines(inputs, SnapshotTable(spark, f"{args.output}/malformed"))
    _publish(summary, f"{args.output}/summary")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a crawl folder and publish its result."""
    query = QUERIES[args.name]
    extra = {"out": args.output} if _accepts_parameter(query, "out") else {}
    _publish(query(spark, args.crawl, **extra), f"{args.output}/result")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a streaming job, or resume it from its checkpoint."""
    job_class = STREAMS[args.name]
    needed = {
        name: table
        for name, table in STREAM_TABLES.items()
        if _accepts_parameter(job_class, name)
    }
    if needed and args.crawl is None:
        raise UsageError(f"{args.name} needs --crawl")
    tables = {
        name: Crawl(spark, args.crawl).table(table) for name, table in needed.items()
    }
    job = job_class(spark, args.output, **tables)
    job.start(job.source(spark, args.inbox), args.interval).awaitTermination()


def _build_text_input(args: argparse.Namespace) -> TextInput:
    return TextInput(
        args.input, args.quarantine, args.strict, args.separator, args.comment
    )


def _load_graph(spark: SparkSession, args: argparse.Namespace) -> Graph:
    return LOADERS[args.format](spark, _build_text_input(args))


def _get_tuning_params(job: Callable, args: argparse.Namespace) -> dict[str, float]:
    given = {
        name: value
        for name in TUNING_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if not all(_accepts_parameter(job, name) for name in given):
        accepted = [
            _format_flag(name)
            for name in TUNING_OPTIONS
            if _accepts_parameter(job, name)
        ]
        raise UsageError(
            f"{args.name} can be tuned with {', '.join(accepted) or 'nothing'}"
        )
    return given


def _publish(rows: DataFrame, path: str) -> None:
    table = SnapshotTable(rows.sparkSession, path)
    table.publish(rows)
    logger.info("published %s", max(table.versions().items())[1])


def _accepts_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _format_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _format_choices(choices: dict[str, Callable]) -> str:
    entries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in choices.items()
    )
    return "\n".join(["names:", *entries]).replace("``", "")
