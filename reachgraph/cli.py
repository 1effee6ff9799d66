"""The service's jobs as commands. Paths may be on any file system that Spark can reach."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from reachgraph.operators import audiences, rules
from reachgraph.operators.interactions import MIN_INTERACTIONS
from reachgraph.operators.search import (
    DEFAULT_TOP_COUNT,
    fetch_documents,
    score_documents,
    top_documents,
)
from reachgraph.operators.segments import as_segment
from reachgraph.operators.similarity import NEIGHBOR_THRESHOLD
from reachgraph.plans import item_model, pageviews, segments, user_model
from reachgraph.plans.lookalike import expand_requests, expand_segment
from reachgraph.plans.ratings import read_receipts
from reachgraph.plans.refresh import refresh_audiences
from reachgraph.queries.catalog import QUERIES
from reachgraph.session import build_session
from reachgraph.sources.graph_store import Layout, read_neighbors
from reachgraph.sources.json_records import to_json_records, write_json_records
from reachgraph.sources.segment_files import SegmentFileError
from reachgraph.sources.segment_store import (
    SaveMode,
    SegmentExistsError,
    SegmentStore,
    UnknownSegmentError,
)
from reachgraph.sources.store import Store
from reachgraph.sources.tables import SCHEMAS
from reachgraph.workspace import materialize

PREVIEW_ROWS = 20
# Reported in one line, without a traceback.
USER_ERRORS = (
    AnalysisException,
    ArgumentTypeError,
    FileNotFoundError,
    json.JSONDecodeError,
    SegmentExistsError,
    SegmentFileError,
    UnknownSegmentError,
)

Command = Callable[[SparkSession, Namespace], DataFrame]


def _read_stored_pageviews(spark: SparkSession, args: Namespace) -> DataFrame:
    store = Store(spark, args.pageviews)
    if not store.folders(pageviews.PAGEVIEWS):
        raise FileNotFoundError(
            f"No page views have been loaded into {args.pageviews}."
        )
    return store.read(pageviews.PAGEVIEWS)


def _read_json_lines(spark: SparkSession, path: str, like_table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[like_table]).json(path, mode="FAILFAST")


def _to_single_row_df(spark: SparkSession, **numbers: int) -> DataFrame:
    columns = (
        lit(number).cast("bigint").alias(name) for name, number in numbers.items()
    )
    return materialize(spark.range(1).select(*columns))


def load_pageviews(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw navigation files into a page-view store."""
    return pageviews.load_pageviews(spark, args.source, args.pageviews)


def hosts(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every host."""
    return audiences.distinct_hosts(_read_stored_pageviews(spark, args))


def audience(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the visitors of one host."""
    return audiences.host_audience(_read_stored_pageviews(spark, args), args.host)


def new_visitors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the visitors that one host gained each day."""
    return audiences.new_visitors_daily(_read_stored_pageviews(spark, args), args.host)


def create_segment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a named segment from hosts or from a rule, and optionally save it."""
    views = _read_stored_pageviews(spark, args)
    if args.rule:
        visitors = rules.rule_segment(views, rules.rule_from_dict(args.rule))
    elif args.all:
        visitors = rules.segment_intersection(views, args.all)
    else:
        visitors = rules.segment_union(views, args.any)
    segment = as_segment(visitors, args.name)
    if args.save_to:
        SegmentStore(spark, args.save_to).save(segment, args.if_taken)
    return segment.members


def list_segments(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the saved segments with their sizes."""
    return (
        SegmentStore(spark, args.segments)
        .catalog()
        .select("name", "size")
        .orderBy("name")
    )


def import_segments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import JSON arrays or JSON Lines of segments into a segment store."""
    return segments.import_segments(spark, args.source, args.segments)


def export_segments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a segment store as one file with one JSON array."""
    path = segments.export_segments(spark, args.segments, args.export)
    return spark.range(1).select(lit(path).alias("file"))


def build_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the neighbor graph from raw impression files, and count the users in it."""
    edges = user_model.build_similarity_model(
        spark,
        args.source,
        args.graph,
        min_interactions=args.min_interactions,
        threshold=args.threshold,
        layout=args.layout,
    )
    return edges.agg(count_distinct("user_id").alias("model_users"))


def import_neighbors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a neighbor graph from JSON Lines."""
    return user_model.import_neighbors(spark, args.source, args.graph)


def lookalike(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank the users who resemble a saved segment."""
    saved = SegmentStore(spark, args.segments)
    graph = Store(spark, args.graph)
    ranked = expand_segment(
        saved, graph, args.name, args.min_similarity, args.exclude_seeds
    )
    return ranked.orderBy("rank")


def expand(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer JSON Lines of look-alike requests from the stores, and export the answers."""
    requests = _read_json_lines(spark, args.requests, "lookalike_requests")
    saved = SegmentStore(spark, args.segments)
    graph = Store(spark, args.graph)
    return expand_requests(requests, saved.read(), read_neighbors(graph), args.export)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the whole service, from raw files and JSON Lines of segment requests to look-alikes."""
    requests = _read_json_lines(spark, args.requests, "segment_requests")
    return refresh_audiences(
        args.navigation, args.impressions, requests, args.target, args.run_id
    )


def build_item_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the recommender's item model from Parquet ratings, unless it exists."""
    store = Store(spark, args.model)
    item_model.build_item_model(
        store, spark.read.schema(SCHEMAS["ratings"]).parquet(args.ratings)
    )
    return store.read(item_model.ITEM_PAIRS).agg(count("*").alias("item_pairs"))


def add_ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge JSON Lines of rating uploads into the item model, each once, and give receipts."""
    uploads = _read_json_lines(spark, args.uploads, "rating_uploads")
    store = Store(spark, args.model)
    item_model.refresh_item_model(store, uploads)
    return (
        read_receipts(store)
        .join(uploads, "upload_id", "left_semi")
        .orderBy("upload_id")
    )


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict one user's rating of one item."""
    request = _to_single_row_df(
        spark, request_id=0, user_id=args.user, item_id=args.item
    )
    return item_model.predict_ratings(Store(spark, args.model), request).drop(
        "request_id"
    )


def recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the best items that one user has not rated."""
    user = _to_single_row_df(spark, user_id=args.user, top_count=args.count)
    return item_model.recommend_top_n(Store(spark, args.model), user).orderBy("rank")


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the best Parquet documents for some terms."""
    documents = spark.read.schema(SCHEMAS["documents"]).parquet(args.documents)
    best = top_documents(score_documents(documents, args.terms), args.count)
    return fetch_documents(best, documents).orderBy("rank")


def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring a stream's store up to date with the files that have landed in a folder of tables."""
    return QUERIES[args.name](spark, args.tables, path=args.store)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query over a folder of tables."""
    parameters = _get_query_parameters(QUERIES[args.name])
    values = {}
    for name, _, text in (setting.partition("=") for setting in args.settings):
        if name not in parameters:
            raise ArgumentTypeError(
                f"{args.name} takes {', '.join(parameters) or 'no parameter'}."
            )
        value = text if parameters[name].startswith("str") else json.loads(text)
        values[name] = (
            rules.rule_from_dict(value) if parameters[name] == "Rule" else value
        )
    return QUERIES[args.name](spark, args.tables, **values)


def _get_query_parameters(function: Callable) -> dict[str, str]:
    """A query's own parameters, with the names of their types."""
    own = list(inspect.signature(function).parameters.values())[2:]
    return {parameter.name: parameter.annotation for parameter in own}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reachgraph", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *arguments: str) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
            formatter_class=RawDescriptionHelpFormatter,
        )
        for argument in arguments:
            sub.add_argument(argument)
        sub.add_argument(
            "--output", help="new folder for the whole result; else it is previewed"
        )
        sub.add_argument("--format", choices=("json", "parquet"), default="json")
        sub.set_defaults(command=command)
        return sub

    add(load_pageviews, "source", "pageviews")
    add(hosts, "pageviews")
    add(audience, "pageviews", "host")
    add(new_visitors, "pageviews", "host")

    sub = add(create_segment, "pageviews", "name")
    definition = sub.add_mutually_exclusive_group(required=True)
    definition.add_argument(
        "--any", nargs="+", metavar="HOST", help="visitors of any of these"
    )
    definition.add_argument(
        "--all", nargs="+", metavar="HOST", help="visitors of all of these"
    )
    definition.add_argument(
        "--rule", type=json.loads, help="nested all/any rule, as JSON"
    )
    sub.add_argument(
        "--save-to", metavar="SEGMENTS", help="segment store to save it in"
    )
    sub.add_argument("--if-taken", choices=get_args(SaveMode), default="error")

    add(list_segments, "segments")
    add(import_segments, "source", "segments")
    add(export_segments, "segments", "export")

    sub = add(build_model, "source", "graph")
    sub.add_argument("--min-interactions", type=int, default=MIN_INTERACTIONS)
    sub.add_argument("--threshold", type=float, default=NEIGHBOR_THRESHOLD)
    sub.add_argument("--layout", choices=get_args(Layout), default="edges")

    add(import_neighbors, "source", "graph")

    sub = add(lookalike, "segments", "graph", "name")
    sub.add_argument("--min-similarity", type=float, default=NEIGHBOR_THRESHOLD)
    sub.add_argument("--exclude-seeds", action="store_true")

    add(expand, "segments", "graph", "requests", "export")
    add(refresh, "navigation", "impressions", "requests", "target", "run_id")

    add(build_item_model, "ratings", "model")
    add(add_ratings, "uploads", "model")

    sub = add(predict, "model")
    sub.add_argument("user", type=int)
    sub.add_argument("item", type=int)

    sub = add(recommend, "model")
    sub.add_argument("user", type=int)
    sub.add_argument("--count", type=int, default=DEFAULT_TOP_COUNT)

    sub = add(search, "documents")
    sub.add_argument("terms", nargs="+")
    sub.add_argument("--count", type=int, default=DEFAULT_TOP_COUNT)

    sub = add(catch_up)
    sub.add_argument(
        "name", choices=[name for name in QUERIES if name.startswith("stream_")]
    )
    sub.add_argument("tables")
    sub.add_argument("store")

    sub = add(query)
    sub.add_argument("name", choices=QUERIES, metavar="name")
    sub.add_argument("tables")
    sub.add_argument(
        "settings",
        nargs="*",
        metavar="parameter=value",
        help="text as it is, others as JSON",
    )
    sub.epilog = "\n".join(
        f"{name:28} {_get_docstring_summary(function)}"
        for name, function in QUERIES.items()
    )
    return parser


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output is None:
        for row in to_json_records(result.limit(PREVIEW_ROWS)).collect():
            print(row.record)
    elif args.format == "json":
        write_json_records(result, args.output)
    else:
        result.write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reachgraph").setLevel(logging.INFO)
    try:
        _output_result(args.command(build_session(), args), args)
    except USER_ERRORS as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
