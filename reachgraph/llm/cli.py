"""Run a corpus operator on Parquet tables and write the full result to a new directory."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime
from inspect import Parameter, getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from reachgraph.llm import warc
from reachgraph.llm.decontamination import find_contamination
from reachgraph.llm.language_id import identify_language, train_language_model
from reachgraph.llm.licenses import scan_licenses
from reachgraph.llm.near_dedup import near_duplicates
from reachgraph.llm.paragraph_dedup import remove_repeated_paragraphs
from reachgraph.llm.quality import judge_quality
from reachgraph.llm.queries import tokenize
from reachgraph.llm.suffix_dedup import remove_repeated_substrings
from reachgraph.llm.url_filter import filter_urls
from reachgraph.session import build_session


def _label_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Train on ``labelled`` (``text, lang``) and add ``lang_pred, score`` to ``docs``."""
    return identify_language(docs, train_language_model(labelled))


# CLI arguments are derived from each function's signature; DataFrame parameters take Parquet paths.
COMMANDS: dict[str, tuple[Callable, str]] = {
    "quality": (judge_quality, "mark documents unlike their language and source"),
    "paragraphs": (remove_repeated_paragraphs, "remove paragraphs that nearly repeat"),
    "substrings": (remove_repeated_substrings, "remove long strings that repeat"),
    "near-duplicates": (near_duplicates, "group near copies and mark the one to keep"),
    "contamination": (find_contamination, "find quotations of a benchmark"),
    "licenses": (scan_licenses, "find each file's stated or inherited license"),
    "languages": (_label_languages, "predict each document's language"),
    "tokens": (tokenize, "encode texts with byte-level BPE"),
    "urls": (filter_urls, "allow or block pages by rules and links"),
    "write-archives": (warc.write_archives, "write pages as WARC"),
    "normalize-archives": (
        warc.normalize_archives,
        "make archives readable record by record",
    ),
    "read-archives": (warc.read_archives, "turn normalized archives into a table"),
}
_CONVERTERS = {"int": int, "float": float, "datetime": datetime.fromisoformat}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m reachgraph.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (function, summary) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=getdoc(function),
            formatter_class=RawDescriptionHelpFormatter,
        )
        for parameter in signature(function).parameters.values():
            if parameter.annotation != "SparkSession":
                _add_argument(subparser, parameter)
        if signature(function).return_annotation == "DataFrame":
            subparser.add_argument("output", help="new folder for the result")
    return parser


def _is_table(parameter: Parameter) -> bool:
    return parameter.annotation.startswith("DataFrame")


def _add_argument(parser: ArgumentParser, parameter: Parameter) -> None:
    converter = _CONVERTERS.get(parameter.annotation, str)
    help_text = "Parquet table" if _is_table(parameter) else None
    if parameter.default is Parameter.empty:
        parser.add_argument(parameter.name, type=converter, help=help_text)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        help_text = help_text or "default: %(default)s"
        parser.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )


def _resolve_argument(spark: SparkSession, parameter: Parameter, args: dict) -> object:
    if parameter.annotation == "SparkSession":
        return spark
    value = args[parameter.name]
    return (
        spark.read.parquet(value)
        if _is_table(parameter) and value is not None
        else value
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    function, _ = COMMANDS[args["command"]]
    spark = build_session(f"corpus-{args['command']}")
    parameters = signature(function).parameters.values()
    result = function(
        *(_resolve_argument(spark, parameter, args) for parameter in parameters)
    )
    if "output" in args:
        result.write.parquet(args["output"])
    else:
        print(f"{result} records")
