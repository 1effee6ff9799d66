"""Turns raw documents into training tokens: filter, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the full output of the previous stage. All but the last preserve their input columns, even when an
operator outputs a column of the same name. See each operator for how it handles nulls, duplicate
rows and long texts. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from reachgraph.llm.decontamination import find_contamination
from reachgraph.llm.documents import distinct_documents
from reachgraph.llm.near_dedup import near_duplicates
from reachgraph.llm.quality import judge_quality
from reachgraph.llm.queries import read_table, tokenize
from reachgraph.llm.suffix_dedup import remove_repeated_substrings
from reachgraph.llm.tasks import job_step
from reachgraph.operators.skew import repartition_for_parallelism
from reachgraph.session import build_session


def _pack_inputs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``text`` and ``columns``, and pack all non-text columns into the ``rest`` struct."""
    rest = struct("*").dropFields("text").alias("rest")
    return repartition_for_parallelism(docs, "doc_id").select("text", *columns, rest)


def _restore_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Unpack ``packed_df`` into the original columns of ``docs``."""
    return packed_df.select(
        *(
            name if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language and source."""
    return _restore_columns(
        judge_quality(_pack_inputs(docs, "doc_id", "lang", "source")).filter("kept"),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, and one row per document that has no words."""
    clustered_df = near_duplicates(distinct_documents(_pack_inputs(docs, "doc_id")))
    return _restore_columns(clustered_df.filter("kept"), docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and recompute ``n_chars``. No rows are dropped."""
    deduplicated_df = remove_repeated_substrings(_pack_inputs(docs, "doc_id"))
    restored_df = _restore_columns(
        deduplicated_df.withColumn("text", col("kept_text")), docs
    )
    return restored_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table in ``sf_dir``. Null texts are kept."""
    flagged_df = find_contamination(
        _pack_inputs(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.filter("NOT contaminated"), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, with digests of the ids and decoded bytes. Null text has no tokens."""
    tokens = tokenize(_pack_inputs(docs, "doc_id", "lang", "source"))
    return tokens.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
        "lang",
        "source",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with job_step(spark) as pipeline:
        for _, stage in cleaning_stages:
            with job_step(spark) as step:
                docs = step.keep(stage(spark, docs, sf_dir))
        return pipeline.keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the Parquet tables documents and benchmark"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
