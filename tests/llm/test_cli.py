"""Tests for the CLI. All documents and pages are synthetic test data."""

import pytest
from pyspark.errors import AnalysisException

from reachgraph.llm.cli import COMMANDS, main
from reachgraph.llm.queries import SCHEMAS
from tests.llm.corpus import generate_text


def write_input_table(spark, folder, table_name, rows):
    spark.createDataFrame(rows, SCHEMAS[table_name]).coalesce(1).write.parquet(
        str(folder / table_name)
    )
    return str(folder / table_name)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"reachgraph.llm {command}" in capsys.readouterr().out


def test_passes_tables_and_options_to_operator(spark, tmp_path):
    benchmark_text = "who wrote the long letter"
    output_path = str(tmp_path / "out")
    texts = [generate_text(1, 50), f"{generate_text(2, 50)} {benchmark_text}"]
    rows = [(doc_id, text, "aa", "web", len(text)) for doc_id, text in enumerate(texts)]
    docs_path = write_input_table(spark, tmp_path, "documents", rows)
    args = [
        "contamination",
        docs_path,
        write_input_table(spark, tmp_path, "benchmark", [(7, benchmark_text)]),
        output_path,
    ]
    main([*args, "--min-chars", "20", "--error-rate", "0"])
    result_df = (
        spark.read.parquet(output_path).orderBy("doc_id").select("text", "item_ids")
    )
    assert result_df.collect() == list(zip(texts, [[], [7]]))
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)


def test_pages_round_trip_through_archives(spark, tmp_path, capsys):
    pages_path = write_input_table(
        spark, tmp_path, "pages", [(1, "http://a.test/", "<p>é")]
    )
    archive_path, normalized_path, output_path = (
        str(tmp_path / name) for name in ("whole", "normalized", "out")
    )
    main(["write-archives", pages_path, archive_path, "2024-03-01T12:00:00+00:00"])
    main(["normalize-archives", archive_path, normalized_path])
    main(["read-archives", normalized_path, output_path])
    assert capsys.readouterr().out == "1 records\n" * 2
    assert spark.read.parquet(output_path).selectExpr("string(payload)").collect() == [
        ("<p>é",)
    ]
