"""Test that the CLI writes an operator's output."""

from watchmill.llm.__main__ import main


def test_writes_chat_windows_to_parquet(spark, small_tables, tmp_path):
    main(["chat_windows", "--data", small_tables, "--output", f"{tmp_path}/windows"])
    assert spark.read.parquet(f"{tmp_path}/windows").first().text.startswith("<turn>")
