"""Tests for the corpus jobs CLI."""

import pytest
from pyspark.errors import AnalysisException

from tallymart.llm import cli, jobs
from tests.compare import assert_same_rows


def test_job_writes_output_and_refuses_to_overwrite(spark, smallest_dir, tmp_path):
    args = ["token_counts", smallest_dir, str(tmp_path / "counts")]
    cli.main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(args)
    expected_df = jobs.read_table(spark, smallest_dir, "documents").selectExpr(
        "doc_id", "octet_length(text)"
    )
    assert_same_rows(
        spark.read.parquet(args[-1]).select("doc_id", "n_bytes"),
        map(tuple, expected_df.collect()),
    )


def test_unknown_job_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["no_such_job", "source", "output"])
    assert exc_info.value.code == 2 and "line_dedup" in capsys.readouterr().err
