"""The command-line runner."""

import os

from bloomstar.__main__ import main, query_names
from tests.conftest import data_dir


def test_lists_every_named_query(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("kpi_summary", "validate_submissions", "stream_running_kpis", "dq_null_counts"):
        assert name in query_names() and name in out


def test_writes_a_query_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "kpis")
    assert main(["kpi_summary", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["total_sales", "total_margin", "order_count", "average_ticket"]
