"""The command line lists the jobs and runs one."""

from __future__ import annotations

import pytest

from travelbill.__main__ import jobs, main


def test_writes_a_new_output_and_refuses_an_existing_one(spark, small_dir, tmp_path):
    out = tmp_path / "totals"
    assert main(["pending_invoice_totals", small_dir, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
    with pytest.raises(Exception):
        main(["pending_invoice_totals", small_dir, "--out", str(out)])
