"""The command line runs a job by name and writes its result."""

from __future__ import annotations

from admart.__main__ import main
from admart.plans import checks


def test_runs_a_job_to_parquet(spark, sf001, warehouse):
    out = f"{warehouse}/tests-out"
    main(["run_data_tests", sf001, "--output", out])
    written = {r.test_name: r.failures for r in spark.read.parquet(out).collect()}
    assert written == {r.test_name: r.failures for r in checks.run_data_tests(spark, sf001).collect()}
