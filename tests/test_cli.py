"""The command line lists the jobs and runs one into a Parquet folder."""

from repcube.__main__ import jobs, main


def test_a_job_writes_its_result(spark, data_dir, scratch):
    out = f"{scratch}/cells"
    assert main(["bias_totals", f"{data_dir}/sf0.001", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0 and "total" in written.columns
