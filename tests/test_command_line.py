"""The command-line runner."""

from __future__ import annotations

from starmart.__main__ import available_jobs, main


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"dim_customers", "fact_sales", "clean_customers", "full_refresh", "csv_scan"} <= set(listed)
    assert "read_sources" not in listed and "clean_customers_job" not in listed
    assert set(available_jobs()) <= set(listed)


def test_job_writes_its_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "products")
    assert main(["dim_products", small_dir, "--output", out]) == 0
    from starmart import jobs

    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.dim_products(spark, small_dir).collect())
