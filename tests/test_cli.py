"""The command-line entry point writes a job's result as Parquet."""

from clientela import runner
from clientela.__main__ import main


def test_cli_writes_the_job_result(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    out = f"{scratch}/out"
    main(["loyalty_audience", data_dir, out, "--param", "as_of=2025-09-15 09:30:00"])
    written = spark.read.parquet(out)
    expected = runner.loyalty_audience(spark, data_dir)
    assert written.columns == expected.columns
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))


def test_cli_passes_list_and_integer_parameters(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    main(["recent_sales", data_dir, f"{scratch}/recent", "--param", "days=10"])
    main(["tenant_customers", data_dir, f"{scratch}/tenants", "--param", "cnpjs=nobody,none"])
    assert spark.read.parquet(f"{scratch}/recent").count() == runner.recent_sales(spark, data_dir, days=10).count()
    assert spark.read.parquet(f"{scratch}/tenants").count() == 0
