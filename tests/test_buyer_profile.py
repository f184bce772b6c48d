"""The stored buyer profile after any split of the sales into runs equals one computed from all sales."""

from collections import Counter

import pytest
from clientela import schemas
from clientela.functions.timecalc import RunClock
from clientela.plans.audiences import reactivation_audience
from clientela.sources.tables import Tables
from clientela.streaming import buyer_profile as bp
from pyspark.sql import functions as F

COLUMNS = schemas.SALES.fieldNames()


def _bag(df):
    return Counter(tuple(r) for r in df.select(*bp.PROFILE.fieldNames()).collect())


def test_increments_equal_a_full_scan(spark, data_root, scratch):
    sales = Tables(spark, f"{data_root}/sf0.001").sales.withColumn("part", F.pmod(F.xxhash64("data", "cpfCliente", "valor"), F.lit(5)))
    source, root = f"{scratch}/sales", f"{scratch}/profile"
    taken = sales.where("false")
    for part in range(5):
        new = sales.where(F.col("part") == part)
        new.drop("part").coalesce(1).write.mode("append").parquet(source)
        taken = taken.unionByName(new)
        query = bp.refresh_profile(bp.read_sales_stream(spark, source), root)
        query.awaitTermination()
        # Only the new file was read.
        assert sum(p["numInputRows"] for p in query.recentProgress) == new.count()
    assert _bag(bp.read_profile(spark, root)) == _bag(bp.purchase_profile(taken))
    bp.refresh_profile(bp.read_sales_stream(spark, source), root).awaitTermination()
    assert _bag(bp.read_profile(spark, root)) == _bag(bp.purchase_profile(sales))
    # Reactivation can select from the profile instead of the sales.
    tables = Tables(spark, f"{data_root}/sf0.001")
    profile = bp.read_profile(spark, root).withColumnRenamed("cpfCliente", "cpf")
    plain, quick = (reactivation_audience(tables, RunClock.at(), profile=p) for p in (None, profile))
    assert plain.count() and Counter(map(tuple, plain.collect())) == Counter(map(tuple, quick.collect()))


def test_a_stop_neither_loses_nor_doubles_a_batch(spark, data_root, scratch, monkeypatch):
    sales = Tables(spark, f"{data_root}/sf0.001").sales
    source, root = f"{scratch}/sales", f"{scratch}/profile"
    sales.repartition(4).write.parquet(source)
    add, calls = bp.MergedTable.add, []

    def stop(table, rows, batch):
        calls.append(batch)
        if batch == 1 and len(calls) == 2:
            raise RuntimeError("stopped before the write")
        add(table, rows, batch)
        if batch == 2 and len(calls) == 4:
            raise RuntimeError("stopped before Spark noted the batch")

    monkeypatch.setattr(bp.MergedTable, "add", stop)
    for expected in (True, True, False):
        query = bp.refresh_profile(bp.read_sales_stream(spark, source, max_files_per_trigger=1), root)
        if expected:
            with pytest.raises(Exception, match="stopped before"):
                query.awaitTermination()
        else:
            query.awaitTermination()
    assert calls == [0, 1, 1, 2, 2, 3]
    assert _bag(bp.read_profile(spark, root)) == _bag(bp.purchase_profile(sales))
    # The last of four batches holds them all.
    assert list(bp.profile_table(spark, root)._folders(0, 3)) == [3]
