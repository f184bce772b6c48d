"""Tenants are stored apart and replaced one load at a time."""

import re
from collections import Counter
from pathlib import Path

import builders as B
import pytest
from clientela.functions.timecalc import RunClock
from clientela.plans.audiences import Inputs, loyalty_audience
from clientela.sources.tables import Tables
from clientela.sources.tenant_store import TenantStore
from pyspark.sql import functions as F

A, OTHER = "01111111000111", "22222222000122"


def _inputs(spark, customers, sales=()):
    return Inputs(B.customers(spark, customers), B.sales(spark, sales), B.history(spark, []))


def _held(store):
    return {(r.cnpj, r.table_name): r.n_rows for r in store.contents().collect()}


def test_a_load_replaces_its_tenants_only(spark, scratch, monkeypatch):
    store = TenantStore(spark, f"{scratch}/store")
    assert _held(store) == {} and store.read("clientes").count() == 0
    rows = [{"cnpj": A}, {"cnpj": A}, {"cnpj": OTHER, "nome": None}, {"cnpj": ""}]
    store.load(_inputs(spark, rows, [{"cnpj": A}]))
    first = {(A, "clientes"): 2, (A, "vendas"): 1, (OTHER, "clientes"): 1, ("", "clientes"): 1}
    assert _held(store) == first
    store.load(_inputs(spark, [{"cnpj": A, "id": 7}, {"cnpj": OTHER}, {"cnpj": OTHER}]), [A])
    assert _held(store) == {(A, "clientes"): 1, (OTHER, "clientes"): 1, ("", "clientes"): 1}
    assert [r.id for r in store.read("clientes", [A]).collect()] == [7] and store.read("vendas").count() == 0
    # A stop before the load is complete leaves every tenant as it was.
    held, inputs = _held(store), _inputs(spark, [{"cnpj": OTHER, "id": 9}])
    inputs.history = None
    with pytest.raises(AttributeError):
        store.load(inputs, [OTHER])
    assert _held(store) == held and store.read("clientes").count() == 3
    # A full load empties tenants that are gone.
    store.load(_inputs(spark, [{"cnpj": OTHER}]))
    assert _held(store) == {(OTHER, "clientes"): 1}


def test_a_small_tenant_takes_one_file(spark, scratch):
    store = TenantStore(spark, f"{scratch}/store")
    store.load(Inputs(B.customers(spark, [{"cnpj": A}, {"cnpj": OTHER}]), B.sales(spark, [{"cnpj": A}] * 2), B.history(spark, [{"cnpj": A}])))
    assert _held(store) == {(A, "clientes"): 1, (A, "vendas"): 2, (A, "message_history"): 1, (OTHER, "clientes"): 1}
    files = [f.parent.name for f in Path(scratch, "store").rglob("tenant=*/*.parquet")]
    assert sorted(files) == [f"tenant=t{A}", f"tenant=t{OTHER}"]


def test_audiences_from_the_store(spark, data_root, scratch):
    tables, store = Tables(spark, f"{data_root}/sf0.001"), TenantStore(spark, f"{scratch}/store")
    store.load(tables)
    stored = store.tables()
    for name in ("customers", "sales", "history"):
        assert getattr(tables, name).exceptAll(getattr(stored, name)).count() == 0
    bag = lambda inputs: Counter(map(tuple, loyalty_audience(inputs, RunClock.at()).collect()))
    assert bag(stored) == bag(tables)
    # One tenant is read from its own folder alone.
    cnpj = tables.customers.groupBy("cnpj").count().orderBy("count").first()[0]
    one = store.read("vendas", [cnpj])
    assert one.count() == tables.sales.where(F.col("cnpj") == cnpj).count()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^]]*tenant#\d+ (=|IN) \(?t{cnpj}", plan)
