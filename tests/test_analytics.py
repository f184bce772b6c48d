"""Clusters, approximate statistics, backfill and register merge against exact versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import builders as B
from clientela.functions.timecalc import RunClock
from clientela.operators import clusters, customers as cust_ops
from clientela.plans import backfill, campaigns
from clientela.sources.tables import Tables

T = dt.datetime


def _brute_clusters(rows):
    """Union-find over (cnpj, id, keys) rows, for checking."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for cnpj, cid, keys in rows:
        parent.setdefault((cnpj, cid), (cnpj, cid))
        for k in keys:
            by_key[(cnpj, k)].append((cnpj, cid))
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for node in parent:
        comp[find(node)].append(node)
    return {n: (min(i for _, i in ms), len(ms)) for ms in comp.values() for n in ms}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_contact_clusters_match_union_find(spark, data_root, data_set):
    customers = Tables(spark, f"{data_root}/{data_set}").customers
    keys = clusters.contact_keys(customers).groupBy("cnpj", "id").agg(F.collect_list("key").alias("keys"))
    rows = customers.select("cnpj", "id").distinct().join(keys, ["cnpj", "id"], "left").collect()
    expected = _brute_clusters([(r.cnpj, r.id, r["keys"] or []) for r in rows])
    got = {(r.cnpj, r.id): (r.cluster_id, r.cluster_size) for r in clusters.contact_clusters(customers).collect()}
    assert got == expected


def test_contact_clusters_follow_chains_and_ignore_placeholders(spark):
    # 1-2 share a phone, 2-3 share a cpf, 4 only shares the placeholder cpf; tenant B is separate.
    rows = [
        {"id": 1, "telefone": "11 98765-4321", "cpf": "111"},
        {"id": 2, "telefone": "(11) 98765-4321", "cpf": "123.456.789-01"},
        {"id": 3, "telefone": "21 99999-0000", "cpf": "12345678901"},
        {"id": 4, "telefone": None, "cpf": "00000000000"},
        {"id": 5, "telefone": None, "cpf": "00000000000"},
        {"cnpj": "B", "id": 1, "telefone": "11 98765-4321", "cpf": "12345678901"},
    ]
    out = {(r.cnpj, r.id): (r.cluster_id, r.cluster_size) for r in clusters.contact_clusters(B.customers(spark, rows)).collect()}
    t = "11111111000111"
    assert out == {(t, 1): (1, 3), (t, 2): (1, 3), (t, 3): (1, 3), (t, 4): (4, 1), (t, 5): (5, 1), ("B", 1): (1, 1)}


def test_backfill_equals_single_runs(spark, data_root):
    inputs = Tables(spark, f"{data_root}/sf0.01")
    got = Counter(map(tuple, backfill.campaign_audience_backfill(inputs, "2025-09-13", "2025-09-15").collect()))
    expected = Counter()
    for day in ("2025-09-13", "2025-09-14", "2025-09-15"):
        run = campaigns.all_audiences(inputs, RunClock.at(f"{day} 09:30:00"))
        for r in run.collect():
            expected[(dt.date.fromisoformat(day), r.campaignType, r.cnpj, r.customerId, r.phone)] += 1
    assert got == expected


def test_register_dedupe_keeps_one_row_per_id(spark, data_root):
    customers = Tables(spark, f"{data_root}/odd").customers
    merged = cust_ops.customer_register_dedupe(customers)
    keys = customers.select("cnpj", "id").distinct().count()
    assert merged.count() == keys == merged.select("cnpj", "id").distinct().count()
    assert merged.agg(F.sum("n_copies")).first()[0] == customers.count()


def test_register_dedupe_prefers_contactable_latest_copy(spark):
    rows = [
        {"id": 1, "nome": "ANA", "telefone": "8765", "dataCadastro": T(2025, 1, 2)},
        {"id": 1, "nome": "Ana", "telefone": "(11) 98765-4321", "dataCadastro": T(2025, 1, 1), "cpf": None},
    ]
    r = cust_ops.customer_register_dedupe(B.customers(spark, rows)).first()
    assert (r.nome, r.telefone, r.cpf, r.n_copies, r.n_phones) == ("Ana", "(11) 98765-4321", "12345678901", 2, 2)


@pytest.mark.parametrize("as_of", ["2025-09-15 09:30:00", "2025-09-03 09:30:00"])
def test_one_pass_audiences_equal_separate_plans(spark, data_root, as_of):
    from clientela.plans import analytics

    inputs = Tables(spark, f"{data_root}/odd")
    clock = RunClock.at(as_of)
    one_pass = Counter(map(tuple, analytics.all_audiences(inputs, clock).collect()))
    separate = Counter(map(tuple, campaigns.all_audiences(inputs, clock).collect()))
    assert one_pass == separate


@pytest.mark.parametrize("as_of", ["2025-09-15 09:30:00", "2025-06-01 09:30:00"])
def test_shared_buyer_profile_gives_the_same_audiences(spark, data_root, as_of):
    from clientela.plans import analytics, audiences

    inputs = Tables(spark, f"{data_root}/odd")
    clock = RunClock.at(as_of)
    profile = analytics.buyer_profile(inputs.sales, clock)
    for select in (audiences.reactivation_audience, audiences.loyalty_audience):
        direct = Counter(map(tuple, select(inputs, clock).collect()))
        shared = Counter(map(tuple, select(inputs, clock, profile=profile).collect()))
        assert direct == shared


def test_contact_clusters_join_a_long_chain_in_few_rounds(spark, monkeypatch):
    from clientela.operators import components

    rounds = []
    one_round = components._round
    monkeypatch.setattr(components, "_round", lambda *a: rounds.append(1) or one_round(*a))
    # Made-up chain: each customer shares a phone with the one before and a cpf with the next.
    ids = [2 * min(i, 299 - i) + (i > 149) for i in range(300)]
    rows = [{"id": n, "telefone": f"(11) 9{i // 2:08d}", "cpf": f"{10000000000 + (i + 1) // 2:011d}"} for i, n in enumerate(ids)]
    got = {(r.cluster_id, r.cluster_size) for r in clusters.contact_clusters(B.customers(spark, rows)).collect()}
    assert got == {(0, 300)}
    assert len(rounds) < 20


def test_contact_clusters_with_a_hot_phone_and_salting(spark, monkeypatch):
    from clientela.operators import sizing

    monkeypatch.setattr(sizing, "HOT_ROWS", 100)
    monkeypatch.setattr(sizing, "SALTS", 8)
    # Made-up register: 1500 ids share one family phone; 300 more pair up by cpf, and id 1499
    # also carries the first pair's cpf, which joins that pair to the family.
    rows = [{"id": i, "telefone": "(11) 98765-4321", "cpf": None} for i in range(1500)]
    rows += [{"id": 2000 + i, "telefone": None, "cpf": f"{10000000000 + i // 2:011d}"} for i in range(300)]
    rows += [{"id": 1499, "telefone": "(11) 98765-4321", "cpf": "10000000000"}]
    rows += [{"id": 5000 + i, "telefone": f"(21) 9{i:08d}", "cpf": None} for i in range(50)]
    customers = B.customers(spark, rows)
    keys = clusters.contact_keys(customers).groupBy("cnpj", "id").agg(F.collect_list("key").alias("keys"))
    listed = customers.select("cnpj", "id").distinct().join(keys, ["cnpj", "id"], "left").collect()
    expected = _brute_clusters([(r.cnpj, r.id, r["keys"] or []) for r in listed])
    got = {(r.cnpj, r.id): (r.cluster_id, r.cluster_size) for r in clusters.contact_clusters(customers).collect()}
    assert got == expected
    assert max(size for _, size in got.values()) >= 1500
