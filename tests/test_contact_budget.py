"""The contact budget against going through the candidates one by one."""

from collections import Counter, defaultdict

import pytest
from clientela import runner
from clientela.config import CAMPAIGNS


@pytest.mark.parametrize("per_customer, per_tenant", [(1, 50), (2, 7), (1, 3)])
def test_plan_equals_going_through_in_order(spark, data_root, per_customer, per_tenant):
    data_dir = f"{data_root}/sf0.01"
    most = {}
    for r in runner.all_audiences(spark, data_dir).collect():
        key = (r.cnpj, r.customerId, r.campaignType)
        most[key] = max(most.get(key, 0), r.purchaseCount or 0)
    order = sorted(most, key=lambda k: (CAMPAIGNS.index(k[2]), -most[k] if k[2] == "loyalty" else 0, int(k[1])))
    sends, of_customer, expected = Counter(), defaultdict(int), set()
    for key in order:
        cnpj, customer, _ = key
        if of_customer[cnpj, customer] >= per_customer:
            expected.add((*key, "customer_cap", None))
        elif sends[cnpj] >= per_tenant:
            expected.add((*key, "tenant_cap", None))
        else:
            sends[cnpj] += 1
            of_customer[cnpj, customer] += 1
            expected.add((*key, "send", sends[cnpj]))
    got = [tuple(r) for r in runner.contact_budget_plan(spark, data_dir, None, per_customer, per_tenant).collect()]
    assert len(got) == len(expected) and set(got) == expected
    if per_tenant == 3:
        assert {e[3] for e in expected} == {"send", "customer_cap", "tenant_cap"}
