"""Small hand-built tables for boundary tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from clientela import schemas

T = dt.datetime


def customers(spark, rows):
    """Rows as dicts; missing columns are NULL, cnpj defaults to one tenant."""
    base = {"cnpj": "11111111000111", "id": 1, "nome": "Ana", "cpf": "12345678901",
            "telefone": "(11) 98765-4321", "dataNascimento": None, "dataCadastro": None}
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in schemas.CUSTOMERS.fields) for r in rows], schemas.CUSTOMERS)


def sales(spark, rows):
    base = {"cnpj": "11111111000111", "cpfCliente": "12345678901", "data": None, "valor": Decimal("10.00"),
            "status": "SUCESSO", "tipoPagamento": "CARTAO"}
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in schemas.SALES.fields) for r in rows], schemas.SALES)


def history(spark, rows):
    base = {"cnpj": "11111111000111", "user_id": "1", "campaign_type": "birthday", "sent_at": None, "status": "sent",
            "previous_status": None, "message_content": "", "phone": "", "created_at": None, "updated_at": None,
            "metadata": ("m1", "cloud-function")}
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in schemas.HISTORY.fields) for r in rows], schemas.HISTORY)


def changes(spark, rows):
    base = {"event_id": "e1", "event_time": T(2025, 9, 10), "path": "users/11111111000111/campaigns/birthday/messages/m1",
            "op": "create", "before": None, "after": None}
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in schemas.CHANGES.fields) for r in rows], schemas.CHANGES)


def doc(user="1", sent=T(2025, 9, 10, 12), status="sent", content=None, phone=None):
    return (user, sent, status, content, phone)


def settings(spark, rows):
    return spark.createDataFrame(rows, schemas.SETTINGS)


def targets(spark, rows):
    base = {"account_id": "acct-1", "campaignType": "birthday", "customerId": "1", "name": "Ana", "phone": "5511987654321",
            "data": (None, None, None, None, None, None), "createdAt": T(2025, 9, 1), "status": "pending", "attempts": 0}
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in schemas.TARGETS.fields) for r in rows], schemas.TARGETS)
