"""Explicit schemas of every table the engine reads or writes.

Inputs are always read with these schemas, never inferred: partition values
such as a 14-digit ``cnpj`` would otherwise be read as integers, and
timestamps must stay ``timestamp_ntz`` holding UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("cnpj", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("cpf", T.StringType()),
    T.StructField("telefone", T.StringType()),
    T.StructField("dataNascimento", T.TimestampNTZType()),
    T.StructField("dataCadastro", T.TimestampNTZType()),
])

SALES = T.StructType([
    T.StructField("cnpj", T.StringType()),
    T.StructField("cpfCliente", T.StringType()),
    T.StructField("data", T.TimestampNTZType()),
    T.StructField("valor", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("tipoPagamento", T.StringType()),
])

METADATA = T.StructType([
    T.StructField("messageId", T.StringType()),
    T.StructField("source", T.StringType()),
])

HISTORY = T.StructType([
    T.StructField("cnpj", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("campaign_type", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("previous_status", T.StringType()),
    T.StructField("message_content", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("metadata", METADATA),
])

MESSAGE_DOC = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("sentAt", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("phone", T.StringType()),
])

CHANGES = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("before", MESSAGE_DOC),
    T.StructField("after", MESSAGE_DOC),
])

SETTINGS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("cnpj", T.StringType()),
])

TARGET_DATA = T.StructType([
    T.StructField("birthDate", T.StringType()),
    T.StructField("registrationDate", T.StringType()),
    T.StructField("lastPurchaseDate", T.StringType()),
    T.StructField("daysSinceLastPurchase", T.LongType()),
    T.StructField("purchaseCount", T.LongType()),
    T.StructField("totalSpent", T.DecimalType(28, 2)),
])

TARGETS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("campaignType", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("data", TARGET_DATA),
    T.StructField("createdAt", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
])

REJECTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("before", MESSAGE_DOC),
    T.StructField("after", MESSAGE_DOC),
])

# Table name -> schema, for readers that take a folder of tables.
BY_TABLE = {
    "clientes": CUSTOMERS,
    "vendas": SALES,
    "message_history": HISTORY,
    "message_changes": CHANGES,
    "account_message_changes": CHANGES,
    "tenant_settings": SETTINGS,
    "campaign_targets": TARGETS,
}
