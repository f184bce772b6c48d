"""Contact clusters: a tenant's customers linked by a shared phone or ``cpf``.

Each customer id contributes its keys (normalized phone; ``cpf`` digits when
they are 11 and not all equal). Every key links its customers to the smallest
id among them, and clusters are the connected components of these links within
a tenant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.phones import normalize_phone, phone_digits
from clientela.operators.components import connected_components
from clientela.operators.sizing import skew_safe_join
from clientela.session import materialize, new_work_dir

def contact_keys(customers: DataFrame) -> DataFrame:
    """Distinct ``(cnpj, key, id)`` links of customers to contact keys."""
    phone = normalize_phone(F.col("telefone"))
    cpf = phone_digits(F.col("cpf"))
    cpf_ok = (F.length(cpf) == 11) & ~cpf.rlike(r"^(\d)\1*$")
    phones = customers.where(phone.isNotNull()).select("cnpj", F.concat(F.lit("p:"), phone).alias("key"), "id")
    cpfs = customers.where(F.coalesce(cpf_ok, F.lit(False))).select("cnpj", F.concat(F.lit("c:"), cpf).alias("key"), "id")
    return phones.unionByName(cpfs).distinct()


def contact_clusters(customers: DataFrame) -> DataFrame:
    """``(cnpj, id, cluster_id, cluster_size)``: smallest id and size of each id's component."""
    keys = materialize(contact_keys(customers), f"{new_work_dir(customers.sparkSession, 'contact-clusters')}/keys")
    lowest = keys.groupBy("cnpj", "key").agg(F.min("id").alias("lowest"))
    links = skew_safe_join(keys, lowest, ["cnpj", "key"], "inner")
    found = connected_components(links, "id", "lowest", ["cnpj"]).withColumnRenamed("node", "id")
    labels = customers.select("cnpj", "id").distinct().join(found, ["cnpj", "id"], "left").select(
        "cnpj", "id", F.coalesce("component", "id").alias("cluster_id")
    )
    sizes = labels.groupBy("cnpj", "cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return skew_safe_join(labels, sizes, ["cnpj", "cluster_id"], "inner").select("cnpj", "id", "cluster_id", "cluster_size")
