"""Customers that a buyer may be when the tax id on the sale matches nobody exactly.

Two numbers are one slip apart if a digit was changed, left out or added, or
two neighbours were swapped. Then both still agree after leaving out one digit
at the right place, or one of them as it is. So each number is looked up by
itself and by all it gives without one digit, and only pairs that meet are
compared. No number is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions.phones import phone_digits
from clientela.operators.sales import successful_sales

MIN_DIGITS = 10


def _usable(digits: Column) -> Column:
    """Long enough and not one digit repeated, as placeholders are."""
    return (F.length(digits) >= MIN_DIGITS) & (F.replace(digits, F.substring(digits, 1, 1), F.lit("")) != "")


def _keys(digits: Column) -> Column:
    """Hashes of a number and of all it gives without one digit."""
    without = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.concat(digits.substr(F.lit(1), i - 1), digits.substr(i + 1, F.length(digits))))
    return F.array_distinct(F.transform(F.concat(F.array(digits), without), lambda k: F.xxhash64(k)))


def slip_distance(a: Column, b: Column) -> Column:
    """0 for equal numbers, 1 for a single slip, else NULL."""
    swapped = lambda i: F.concat(a.substr(F.lit(1), i - 1), a.substr(i + 1, F.lit(1)), a.substr(i, F.lit(1)), a.substr(i + 2, F.length(a)))
    swap = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: swapped(i) == b)
    return F.when(a == b, 0).when((F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & swap), 1)


def buyer_customer_links(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """``(cnpj, cpfCliente, id, distance, n_customers, n_sales)`` per buyer and customer at the buyer's smallest distance.

    Only buyers with successful sales whose tax id no customer of the tenant
    has exactly are looked up. Digits alone are compared; numbers of fewer than
    ten digits and of one repeated digit link to nobody. ``n_customers`` of 1
    means that the link is unambiguous.
    """
    known = customers.where(F.col("cpf").isNotNull())
    buyers = (
        successful_sales(sales).where(F.col("cpfCliente").isNotNull())
        .groupBy("cnpj", "cpfCliente").agg(F.count(F.lit(1)).alias("n_sales"))
        .join(known.select("cnpj", F.col("cpf").alias("cpfCliente")).distinct(), ["cnpj", "cpfCliente"], "left_anti")
        .withColumn("given", phone_digits(F.col("cpfCliente"))).where(_usable(F.col("given")))
    )
    numbers = known.select("cnpj", "id", phone_digits(F.col("cpf")).alias("stored")).where(_usable(F.col("stored"))).distinct()
    met = buyers.withColumn("key", F.explode(_keys(F.col("given")))).join(
        numbers.withColumn("key", F.explode(_keys(F.col("stored")))), ["cnpj", "key"]
    )
    links = (
        met.withColumn("distance", slip_distance(F.col("given"), F.col("stored"))).where(F.col("distance").isNotNull())
        .groupBy("cnpj", "cpfCliente", "id").agg(F.min("distance").alias("distance"), F.first("n_sales").alias("n_sales"))
    )
    buyer = Window.partitionBy("cnpj", "cpfCliente")
    return (
        links.withColumn("closest", F.min("distance").over(buyer)).where(F.col("distance") == F.col("closest"))
        .select("cnpj", "cpfCliente", "id", "distance", F.count(F.lit(1)).over(buyer).alias("n_customers"), "n_sales")
    )
