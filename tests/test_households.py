"""Households over long chains and shared addresses."""

import uuid

from pyspark.sql import functions as F

from parkflow.operators.households import customer_households

SCHEMA = "id long, email string, billing_address_id long, shipping_address_id long"


def households(spark, customers):
    return customer_households(customers, f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}")


def test_a_long_chain_is_one_household(spark):
    # Made-up customers, each of whom ships to the billing address of the next.
    chain = spark.range(1000).select(F.col("id") + 5, F.lit(None).cast("string").alias("email"), F.col("id") + 1, F.col("id") + 2).toDF(*SCHEMA.replace(" long", "").replace(" string", "").split(", "))
    found = households(spark, chain.orderBy(F.rand(1)))
    assert [tuple(r) for r in found.select("household_id", "members").distinct().collect()] == [(5, 1000)]
    assert found.count() == 1000


def test_only_real_emails_and_addresses_tie(spark):
    rows = [(1, " A@x.example", 0, None), (2, "a@X.example ", 0, 0), (3, "n/a", 0, None), (4, "n/a", None, 7), (5, None, 7, 0), (6, "", None, None), (7, "c@x.example", 7, 7)]
    found = {tuple(r) for r in households(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 3), (5, 4, 3), (6, 6, 1), (7, 4, 3)}


def test_a_shared_address_is_dealt_to_many_tasks(spark):
    # A third of these made-up customers have one address.
    rows = spark.range(30000).select("id", F.lit("").alias("email"), F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") + 10).alias("billing_address_id"), F.lit(0).alias("shipping_address_id"))
    found = households(spark, rows)
    assert found.where("members = 10000").count() == 10000 and found.where("members = 1").count() == 20000
