"""Find people who registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.groups import connected_groups
from tillroll.plans.context import JobContext
from tillroll.sources.tables import Lake


def contacts(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, contact) of all landed versions, in a form that ignores how a contact was written.

    Emails lose surrounding spaces and count in lower case.  Phones are their
    digits, without the country code +1.  Empty ones are left out.
    """
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace(F.regexp_replace(F.trim("phone"), r"^\+1", ""), "[^0-9]", "")
    both = F.array(F.when(email != "", F.concat(F.lit("email:"), email)), F.when(phone != "", F.concat(F.lit("phone:"), phone)))
    return customers.select("customer_id", F.explode(F.array_compact(both)).alias("contact")).distinct()


def linked_customer_accounts(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Every customer with its group of accounts that ever shared an email or phone, directly or through others."""
    c = JobContext(spark, root, lake=lake, label="accounts")
    customers = c.landed("customers").where("customer_id is not null")
    linked = connected_groups(contacts(customers), "customer_id", "contact", c.lake)
    grouped = c.lake.write("gold", "account_groups", customers.select("customer_id").distinct().join(linked, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("group_id")))
    return grouped.join(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts")), "group_id").select(
        "customer_id", "group_id", "accounts")
