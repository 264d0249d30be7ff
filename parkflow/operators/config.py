"""Configuration rows (``id, group, key, value, state``): lookups and report recipients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions.columns import clean_email, stable_guid
from parkflow.operators.profiles import contacts

# Configuration group that lists the recipients of each daily report.
REPORTS_GROUP = "REPORTS"


def config_lookup(requests: DataFrame, config: DataFrame) -> DataFrame:
    """The first value (least id) configured for each requested ``(group, key)``, else ``""``.

    ``values`` is the value split on commas; an empty value gives no items.
    """
    first = config.groupBy("group", "key").agg(F.min_by("value", "id").alias("_value"))
    joined = requests.select("group", "key").join(first, ["group", "key"], "left")
    value = F.coalesce(F.col("_value"), F.lit(""))
    return joined.select("group", "key", value.alias("value"),
                         F.when(value == "", F.array().cast("array<string>"))
                          .otherwise(F.split(value, ",")).alias("values"))


def report_recipients(config: DataFrame, customers: DataFrame, group: str = REPORTS_GROUP) -> DataFrame:
    """Each active report key's recipient addresses, resolved to contacts.

    Active rows are those with state 0. The value is split on commas; each address
    is trimmed and matched case-insensitively to the least-id contact with that
    email, or gets a new contact ``stable_guid('Contact:' + email)``. A blank
    address is kept as a row with no contact so that a bad list is visible.
    """
    rows = config.filter((F.col("group") == group) & (F.col("state") == 0))
    addresses = rows.select(F.col("key").alias("report_key"),
                            F.posexplode(F.split(F.coalesce("value", F.lit("")), ",")).alias("position", "raw"))
    known = contacts(customers).groupBy("email").agg(F.min_by("contact_id", "customer_id").alias("_contact"))
    resolved = addresses.withColumn("email", clean_email("raw")).join(known, "email", "left")
    has_email = F.col("email").isNotNull()
    return resolved.select(
        "report_key", "position", "email",
        F.when(has_email, F.coalesce("_contact", stable_guid(F.concat(F.lit("Contact:"), F.col("email")))))
         .alias("contact_id"),
        (has_email & F.col("_contact").isNull()).alias("created"),
        F.when(~has_email, F.lit("blank address")).alias("reason"))


def sender_queues(emails: DataFrame, team_members: DataFrame, rules: DataFrame) -> DataFrame:
    """The queue an email is sent from, chosen by its author's teams.

    ``emails``: ``email_id, author``; ``team_members``: ``user, team``; ``rules``:
    ``seq, team, queue``. Of the rules whose team has the author, the one with
    the greatest ``seq`` (the later rule) wins; without one the queue is null.
    """
    matched = (emails.join(team_members.withColumnRenamed("user", "author"), "author", "left")
               .join(rules, "team", "left"))
    return matched.groupBy("email_id", "author").agg(F.max_by("queue", "seq").alias("queue"))


def conform_currencies(currencies: DataFrame, base: str) -> DataFrame:
    """Currencies keyed by trimmed name, the base currency left out, ISO code as the symbol.

    A name listed twice keeps its least-id row; the rate is set only when positive.
    """
    named = currencies.select("id", F.trim("name").alias("name"), F.upper(F.trim("code")).alias("code"), "rate")
    rows = (named.filter(F.col("name").isNotNull() & (F.col("name") != "") & (F.col("name") != base))
            .groupBy("name").agg(F.min_by(F.struct("code", "rate", "id"), "id").alias("c")))
    return rows.select("name", F.col("c.code").alias("iso_code"), F.col("c.code").alias("symbol"),
                       F.when(F.col("c.rate") > 0, F.col("c.rate")).alias("rate"), F.col("c.id").alias("source_id"))
