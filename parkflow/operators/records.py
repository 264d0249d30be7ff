"""What the CRM's row changes say about its records: their history, product states and case senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions.columns import blank_as_null, clean_email, stable_guid
from parkflow.operators.events import after, as_number, before, changed_any, changed_has, distinct_events

STATE_LIVE, STATE_RETIRED, STATE_REVISION = 0, 2, 3


def record_history(events: DataFrame) -> DataFrame:
    """Every version of every record: when it was valid and which fields really changed.

    Versions follow ``seq``. A late stamp never moves time backwards, and the fields are found by
    comparing the images, since ``changed`` also lists fields that kept their value. The images are
    compared before the shuffle and stay out of it; redeliveries are dropped within each record.
    """
    order = Window.partitionBy("entity", "key").orderBy("seq", "event_id")
    names = F.array_union(*[F.coalesce(F.map_keys(image), F.array().cast("array<string>")) for image in ("before", "after")])
    differs = F.filter(names, lambda n: ~F.try_element_at("before", n).eqNullSafe(F.try_element_at("after", n)))
    compared = events.select("event_id", "entity", "key", "seq", "op", "ts", F.array_sort(differs).alias("fields_changed"))
    versions = distinct_events(compared.repartition("entity", "key"), ["entity", "key", "seq"]).select(
        "event_id", "entity", "key", "seq", "op", "fields_changed",
        F.max("ts").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("valid_from"))
    last = F.lead("event_id").over(order).isNull()
    return versions.select("event_id", "entity", "key", "seq", "op", "valid_from",
                           F.lead("valid_from").over(order).alias("valid_to"),
                           (last & (F.col("op") != "delete")).alias("current"), "fields_changed")


def publish_products(events: DataFrame, pushes: DataFrame) -> DataFrame:
    """Product states after the shop's replies to pushes and a bulk publish of all products under revision.

    Only the latest successful reply later than the product's last change counts. Repeated rows change nothing.
    """
    last = F.max_by(F.struct("op", after("state").alias("state"), "ts"), F.struct("seq", "event_id"))
    products = (events.filter(F.col("entity") == "product").groupBy("key").agg(last.alias("last"))
                .filter(F.col("last.op") != "delete")
                .select("key", F.trim("last.state").try_cast("int").alias("state_before"), F.col("last.ts").alias("changed_on")))
    replies = (pushes.filter((F.col("entity") == "product_push") & (after("success") == "true"))
               .select("key", "event_id", "ts", F.coalesce(after("published") == "true", F.lit(False)).alias("published")))
    pushed = (replies.join(products, "key").filter(F.col("ts") > F.col("changed_on"))
              .groupBy("key").agg(F.max_by("published", F.struct("ts", "event_id")).alias("published")))
    by_push, in_revision = F.col("published").isNotNull(), F.col("state_before") == STATE_REVISION
    return products.join(pushed, "key", "left").select(
        F.col("key").alias("product_key"), "state_before",
        F.when(by_push, F.when(F.col("published"), STATE_LIVE).otherwise(STATE_RETIRED))
         .when(in_revision, STATE_LIVE).otherwise(F.col("state_before")).alias("state"),
        F.when(by_push, "push").when(in_revision, "bulk publish").otherwise("unchanged").alias("reason"))


def blackout_calendar_outbox(events: DataFrame) -> DataFrame:
    """Messages to the shop for blackout calendars and the products they close, for changes made in the CRM.

    Storing the shop's reply is a change too and sends nothing. Updates and deletions need the shop's id.
    """
    calendar, update = F.col("entity") == "blackout_calendar", F.col("op") == "update"
    link = F.col("entity") == "blackout_product"
    action = (F.when(calendar & changed_any(["name", "remarks"]) & F.col("op").isin("create", "update"), F.col("op"))
               .when(link & (F.col("op") == "create"), "create")
               .when(link & update & changed_has("state") & (after("state") == "1"), "delete"))
    origin = F.when(link & update, before("origin")).otherwise(after("origin"))
    found = events.filter((calendar | link) & (origin == "crm") & ~F.coalesce(changed_has("api_response"), F.lit(False)))
    rows = distinct_events(found).withColumn("action", action).filter(F.col("action").isNotNull())
    shop_id = F.when(F.col("action") == "update", as_number(after("shop_id"))).when(F.col("action") == "delete", as_number(before("shop_id")))
    new_link = link & (F.col("action") == "create")
    return rows.select(
        "event_id", "entity", "action", shop_id.alias("shop_id"),
        *[F.when(new_link, as_number(after(c))).alias(c) for c in ("calendar_id", "product_id")],
        *[F.when(calendar, after(c)).alias(c) for c in ("name", "remarks")],
        F.when((F.col("action") == "create") | (shop_id > 0), "ok").otherwise("error").alias("status"))


def case_senders(cases: DataFrame, customers: DataFrame, stored: DataFrame) -> DataFrame:
    """The contact of each mailed case's sender: the first customer with that email, else one new contact per email.

    ``stored`` holds the contacts (``contact_id``) that earlier runs created; they are not created again.
    Cases without a sender have no contact and stay out of the joins.
    """
    known = (customers.select(clean_email("email").alias("email"), "id").filter(F.col("email").isNotNull())
             .groupBy("email").agg(F.min("id").alias("customer_id")))
    mails = cases.select("email_key", blank_as_null("customer_email").alias("email"))
    contact = F.when(F.col("customer_id").isNotNull(), stable_guid(F.concat(F.lit("Contact"), F.col("customer_id").cast("string")))) \
        .otherwise(stable_guid(F.concat(F.lit("Contact:"), F.col("email"))))
    found = (mails.filter(F.col("email").isNotNull()).join(known, "email", "left")
             .select("email_key", "email", contact.alias("contact_id"), F.col("customer_id").isNull().alias("unknown"))
             .join(stored.select("contact_id", F.lit(True).alias("seen")).distinct(), "contact_id", "left"))
    nobody = mails.filter(F.col("email").isNull()).select(
        "email_key", "email", F.lit(None).cast("string").alias("contact_id"), F.lit(False).alias("created"))
    return found.select("email_key", "email", "contact_id", (F.col("unknown") & F.col("seen").isNull()).alias("created")).unionByName(nobody)
