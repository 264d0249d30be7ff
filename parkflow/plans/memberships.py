"""Membership syncs: passes, then co-members of the passes written, then bookings.

``sync_memberships`` loads whole tables; ``sync_pending_memberships`` what the shop's membership log names.
Both return one outcome row per source row, so a failed row is visible, never lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.functions.columns import clean_email, stable_guid
from parkflow.operators import changes as ch
from parkflow.operators.memberships import conform_bookings, conform_co_members, conform_passes, resolve_pass_holders
from parkflow.operators.merge import upsert
from parkflow.operators.profiles import contacts
from parkflow.plans.contacts import add_contacts, resolve_emails
from parkflow.plans.sync import AS_OF, acknowledged, append_acknowledged
from parkflow.session import run_dir
from parkflow.sources.store import Store
from parkflow.sources.tables import Tables

# Wall-clock zone of the park, in which the CRM shows pass validity.
PARK_ZONE = "+08:00"

PASS_COLUMNS = ["name", "member_contact_id", "buyer_contact_id", "first_name", "last_name",
                "valid_from", "valid_until", "parking"]
CO_MEMBER_COLUMNS = ["pass_id", "first_name", "last_name", "email", "birth_date", "age", "gender_code"]
BOOKING_COLUMNS = ["customer_id", "product_id", "visit_date", "timing", "adults", "children",
                   "deleted", "redeemed"]

S, L, TS, B, D, I = T.StringType(), T.LongType(), T.TimestampType(), T.BooleanType(), T.DateType(), T.IntegerType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


PASS_SCHEMA = _schema(("source_id", L), ("name", S), ("member_contact_id", S), ("buyer_contact_id", S),
                      ("first_name", S), ("last_name", S), ("valid_from", TS), ("valid_until", TS),
                      ("parking", B))
CO_MEMBER_SCHEMA = _schema(("source_id", L), ("pass_id", L), ("first_name", S), ("last_name", S),
                           ("email", S), ("birth_date", D), ("age", I), ("gender_code", I))
BOOKING_SCHEMA = _schema(("source_id", L), ("customer_id", L), ("product_id", L), ("visit_date", D),
                         ("timing", S), ("adults", I), ("children", I), ("deleted", B), ("redeemed", B))


def _outcomes(df: DataFrame, record: str) -> DataFrame:
    return df.select(F.lit(record).alias("record"), "source_id", "outcome", "reason")


def sync_memberships(passes: DataFrame, co_members: DataFrame, bookings: DataFrame,
                     customers: DataFrame, store: Store, as_of: dt.date, zone: str = PARK_ZONE) -> DataFrame:
    """Load passes, co-members and bookings into ``store``; one outcome row per source row.

    Co-members are written only under passes written in this run or earlier, and
    bookings only for customers that are contacts. ``member_created`` passes also
    add their new member contacts to the ``member_contact`` table.
    """
    known = contacts(customers)
    holders = resolve_pass_holders(passes, known)
    conformed = store.fixed("passes", conform_passes(passes, holders, zone))
    written = conformed.filter(F.col("outcome") == "written")
    store.merge_bucketed("membership", written.select("source_id", *PASS_COLUMNS), "source_id", PASS_SCHEMA,
                         lambda old, patch: upsert(old, patch, "source_id", PASS_COLUMNS))
    merged = store.current_bucketed("membership", PASS_SCHEMA)
    created = (written.filter("member_created")
               .join(holders.select(F.col("pass_id").alias("source_id"), "email"), "source_id")
               .select(F.col("member_contact_id").alias("contact_id"), "email", "first_name", "last_name")
               .dropDuplicates(["contact_id"]))
    stored = store.read("member_contact", created.schema).select("contact_id")
    store.append("member_contact", created.join(stored, "contact_id", "left_anti"))

    members = conform_co_members(co_members, as_of)
    live_passes = merged.select(F.col("source_id").alias("pass_id"), F.lit(True).alias("_pass_known"))
    members = members.join(live_passes, "pass_id", "left").select(
        *[c for c in members.columns if c not in ("outcome", "reason")],
        F.when(F.col("outcome") == "rejected", F.col("outcome"))
         .when(F.col("_pass_known").isNull(), F.lit("held")).otherwise(F.lit("written")).alias("outcome"),
        F.when(F.col("outcome") == "rejected", F.col("reason"))
         .when(F.col("_pass_known").isNull(), F.lit("pass not in target")).alias("reason"))
    members = store.fixed("co_members", members)
    store.merge_bucketed("co_member", members.filter(F.col("outcome") == "written")
                         .select("source_id", *CO_MEMBER_COLUMNS), "source_id", CO_MEMBER_SCHEMA,
                         lambda old, patch: upsert(old, patch, "source_id", CO_MEMBER_COLUMNS))

    booked = conform_bookings(bookings).join(
        known.select("customer_id", F.lit(True).alias("_customer_known")), "customer_id", "left")
    booked = booked.select(
        "*", F.when(F.col("_customer_known"), F.lit("written")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(F.col("_customer_known").isNull(), F.lit("customer not in target")).alias("reason"))
    booked = store.fixed("bookings", booked.drop("_customer_known"))
    store.merge_bucketed("booking", booked.filter(F.col("outcome") == "written").select("source_id", *BOOKING_COLUMNS),
                         "source_id", BOOKING_SCHEMA,
                         lambda old, patch: upsert(old, patch, "source_id", BOOKING_COLUMNS))
    return (_outcomes(conformed, "pass").unionByName(_outcomes(members, "co_member"))
            .unionByName(_outcomes(booked, "booking")))


# Membership log entity names, lower case, with the kind of their records and what results call them.
LOGGED = {"pass": ("membership_pass", "pass"), "passmember": ("pass_member", "member"), "passbooking": ("pass_booking", "booking")}

ACKED_MEMBERSHIPS = "acknowledged_memberships"


def sync_pending_memberships(t: Tables, store: Store, as_of: dt.datetime = AS_OF, zone: str = PARK_ZONE) -> DataFrame:
    """Write passes and bookings with pending log entries, and all co-members of these passes.

    A pass needs a buyer among the shop's customers, and so has a booking that names one; else it is held, logged and
    tried again by the next run. The holder is the customer with the pass's email, the buyer if it has none, else a new
    contact, which later runs find again. All tables change in one commit; after it the entries are acknowledged.
    """
    entries = store.fixed("membership_entries", ch.pending_by_entity(t.membership_log, {e: () for e in LOGGED}, acknowledged(store, ACKED_MEMBERSHIPS)))
    counts = entries.groupBy("entity", "source_id").agg(F.count("*").alias("entries"))
    records = t.shop_record

    def logged(entity: str) -> DataFrame:
        own = counts.filter(F.col("entity") == entity).select(F.col("source_id").alias("id"), "entries")
        return records.filter(F.col("kind") == LOGGED[entity][0]).join(own, "id")

    buyers = t.shop_customer.select(F.col("id").alias("customer_id"), F.lit(True).alias("known"))
    passes = logged("pass").join(buyers, "customer_id", "left").withColumn("clean", clean_email("email"))
    holders = resolve_emails(passes.filter("known").select(F.col("clean").alias("email")), t.shop_customer, store)
    holders = holders.select(F.col("email").alias("clean"), F.col("customer_id").alias("holder_id"), "contact_id", "created")
    buyer = stable_guid(F.concat(F.lit("Contact"), F.col("customer_id").cast("string")))
    passes = store.fixed("pending_passes", passes.join(holders, "clean", "left").select(
        *[c for c in records.columns if c != "email"], F.col("clean").alias("email"), "entries", F.coalesce("known", F.lit(False)).alias("ready"),
        F.when(F.col("clean").isNull(), F.col("customer_id")).otherwise(F.col("holder_id")).alias("holder_id"),
        F.coalesce("contact_id", buyer).alias("member_contact_id"), buyer.alias("buyer_contact_id"), F.coalesce("created", F.lit(False)).alias("created")))
    written = passes.filter("ready")
    members = records.filter("kind = 'pass_member'").join(written.select(F.col("id").alias("pass_id")), "pass_id", "left_semi")
    members = store.fixed("pending_members", members.join(
        counts.filter("entity = 'passmember'").select(F.col("source_id").alias("id"), "entries"), "id", "left"))
    bookings = store.fixed("pending_bookings", logged("passbooking").join(buyers, "customer_id", "left").withColumn(
        "ready", F.col("customer_id").isNull() | F.coalesce("known", F.lit(False))))

    pass_holders = written.select(F.col("id").alias("pass_id"), "email", "customer_id", "member_contact_id", F.col("created").alias("member_created"), "buyer_contact_id")
    conformed = conform_passes(written.drop("member_contact_id", "buyer_contact_id").withColumn("parking", F.lit(None).cast("boolean")), pass_holders, zone)
    steps = [("membership", conformed, PASS_COLUMNS, PASS_SCHEMA),
             ("co_member", conform_co_members(members, as_of.date()), CO_MEMBER_COLUMNS, CO_MEMBER_SCHEMA),
             ("booking", conform_bookings(bookings.filter("ready").withColumn("timing", F.col("slot"))), BOOKING_COLUMNS, BOOKING_SCHEMA)]
    with store.commit() as commit:
        add_contacts(commit, written.filter("created").select("email", F.col("member_contact_id").alias("contact_id")).distinct())
        for table, rows, columns, schema in steps:
            commit.merge(table, rows.select("source_id", *columns), "source_id", schema,
                         lambda old, patch, columns=columns: upsert(old, patch, "source_id", columns))

    empty, off = F.lit(None).cast("bigint"), F.lit(False)
    done, own = F.when(F.col("ready"), "written").otherwise("held"), F.when(F.col("ready"), F.col("entries")).otherwise(0)
    result = (passes.select(F.lit("pass").alias("kind"), F.col("id").alias("source_id"), done.alias("outcome"), F.when(F.col("ready"), F.col("customer_id")).alias("buyer_id"),
                            F.when(F.col("ready"), F.col("holder_id")).alias("holder_id"), (F.col("ready") & F.col("created")).alias("created"), own.cast("bigint").alias("log_ids_acknowledged"))
              .unionByName(members.select(F.lit("member").alias("kind"), F.col("id").alias("source_id"), F.lit("written").alias("outcome"), empty.alias("buyer_id"), empty.alias("holder_id"),
                                          off.alias("created"), F.coalesce("entries", F.lit(0)).cast("bigint").alias("log_ids_acknowledged")))
              .unionByName(bookings.select(F.lit("booking").alias("kind"), F.col("id").alias("source_id"), done.alias("outcome"), empty.alias("buyer_id"), empty.alias("holder_id"),
                                           off.alias("created"), own.cast("bigint").alias("log_ids_acknowledged"))))
    now = F.lit(as_of).cast("timestamp")
    store.append("error_log", result.filter("outcome = 'held'").select(now.alias("created_on"), F.col("kind").alias("target_table"), F.col("source_id").alias("entity_id"),
                                                                     F.lit("error").alias("kind"), F.lit("customer not in target").alias("message")))
    names = F.when(F.col("entity") == "passmember", "member").when(F.col("entity") == "passbooking", "booking").otherwise("pass")
    append_acknowledged(store, entries.withColumn("kind", names).join(result.filter("outcome = 'written'").select("kind", "source_id"), ["kind", "source_id"], "left_semi").select(
        F.col("id").alias("log_id"), F.col("kind").alias("table"), now.alias("acknowledged_on")), ACKED_MEMBERSHIPS)
    return result


def sync_pending_memberships_job(spark: SparkSession, base: str) -> DataFrame:
    return sync_pending_memberships(Tables(spark, base), Store(spark, run_dir(spark, "pending_memberships")))
