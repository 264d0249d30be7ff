"""Reactions to CRM row changes: outbound messages, cases, latches and checks.

Input is the change-event table ``(event_id, entity, key, seq, ts, op, changed,
before, after)`` with full before and after images as string maps. Every rule
is a filter and projection over events, or a per-key aggregate ordered by
``seq``, so the same code runs on a batch table or inside a micro-batch.
Redelivered events (same ``event_id``) count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.functions.columns import blank_as_null, case_type_label, clean_email

# Fields whose change is sent to the shop, by entity.
WATCHED_FIELDS = {
    "event_stock": ["quantity", "used", "reserved", "active"],
    "product": ["state", "description", "short_description"],
    "blackout_range": ["calendar_id", "name", "date_from", "date_to", "state"],
    "price_calendar": ["date", "price_list_id", "park_id"],
}

# Mailbox rules for incoming mail, first match wins: (recipient, team, case type, priority).
MAILBOX_RULES = [
    ("feedback@parkmail.example", "Guest Experience", "Suggestion", 4),
    ("info@parkmail.example", "Guest Experience", "Enquiry", 1),
    ("groups@parkmail.example", "Groups", "Enquiry", 1),
    ("events@parkmail.example", "Events", "Enquiry", 1),
]
CASE_ORIGIN_EMAIL = 2
DEFAULT_CASE_TITLE = "New Enquiry"

# Case types in the priority order used when several flags are set at once.
CASE_TYPE_PRIORITY = [("enquiry", "Enquiry"), ("complaint", "Complaint"),
                      ("compliment", "Compliment"), ("suggestion", "Suggestion")]

NO_REPLY_SENDER = "noreply@parkmail.example"


def after(field: str) -> Column:
    return F.try_element_at(F.col("after"), F.lit(field))


def before(field: str) -> Column:
    return F.try_element_at(F.col("before"), F.lit(field))


def changed_any(fields: Sequence[str]) -> Column:
    return F.arrays_overlap(F.col("changed"), F.array(*[F.lit(f) for f in fields]))


def changed_has(field: str) -> Column:
    return F.array_contains(F.col("changed"), field)


def from_crm() -> Column:
    """Origin exactly ``crm``: changes made in the CRM, not echoes of shop writes."""
    return F.coalesce(after("origin") == "crm", F.lit(False))


def as_number(c: Column) -> Column:
    return F.trim(c).try_cast("bigint")


def shop_id() -> Column:
    return as_number(after("shop_id"))


def has_shop_id() -> Column:
    return blank_as_null(after("shop_id")).isNotNull()


def distinct_events(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Drop redeliveries: rows with the same event_id are copies.

    Copies agree in the columns ``within`` too, so rows that are already partitioned by some of these stay where they are.
    """
    return events.dropDuplicates([*within, "event_id"])


def of(events: DataFrame, entity: str, ops: Sequence[str], repeats: bool = False) -> DataFrame:
    """Events of one entity and some operations, redeliveries removed unless ``repeats``.

    The filter comes first, so it reaches the scan and only what is left is shuffled.
    """
    found = events.filter((F.col("entity") == entity) & F.col("op").isin(*ops))
    return found if repeats else distinct_events(found)


def outbound_filter(events: DataFrame) -> DataFrame:
    """CRM-made updates that touch a watched field of their entity."""
    pairs = []
    for entity, fields in WATCHED_FIELDS.items():
        pairs += [F.lit(entity), F.array(*[F.lit(f) for f in fields])]
    watched = F.try_element_at(F.create_map(*pairs), F.col("entity"))
    hits = F.array_sort(F.array_intersect(F.col("changed"), watched))
    return (distinct_events(events.filter((F.col("op") == "update") & from_crm() & F.col("entity").isin(*WATCHED_FIELDS)))
            .select("event_id", "entity", "key", "seq", hits.alias("watched_changed"))
            .filter(F.size("watched_changed") > 0))


def contact_outbox(events: DataFrame) -> DataFrame:
    """Contact messages for the shop: CRM-made or not yet synced contacts."""
    origin = after("origin")
    fires = (origin.isNull() | (origin == "") | (F.lower(origin) == "crm")) | ~has_shop_id()
    rows = (of(events, "contact", ["create", "update"]).filter(fires)
            .select("event_id", "key",
                    F.when(has_shop_id(), "update").otherwise("create").alias("action"),
                    F.when(has_shop_id(), shop_id()).alias("shop_id"),
                    *[blank_as_null(after(f)).alias(f) for f in ("first_name", "last_name", "email", "phone")]))
    return rows.filter(F.col("email").isNotNull() | F.col("phone").isNotNull())


def product_outbox(events: DataFrame) -> DataFrame:
    """Publish messages on a state change, description messages on a description change."""
    base = of(events, "product", ["update"]).filter(from_crm())
    status = F.when(has_shop_id(), "ok").otherwise("error")
    messages = F.array(
        F.when(changed_has("state"), F.struct(
            F.lit("publish").alias("message"), (after("state") == "0").alias("publish"),
            F.lit(None).cast("string").alias("description"),
            F.lit(None).cast("string").alias("short_description"))),
        F.when(changed_has("description") | changed_has("short_description"), F.struct(
            F.lit("description").alias("message"), F.lit(None).cast("boolean").alias("publish"),
            after("description").alias("description"),
            after("short_description").alias("short_description"))))
    return (base.select("event_id", shop_id().alias("shop_id"), status.alias("status"),
                        F.explode(F.filter(messages, lambda m: m.isNotNull())).alias("m"))
            .select("event_id", "m.message", "shop_id", "m.publish", "m.description",
                    "m.short_description", "status"))


def stock_outbox(events: DataFrame) -> DataFrame:
    """Quantity deltas and active-flag changes of event stock made in the CRM.

    Each message carries its event id so that a delta is applied exactly once.
    """
    base = of(events, "event_stock", ["update"]).filter(from_crm())
    messages = F.array(
        F.when(changed_has("quantity"), F.struct(
            F.lit("adjust").alias("message"),
            (as_number(after("quantity")) - as_number(before("quantity"))).alias("delta"),
            F.lit(None).cast("boolean").alias("active"))),
        F.when(changed_has("active"), F.struct(
            F.lit("state").alias("message"), F.lit(None).cast("bigint").alias("delta"),
            F.coalesce(after("active") == "true", F.lit(False)).alias("active"))))
    return (base.select("event_id", "key", shop_id().alias("shop_id"),
                        F.explode(F.filter(messages, lambda m: m.isNotNull())).alias("m"))
            .select("event_id", "m.message", "key", "shop_id", "m.delta", "m.active"))


def message_payloads(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Messages as JSON text with explicit nulls, keys in column order."""
    payload = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return messages.select("event_id", "message", payload.alias("payload"))


def decode_payloads(payloads: DataFrame, schema: str) -> DataFrame:
    return payloads.select(F.from_json("payload", schema).alias("p")).select("p.*")


def blackout_outbox(events: DataFrame) -> DataFrame:
    """Blackout range messages; an edit takes priority over a deletion."""
    base = of(events, "blackout_range", ["create", "update"]).filter(from_crm())
    edit = changed_any(["name", "date_from", "date_to", "calendar_id"])
    delete = changed_has("state") & F.coalesce(after("state") == "1", F.lit(False))
    action = (F.when((F.col("op") == "create") | ~has_shop_id(), "create")
               .when(edit, "update").when(delete, "delete"))
    return (base.select("event_id", "key", action.alias("action"), shop_id().alias("shop_id"),
                        as_number(after("calendar_id")).alias("calendar_id"),
                        F.try_to_date(F.trim(after("date_from")), "yyyy-MM-dd").alias("date_from"),
                        F.try_to_date(F.trim(after("date_to")), "yyyy-MM-dd").alias("date_to"))
            .filter(F.col("action").isNotNull()))


def price_calendar_outbox(events: DataFrame, zone: str = "+08:00") -> DataFrame:
    """Price calendar messages with the date as a date in the park's zone."""
    base = (of(events, "price_calendar", ["update"])
            .filter(from_crm() & changed_any(["date", "price_list_id", "park_id"])))
    ts = F.trim(after("date")).try_cast("timestamp")
    return base.select("event_id", shop_id().alias("shop_id"),
                       as_number(after("price_list_id")).alias("price_list_id"),
                       as_number(after("park_id")).alias("park_id"),
                       F.to_date(F.from_utc_timestamp(ts, zone)).alias("local_date"))


def subscription_outbox(events: DataFrame) -> DataFrame:
    base = (of(events, "subscription", ["create", "update"])
            .filter(changed_any(["email", "subscribed"])))
    return base.select("event_id", "key", F.lower(F.trim(after("email"))).alias("email"),
                       F.coalesce(after("subscribed") == "true", F.lit(False)).alias("subscribed"))


def route_cases(events: DataFrame) -> DataFrame:
    """Incoming mail to service mailboxes as cases; the first matching rule wins."""
    mails = of(events, "email", ["create"]).filter(after("direction") == "incoming")
    first = mails.groupBy(F.col("key").alias("email_key")).agg(
        F.min_by(F.struct("ts", "after"), "seq").alias("e"))
    recipients = F.coalesce(F.col("e.after")["recipients"], F.lit(""))
    team = kind = prio = F.lit(None)
    for address, t, k, p in reversed(MAILBOX_RULES):
        hit = recipients.contains(address)
        team, kind, prio = (F.when(hit, t).otherwise(team), F.when(hit, k).otherwise(kind),
                            F.when(hit, p).otherwise(prio))
    title = F.coalesce(blank_as_null(F.col("e.after")["subject"]), F.lit(DEFAULT_CASE_TITLE))
    return first.select("email_key", team.cast("string").alias("team"),
                        kind.cast("string").alias("case_type"), prio.cast("int").alias("priority"),
                        title.alias("title"), F.lit(CASE_ORIGIN_EMAIL).alias("origin"),
                        F.col("e.ts").alias("sla_start"),
                        F.lower(F.trim(F.col("e.after")["sender"])).alias("customer_email"))


def case_type_of(image: Column) -> Column:
    """First set flag in priority order, or null."""
    out = F.lit(None).cast("string")
    for field, name in reversed(CASE_TYPE_PRIORITY):
        out = F.when(F.coalesce(image[field] == "true", F.lit(False)), F.lit(name)).otherwise(out)
    return out


def latch_marks(events: DataFrame) -> DataFrame:
    """Per case the events that decide its latch, each with its ``seq`` first; marks of parts of the events can be combined."""
    # Copies of an event change no minimum or maximum, so redeliveries needn't be known.
    cases = of(events, "service_case", ["create", "update"], repeats=True)
    kind, origin = case_type_of(F.col("after")), F.col("after")["origin_code"]
    return combine_marks(cases.select(
        F.col("key").alias("case_key"), F.when(kind.isNotNull(), F.struct("seq", kind.alias("value"))).alias("typed"),
        F.when(origin.isin("1", "2", "3"), F.struct("seq", origin.alias("value"))).alias("settled"), F.struct("seq", origin.alias("value")).alias("last"),
        F.when(F.col("op") == "create", F.struct("seq", F.col("ts").alias("value"))).alias("started")))


def combine_marks(marks: DataFrame) -> DataFrame:
    return marks.groupBy("case_key").agg(*[pick(c).alias(c) for c, pick in (("typed", F.min), ("settled", F.min), ("last", F.max), ("started", F.min))])


def show_latch(marks: DataFrame) -> DataFrame:
    return marks.select("case_key", F.col("typed.value").alias("case_type"), F.trim(F.coalesce("settled.value", "last.value")).try_cast("int").alias("origin"),
                        F.col("started.value").alias("sla_start"))


def latch_case_sla(events: DataFrame) -> DataFrame:
    """Per case: the first type ever set, the origin once it is 1-3 (else the last), start time."""
    return show_latch(latch_marks(events))


def latest_images(events: DataFrame, entity: str) -> DataFrame:
    """The latest event of each key; keys whose latest event is a delete are gone."""
    latest = (of(events, entity, ["create", "update", "delete"])
              .groupBy("key").agg(F.max_by(F.struct("op", "after", "ts"), "seq").alias("l")))
    return latest.filter(F.col("l.op") != "delete").select("key", F.col("l.after").alias("after"))


def case_type_labels(events: DataFrame) -> DataFrame:
    images = latest_images(events, "service_case")
    flags = {f: F.coalesce(F.col("after")[f] == "true", F.lit(False))
             for f in ("enquiry", "complaint", "suggestion", "compliment")}
    return images.select(F.col("key").alias("case_key"), case_type_label(flags).alias("label"))


def knowledge_articles(events: DataFrame, excluded_senders: Sequence[str] = (NO_REPLY_SENDER,)) -> DataFrame:
    """Outgoing mail with a real body from an allowed sender as published articles."""
    mails = of(events, "email", ["create", "update"])
    status = after("status")
    ok = ((after("direction") == "outgoing")
          & blank_as_null(after("body")).isNotNull()
          & ~F.coalesce(F.lower(F.trim(after("sender"))).isin(*excluded_senders), F.lit(False))
          & (((F.col("op") == "create") & ~F.coalesce(status == "Draft", F.lit(False)))
             | ((F.col("op") == "update") & F.coalesce(status == "Sent", F.lit(False)))))
    first = (mails.filter(ok).groupBy(F.col("key").alias("email_key"))
             .agg(F.min_by(F.struct(after("subject").alias("subject"), after("body").alias("body")),
                           "seq").alias("e")))
    title = F.trim(F.col("e.subject"))
    return first.select("email_key", title.alias("title"),
                        F.replace(title, F.lit(" "), F.lit(",")).alias("keywords"),
                        F.col("e.body").alias("body"), F.lit("published").alias("state"))


def check_contacts(events: DataFrame) -> DataFrame:
    """New contacts without email or phone, or with an email of a contact synced with the shop."""
    creates = (of(events, "contact", ["create"])
               .groupBy("key").agg(F.min_by("after", "seq").alias("after")))
    known = (latest_images(events, "contact").filter(has_shop_id())
             .select(clean_email(after("email")).alias("email"), F.col("key").alias("known_key"))
             .filter(F.col("email").isNotNull())
             .groupBy("email").agg(F.min("known_key").alias("lo"), F.max("known_key").alias("hi")))
    cand = creates.select("key", clean_email(after("email")).alias("email"),
                          blank_as_null(after("phone")).alias("phone"))
    joined = cand.join(known, "email", "left")
    in_use = F.col("lo").isNotNull() & ((F.col("lo") != F.col("key")) | (F.col("hi") != F.col("key")))
    reason = (F.when(F.col("email").isNull() & F.col("phone").isNull(), "email or phone required")
               .when(in_use, "email in use"))
    return joined.select("key", reason.alias("reason")).filter(F.col("reason").isNotNull())


def check_date_ranges(events: DataFrame, as_of) -> DataFrame:
    """Blackout ranges that start or end in the past, or end before they start."""
    images = latest_images(events, "blackout_range")
    start = F.try_to_date(F.trim(after("date_from")), "yyyy-MM-dd")
    end = F.try_to_date(F.trim(after("date_to")), "yyyy-MM-dd")
    day = F.lit(as_of)
    reason = (F.when(start.isNull() | end.isNull(), "invalid date")
               .when(start < day, "start in the past")
               .when(end < day, "end in the past")
               .when(end < start, "end before start"))
    return images.select("key", reason.alias("reason")).filter(F.col("reason").isNotNull())
