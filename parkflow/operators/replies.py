"""Shop replies to outbound messages: stored on CRM rows and logged per exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longest reply text a CRM row keeps.
REPLY_LIMIT = 4000

REPLY_SCHEMA = "id bigint, account_number string, message string"


def apply_responses(target: DataFrame, responses: DataFrame) -> DataFrame:
    """CRM rows (``key, shop_id, account_number``) updated from shop replies.

    ``responses``: ``key, ok, body`` (the reply as JSON text), at most one per key.
    Every reply is stored in ``reply`` cut to 4000 characters. A successful reply
    sets the shop id it returns and the account number only where the row has
    none. ``outcome`` is ``updated``, ``failed`` (an error reply), ``kept`` (no
    reply) or ``rejected`` (a reply for a key not in ``target``, never added).
    """
    parsed = responses.select("key", F.col("ok").alias("_ok"), F.col("body").alias("_body"),
                              F.from_json("body", REPLY_SCHEMA).alias("_r"))
    joined = target.join(parsed, "key", "left")
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    replied = F.col("_ok").isNotNull()
    account = F.nullif(F.trim("account_number"), F.lit(""))
    rows = joined.select(
        "key",
        F.when(ok, F.coalesce(F.col("_r.id"), F.col("shop_id"))).otherwise(F.col("shop_id")).alias("shop_id"),
        F.when(ok, F.coalesce(account, F.nullif(F.trim(F.col("_r.account_number")), F.lit(""))))
         .otherwise(F.col("account_number")).alias("account_number"),
        F.substring("_body", 1, REPLY_LIMIT).alias("reply"),
        F.when(ok, F.lit("updated")).when(replied, F.lit("failed")).otherwise(F.lit("kept")).alias("outcome"))
    unknown = parsed.join(target.select("key"), "key", "left_anti").select(
        "key", F.lit(None).cast("bigint").alias("shop_id"), F.lit(None).cast("string").alias("account_number"),
        F.substring("_body", 1, REPLY_LIMIT).alias("reply"), F.lit("rejected").alias("outcome"))
    return rows.unionByName(unknown)


def exchange_log(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One log row per outbound request, with its response and typed result.

    ``requests``: ``request_id, api, payload, started_on``; ``responses``:
    ``request_id, ok, body, ended_on``. ``type`` is ``information`` for a
    successful reply and ``exception`` otherwise; a request without a reply is an
    exception ``no response`` with no end time.
    """
    joined = requests.join(responses, "request_id", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    exception = (F.when(F.col("ok").isNull(), F.lit("no response"))
                 .when(~ok, F.coalesce(F.col("body"), F.lit(""))))
    return joined.select(
        "request_id", F.when(ok, F.lit("information")).otherwise(F.lit("exception")).alias("type"),
        "api", F.col("payload").alias("request"), F.when(ok, F.col("body")).alias("response"),
        exception.alias("exception"), F.col("started_on").alias("start"), F.col("ended_on").alias("end"),
        ((F.unix_micros("ended_on") - F.unix_micros("started_on")) / 1000).alias("elapsed_ms"))
