"""Staff directory snapshots merged into the CRM's staff table.

The directory is exported whole. A snapshot row is matched to the staff table by
GUID; new and changed rows are marked not yet synced, and those are the rows to
load. Staff missing from the snapshot are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions.columns import blank_as_null
from parkflow.operators.conform import contact_state

# Directory account flag bit that marks a disabled account.
ACCOUNT_DISABLED_BIT = 0x2

STAFF_FIELDS = ("first_name", "last_name", "login", "active", "state", "status")


def conform_staff(snapshot: DataFrame) -> DataFrame:
    """Directory rows (``guid, first_name, last_name, login, flags``) as staff fields.

    Active when the disabled bit of the flags is clear (no flags: active); state
    and status are (0, 1) when active, else (1, 2). GUIDs are compared lower-case;
    a GUID listed twice keeps its least row, so the result does not depend on order.
    """
    active = (F.coalesce(F.col("flags"), F.lit(0)).bitwiseAND(ACCOUNT_DISABLED_BIT) == 0)
    rows = snapshot.select(
        F.lower(F.trim("guid")).alias("guid"), blank_as_null("first_name").alias("first_name"),
        blank_as_null("last_name").alias("last_name"), F.lower(F.trim("login")).alias("login"),
        active.alias("active")).filter(F.col("guid").isNotNull() & (F.col("guid") != ""))
    state, status = contact_state("active", "_never")
    rows = rows.withColumn("_never", F.lit(False)).select(
        "guid", "first_name", "last_name", "login", "active", state.alias("state"), status.alias("status"))
    return rows.groupBy("guid").agg(F.min(F.struct(*STAFF_FIELDS)).alias("s")).select("guid", "s.*")


def merge_staff_snapshot(snapshot: DataFrame, staff: DataFrame) -> DataFrame:
    """The staff table after merging ``snapshot``, with ``action`` and ``load`` per row.

    ``staff`` has ``guid``, the staff fields and ``synced``. ``action`` is
    ``insert`` (new GUID), ``update`` (a field differs, nulls compared as values),
    ``unchanged`` or ``absent`` (not in the snapshot). ``load`` marks rows not
    yet synced: inserted and updated rows, and earlier rows still unsynced.
    """
    snap = conform_staff(snapshot).select("guid", *[F.col(c).alias(f"_n_{c}") for c in STAFF_FIELDS],
                                          F.lit(True).alias("_in_snap"))
    old = staff.select(F.lower(F.trim("guid")).alias("guid"), *[F.col(c).alias(f"_o_{c}") for c in STAFF_FIELDS],
                       F.col("synced").alias("_o_synced"), F.lit(True).alias("_in_staff"))
    joined = snap.join(old, "guid", "full_outer")
    in_snap, in_staff = F.coalesce("_in_snap", F.lit(False)), F.coalesce("_in_staff", F.lit(False))
    differs = F.lit(False)
    for c in STAFF_FIELDS:
        differs = differs | ~F.col(f"_n_{c}").eqNullSafe(F.col(f"_o_{c}"))
    action = (F.when(in_snap & ~in_staff, F.lit("insert")).when(~in_snap, F.lit("absent"))
              .when(differs, F.lit("update")).otherwise(F.lit("unchanged")))
    synced = F.when(action.isin("insert", "update"), F.lit(False)).otherwise(F.coalesce("_o_synced", F.lit(False)))
    fields = [F.when(in_snap, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c) for c in STAFF_FIELDS]
    return joined.select("guid", *fields, action.alias("action"), synced.alias("synced"), (~synced).alias("load"))
