"""Product sets of saved report views.

A saved view is a named query in XML. Its first condition on ``productid`` lists
the view's products as braced GUIDs in the element text (or in a ``value``
attribute). The view name is the offering a report covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Opening tag of a condition on the product id.
_PRODUCT_CONDITION = r"""<condition\b[^>]*\battribute\s*=\s*["']productid["'][^>]*>"""

_WELL_FORMED_SCHEMA = "_probe string, _corrupt_record string"


def product_condition_ids(xml) -> F.Column:
    """GUID texts of the first ``productid`` condition, in order.

    Braces are removed and each ``}`` ends an id, so text after the last closing
    brace is not an id. The element text is used, else the ``value`` attribute.
    """
    tag = F.regexp_extract(xml, _PRODUCT_CONDITION, 0)
    rest = F.substring(xml, F.instr(xml, tag) + F.length(tag), 1 << 30)
    inner = F.when(~tag.endswith("/>"), F.regexp_extract(rest, r"(?s)^(.*?)</condition>", 1))
    text = F.regexp_replace(F.coalesce(inner, F.lit("")), "<[^>]*>", "")
    value = F.regexp_extract(tag, r"""\bvalue\s*=\s*["']([^"']*)["']""", 1)
    ids_text = F.when(text == "", value).otherwise(text)
    parts = F.split(F.replace(ids_text, F.lit("{"), F.lit("")), "}")
    return F.when(tag != "", F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))))


def view_product_sets(views: DataFrame, products: DataFrame) -> DataFrame:
    """``(offering, product_guid, product_id)`` pairs of saved views.

    ``views``: ``id, name, query_xml``; ``products``: ``product_guid, product_id``.
    Views with malformed XML or no product condition are skipped; when names
    repeat, the view with the least id counts. GUIDs match products trimmed and
    case-insensitively; ``product_id`` is null for a GUID naming no product.
    """
    doc = F.from_xml("query_xml", _WELL_FORMED_SCHEMA,
                     {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    checked = views.filter(F.col("query_xml").isNotNull()).select(
        "id", "name", "query_xml", doc["_corrupt_record"].isNull().alias("_ok"))
    readable = checked.filter("_ok").select("id", "name", product_condition_ids(F.col("query_xml")).alias("ids"))
    first = (readable.filter(F.col("ids").isNotNull())
             .groupBy("name").agg(F.min_by("ids", "id").alias("ids")))
    pairs = first.select(F.col("name").alias("offering"), F.posexplode("ids").alias("position", "product_guid"))
    known = products.select(F.lower(F.trim("product_guid")).alias("_guid"), "product_id")
    return (pairs.join(known, F.lower(F.trim("product_guid")) == F.col("_guid"), "left")
            .select("offering", "position", "product_guid", "product_id"))
