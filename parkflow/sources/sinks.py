"""File sinks: per-report CSV files and size-bounded message batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_HEADER = "Type,Add-ons,Full Name,Email,Phone,Visit Date,Order Date,Country,Tickets,OrderNo"
#: Quotes are doubled and spaces kept, as any CSV reader expects.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
TOTAL_LABELS = (("adults", "Total Adults - "), ("children", "Total Child - "), ("seniors", "Total Senior - "))


def report_files(rows: DataFrame, slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of one CSV report per (offering, run date) slot, and a summary per file.

    ``rows`` are manifest rows; ``slots`` lists every (offering, run_date) that gets
    a file, so a slot without bookings still gets one. Returns ``(lines, files)``:
    lines are ``(offering, run_date, line_no, text)``.
    """
    totals = rows.groupBy("offering", "run_date").agg(
        F.count("*").alias("row_count"),
        *[F.sum(c).cast("bigint").alias(f"total_{c}") for c, _ in TOTAL_LABELS])
    files = (slots.join(totals, ["offering", "run_date"], "left").select(
        "offering", "run_date",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        *[F.coalesce(f"total_{c}", F.lit(0)).cast("bigint").alias(f"total_{c}") for c, _ in TOTAL_LABELS])
        .withColumn("empty", F.col("row_count") == 0))

    header = files.select("offering", "run_date", F.lit(0).cast("bigint").alias("line_no"),
                          F.lit(REPORT_HEADER).alias("text"))
    fields = F.struct(
        F.col("offering").alias("type"), "add_ons", "full_name", "email", "phone",
        F.date_format("visit_date", "yyyy-MM-dd").alias("visit_date"),
        F.date_format("order_date", "yyyy-MM-dd").alias("order_date"),
        F.col("country_id").cast("string").alias("country"), "tickets",
        F.col("order_id").cast("string").alias("order_no"))
    data = rows.select("offering", "run_date", F.col("order_id").cast("bigint").alias("line_no"),
                       F.to_csv(fields, CSV_OPTIONS).alias("text"))
    trailer_items = F.array(
        *[F.when(F.col(f"total_{c}") != 0, F.concat(F.lit(label), F.col(f"total_{c}").cast("string")))
          for c, label in TOTAL_LABELS])
    empty_items = F.array(F.lit(""), F.concat(F.lit("No "), F.col("offering"), F.lit(" booked today.")))
    trailer = (files.select("offering", "run_date",
                            F.when(F.col("empty"), empty_items)
                             .when(F.size(F.array_compact(trailer_items)) > 0, F.array(F.array_join(trailer_items, ",")))
                             .otherwise(F.array().cast("array<string>")).alias("items"))
               .select("offering", "run_date", F.posexplode("items").alias("pos", "text"))
               .select("offering", "run_date",
                       (F.lit(1 << 62) + F.col("pos")).cast("bigint").alias("line_no"), "text"))
    lines = header.unionByName(data).unionByName(trailer)
    return lines, files


def write_report_files(lines: DataFrame, path: str) -> None:
    """Write one text file per (run date, offering) under ``path/run_date=.../offering=...``.

    Each report's lines are sent to one task and sorted there, so each report is
    one file; reports are spread over tasks by their key.
    """
    (lines.repartition("run_date", "offering")
     .sortWithinPartitions("run_date", "offering", "line_no")
     .select("run_date", "offering", "text")
     .write.mode("errorifexists").partitionBy("run_date", "offering").text(path))


def read_report_rows(spark: SparkSession, path: str) -> DataFrame:
    """Data rows of written reports, parsed back from CSV."""
    schema = ("type string, add_ons string, full_name string, email string, phone string, "
              "visit_date string, order_date string, country string, tickets string, order_no string")
    text = spark.read.text(path)
    data = text.filter(F.col("value").rlike(r"[0-9]$") & ~F.col("value").startswith("Total ")
                       & (F.col("value") != REPORT_HEADER))
    return data.select("run_date", "offering", F.from_csv("value", schema, CSV_OPTIONS).alias("r")).select(
        "run_date", "offering", "r.*")


def export_batches(df: DataFrame, path: str, size: int) -> DataFrame:
    """Write ``df`` as JSON-lines files of at most ``size`` rows (nulls kept); one row per file."""
    (df.write.mode("errorifexists").option("maxRecordsPerFile", size)
     .option("ignoreNullFields", "false").json(path))
    spark = df.sparkSession
    written = spark.read.schema(df.schema).json(path)
    return (written.groupBy(F.col("_metadata.file_name").alias("file"))
            .agg(F.count("*").alias("rows")))
