"""parkflow: change-data sync, reconciliation and visitor reporting on Spark DataFrames.

The library keeps a web shop and a CRM in step: it reads the shop's change log,
conforms rows to CRM fields, merges them as patches, reconciles link tables and
code lists, builds the daily and weekly visitor manifests, flattens the CRM audit
trail and turns CRM row changes into outbound messages and service cases.

Layout:
    functions/  Column expressions (codes, ids, dates, text rules).
    sources/    Table schemas, readers, scans and sinks.
    operators/  DataFrame -> DataFrame building blocks.
    plans/      Jobs over a folder of tables, returning result DataFrames.
    streaming/  Structured Streaming versions of the event-driven jobs.
"""

__version__ = "0.1.0"
