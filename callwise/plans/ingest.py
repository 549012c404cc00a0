"""Jobs that turn landed export lines into the typed call table.

``ingest_contact_files`` writes the typed table to a new Parquet folder per
run (superseding the previous copy, which is kept) and records an audit row (lines read, headers removed, rows
dropped, null counts before dropping, and the written table's shape) gathered
with ``observe`` during the same write, so the lines are read once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callwise import schema
from callwise.sources import lines as raw
from callwise.sources.files import read_text_lines
from callwise.session import complete_runs, read_table, run_path, state_path
from callwise.sources.tables import load_contract

TYPED_COLUMNS = ["file_name", "line_no"] + schema.CONTRACT_COLUMNS


def contact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_lines")


def parse_contact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-header line split into the 17 cleaned text fields."""
    return raw.parse_lines(contact_lines(spark, data_dir))


def number_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer fields present in a line that cannot become 32-bit integers."""
    return raw.number_cast_failures(contact_lines(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row of what ingest reads, removes and keeps."""
    return raw.ingest_counts(contact_lines(spark, data_dir))


def quarantine_contact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot become clean call records, with every reason.  All lines
    are checked once and stored apart by the outcome; the others are ingested and
    become the current call table."""
    checked = raw.quarantine_lines(contact_lines(spark, data_dir), load_contract(spark, data_dir)) \
        .withColumn("accepted", F.size("reasons") == 0)
    out = run_path(spark, data_dir, "quarantine", "contact_lines")
    checked.write.mode("errorifexists").partitionBy("accepted").parquet(out)
    stored = spark.read.schema(checked.schema).parquet(out)
    publish_ingest(spark, stored.filter("accepted").select("file_name", "line_no", "value"), data_dir)
    return stored.filter("NOT accepted").drop("accepted")


def ingest_lines(spark: SparkSession, lines: DataFrame, out: str) -> tuple[DataFrame, dict]:
    """Writes the typed table of ``lines`` to the new folder ``out`` and returns
    it with the audit."""
    flagged = raw.with_header_flag(lines)
    seen = Observation("lines")
    flagged = flagged.observe(seen, F.count(F.lit(1)).alias("lines_read"),
                              F.count_if(F.col("is_header")).alias("header_lines"))
    body = flagged.filter(~F.col("is_header")).withColumn("fields", raw.raw_fields(F.col("text"))) \
        .withColumn("field_count", F.size("fields").cast("int"))
    typed = raw.type_fields(body.select(
        "file_name", "line_no", "field_count",
        *[raw.clean_field(raw.raw_field(i)).alias(c) for i, c in enumerate(schema.CONTRACT_COLUMNS)]))
    before = Observation("parsed")
    typed = typed.observe(before, F.count(F.lit(1)).alias("parsed_rows"),
                          *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in schema.CONTRACT_COLUMNS])
    kept = raw.drop_unusable(typed)
    kept.write.mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    parsed = before.get
    audit = {
        "lines_read": seen.get["lines_read"],
        "header_lines": seen.get["header_lines"],
        "parsed_rows": parsed["parsed_rows"],
        "null_counts_before_drop": {c: parsed[c] for c in schema.CONTRACT_COLUMNS},
    }
    return written, audit


def publish_ingest(spark: SparkSession, lines: DataFrame, data_dir: str) -> DataFrame:
    """Ingests ``lines`` as the current call table of ``data_dir``, next to an
    audit record; returns the written table."""
    run = run_path(spark, data_dir, "ingested")
    written, audit = ingest_lines(spark, lines, f"{run}/contacts")
    shape = written.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    audit["rows_written"] = shape
    audit["rows_dropped"] = audit["parsed_rows"] - shape
    audit["column_count"] = len(written.columns)
    audit["column_types"] = {f.name: f.dataType.simpleString() for f in written.schema.fields}
    spark.createDataFrame([(json.dumps(audit),)], "audit string").coalesce(1).write.mode("errorifexists") \
        .text(f"{run}/audit")
    return written


def ingest_contact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 17-column call table from the landed export lines, written to
    Parquet with an audit record; returns the written table."""
    return publish_ingest(spark, contact_lines(spark, data_dir), data_dir)


def ingest_text_files(spark: SparkSession, files: str, data_dir: str) -> DataFrame:
    """The same from export files that landed as text in the folder ``files``."""
    return publish_ingest(spark, read_text_lines(spark, files), data_dir)


def current_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call table of the newest finished ingest, which replaces earlier ones."""
    return spark.read.parquet(complete_runs(spark, state_path(spark, data_dir, "ingested"), "contacts")[-1])


def merge_contact_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts every load of contacts into a table keyed by contact_id, keeping
    per id the load with the greatest loaded_ts; returns the stored table."""
    from callwise.operators.merge import upsert_latest
    target = state_path(spark, data_dir, "merged", "contacts")
    return upsert_latest(spark, read_table(spark, data_dir, "contacts"), target,
                         schema.CONTACT_ID, schema.LOADED_TS)

