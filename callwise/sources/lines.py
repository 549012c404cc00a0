"""Parsing of raw call-record export lines.

A landed export is a set of text lines ``(file_name, line_no, value)``.  Line 1
of every file is its header; every line of the same file equal to it is a
header too (exports repeat it).  Fields are split at every ';' (quotes do not
protect separators), mapped by position to the contract columns, trimmed of
spaces and stripped of double quotes.  Integer fields keep the integer part of
a plain decimal, truncated toward zero, within 32-bit range.

Headers are found with a join to the per-file line 1 rather than a window per
file, so one very large file never has to fit in one task; the header table
has one row per file and is broadcast by adaptive execution when small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from callwise import schema
from callwise.functions.columns import clean_field, strip_one_cr, to_int_truncated
from callwise.operators.contract import Contract, in_domain, in_range

FIELDS = schema.CONTRACT_COLUMNS


def with_header_flag(lines: DataFrame) -> DataFrame:
    """Adds ``text`` (value without one trailing CR) and ``is_header``."""
    text = lines.withColumn("text", strip_one_cr(F.col("value")))
    headers = text.filter(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hfile"), F.col("text").alias("_header"))
    j = text.join(headers, text["file_name"] == headers["_hfile"], "left")
    return j.withColumn("is_header", F.coalesce(F.col("text") == F.col("_header"), F.lit(False))) \
        .drop("_hfile", "_header")


def raw_fields(text: Column) -> Column:
    return F.split(text, ";", -1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with ``fields`` (array of raw pieces) and ``field_count``."""
    return with_fields(with_header_flag(lines).filter(~F.col("is_header")))


def with_fields(body: DataFrame) -> DataFrame:
    """Adds ``fields`` and ``field_count`` to lines already free of headers."""
    if "text" not in body.columns:
        body = body.withColumn("text", strip_one_cr(F.col("value")))
    return body.withColumn("fields", raw_fields(F.col("text"))) \
        .withColumn("field_count", F.size("fields").cast("int"))


def typed_body(body: DataFrame) -> DataFrame:
    """Typed call records of header-free lines, rows with null age or y dropped."""
    split = with_fields(body)
    parsed = split.select("file_name", "line_no", "field_count",
                          *[clean_field(raw_field(i)).alias(c) for i, c in enumerate(FIELDS)])
    return drop_unusable(type_fields(parsed))


def raw_field(i: int) -> Column:
    """The i-th (0-based) raw piece, null when the line is shorter."""
    return F.get(F.col("fields"), i)


def parse_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, field_count and the 17 cleaned text fields."""
    body = split_lines(lines)
    return body.select("file_name", "line_no", "field_count",
                       *[clean_field(raw_field(i)).alias(c) for i, c in enumerate(FIELDS)])


def type_fields(parsed: DataFrame) -> DataFrame:
    """Integer columns cast under the ingest rule; string columns unchanged."""
    return parsed.select(
        "file_name", "line_no",
        *[(to_int_truncated(F.col(f"`{c}`")) if c in schema.INTEGER_FEATURES else F.col(f"`{c}`")).alias(c)
          for c in FIELDS])


def typed_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of every non-header line, before dropping null age or y."""
    return type_fields(parse_lines(lines))


def drop_unusable(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("age").isNotNull() & F.col(schema.TARGET).isNotNull())


def ingest_counts(lines: DataFrame) -> DataFrame:
    """One audit row: lines read, header lines, parsed rows, rows with null age
    or y, dropped and kept rows."""
    flagged = with_header_flag(lines)
    fields = raw_fields(F.col("text"))
    age = to_int_truncated(clean_field(F.get(fields, 0)))
    y_missing = F.size(fields) < len(FIELDS)
    body = ~F.col("is_header")
    agg = flagged.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("is_header")).alias("header_lines"),
        F.count_if(body & age.isNull()).alias("null_age_rows"),
        F.count_if(body & y_missing).alias("null_y_rows"),
        F.count_if(body & (age.isNull() | y_missing)).alias("dropped_rows"))
    parsed = F.col("lines_read") - F.col("header_lines")
    return agg.select("lines_read", "header_lines", parsed.alias("parsed_rows"), "null_age_rows",
                      "null_y_rows", "dropped_rows", (parsed - F.col("dropped_rows")).alias("kept_rows"))


def number_cast_failures(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, column_name, raw_text) for integer fields that are
    present and non-empty after cleaning but do not cast."""
    body = split_lines(lines)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), raw_field(FIELDS.index(c)).alias("raw_text"))
        for c in schema.INTEGER_FEATURES])
    long = body.select("file_name", "line_no", F.inline(entries))
    cleaned = clean_field(F.col("raw_text"))
    return long.filter(F.col("raw_text").isNotNull() & (cleaned != "")
                       & to_int_truncated(cleaned).isNull())


def quarantine_reasons(contract: Contract) -> Column:
    """Sorted distinct reasons a parsed line cannot become a clean call record
    (empty when it can): field_count, bad_number, null_field, out_of_range,
    off_domain.  Expects the cleaned text fields and ``<column>__int`` casts."""
    reasons = [F.when(F.col("field_count") != len(FIELDS), F.lit("field_count"))]
    for c in FIELDS:
        v = F.col(f"`{c}`")
        missing = F.col(f"`{c}__int`").isNull() if c in schema.INTEGER_FEATURES else v.isNull() | (v == "")
        reasons.append(F.when(missing, F.lit("null_field")))
        rule = contract.rule(c) if c in contract.names else None
        if c in schema.INTEGER_FEATURES:
            n = F.col(f"`{c}__int`")
            reasons.append(F.when(v.isNotNull() & (v != "") & n.isNull(), F.lit("bad_number")))
            if rule is not None:
                reasons.append(F.when(n.isNotNull() & ~in_range(rule, n), F.lit("out_of_range")))
        elif rule is not None and rule.allowed_values is not None:
            reasons.append(F.when(v.isNotNull() & ~in_domain(rule, v), F.lit("off_domain")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons))))


def quarantine_lines(lines: DataFrame, contract: Contract, seen: Observation | None = None) -> DataFrame:
    """Non-header lines with every reason they fail; ``reasons`` is empty for
    lines that become clean call records.

    The result is observed (lines checked), which also keeps a later filter on
    ``reasons`` from being pushed into the parsing projection, where it would
    repeat every field's cleaning and cast inside one oversized predicate.
    """
    body = split_lines(lines).select(
        "file_name", "line_no", "value", "field_count",
        *[clean_field(raw_field(i)).alias(c) for i, c in enumerate(FIELDS)])
    body = body.select("*", *[to_int_truncated(F.col(f"`{c}`")).alias(f"{c}__int")
                              for c in schema.INTEGER_FEATURES])
    checked = body.select("file_name", "line_no", "value", quarantine_reasons(contract).alias("reasons"))
    return checked.observe(seen or Observation(), F.count(F.lit(1)).alias("lines_checked"))
