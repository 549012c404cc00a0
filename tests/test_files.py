"""Landed files: exact line numbers across file splits, CSV round trip."""

import os

from callwise import schema
from callwise.plans import ingest
from callwise.session import read_table
from callwise.sources.lines import ingest_counts


LINE = '{age};"admin.";"single";"primary";"no";5;"no";"no";"cellular";3;"may";60;1;-1;0;"unknown";"{y}"'


def test_landed_text_files_become_the_current_table(spark, tmp_path):
    # made-up export files for the test: the second ends its lines with CR LF
    header = ";".join(f'"{c}"' for c in schema.CONTRACT_COLUMNS)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join([header, LINE.format(age=30, y="no"), LINE.format(age="", y="no"), header]))
    (tmp_path / "in" / "b.csv").write_bytes("\r\n".join([header, LINE.format(age="41.7", y="yes")]).encode())
    ingest.ingest_text_files(spark, str(tmp_path / "in"), str(tmp_path))
    got = ingest.current_ingested(spark, str(tmp_path)).collect()
    assert sorted((r.line_no, r.age, r.duration, r.y) for r in got) == [(2, 30, 60, "no"), (2, 41, 60, "yes")]


def test_lines_that_pass_quarantine_are_ingested(spark, data_root, tmp_path):
    # made-up export lines for the test; the contract is that of the test tables
    lines = [(1, "header"), (2, LINE.format(age=30, y="no")), (3, LINE.format(age="x", y="no")), (4, "header"),
             (5, LINE.format(age=31, y="maybe"))]
    spark.createDataFrame([("f", n, v) for n, v in lines], "file_name string, line_no bigint, value string") \
        .write.parquet(str(tmp_path / "contact_lines.parquet"))
    read_table(spark, f"{data_root}/sf0.001", "contract_columns").write.parquet(str(tmp_path / "contract_columns.parquet"))
    held = ingest.quarantine_contact_lines(spark, str(tmp_path))
    assert {r.line_no: r.reasons for r in held.collect()} == {3: ["bad_number", "null_field"], 5: ["off_domain"]}
    assert [r.line_no for r in ingest.current_ingested(spark, str(tmp_path)).collect()] == [2]
