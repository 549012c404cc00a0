"""Continuous ingest of landed export lines into the typed call table.

Lines may arrive in any order and batching.  A file's header is its line 1,
and every line of the file equal to it must be dropped even when it arrives
before line 1, so lines wait in a list state until their file's header is
known.  New lines are appended to that list and released from it batch by batch:
no task holds all of a file's lines, however late the header comes.

A file's lines are spread over ``buckets`` groups by a hash of the line number,
and line 1 is copied into every group, so one large file is handled by many
tasks and each group still learns the header.  The typed rows are appended to a
Parquet file sink whose checkpoint makes every line land exactly once across
stops and restarts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from callwise.functions.columns import strip_one_cr
from callwise.sources.lines import typed_body
from callwise.streaming.append import append_stream

LINE_SCHEMA = "file_name string, line_no long, value string"
BODY_SCHEMA = "file_name string, line_no long, text string"
BUCKETS = 16
# Waiting lines released at a time.
RELEASED_LINES = 10_000


class HeaderFilter(StatefulProcessor):
    """Passes on a group's lines that differ from its file's line 1."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.header = handle.getValueState("header", "text string")
        self.waiting = handle.getListState("waiting", "line_no long, text string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        header = self.header.get()[0] if self.header.exists() else None
        for lines in rows:
            first = lines.loc[lines["line_no"] == 1, "text"]
            if header is None and len(first):
                header = first.iloc[0]
                self.header.update((header,))
                for part in batched(self.waiting.get(), RELEASED_LINES):
                    yield self._body(key, pd.DataFrame(part, columns=["line_no", "text"]), header)
                self.waiting.clear()
            if header is None:
                self.waiting.appendList(list(zip(lines["line_no"].tolist(), lines["text"].tolist())))
            else:
                yield self._body(key, lines, header)

    @staticmethod
    def _body(key, lines: pd.DataFrame, header: str) -> pd.DataFrame:
        kept = lines.loc[lines["text"] != header, ["line_no", "text"]]
        return kept.assign(file_name=key[0])[["file_name", "line_no", "text"]]

    def close(self) -> None:
        pass


def header_free(lines: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Streaming lines, without their carriage return, that are no header.

    Each line goes to bucket hash(line_no) mod ``buckets`` of its file; line
    1 goes to all of them.  Line 1 is always a header, so its copies are
    dropped like any other header line.
    """
    spread = lines.select(
        "file_name", "line_no", strip_one_cr(F.col("value")).alias("text"),
        F.explode(F.when(F.col("line_no") == 1, F.sequence(F.lit(0), F.lit(buckets - 1)))
                  .otherwise(F.array(F.pmod(F.xxhash64(F.col("line_no")), F.lit(buckets)).cast("int"))))
        .alias("bucket"))
    return spread.groupBy("file_name", "bucket").transformWithStateInPandas(
        HeaderFilter(), BODY_SCHEMA, "append", "none")


def run_ingest_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Starts (and with ``available_now`` runs to completion) the ingest of the
    streaming ``lines`` (file_name, line_no, value) into the table at ``out``."""
    return append_stream(typed_body(header_free(lines)), out, checkpoint, available_now)
