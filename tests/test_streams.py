"""Streaming jobs: restarts neither lose nor repeat output, and the final
result equals the batch rule over the same rows. Files land one at a time in
a landing folder, the way new files arrive in production. All rows are made up."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seqalert.operators.records import distinct_records
from seqalert.plans import sequences
from seqalert.streaming import landing
from seqalert.streaming import sequences as sequence_streams

from conftest import rows_of
from test_sequence_cases import STANDARD_ROWS

RECORDS = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                     ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
                     ("key", pa.binary()), ("value", pa.binary())])
LINES = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
LOG_LINES = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("value", pa.string())])
CODON_ROWS = pa.schema([("table_name", pa.string()), ("line_no", pa.int32()), ("value", pa.string())])

T0 = datetime(2026, 1, 5, 9, 0, 0, tzinfo=timezone.utc)


def land(data_dir: str, table: str, name: str, rows: list[tuple], schema: pa.Schema) -> None:
    folder = os.path.join(data_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    pq.write_table(pa.table({f.name: list(c) for f, c in zip(schema, cols)}, schema=schema),
                   os.path.join(folder, f"{name}.parquet"))


def syslog_rec(offset, sev, minute=0, topic="syslog.core"):
    ts = T0 + timedelta(minutes=minute)
    text = f"{sev},3,Jan 05 09:{minute % 60:02d}:00,host{offset % 3},app:,message {offset}, with comma"
    return (topic, 0, offset, ts, 0, None, text.encode())


def _seq(file_name, *lines):
    return [(file_name, i, line) for i, line in enumerate(lines, start=1)]


def test_report_stream_equals_batch_report(spark, tmp_path):
    data = str(tmp_path / "data")
    work = str(tmp_path / "work")
    land(data, "codon_table_rows", "t", STANDARD_ROWS, CODON_ROWS)
    land(data, "seq_lines", "a", _seq("a.fa", ">a", "ATGAAACCC", "GTTGTT"), LINES)
    sequence_streams.amino_acid_report_stream(spark, data, work_dir=work)
    land(data, "seq_lines", "b", _seq("b.fa", "ATGATG", "TTTAAAG"), LINES)
    got = sequence_streams.amino_acid_report_stream(spark, data, work_dir=work)
    assert rows_of(got) == rows_of(sequences.amino_acid_report_frame(spark, data))


def test_per_file_counts_replace_relanded_file(spark, tmp_path):
    data = str(tmp_path / "data")
    work = str(tmp_path / "work")
    land(data, "codon_table_rows", "t", STANDARD_ROWS, CODON_ROWS)
    land(data, "seq_lines", "a", _seq("a.fa", "ATGATG") + _seq("b.fa", "AAA"), LINES)
    sequence_streams.per_file_counts_upsert(spark, data, work_dir=work)
    land(data, "seq_lines", "a2", _seq("a.fa", "TTT"), LINES)
    got = {(r.file_name, r.amino_acid): (r.frame1, r.frame2, r.frame3)
           for r in sequence_streams.per_file_counts_upsert(spark, data, work_dir=work).collect()}
    assert got == {("a.fa", "Phenylalanine"): (1, 0, 0), ("b.fa", "Lysine"): (1, 0, 0)}


def test_log_file_landing_skips_files_shipped_twice(spark, tmp_path):
    data = str(tmp_path / "data")
    work = str(tmp_path / "work")
    f1 = [("c-00/web1/messages-20260105-0000.log", i, v)
          for i, v in enumerate(["3,1,Jan 05 09:00:00,web1,app:,a\r", "", "<13>raw"], start=1)]
    land(data, "log_file_lines", "a", f1 + f1, LOG_LINES)
    landing.log_file_lines_ingest(spark, data, work_dir=work)
    land(data, "log_file_lines", "b", f1, LOG_LINES)
    table = landing.log_file_lines_ingest(spark, data, work_dir=work)
    assert table.count() == 3
    first = table.where("line_no = 1").first()
    assert (first.host, first.line, first.severity) == ("web1", "3,1,Jan 05 09:00:00,web1,app:,a", 3)
