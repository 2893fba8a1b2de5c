"""Tests for reading and writing CSV files. All files, including malformed ones, are synthetic."""

import csv
import gzip
import io
import random

import pytest
from hypothesis import strategies as st
from sideline.plans.files import load_csv_as_written, open_dataset
from sideline.sources.deliveries import extract_file_id, unpack_deliveries
from tests.support import assert_rows


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


edge_case_text = st.none() | st.text(alphabet=' ,"\\\n\r\t#\0aNé😀', max_size=6)


def test_unpack_deliveries_preserves_file_contents(spark, table, tmp_path):
    archive_df = table(
        "file_id bigint, dataset string, body string",
        (-1, "a", 'x\r\n"é"'),
        (2, "a", None),
        (3, "b", "y"),
    )
    output_dir = unpack_deliveries(archive_df, "a", str(tmp_path / "new files"))
    text_df = spark.read.text(output_dir, wholetext=True)
    files_df = text_df.select(extract_file_id("_metadata.file_path"), "value")
    assert_rows(files_df, [(-1, 'x\r\n"é"\n'), (2, "\n")])
