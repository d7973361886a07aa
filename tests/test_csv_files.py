"""Tests for CSV ingestion: lossless round trips and deliberately malformed lines."""

import gzip
import random

from smeltery.plans.retail import bronze
from smeltery.plans.retail.lakehouse import Lakehouse
from tests.support import assert_same_rows, settings


def ingest(spark, tmp_path, files: dict[str, bytes]) -> Lakehouse:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (landing_dir / name).write_bytes(content)
    lake = Lakehouse.at(spark, str(tmp_path / "lake"), namespace=None)
    bronze.ingest(str(landing_dir), lake)
    return lake


def test_arbitrary_values_round_trip_across_file_splits(spark, tmp_path):
    rng = random.Random(5)
    alphabet = "ab ,\"\\\t\r#\0'é雑😀\ufeff\u2028"
    values = [None, "", "NULL", '"' * 30_000]
    values += ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(2000)]
    records = [rng.choices(values, k=7) for _ in range(1500)] + [[None] * 7, [""] * 7]

    def format_field(value):
        if value is None:
            return ""
        needs_quotes = not value or "," in value or '"' in value
        return (
            '"' + value.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.3
            else value
        )

    csv_text = "\r\n".join(
        [
            bronze.HEADER,
            *(",".join(map(format_field, record)) for record in records),
            "",
        ]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        lake = ingest(spark, tmp_path, {"any.csv": csv_text.encode()})
    assert_same_rows(lake.rejected_lines.read(), [])
    assert_same_rows(lake.bronze.read(), [("any.csv", *record) for record in records])


def test_malformed_lines_are_quarantined_with_source_file_name(spark, tmp_path):
    malformed_lines = ["1,2,3,4,5,6", "1,2,3,4,5,6,7,8", " "]
    malformed_lines += [
        '1,2,3,4,5,6,"7',
        '1,2,3,4,5,6,7"',
        '"1"x,2,3,4,5,6,7',
        ' "1",2,3,4,5,6,7',
    ]
    lake = ingest(
        spark,
        tmp_path,
        {
            "a.csv": "\n".join(
                [bronze.HEADER, *malformed_lines, "", "1,2,3,4,5,6,7"]
            ).encode()
        },
    )
    assert_same_rows(
        lake.rejected_lines.read(), [("a.csv", line) for line in malformed_lines]
    )
    assert_same_rows(lake.bronze.read(), [("a.csv", *"1234567")])


def test_skips_only_first_line_of_each_file(spark, tmp_path):
    row = b"1,2,3,4,5,6,7\n"
    header = bronze.HEADER.encode() + b"\n"
    files = {
        "no header.csv": row + row,
        "blank+first%20.csv": b"\n" + row,
        "packed.csv.gz": gzip.compress(header + row),
        "twice.csv": b"\xef\xbb\xbf" + header + header,
        "header_only.csv": header,
        "nothing.csv": b"",
    }
    expected = [(name, *"1234567") for name in list(files)[:3]] + [
        ("twice.csv", *bronze.HEADER.split(","))
    ]
    for _ in range(2):
        assert_same_rows(ingest(spark, tmp_path, files).bronze.read(), expected)


def test_writes_bronze_and_quarantine_in_single_job(spark, tmp_path):
    spark.sparkContext.setJobGroup("ingest", "")
    lake = ingest(spark, tmp_path, {"a.csv": b"header\n1,2,3,4,5,6,7\ncut,off"})
    spark.sparkContext.setJobGroup("other", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("ingest")) == 1
    assert (lake.bronze.read().count(), lake.rejected_lines.read().count()) == (1, 1)
