"""Tests for delimited file I/O. All records are synthetic, and many are intentionally malformed."""

import math
from datetime import datetime, timezone

import pytest
from rollgap.sources import delimited
from rollgap.sources.schemas import ADDRESS_HEADER, schema_ddl
from tests.tables import make_address, make_df, collect_sorted, make_voter

CSV_HEADER = ",".join(ADDRESS_HEADER)
EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    "007",
    " padded ",
    'say "hi", ok',
    '"',
    '""',
    "a\tb",
    "two\nlines",
    "a\r\nb",
    "\\",
    "#1",
    "ñ\xa0",
]


def write_input_files(input_dir, lines_by_file: dict[str, list[str]]) -> str:
    input_dir.mkdir(exist_ok=True)
    for name, lines in lines_by_file.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(input_dir)


def make_voter_line(voter_id, street_name="OAK", age="40"):
    return "\t".join(
        [
            voter_id,
            "F",
            age,
            "",
            "1",
            street_name,
            "ST",
            "",
            "",
            "",
            "",
            "78701",
            "1",
            "Lakeland",
        ]
    )


def test_address_rows_round_trip_through_csv(spark, tmp_path):
    rows = [
        make_address(n, text, text, [None, 0.1 + 0.2, -math.inf][n % 3], oa_hash=text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        make_address(90 + n, "1", "A", 1e-300, source_file=name)
        for n, name in enumerate(["", "007", "a/b c=%.csv"])
    ]
    df = make_df(spark, schema_ddl("address_points"), rows)
    delimited.write_address_rows(df, str(tmp_path / "rows"))
    assert collect_sorted(
        delimited.read_address_rows(spark, str(tmp_path / "rows")), *df.columns
    ) == collect_sorted(df.fillna(""))


def test_voter_rows_round_trip_through_tsv(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456, timezone.utc)
    df = make_df(
        spark,
        schema_ddl("voter_records"),
        [
            make_voter(n, text, text, updated_at=text and timestamp or None)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    delimited.write_voter_rows(df, str(tmp_path / "rows"))
    assert collect_sorted(
        delimited.read_voter_rows(spark, str(tmp_path / "rows")), *df.columns
    ) == collect_sorted(df.fillna(""))


def test_large_file_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    rows = [make_address(n, "1", 'say "hi"', 1.0) for n in range(400)]
    rows += [
        make_address(n, "1", "two\nlines", 1.0, source_file="broken")
        for n in range(400, 800)
    ]
    df = make_df(session, schema_ddl("address_points"), rows)
    delimited.write_address_rows(df, str(tmp_path / "rows"))
    result_df = delimited.read_address_rows(
        session, str(tmp_path / "rows"), large_bytes=2000
    )
    assert collect_sorted(result_df, *df.columns) == collect_sorted(df.fillna(""))
    assert (
        len(
            set(
                collect_sorted(
                    result_df.filter("row_id < 400").selectExpr("spark_partition_id()")
                )
            )
        )
        > 5
    )
