import base64
import gzip
import tracemalloc
from collections import Counter
from hashlib import sha1

import pyarrow as pa
import pytest

from rollgap.llm.warc_format import ArchiveSplit, encode_record
from rollgap.llm.warc_reader import read_warc, resolve_revisits
from rollgap.llm.warc_writer import write_warc
from rollgap.runtime import materialize
from tests.llm.corpus import row_counts, make_df, random_text

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block):
    return encode_record({"WARC-Type": "resource"}, block, compressed=False)


def stored_member(block):
    """Encode a record as an uncompressed gzip member, so any magic bytes in it appear verbatim."""
    return gzip.compress(record(block), compresslevel=0)


@pytest.mark.parametrize("compressed, least", [(True, 0), (False, 5)])
def test_round_trip_with_revisits_on_edge_cases(
    spark, tmp_path, compressed, least, either_join
):
    nested_warc = record(b"quoted").decode() * 3
    rows = [
        (n, f"http://example.org/{n}", "<p>é</p>" if n % 3 else random_text(n, 50))
        for n in range(30)
    ]
    rows += [
        (40, None, None),
        (41, "", ""),
        (42, "a\r\nWARC-Type: x é", nested_warc),
        (None, "u", nested_warc),
    ]
    rows += [
        (43, "u", random_text("long", 100_000)),
        (44, "u", "twice"),
        (44, "u", "twice"),
        (-1, "u", "twice"),
    ]
    rows += [(45, "u" * 3_000_000, "after a long header")]
    write_warc(
        make_df(spark, rows, PAGES_SCHEMA).selectExpr("*", "1 AS payload"),
        str(tmp_path),
        least,
        compressed,
    )
    records = resolve_revisits(
        materialize(read_warc(spark, str(tmp_path), stretch_bytes=100_000))
    )

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, text in rows
            if (text or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if page_id != canonical_id and len(payload) >= least
            else ("response", None)
        )
        digest = base64.b32encode(sha1(payload).digest()).decode()
        return page_id, payload, len(payload), digest, f"sha1:{digest}", *type_and_ref

    id_expr, original_id_expr = (
        f"bigint({column}['warc-page-id']) AS {column}"
        for column in ("fields", "original_fields")
    )
    payload_exprs = [
        "payload",
        "payload_bytes",
        "payload_digest",
        "fields['warc-payload-digest'] AS declared",
    ]
    actual = records.selectExpr(
        id_expr, *payload_exprs, "record_type", original_id_expr
    )
    assert row_counts(actual) == Counter(build_expected_row(*row) for row in rows)
    for archive in tmp_path.iterdir():
        assert (gzip.decompress if compressed else bytes)(
            archive.read_bytes()
        ).startswith(b"WARC/1.1\r\n")


def test_archives_nested_in_payloads_are_not_parsed_as_records(spark, tmp_path):
    expected = []
    for name, encode in {
        "_plain.warc": record,
        "a:b/.packed.warc.gz": stored_member,
    }.items():
        inner = b"".join(encode(b"inner %d" % n) for n in range(12))
        # The second block ends with a fake record whose length points to the start of the next real record.
        blocks = [
            inner,
            b"text " + record(b"false")[:-4],
            b"",
            b"WARC/1.1\r\n\x1f\x8b\x08" * 9,
            inner + b"tail",
        ]
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"".join(map(encode, blocks)))
        expected += [("resource", block) for block in blocks]
    assert row_counts(
        read_warc(spark, str(tmp_path), stretch_bytes=150), "record_type", "payload"
    ) == Counter(expected)


def test_reports_corrupt_records(spark, tmp_path):
    # These archives are deliberately corrupted.
    (tmp_path / "cut.warc").write_bytes(record(b"a") + record(b"long enough")[:-9])
    (tmp_path / "cut.warc.gz").write_bytes(
        stored_member(b"b") + stored_member(b"c")[:-9]
    )
    (tmp_path / "odd.warc.gz").write_bytes(
        gzip.compress(b"no record") + stored_member(b"d")
    )
    (tmp_path / "other.warc").write_bytes(b"no archive " + record(b"e"))
    (tmp_path / "empty.warc").touch()
    actual = row_counts(
        read_warc(spark, str(tmp_path), stretch_bytes=64), "record_type", "payload"
    )
    assert actual == {
        ("resource", b"a"): 1,
        ("resource", b"b"): 1,
        ("resource", b"d"): 1,
        ("unreadable", None): 4,
    }


def test_reads_all_records_from_multi_record_gzip_members(spark, tmp_path):
    blocks = [random_text(n, 40 * (n % 50)).encode() for n in range(200)] + [
        record(b"quoted"),
        stored_member(b"quoted"),
    ]
    records = list(map(record, blocks))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    members = (
        gzip.compress(b"".join(records[i : i + 7]), compresslevel=0)
        for i in range(0, len(records), 7)
    )
    (tmp_path / "sevens.warc.gz").write_bytes(b"".join(members))
    actual = row_counts(
        read_warc(spark, str(tmp_path), stretch_bytes=200_000), "record_type", "payload"
    )
    assert actual == Counter(("resource", block) for block in 2 * blocks)


def read_record_blocks(archive):
    return (
        parsed and parsed.block
        for _, parsed in ArchiveSplit(
            pa.BufferReader(archive), 0, len(archive)
        ).records()
    )


def test_keeps_records_before_corruption_in_gzip_member():
    # These gzip members are deliberately corrupted.
    two_records = record(b"a") + record(b"b")
    next_member = stored_member(b"c")
    assert list(
        read_record_blocks(gzip.compress(two_records + b"junk " * 9000) + next_member)
    ) == [b"a", b"b", None, b"c"]
    assert list(read_record_blocks(gzip.compress(two_records[:-3]) + next_member)) == [
        b"a",
        None,
        b"c",
    ]
    assert list(read_record_blocks(gzip.compress(b"") + next_member)) == [None, b"c"]
    assert list(read_record_blocks(gzip.compress(two_records)[:-8])) == [b"a", None]


def test_streams_large_gzip_member_with_bounded_memory():
    block = random_text("large", 20_000).encode()
    archive = gzip.compress(record(block) * 200, compresslevel=1)
    tracemalloc.start()
    n_intact = sum(actual == block for actual in read_record_blocks(archive))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_intact == 200
    assert peak < len(archive) + 10 * len(block)


def test_writes_empty_input_and_rejects_non_empty_output_dir(spark, tmp_path):
    write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert read_warc(spark, str(tmp_path / "new")).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
