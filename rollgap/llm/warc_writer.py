"""Write web pages as WARC archives, deduplicating identical payloads with revisit records."""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length, sha2, unhex

from rollgap.llm.tasks import iter_chunks
from rollgap.llm.warc_format import encode_record
from rollgap.operators.skew import skew_join
from rollgap.runtime import (
    iter_arrow_rows,
    broadcast_if_small,
    for_each_partition,
    materialize,
)
from rollgap.sources.files import HadoopFolder, write_file

PAGE_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BYTES_PER_SHARED_PAYLOAD = 160


def _make_record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{content_hash.hex()}').urn}>"


def _encode_page_record(page: dict, date: str, compressed: bool) -> bytes:
    fields = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        PAGE_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["is_revisit"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["keeper"], page["content"]),
        }
    return encode_record(
        fields, _HTTP_HEADER_TEMPLATE % page["n_bytes"] + page["text"], compressed
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
    date: datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new or empty folder, one archive per task.

    The payload is the UTF-8 encoded page. Null is treated as empty, and even a very large payload is held in memory by
    a single task. Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the highest
    ``page_id`` is written as a ``response`` and the others as ``revisit`` records referring to it. Rows that tie for
    the highest id are all responses, and a null id ranks lowest. The id is stored in the ``WARC-Page-ID`` header.

    A null or empty URL becomes ``about:blank``, and invalid URL characters are percent-encoded. Other columns are
    ignored, and empty input produces no files. A retried task overwrites its own file, which only becomes visible once
    it is complete.
    """
    output_dir = HadoopFolder(pages.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    output_dir.create()
    prefix = f"{output_dir.path}/part-"
    suffix = ".warc.gz" if compressed else ".warc"
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    # Deduplicate payloads by SHA-256, since SHA-1 collisions can be crafted.
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", unhex(sha2("payload", 256)))
    duplicate_payloads = materialize(
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("keeper"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    canonical_ids = broadcast_if_small(
        duplicate_payloads, duplicate_payloads.count() * _BYTES_PER_SHARED_PAYLOAD
    )
    records = (
        skew_join(hashed_pages, canonical_ids, ["content"], "left")
        .withColumn("is_revisit", expr("keeper IS NOT NULL AND NOT keeper <=> page_id"))
        .selectExpr(
            "* EXCEPT (payload)",
            "unhex(sha1(payload)) AS sha1",
            "length(payload) AS n_bytes",
            "if(is_revisit, X'', payload) AS text",
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        encoded = (
            _encode_page_record(page, timestamp, compressed)
            for page in iter_arrow_rows(iter_chunks(batches))
        )
        if first := next(encoded, None):
            write_file(
                f"{prefix}{TaskContext.get().partitionId():05d}{suffix}",
                chain([first], encoded),
            )

    for_each_partition(records, write_partition)
