"""Tests for secret detection and redaction. All credentials are synthetic."""

import base64
import random
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollgap.llm.queries import secret_spans
from rollgap.llm.secret_scan import (
    SecretScanner,
    find_common_identifiers,
    redact_secrets,
    with_secrets,
)
from tests.llm.corpus import (
    row_counts,
    digest,
    make_df,
    find_known_secrets,
    edge_case_documents,
    random_text,
)

SCANNER = SecretScanner()
CODE_TEMPLATE = 'import os\n\ndef connect(region):\n    client = Client(region, retries=3)\n    client.signing_key = "{}"\n'
FAKE_SECRET = "q7Vx0LmZ3pRt8KcW1nYb5HsD"
TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "paſſword",
    "to\u212aen",
    "secret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "\n",
    "é😀",
]
TEXT_FRAGMENTS += ["AKIA", "ABCDEFGH", "0123456789ab", "abc", "token=", "PASSWD: "]


def find_novel_secrets(text, scanner=SCANNER):
    return [
        text[start:end]
        for kind, start, end in scanner.scan(pa.array([text]))[0]
        if kind == "novel"
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_known_formats_match_reference_patterns(text):
    assert [
        span for span in SCANNER.scan(pa.array([text]))[0] if span.kind != "novel"
    ] == find_known_secrets(text)


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits, "0123456789ABCDEF"]
)
@pytest.mark.parametrize("length", [16, 32, 100])
def test_flags_random_keys_in_sensitive_context_as_novel(alphabet, length):
    for seed in range(30):
        key = "".join(random.Random(seed).choices(alphabet, k=length))
        assert find_novel_secrets(CODE_TEMPLATE.format(key)) == [key]


@pytest.mark.parametrize(
    "text",
    [
        CODE_TEMPLATE.format("session_timeout_seconds"),
        CODE_TEMPLATE.format("YOUR_ACCESS_TOKEN_HERE"),
        CODE_TEMPLATE.format("replace-with-your-secret"),
        CODE_TEMPLATE.format("x" * 32),
        f"The picture is called {FAKE_SECRET}.",
        f"The key is lost.\n{FAKE_SECRET}",
        'signing_key = os.environ["SIGNING_KEY_2"]',
        "DATABASE = postgres://admin:your_password@localhost/shop",
        "The key: Perseverance, mostly.",
    ],
)
def test_ignores_identifiers_placeholders_and_benign_contexts(text):
    assert find_novel_secrets(text) == []


@pytest.mark.parametrize(
    "place, alphabet",
    [
        ("signing_key =\n    {}\n", ""),
        ("signing_key" + " " * 90 + "= {}", ""),
        ("postgres://reader:{}@db.example.org/shop", "!$%&*"),
        ('db_pwd: "{}"', "!#$%&()*,;<>?@[]^{|}~"),
    ],
)
def test_detects_keys_after_whitespace_in_urls_and_with_punctuation(place, alphabet):
    keys = [
        "".join(
            random.Random(n).choices(
                string.ascii_letters + string.digits + alphabet, k=18
            )
        )
        for n in range(50)
    ]
    assert [find_novel_secrets(place.format(key)) for key in keys] == [
        [key] for key in keys
    ]


def test_detects_full_private_key_body():
    body = base64.encodebytes(random.Random(0).randbytes(1200)).decode().strip()
    pem_template = (
        "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----\n"
    )
    assert (
        find_novel_secrets(pem_template.format(body)) == [body]
        and find_novel_secrets(pem_template.format("your_private_key_here")) == []
    )


def test_detects_repeated_keys_and_keys_identified_only_by_prefix():
    assert find_novel_secrets(f"Authorization: Bearer {FAKE_SECRET}\n" * 2) == [
        FAKE_SECRET,
        FAKE_SECRET,
    ]
    assert find_novel_secrets(f"clone with ghp_{FAKE_SECRET}{FAKE_SECRET[::-1]}") == [
        f"ghp_{FAKE_SECRET}{FAKE_SECRET[::-1]}"
    ]


def test_context_and_corpus_identifiers_prime_the_compressor(spark):
    name = "quokkazumba_fjordglyph"
    assert find_novel_secrets(CODE_TEMPLATE.format(name)) == [name]
    assert (
        find_novel_secrets(
            "x.quokkazumba_a(b_fjordglyph)\n" + CODE_TEMPLATE.format(name)
        )
        == []
    )
    identifiers = find_common_identifiers(
        make_df(
            spark, [(1, f"key {name} {FAKE_SECRET}"), (2, f"{name} key"), (3, None)]
        )
    )
    assert identifiers == ["fjordglyph", "quokkazumba"]
    assert (
        find_novel_secrets(CODE_TEMPLATE.format(name), SecretScanner(identifiers)) == []
    )


def test_spans_and_redaction_on_edge_cases(spark):
    prefix = f"😀 {random_text('lead', 50_000)} "
    rows = [
        (1, f"{prefix}token = {'0a' * 12} and cookie {FAKE_SECRET}."),
        *edge_case_documents(),
    ]
    docs = make_df(spark, rows).selectExpr("*", "1 AS secrets")
    offset = len(prefix)
    spans = (
        ("assign", offset + 8, offset + 32),
        ("hex", offset + 8, offset + 32),
        ("novel", offset + 44, offset + 68),
    )
    actual = Counter(
        (row.doc_id, tuple(row.secrets)) for row in with_secrets(docs).collect()
    )
    assert actual == Counter(
        (doc_id, spans if doc_id == 1 else ()) for doc_id, _ in rows
    )

    redacted = [
        (1, f"{prefix}token = <SECRET> and cookie <SECRET>."),
        *((i, text or "") for i, text in rows[1:]),
    ]
    assert redact_secrets(docs).columns == docs.columns
    assert row_counts(redact_secrets(docs), "doc_id", "text") == Counter(redacted)


def test_report_lists_full_assignments_and_skips_short_values(spark, tmp_path):
    rows = [(1, f'😀 Token = "{"0a" * 12}" password=short AKIA{"B" * 16}'), (2, None)]
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = row_counts(
        secret_spans(spark, str(tmp_path)),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert actual == Counter(
        [
            (1, 1, 1, 1, digest("assign:2:35,hex:11:35,access:52:72")),
            (2, 0, 0, 0, digest("")),
        ]
    )


def test_empty_table(spark):
    assert (
        find_common_identifiers(make_df(spark, []))
        == with_secrets(make_df(spark, [])).collect()
        == []
    )
