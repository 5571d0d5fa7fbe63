"""Test the queries on the sample tables against reference implementations or labels."""

import base64
import re
import zlib
from collections import Counter
from hashlib import sha1, sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollgap.llm import queries, sql
from rollgap.llm.quality import learn_quality_rules, with_quality
from tests.llm.corpus import (
    row_counts,
    base_quality_counts,
    components,
    digest,
    find_known_secrets,
    remove_duplicate_windows,
    split_words,
)
from tests.llm.test_bpe import LIBRARY, reference_token_ids
from tests.llm.test_chat import expected_audits
from tests.llm.test_decontamination import reference_overlap
from tests.plain_sql import ReferenceSql, assert_same_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, test_data):
    if not (test_data / request.param).exists():
        pytest.skip("the samples have no tables with odd rows")
    return str(test_data / request.param)


def read_rows(folder, table="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def read_labels(folder, column):
    return {
        doc_id: label
        for doc_id, label in read_rows(folder, "labels", ["doc_id", column])
        if label is not None
    }


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_example_digests(spark, folder):
    actual = queries.example_digests(
        queries.table(spark, folder, "conversations")
    ).collect()
    expected = expected_audits(
        read_rows(folder, "conversations", ["conv_id", "turn", "role", "text"])
    )
    assert Counter(row[:5] for row in actual) == Counter(expected)


def test_repeated_passages(spark, folder):
    actual = queries.repeated_passages(spark, folder)
    expected = [
        (i, *counts, digest(deduped))
        for i, deduped, *counts in remove_duplicate_windows(read_rows(folder), 13)
    ]
    assert row_counts(actual) == Counter(expected)
    assert_same_table(
        actual.toArrow(), ReferenceSql(folder).query(sql.REPEATED_PASSAGES)
    )


def test_secret_spans(spark, folder):
    texts = dict(read_rows(folder))
    for doc_id, *counts, base_digest, reported_spans in queries.secret_spans(
        spark, folder
    ).collect():
        spans = find_known_secrets(texts.pop(doc_id), group=0)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert base_digest == digest(",".join(span_strings)) and set(
            span_strings
        ) <= set(reported_spans.split(","))
    assert not texts


def test_token_digests(spark, folder):
    encoded = [
        (doc_id, reference_token_ids(text or "")) for doc_id, text in read_rows(folder)
    ]
    assert row_counts(queries.token_digests(spark, folder)) == Counter(
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            digest(LIBRARY.decode(ids, False)),
        )
        for doc_id, ids in encoded
    )


def test_quality_filter_results(spark, folder):
    actual = queries.quality_filter_results(spark, folder).collect()
    labels = read_labels(folder, "quality")
    assert Counter(row[:6] for row in actual) == Counter(
        (i, *base_quality_counts(text)) for i, text in read_rows(folder)
    )
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean(is_correct) > 0.99


def test_quality_rules_on_held_out_labels(spark, test_data):
    docs, labels = (
        queries.table(spark, str(test_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    predictions = with_quality(
        docs, learn_quality_rules(docs, labels.where("doc_id % 4 > 0"))
    ).where("NOT base_failed")
    held_out = predictions.join(labels.where("doc_id % 4 = 0"), "doc_id")
    assert held_out.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.99


def test_near_duplicate_clusters(spark, folder):
    actual = queries.near_duplicate_clusters(spark, folder)
    assert row_counts(actual) == Counter(components(read_rows(folder), 3, 0.9))
    assert_same_table(
        actual.toArrow(), ReferenceSql(folder).query(sql.NEAR_DUPLICATE_CLUSTERS)
    )


def test_toxicity_on_held_out_labels(spark, test_data):
    folder = str(test_data / "sf0.1")
    actual = queries.toxicity_scores(spark, folder).collect()
    labels = read_labels(folder, "toxic")
    assert all(row.held_out == is_held_out(row.doc_id) for row in actual)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in actual
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_quality_scores_on_held_out_labels(spark, test_data):
    folder = str(test_data / "sf0.1")
    actual = queries.quality_scores(spark, folder).collect()
    labels = read_labels(folder, "quality")
    assert sorted(row.doc_id for row in actual) == sorted(
        doc_id for doc_id, _ in read_rows(folder)
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in actual)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in actual
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[0, 0] >= 19 * max(
        confusion_matrix[0, 1], confusion_matrix[1, 0], 1
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, test_data, tmp_path, query):
    folder = str(test_data / "sf0.01")
    labels = pq.read_table(f"{folder}/labels.parquet").to_pandas()
    labels.loc[labels.doc_id.map(is_held_out), ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{folder}/documents.parquet"), tmp_path / "documents.parquet"
    )
    baseline, flipped = (
        {row.doc_id: row.score for row in query(spark, path).collect()}
        for path in (folder, str(tmp_path))
    )
    assert flipped == pytest.approx(baseline, abs=1e-9)


def test_archived_pages(spark, folder):
    payloads = [
        (page_id, (html or "").encode())
        for page_id, html in read_rows(folder, "pages", ["page_id", "html"])
    ]
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads)}
    assert row_counts(queries.archived_pages(spark, folder)) == Counter(
        (page_id, len(payload), base64.b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads
    )


def test_pseudo_likelihoods(spark, folder):
    actual = queries.pseudo_likelihoods(spark, folder).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (i, len(split_words(text))) for i, text in read_rows(folder)
    )
    counts = np.array(
        list(
            Counter(
                word.lower()
                for _, text in read_rows(folder)
                for word in split_words(text)
            ).values()
        )
    )
    assert sum(row.log_likelihood for row in actual) > counts @ np.log(
        counts / counts.sum()
    )


def test_benchmark_contamination(spark, folder):
    def extract_words_and_ngrams(text):
        words = re.findall(r"[^\W_]+", (text or "").casefold())
        return words, set(zip(words, words[1:], words[2:], words[3:]))

    def count_matching_items(doc_words, doc_ngrams):
        # An 8-word match with one edit, or a 13-word match with two, always contains an exact 4-gram.
        return sum(
            bool(reference_overlap(doc_words, words))
            for words, ngrams in items
            if len(words) < 8 or ngrams & doc_ngrams
        )

    items = [
        extract_words_and_ngrams(text)
        for _, text in set(read_rows(folder, "benchmark", ["item_id", "text"]))
    ]
    expected = [
        (doc_id, count_matching_items(*extract_words_and_ngrams(text)))
        for doc_id, text in read_rows(folder)
    ]
    assert any(n for _, n in expected)
    assert row_counts(queries.benchmark_contamination(spark, folder)) == Counter(
        (doc_id, n > 0, n) for doc_id, n in expected
    )
