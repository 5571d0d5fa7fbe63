"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from fractions import Fraction
from hashlib import sha256

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = [
    "key",
    "group",
    "token",
    "count",
    "version",
    "label",
    "node",
    "page",
    "n_words",
    "n_tokens",
    "kept",
    "ids",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def digest(text):
    return sha256(text.encode()).hexdigest()


def random_text(seed, n_words, n_distinct=5000):
    """Generate text by sampling words uniformly from a synthetic vocabulary."""
    rng = random.Random(seed)
    octal_ids = (f"{rng.randrange(n_distinct):o}" for _ in range(n_words))
    return " ".join(
        "w" + octal_id.translate(str.maketrans("01234567", "bdfkmnpr"))
        for octal_id in octal_ids
    )


def replace_words(text, *positions, word="typo"):
    words = text.split(" ")
    for position in positions:
        words[position] = f"{word}{position}"
    return " ".join(words)


def edge_case_documents(first_id=9000):
    """Return rows covering null, empty, blank and very long texts, a null id, a duplicate row and an id with two texts."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "é\u00a0ü\x1c 😀",
        random_text("long", 60_000),
        "x" * 300_000,
        "ha " * 5000,
    ]
    duplicate_row = (first_id + 20, random_text("repeated", 40))
    shared_id = first_id + 21
    id_edge_cases = [
        (None, random_text("no id", 40)),
        duplicate_row,
        duplicate_row,
        (shared_id, random_text("a", 40)),
        (shared_id, random_text("b", 40)),
    ]
    return [*enumerate(texts, first_id), *id_edge_cases]


def make_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a three-partition DataFrame with extra columns to test for column name collisions."""
    df = spark.createDataFrame(rows, schema).repartition(3)
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in CONFLICTING_COLUMNS))


def row_counts(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())


def remove_duplicate_windows(rows, window_size):
    """Yield each row's id, deduplicated text, original word count and removed word count."""
    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split_words(text)
        for start in range(len(words) - window_size + 1):
            min_id_by_window.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            if min_id_by_window[tuple(words[start : start + window_size])] < doc_id:
                removed_positions.update(range(start, start + window_size))
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        ), len(words), len(removed_positions)


def shingles(text, size):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    )


def is_near_duplicate(a, b, threshold):
    min_jaccard = Fraction(str(threshold))
    return (
        bool(a and b)
        and min(len(a), len(b)) >= min_jaccard * max(len(a), len(b))
        and len(a & b) >= min_jaccard * len(a | b)
    )


def components(rows, shingle_size, threshold):
    """Yield each row's id, shingle count and the minimum id in its connected component of near-duplicates."""
    shingle_sets, labels = [shingles(text, shingle_size) for _, text in rows], list(
        range(len(rows))
    )
    for i in range(len(rows)):
        for j in range(i):
            if labels[i] != labels[j] and is_near_duplicate(
                shingle_sets[i], shingle_sets[j], threshold
            ):
                old_label, new_label = labels[i], labels[j]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(doc_shingles), min(member_ids, default=None)


def base_quality_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_known_secrets(text, group=2):
    """Return (kind, start, end) for secrets matching known patterns. Assignments use the span of capture ``group``."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(assignment_pattern, text or "")
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])
