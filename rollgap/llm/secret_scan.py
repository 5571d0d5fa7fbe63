"""Finding credentials: by their form, and by how little Zstandard can make of them.

A name such as ``session_timeout_seconds`` costs a compressor few bytes once it has seen the text around it and the
usual parts of identifiers. A key costs nearly its whole length. The *novelty* of a string is the number of bytes that
it adds to its compressed surroundings, per character. Strings in a sensitive place are reported if it is high: long
ones after a sensitive word of their statement, values of sensitive names, passwords in URLs and private keys.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from rollgap.llm.tasks import iter_chunks, compute_text_columns, sanitize_text
from rollgap.llm.words import to_object_array

MIN_NOVELTY = 0.8
DICTIONARY_WORDS = 2000

# Secrets that are known by their form: the pattern, whose last group is the secret, and the secret's least length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+))""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "novel")

# Words and issuers' prefixes that make the rest of their statement suspect.
_SENSITIVE_KEYWORD = (
    r"(?i:passw|passphrase|pwd|secret|token|key|auth\b|authoriz|bearer|credential|signature|session|cookie)"
    r"|\b(?:gh[opsu]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|sk-|AIza|eyJ)"
)
_CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"

# A statement is a line, and goes on to the next after a sign that asks for more.
_STATEMENT = r"""(?:[=:(\[{\\][\s"'|>]*|[^\n])+"""

# Places that hold a secret of any characters, which is the pattern's group. Outside quotes, some signs mean code.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----\s*((?:[^-]|-[^-])*[^\s-])\s*(?:--|$)"
)
_URL_PASSWORD = r"://[^\s/:@]*:([^\s/]{8,})@"
_ASSIGNED_VALUE = (
    r"""[:=]>?\s*(?:"([^"\s]{8,})"|'([^'\s]{8,})'|([^\s"']{7,}[^\s"'.,;]))"""
)
_CODE_PUNCTUATION = frozenset("()[]{}/")

# The compressor's statistics come from this many characters on either side.
_CONTEXT_CHARACTERS = 1000

# Common parts of names in source code and configuration.
IDENTIFIER_PARTS = """
    access account action address admin application argument array attribute authentication authorization backend base
    bearer bucket buffer builder cache callback certificate change class client column config configuration connection
    content context controller cookie count create credential current custom data database default delete description
    development directory display element enabled encoding encryption endpoint entry environment error event example
    exception expiration factory field file filter folder format from function generate global group handler header here
    identifier index input insert instance interface internal item length list listener load local location logger login
    manager maximum message method minimum model module name number object option output parameter password path
    placeholder policy prefix primary private production profile project property provider public query read record
    refresh region remote replace repository request required resource response result sample schema seconds secret
    security server service session settings signature source state status storage store string system table target
    template test timeout token type update user validate value variable version with write your
""".split()


class SecretSpan(NamedTuple):
    """A secret's kind and its place in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """The numbered texts in which a pattern occurs. Arrow rules out the many others without entering Python."""
    found = pc.match_substring_regex(texts, pattern)
    return zip(
        pc.indices_nonzero(found).to_pylist(), to_object_array(texts.filter(found))
    )


def _has_mixed_char_classes(value: str) -> bool:
    """Whether it has three of lower case, upper case, digits and signs. Short plain words look novel too."""
    return (
        sum(
            bool(re.search(kind, value))
            for kind in ("[a-z]", ".[A-Z]", "[0-9]", r"[^\w.-]")
        )
        >= 3
    )


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """The places of the strings whose novelty decides, those that may contain others first."""
    yield from (match.span(1) for match in re.finditer(_PRIVATE_KEY, text))
    yield from (
        url.span(1)
        for url in re.finditer(_URL_PASSWORD, text)
        if len(url[1]) >= 16 or _has_mixed_char_classes(url[1])
    )
    sensitive, assigned, candidate = (
        re.compile(pattern, re.ASCII)
        for pattern in (_SENSITIVE_KEYWORD, _ASSIGNED_VALUE, _CANDIDATE)
    )
    for start, end in (match.span() for match in re.finditer(_STATEMENT, text)):
        if cue := sensitive.search(text, start, end):
            for value in assigned.finditer(text, cue.end(), end):
                if _has_mixed_char_classes(
                    value[value.lastindex]
                ) and _CODE_PUNCTUATION.isdisjoint(value[3] or ""):
                    yield value.span(value.lastindex)
            yield from (
                match.span()
                for match in candidate.finditer(text, start, end)
                if match.start() >= cue.start()
            )


class SecretScanner:
    """Finds the secrets of texts within one task."""

    def __init__(
        self,
        identifiers: Sequence[str] = (),
        min_novelty: float = MIN_NOVELTY,
        with_names: bool = False,
    ):
        # The most common parts come last, where references to them are cheapest.
        parts = [*reversed(identifiers), *IDENTIFIER_PARTS]
        content = "".join(
            f"_{part.upper()}_{part}_{part.capitalize()}-{part}-" for part in parts
        ).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        settings = zstandard.ZstdCompressionParameters.from_level(
            9, source_size=4096, dict_size=len(content)
        )
        dictionary.precompute_compress(compression_params=settings)
        self._compress = zstandard.ZstdCompressor(
            dict_data=dictionary, write_content_size=False
        ).compress
        self._min_novelty = min_novelty
        self._with_names = with_names

    def novelty(self, text: str, start: int, end: int) -> float:
        """The compressed bytes per character that ``text[start:end]`` adds to its surroundings.

        Its own repetitions are taken out of them first, since a key that is written twice is no less a key. A
        hexadecimal digit holds four bits where other keys hold six, and so counts as two thirds of a character. Beyond
        a hundred characters the compressor learns any alphabet, so the further ones count as six bits, not eight.
        """
        candidate = text[start:end]
        around = (
            text[max(start - _CONTEXT_CHARACTERS, 0) : end + _CONTEXT_CHARACTERS]
            .replace(candidate, "")
            .encode()
        )
        added = len(self._compress(around + candidate.encode())) - len(
            self._compress(around)
        )
        n_characters = min(len(candidate), 25 + 0.75 * len(candidate))
        return (
            added
            / n_characters
            * (1.5 if re.fullmatch("[0-9A-Fa-f-]+", candidate) else 1)
        )

    def _novel(self, text: str, known: list[SecretSpan]) -> Iterator[SecretSpan]:
        taken = bytearray(len(text))
        for span in known:
            taken[span.start : span.end] = b"\1" * (span.end - span.start)
        for start, end in _find_candidate_spans(text):
            if (
                0 in taken[start:end]
                and self.novelty(text, start, end) >= self._min_novelty
            ):
                taken[start:end] = b"\1" * (end - start)
                yield SecretSpan("novel", start, end)

    def scan(self, texts: pa.Array) -> list[list[SecretSpan]]:
        """The secrets of each text by start, and then in the order of ``KINDS``."""
        found: list[list[SecretSpan]] = [[] for _ in range(len(texts))]
        for kind, (pattern, least) in SECRET_PATTERNS.items():
            form = re.compile(pattern, re.ASCII)
            for number, text in _iter_matching_texts(texts, pattern):
                matches = (
                    match
                    for match in form.finditer(text)
                    if len(match[form.groups]) >= least
                )
                found[number] += [
                    SecretSpan(
                        kind, *match.span(0 if self._with_names else form.groups)
                    )
                    for match in matches
                ]
        for number, text in _iter_matching_texts(
            texts, f"{_SENSITIVE_KEYWORD}|{_URL_PASSWORD}"
        ):
            found[number] += list(self._novel(text, found[number]))
        return [sorted(spans, key=lambda span: span.start) for spans in found]


def find_common_identifiers(
    docs: DataFrame, n_words: int = DICTIONARY_WORDS
) -> list[str]:
    """The ``n_words`` parts of names that occur in most texts with a sensitive word, to prime the compressor with.

    A part is a word of four to fifteen letters, which is shorter than any key that is looked for.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            counts = Counter()
            for _, text in _iter_matching_texts(chunk["text"], _SENSITIVE_KEYWORD):
                counts.update(
                    {
                        part.lower()
                        for part in re.findall(r"[A-Z]?[a-z]{4,}", text)
                        if len(part) < 16
                    }
                )
            if counts:
                yield pa.record_batch(
                    {"part": list(counts), "n": list(counts.values())}
                )

    counts = docs.select(sanitize_text()).mapInArrow(count, "part string, n long")
    totals = counts.groupBy("part").agg(F.sum("n").alias("n")).filter("n > 1")
    return [
        row.part for row in totals.orderBy(desc("n"), "part").limit(n_words).collect()
    ]


def with_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
    with_names: bool = False,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` of each secret in ``text``, in code points.

    They are ordered by start and then as in ``KINDS``. Spans of different kinds may overlap, but a ``novel`` one is
    reported only if the others leave part of it open. ``identifiers``, as from ``common_identifiers``, extend the
    built-in dictionary. A null or empty text has no secrets, and a very long one is scanned whole by one task. Rows are
    independent, other columns pass through unless they have the new name, and an empty table stays empty.

    An ``assign`` span is the assigned value or, ``with_names``, the whole assignment from its sensitive word on.
    """
    spans = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    def scan(batches: Iterator[pa.Array]) -> Iterator[dict]:
        scanner = SecretScanner(identifiers, min_novelty, with_names)
        for texts in batches:
            yield {"secrets": pa.array(scanner.scan(texts), spans)}

    return docs.withColumns(
        compute_text_columns(
            scan, "secrets array<struct<kind: string, start: long, end: long>>"
        )
    )


def _mask_spans(text: str, spans: list[SecretSpan], mask: str) -> str:
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], mask]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def redact_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
    mask: str = "<SECRET>",
) -> DataFrame:
    """The same rows and columns, with ``mask`` in ``text`` for each secret of ``with_secrets``; null becomes empty.

    Secrets that overlap share one mask.
    """

    def redact(batches: Iterator[pa.Array]) -> Iterator[dict]:
        scanner = SecretScanner(identifiers, min_novelty)
        for texts in batches:
            found = scanner.scan(texts)
            masked = [
                _mask_spans(texts[number].as_py(), spans, mask)
                for number, spans in enumerate(found)
                if spans
            ]
            yield {
                "text": pc.replace_with_mask(
                    texts, pa.array(map(bool, found)), pa.array(masked, texts.type)
                )
            }

    return docs.withColumns(compute_text_columns(redact, "text string"))
