"""Byte-pair encoding (BPE) and decoding of a corpus, using a vocabulary with an end-of-word suffix.

Each task pre-tokenizes a few megabytes of text at a time, applies the merges once per distinct pre-token (see
``merge_tree``) and maps the ids back to the documents. No shuffle is needed. Ids are stored as little-endian unsigned
32-bit integers in one binary value per document, which a trainer can memory-map directly.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from rollgap.llm.merge_tree import Merges
from rollgap.llm.tasks import iter_chunks, compute_text_columns
from rollgap.llm.words import (
    TokenizedTexts,
    to_list_array,
    to_object_array,
    lengths_to_offsets,
    concat_ranges,
)

# Supported preprocessing: NFC normalization, whitespace collapsing, lowercasing, regex split and byte-level mapping.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Printable Latin characters are already in NFC, and their case and character class are stable across Unicode versions.
_LATIN_WORD = r"^[\x21-\x7e\xa1-\x{17f}]*$"


def _byte_alphabet() -> list[str]:
    """Return the character for each byte. Printable Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != 0x20
            else chr(next(unused_code_points))
        )
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A parsed tokenizer file. Its size is independent of the corpus, and it is sent to every executor."""

    tokens: pa.Array
    merges: np.ndarray
    inner_bytes: np.ndarray
    final_bytes: np.ndarray
    word_end: str
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if its configuration is not supported."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or config["decoder"]
            or not model.get("end_of_word_suffix")
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token["normalized"] or token["single_word"] for token in added_tokens
            )
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair tokenizer with word ends"
            )

        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        token_to_id = model["vocab"] | special_tokens
        word_end = model["end_of_word_suffix"]
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(
            tokens=pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
            ),
            merges=np.array(
                [
                    (token_to_id[a], token_to_id[b], token_to_id[a + b])
                    for a, b in merge_pairs
                ],
                np.int32,
            ).reshape(-1, 3),
            inner_bytes=np.array([token_to_id[char] for char in _byte_alphabet()]),
            final_bytes=np.array(
                [token_to_id[char + word_end] for char in _byte_alphabet()]
            ),
            word_end=word_end,
            special=special_tokens,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence delimited by ``offsets`` to space-separated tokens, skipping unknown ids."""
        is_known = np.append(to_object_array(self.tokens.is_valid()), False).take(
            ids, mode="clip"
        )
        if not is_known.all():
            ids = ids[is_known]
            offsets = lengths_to_offsets(is_known)[offsets]
        return pc.binary_join(to_list_array(self.tokens.take(ids), offsets), " ")


def _expand_codes(
    codes: np.ndarray,
    offsets: np.ndarray,
    values: np.ndarray,
    value_offsets: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Replace each code with ``values[value_offsets[code]:value_offsets[code + 1]]`` and recompute the offsets."""
    lengths = np.diff(value_offsets)[codes]
    return (
        values[concat_ranges(value_offsets[codes], lengths)],
        lengths_to_offsets(lengths)[offsets],
    )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merges = Merges(*vocabulary.merges.T)
        self._piece_or_break = regex.compile(_PRE_TOKEN_PATTERN + r"|\n")
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = regex.compile(
            "({})".format("|".join(map(regex.escape, longest_first)) or "(?!)")
        )
        tokenizer_config = {
            "normalizer": {"type": "Sequence", "normalizers": _NORMALIZERS},
            "pre_tokenizer": _PRE_TOKENIZERS[0],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._unicode = Tokenizer.from_str(json.dumps(tokenizer_config))

    def _split_any(self, word: str) -> str:
        """Pre-tokenize a word with ``tokenizers``, since non-Latin letters and case depend on the Unicode version."""
        pre_tokens = []
        for part in self._special.split(word):
            if part in self._vocabulary.special:
                pre_tokens.append(part)
            else:
                normalized = self._unicode.normalizer.normalize_str(part)
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._unicode.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return " ".join(pre_tokens)

    def _pieces(self, words: pa.Array) -> TokenizedTexts:
        """Pre-tokenize each word independently. This is safe because no preprocessing step crosses whitespace."""
        is_latin = pc.match_substring_regex(words, _LATIN_WORD)
        for token in self._vocabulary.special:
            is_latin = pc.and_not(is_latin, pc.match_substring(words, token))
        latin_text = "\n".join([*to_object_array(words.filter(is_latin)), ""]).lower()
        pre_tokenized = " ".join(self._piece_or_break.findall(latin_text)).split("\n")[
            :-1
        ]
        words = pc.replace_with_mask(
            words, is_latin, pa.array(pre_tokenized, words.type)
        )
        needs_fallback = pc.invert(is_latin)
        pre_tokenized = [
            self._split_any(word)
            for word in to_object_array(words.filter(needs_fallback))
        ]
        return TokenizedTexts.of(
            pc.replace_with_mask(
                words, needs_fallback, pa.array(pre_tokenized, words.type)
            )
        )

    def _merged(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to each pre-token. A special token becomes one placeholder byte that is assigned its id."""
        special_indices = pc.index_in(
            pre_tokens, pa.array(list(self._vocabulary.special), pre_tokens.type)
        )
        byte_strings = pc.if_else(special_indices.is_valid(), "?", pre_tokens).cast(
            pa.binary()
        )
        offsets = lengths_to_offsets(pc.binary_length(byte_strings).to_numpy())
        byte_values = np.frombuffer(b"".join(to_object_array(byte_strings)), np.uint8)

        symbols = self._vocabulary.inner_bytes[byte_values]
        last_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_indices] = self._vocabulary.final_bytes[byte_values[last_indices]]
        special_ids = np.array(list(self._vocabulary.special.values()), np.int64)
        symbols[offsets[:-1][to_object_array(special_indices.is_valid())]] = (
            special_ids[special_indices.drop_null().to_numpy()]
        )
        ids, offsets = self._merges.apply(symbols, offsets)
        return ids.astype("<u4"), offsets

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        words = TokenizedTexts.of(texts)
        pre_tokens = self._pieces(words.vocabulary)
        encoded_words = _expand_codes(
            pre_tokens.codes, pre_tokens.bounds, *self._merged(pre_tokens.vocabulary)
        )
        return _expand_codes(words.codes, words.bounds, *encoded_words)


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add ``ids`` and ``n_tokens``. If ``decoded`` is set, also add ``with_decoded``'s column.

    The ids match the output of the ``tokenizers`` library without added special tokens, truncation or padding. Special
    tokens that appear in a text map to their ids. Null or blank text yields no ids, and a very long text is encoded in
    full by a single task. Rows are processed independently, other columns pass through unless their names collide with
    the new ones, and empty input yields empty output.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        encoder = _Encoder(vocabulary)
        for texts in batches:
            ids, offsets = encoder.encode(texts)
            columns = {
                "ids": [doc_ids.tobytes() for doc_ids in np.split(ids, offsets[1:-1])],
                "n_tokens": np.diff(offsets),
            }
            yield (
                {**columns, "decoded": vocabulary.decode(ids, offsets)}
                if decoded
                else columns
            )

    output_schema = "ids binary, n_tokens long" + (
        ", decoded string" if decoded else ""
    )
    return docs.withColumns(compute_text_columns(encode_batches, output_schema))


def with_decoded(
    encoded_df: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Add a ``decoded`` column with the space-separated tokens of ``ids``, matching the ``tokenizers`` library.

    If ``readable`` is set, the column holds the normalized text instead, with one space between pre-tokens. Null or
    empty ids yield an empty string. Unknown ids and trailing bytes that do not form a complete id are skipped.
    """
    char_to_byte = {ord(char): byte for byte, char in enumerate(_byte_alphabet())}

    def detokenize(tokens: str) -> str:
        pre_tokens = (
            f"{tokens} ".replace(f"{vocabulary.word_end} ", "\n")
            .replace(" ", "")
            .split("\n")
        )
        return (
            " ".join(filter(None, pre_tokens))
            .translate(char_to_byte)
            .encode("latin-1", "replace")
            .decode(errors="replace")
        )

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            pa.record_batch({"text": ids.fill_null(b"")}) for ids in batches
        ):
            sequences = [
                np.frombuffer(ids, "<u4", len(ids) // 4)
                for ids in to_object_array(chunk["text"])
            ]
            tokens = vocabulary.decode(
                np.concatenate(sequences),
                lengths_to_offsets([len(seq) for seq in sequences]),
            )
            yield (
                pa.array(map(detokenize, to_object_array(tokens)), pa.string())
                if readable
                else tokens
            )

    return encoded_df.withColumn("decoded", decode_udf("ids"))
