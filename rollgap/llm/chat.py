r"""Chat formatting by prefix-target expansion: one training example per assistant turn.

An example is the conversation up to and including that turn, with the loss computed only on that turn's text. Each turn
is formatted as

    ### role: text</turn>

followed by a newline. In roles and texts, ``\`` is escaped as ``\\``, ``###`` as ``\h`` and ``</turn>`` as ``\e``. In
roles, ``:`` is also escaped as ``\c``. Content therefore cannot inject a turn delimiter, and the format is reversible.

A conversation may not fit in one task's memory, so it is split into pages of turns. An example has one row per page.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollgap.llm.tasks import sanitize_text
from rollgap.operators.ordering import with_row_index
from rollgap.operators.skew import skew_join, split_skewed_keys
from rollgap.runtime import iter_arrow_rows

TURNS_PER_PAGE = 128

_OPEN, _AFTER_ROLE, _CLOSE = "### ", ": ", "</turn>\n"
_TEXT_ESCAPES = {"\\": "\\\\", "###": "\\h", "</turn>": "\\e"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, ":": "\\c"}
_UNESCAPES = {escape: original for original, escape in _ROLE_ESCAPES.items()}
_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


def _escape(value: Column, escapes: dict[str, str]) -> Column:
    for original, escape in escapes.items():
        value = replace(value, lit(original), lit(escape))
    return value


def unescape(text: str) -> str:
    """Restore an escaped role or text to its original value."""
    return re.sub(r"\\.", lambda match: _UNESCAPES[match[0]], text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn in a formatted example or page."""
    for turn in formatted.split(_CLOSE)[:-1]:
        role, _, text = turn.removeprefix(_OPEN).partition(_AFTER_ROLE)
        yield unescape(role), unescape(text)


def _format_pages(turns: DataFrame) -> DataFrame:
    """Aggregate turns by ``conversation`` and ``page`` into formatted ``lines`` and target lengths (null if none)."""

    def format_turn(turn: Column) -> Column:
        role = _escape(turn.role, _ROLE_ESCAPES)
        text = _escape(turn.text, _TEXT_ESCAPES)
        return concat(lit(_OPEN), role, lit(_AFTER_ROLE), text, lit(_CLOSE))

    def target_length(turn: Column) -> Column:
        return when(turn.is_target, length(_escape(turn.text, _TEXT_ESCAPES)))

    sorted_turns = sort_array(collect_list(struct(*_SORT_COLUMNS, "is_target"))).alias(
        "turns"
    )
    pages = turns.groupBy("conversation", "page").agg(sorted_turns)
    return pages.select(
        "conversation",
        "page",
        transform("turns", format_turn).alias("lines"),
        transform("turns", target_length).alias("targets"),
    )


def _build_final_pages(pages: DataFrame, page_turns: int, keep_tail: bool) -> DataFrame:
    """Build the final page of each example. ``pages`` must include each conversation's ``last_page``."""
    is_last_turn_sql = "page = last_page AND at = size(lines) - 1"
    end_indices_sql = f"filter(sequence(0, size(lines) - 1), at -> targets[at] IS NOT NULL OR ({keep_tail} AND {is_last_turn_sql}))"
    return (
        pages.selectExpr("*", f"explode({end_indices_sql}) AS at")
        .withColumn("text", expr("array_join(slice(lines, 1, at + 1), '')"))
        .withColumn(
            "loss_end",
            expr(f"if(targets[at] IS NULL, 0, length(text) - {len(_CLOSE)})"),
        )
        .selectExpr(
            "conversation",
            f"page * {page_turns} + at + 1 AS n_turns",
            f"{is_last_turn_sql} AS is_whole",
            "page",
            "text",
            "loss_end - coalesce(targets[at], 0) AS loss_start",
            "loss_end",
        )
    )


def _expand_multi_page_conversations(
    turns: DataFrame, page_turns: int, keep_tail: bool
) -> DataFrame:
    """Build all example pages for multi-page conversations. Turn numbering is distributed across tasks."""
    indexed_turns = with_row_index(turns, ["conversation"], _SORT_COLUMNS, "number")
    paged_turns = indexed_turns.withColumn("page", expr(f"number div {page_turns}"))
    last_page_numbers = paged_turns.groupBy("conversation").agg(
        F.max("page").alias("last_page")
    )
    pages = skew_join(_format_pages(paged_turns), last_page_numbers, ["conversation"])
    final_pages = _build_final_pages(pages, page_turns, keep_tail)

    context_keys = final_pages.where("page > 0").selectExpr(
        *final_pages.columns[:3], "explode(sequence(0L, page - 1)) AS page"
    )
    page_texts = pages.selectExpr(
        "conversation", "page", "array_join(lines, '') AS text"
    )
    context_pages = skew_join(
        context_keys, page_texts, ["conversation", "page"]
    ).selectExpr("*", "0 AS loss_start", "0 AS loss_end")
    return final_pages.unionByName(context_pages)


def expand_prefix_targets(
    conversations: DataFrame,
    target_role: str = "assistant",
    keep_tail: bool = False,
    page_turns: int = TURNS_PER_PAGE,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per ``target_role`` turn.

    Examples are keyed by ``conv_id`` and ``n_turns``, and ``is_whole`` flags the one with the full conversation. Each
    example has one row per ``page`` of ``page_turns`` turns, which nearly always means a single row. The loss span is
    ``text[loss_start:loss_end]``, in code points, and is empty on all pages but the last. If ``keep_tail`` is set, a
    conversation that does not end with a target turn gets an extra example with all its turns and an empty loss span.

    Turns are sorted by ``turn`` (nulls last), then role and text; duplicate rows count as separate turns. A null role
    or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Very long texts are not split,
    so a full page must fit in a task's memory. Other columns are ignored, and empty input yields no examples.
    """
    turns = conversations.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text(),
        col("role").eqNullSafe(target_role).alias("is_target"),
    )
    single_page_df, multi_page_df = split_skewed_keys(
        turns, ["conversation"], page_turns
    )
    pages = _format_pages(
        single_page_df.withColumn("page", lit(0).cast("long"))
    ).withColumn("last_page", col("page"))
    examples = _build_final_pages(pages, page_turns, keep_tail)
    if multi_page_df is not None:
        examples = examples.unionByName(
            _expand_multi_page_conversations(multi_page_df, page_turns, keep_tail)
        )
    return examples.select("conversation.conv_id", *examples.columns[1:])


def _digest_conversation(conv_id: int | None, pages: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for page in pages:
        counts["formatted_chars"] += page["chars"]
        for role, text in parse_turns(page["turns"] or ""):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for target in map(unescape, page["targets"]):
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def audit_examples(examples: DataFrame) -> DataFrame:
    """Summarize ``expand_prefix_targets`` output as one row per conversation, for reconciliation with the source.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline per turn) are parsed from the ``is_whole`` example,
    which ``keep_tail`` guarantees exists. ``loss_chars`` and ``loss_sha256`` cover all loss spans, unescaped and in
    order, and ``formatted_chars`` is the total length of all examples. Hashing is sequential within a conversation but
    streams one page at a time.
    """
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "n_turns": pa.int64(),
            "turns_sha256": pa.string(),
            "loss_chars": pa.int64(),
            "loss_sha256": pa.string(),
            "formatted_chars": pa.int64(),
        }
    )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(iter_arrow_rows(batches), itemgetter("conv_id"))
        )
        while batch_rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    loss_span = struct(
        "n_turns",
        expr("substring(text, loss_start + 1, loss_end - loss_start) AS text"),
    )
    pages = examples.groupBy(col("conv_id").cast("long").alias("conv_id"), "page").agg(
        F.sum(length("text")).alias("chars"),
        F.max(when(col("is_whole"), col("text"))).alias("turns"),
        sort_array(collect_list(when(expr("loss_end > loss_start"), loss_span)))[
            "text"
        ].alias("targets"),
    )
    sorted_pages = pages.repartition("conv_id").sortWithinPartitions("conv_id", "page")
    return sorted_pages.mapInArrow(digest_partition, from_arrow_schema(schema))
