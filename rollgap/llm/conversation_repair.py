"""Minimum-cost repair of conversations with blank, duplicate, truncated or out-of-order turns.

A conversation may not fit in one task's memory, so it is split into pages. Each page is reduced to a min-plus
transition matrix, the matrices are multiplied in a tree reduction, and the minimum-cost path through the product gives
each page its start and end states. Single-page conversations skip these steps. Only role initials and faults are sent
to Python for the search; the texts are attached in Spark.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from rollgap.llm.tasks import sanitize_text
from rollgap.llm.turn_edits import (
    START,
    EditCosts,
    TransitionBuilder,
    Symbol,
    Transition,
    next_state,
    expected_role,
)
from rollgap.operators.ordering import with_row_index
from rollgap.operators.skew import skew_join, split_skewed_keys
from rollgap.runtime import iter_arrow_rows, materialize

TURNS_PER_PAGE = 256
FAULTS = ("blank", "duplicate", "truncated")

_PAGE_KEY = ["conversation", "page"]
_SORT_COLUMNS = ["turn", "role", "text"]
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_PAGE_CACHE_SIZE = 4096

_SYMBOLS_SQL = "transform(turns, t -> struct(if(left(t.role, 1) IN ('s', 'u', 'a'), left(t.role, 1), ''), t.fault))"
_STEPS_SQL = """transform(planned, step -> struct(
    step.edit, step.cost, turns[step.at].turn AS turn, turns[step.at].fault AS fault, turns[step.at].role AS old_role,
    coalesce(step.role, turns[step.at].role) AS role, coalesce(turns[step.at].text, '') AS text
)) AS steps"""

_TRANSITION_TYPE = pa.struct(
    {"costs": pa.list_(pa.list_(pa.float64())), "ranks": pa.list_(pa.list_(pa.int32()))}
)
_PAGE_STATES_TYPE = pa.list_(
    pa.struct({"page": pa.int64(), "before": pa.int32(), "after": pa.int32()})
)
_EDIT_PLAN_TYPE = pa.list_(
    pa.struct(
        {"edit": pa.string(), "cost": pa.int64(), "at": pa.int32(), "role": pa.string()}
    )
)
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_AUDIT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["conv_id", *_COUNT_COLUMNS], pa.int64()),
        "audit": pa.string(),
        "repaired_sha256": pa.string(),
    }
)


def _group_into_pages(turns: DataFrame) -> DataFrame:
    """Label each turn with its ``fault`` and collect a sorted array per page. Requires the ``repeated`` column."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("repeated"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    turn = struct(*_SORT_COLUMNS, "repeated", fault.alias("fault"))
    return turns.groupBy(*_PAGE_KEY).agg(sort_array(collect_list(turn)).alias("turns"))


def _paginate_short_conversations(turns: DataFrame) -> DataFrame:
    """Build the pages of single-page conversations in one shuffle."""
    occurrence = row_number().over(
        Window.partitionBy("conversation", "role", "text").orderBy("turn")
    )
    flagged_turns = turns.repartition("conversation").withColumns(
        {"repeated": occurrence > 1, "page": lit(0).cast("long")}
    )
    return _group_into_pages(flagged_turns).withColumns(
        {"closes": lit(True), "before": lit(START), "after": lit(START)}
    )


def _to_symbols(listed: list[dict]) -> tuple[Symbol, ...]:
    return tuple(tuple(symbol.values()) for symbol in listed)


def _compose_transitions(parts: list[dict]) -> Transition:
    return reduce(Transition.then, (Transition(**part["transition"]) for part in parts))


def _resolve_page_states(
    transitions: DataFrame, last_page: int, fan_in: int
) -> DataFrame:
    """Compute each page's ``before`` and ``after`` states on the minimum-cost path from the page transitions."""
    if last_page == 0:
        return transitions.selectExpr(
            *_PAGE_KEY, f"{START} AS before", f"{START} AS after"
        )

    @arrow_udf(from_arrow_type(_TRANSITION_TYPE))
    def compose_udf(groups: pa.Array) -> pa.Array:
        return pa.array(
            [_compose_transitions(parts)[:2] for parts in groups.to_pylist()],
            _TRANSITION_TYPE,
        )

    @arrow_udf(from_arrow_type(_PAGE_STATES_TYPE))
    def backtrack_udf(
        groups: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        states = [
            [
                (part["page"], *state_pair)
                for part, (_, *state_pair) in zip(
                    parts, _compose_transitions(parts).unroll(before, after)
                )
            ]
            for parts, before, after in zip(
                groups.to_pylist(), start_states.to_pylist(), end_states.to_pylist()
            )
        ]
        return pa.array(states, _PAGE_STATES_TYPE)

    sorted_parts = sort_array(collect_list(struct("page", "transition"))).alias("parts")
    groups = materialize(
        transitions.groupBy("conversation", expr(f"page div {fan_in} AS page")).agg(
            sorted_parts
        )
    )
    parent_states = _resolve_page_states(
        groups.select(*_PAGE_KEY, compose_udf("parts").alias("transition")),
        last_page // fan_in,
        fan_in,
    )
    return groups.join(parent_states, _PAGE_KEY).select(
        "conversation", inline(backtrack_udf("parts", "before", "after"))
    )


def _paginate_long_conversations(
    turns: DataFrame, costs: EditCosts, page_turns: int
) -> DataFrame:
    """Build the pages of multi-page conversations, grouping at most ``page_turns`` turns or transitions at a time."""

    @arrow_udf(from_arrow_type(_TRANSITION_TYPE))
    def transition_udf(symbols: pa.Array, closes: pa.Array) -> pa.Array:
        page_transitions = map(
            TransitionBuilder(costs).transition,
            map(_to_symbols, symbols.to_pylist()),
            closes.to_pylist(),
        )
        return pa.array(
            [transition[:2] for transition in page_transitions], _TRANSITION_TYPE
        )

    indexed_turns = with_row_index(
        turns, ["conversation"], _SORT_COLUMNS, "number"
    ).withColumn("digest", sha2("text", 256))
    dedup_keys = ["conversation", "role", "digest"]
    first_occurrences = indexed_turns.groupBy(*dedup_keys).agg(
        F.min("number").alias("first")
    )
    last_page_numbers = indexed_turns.groupBy("conversation").agg(
        expr(f"max(number) div {page_turns} AS last_page")
    )
    flagged_turns = skew_join(indexed_turns, first_occurrences, dedup_keys).selectExpr(
        *turns.columns, "number > first AS repeated", f"number div {page_turns} AS page"
    )
    joined_pages = skew_join(
        _group_into_pages(flagged_turns), last_page_numbers, ["conversation"]
    )
    pages = materialize(
        joined_pages.selectExpr(*_PAGE_KEY, "turns", "page = last_page AS closes")
    )
    transitions = pages.select(
        *_PAGE_KEY, transition_udf(expr(_SYMBOLS_SQL), "closes").alias("transition")
    )
    return pages.join(
        _resolve_page_states(
            transitions, pages.agg(F.max("page")).first()[0], page_turns
        ),
        _PAGE_KEY,
    )


def _plan_page(
    editor: TransitionBuilder,
    symbols: tuple[Symbol, ...],
    closes: bool,
    state: int,
    after: int,
) -> list[tuple]:
    """Return ``(edit, cost, turn index within the page, assigned role)`` for each edit of a page."""
    steps, turns = [], enumerate(symbols)
    for edit in editor.edits(symbols, closes, state, after):
        turn_index, (initial, fault) = (
            (None, ("", None)) if edit == "I" else next(turns)
        )
        steps.append(
            (
                edit,
                editor.costs.of(edit, fault),
                turn_index,
                expected_role(state) if edit in "IR" else None,
            )
        )
        state = next_state(state, edit, initial)
    return steps


def _edit_plan_column(costs: EditCosts) -> Column:
    @arrow_udf(from_arrow_type(_EDIT_PLAN_TYPE))
    def plan_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_plan_page = lru_cache(_PAGE_CACHE_SIZE)(
            partial(_plan_page, TransitionBuilder(costs))
        )
        for symbols, *other_columns in batches:
            plans = map(
                cached_plan_page,
                map(_to_symbols, symbols.to_pylist()),
                *(column.to_pylist() for column in other_columns),
            )
            yield pa.array(plans, _EDIT_PLAN_TYPE)

    return plan_udf(expr(_SYMBOLS_SQL), "closes", "before", "after")


def plan_repairs(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    page_turns: int = TURNS_PER_PAGE,
) -> DataFrame:
    """Find the minimum-cost edits that make rows of ``conv_id``, ``turn``, ``role`` and ``text`` valid conversations.

    Roles are identified by their initial, and the repaired sequence must match ``(s?(ua)+)?``. Each turn is labeled
    with the first fault that applies: ``blank`` (only ASCII whitespace), ``duplicate`` (same role and text as an
    earlier turn) or ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns must be deleted.

    The output has one row per ``conv_id`` and ``page`` of ``page_turns`` turns. Nearly all conversations fit in one
    row, flagged by ``is_whole``. Each element of ``steps`` holds the ``edit`` (D, I, K or R), its ``cost``, the source
    ``turn``, ``fault`` and ``old_role`` (all null for an insertion), and the resulting ``role`` and ``text``. Ties are
    broken by choosing the lexicographically smallest edit sequence.

    Turns are sorted by ``turn`` (nulls first), then role and text, and a repeated row counts as a duplicate. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Very long texts are not
    split, so a full page must fit in a task's memory. Other columns are ignored, and empty input yields no rows.
    """
    if page_turns < 2:
        raise ValueError("page_turns must be at least 2")
    turns = conversations.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        col("turn").cast("long").alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text(),
    )
    single_page_df, multi_page_df = split_skewed_keys(
        turns, ["conversation"], page_turns
    )
    pages = _paginate_short_conversations(single_page_df).withColumn(
        "is_whole", lit(True)
    )
    if multi_page_df is not None:
        pages = pages.unionByName(
            _paginate_long_conversations(multi_page_df, costs, page_turns).withColumn(
                "is_whole", lit(False)
            )
        )
    return pages.withColumn("planned", _edit_plan_column(costs)).selectExpr(
        "conversation.conv_id", "page", "is_whole", _STEPS_SQL
    )


def apply_repairs(repairs: DataFrame) -> DataFrame:
    """Apply ``plan_repairs`` output, returning ``conv_id``, ``turn`` (consecutive from 0), ``role`` and ``text``."""
    retained_steps = repairs.selectExpr(
        "conv_id",
        "page",
        "posexplode(filter(steps, step -> step.edit != 'D')) AS (at, step)",
    )
    turns = with_row_index(
        retained_steps.select("conv_id", "page", "at", "step.role", "step.text"),
        ["conv_id"],
        ["page", "at"],
    )
    return turns.selectExpr("conv_id", "row_index AS turn", "role", "text")


def _audit_conversation(conv_id: int | None, pages: Iterator[dict]) -> dict:
    counts = Counter(dict.fromkeys(_COUNT_COLUMNS, 0))
    edit_codes = bytearray()
    repaired_hash = hashlib.sha256()
    prev_step, separator = None, ""
    for step in (step for page in pages for step in page["steps"]):
        edit_codes += step["edit"].encode()
        counts["cost"] += step["cost"]
        if step["edit"] != "D":
            repaired_hash.update(f"{separator}{step['role']}:{step['text']}".encode())
            separator = "\n"
        if step["edit"] == "I":
            continue
        if step["fault"]:
            counts[step["fault"]] += 1
        if prev_step:
            counts["illegal"] += prev_step["old_role"][:1] + step["old_role"][
                :1
            ] not in ("su", "ua", "au")
            counts["gaps"] += (
                0
                if prev_step["turn"] is None
                else max(step["turn"] - prev_step["turn"] - 1, 0)
            )
        prev_step = step
    return {
        "conv_id": conv_id,
        **counts,
        "audit": edit_codes.decode(),
        "repaired_sha256": repaired_hash.hexdigest(),
    }


def audit_repairs(repairs: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Summarize ``plan_repairs`` output as one row per ``conv_id``.

    The report counts ``gaps`` (missing turn numbers, ignoring nulls), turns with each fault, and ``illegal`` pairs of
    adjacent turns, whose role initials are not ``su``, ``ua`` or ``au``. ``cost`` is the total edit cost, ``audit`` is
    the sequence of edit codes, and ``repaired_sha256`` is the hash of the repaired ``role:text`` lines. Hashing is
    sequential within a conversation but streams one page at a time. If ``expected`` is given, the report instead has
    one row per distinct ``conv_id`` in ``expected``, with zero counts for conversations that have no turns.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit_rows = (
            _audit_conversation(*conversation)
            for conversation in groupby(iter_arrow_rows(batches), itemgetter("conv_id"))
        )
        while batch_rows := list(islice(audit_rows, 10_000)):
            yield pa.RecordBatch.from_pylist(batch_rows, _AUDIT_SCHEMA)

    multi_page_repairs = (
        repairs.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "page")
    )
    report = (
        repairs.where("is_whole")
        .union(multi_page_repairs)
        .mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))
    )
    if expected is None:
        return report
    expected_ids = expected.selectExpr("bigint(conv_id) AS id").distinct()
    defaults = _audit_conversation(None, iter(()))
    audit_columns = (
        coalesce(name, lit(defaults[name])).alias(name)
        for name in _AUDIT_SCHEMA.names[1:]
    )
    return expected_ids.join(report, expr("id <=> conv_id"), "left").select(
        col("id").alias("conv_id"), *audit_columns
    )
