"""Format chat turns as training text with a loss mask, using only built-in DataFrame functions.

The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows are
ordered by turn (nulls last), with ties broken by role and text. Duplicate rows count as separate
turns. A null role or text is treated as an empty string, rows with a null ``conv_id`` form one
conversation, and empty input returns no rows. Out-of-order turns are flagged but still formatted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from liftledger.llm.chat_template import REJECTED, ChatTemplate, segment
from liftledger.llm.expressions import between, characters, let, exclusive_prefix_sums
from liftledger.scaling import join_null_safe

_PAGE_KEYS = ["conv_id", "page"]
_MAX_LONG = 2**63 - 1


def format_pages(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), page_turns: int = 1024
) -> DataFrame:
    """Format one row per conversation and ``page`` (a range of turn numbers) to limit skew.

    Each row has the page's ``segments`` (``text``, ``loss``), ``n_turns`` and ``opens`` (true for
    the first page). It also has the validation result for the whole conversation: ``valid`` if
    every transition is allowed, ``first_error`` (the zero-based position of the first invalid turn,
    if any), and ``complete`` if the conversation is valid and ends in a final state.

    The state machine runs on each page from every possible state, so only the per-page results
    need to be combined per conversation.
    """
    position = coalesce(col("turn").cast("long"), lit(_MAX_LONG))
    normalized = turns.select(
        "conv_id",
        floor(position / page_turns).alias("page"),
        position.alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    pages = normalized.groupBy(_PAGE_KEYS).agg(
        _collect_sorted("turn", "role", "text").alias("turns")
    )
    segments = flatten(
        transform("turns", lambda turn: template.segments(turn.role, turn.text))
    )
    with_opening = array_prepend(segments, segment(lit(template.opening), lit(False)))
    return join_null_safe(
        pages, _validate_pages(normalized, template), _PAGE_KEYS
    ).select(
        *_PAGE_KEYS,
        when(col("opens"), with_opening).otherwise(segments).alias("segments"),
        size("turns").cast("long").alias("n_turns"),
        "opens",
        "valid",
        "complete",
        "first_error",
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), page_turns: int = 1024
) -> DataFrame:
    """Combine the output of ``format_pages`` into one training example per conversation.

    Adds the full ``formatted`` text and its ``loss_spans`` (code point offsets, end exclusive).
    Each example must fit in one row; for larger conversations, store the pages instead.
    """
    conversations = (
        format_pages(turns, template, page_turns)
        .groupBy("conv_id", "valid", "complete", "first_error")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            flatten(_collect_sorted("page", "segments").segments).alias("segments"),
        )
    )
    return with_formatted_text(conversations)


def with_formatted_text(df: DataFrame) -> DataFrame:
    """Add the ``formatted`` text and its ``loss_spans``, derived from each row's ``segments``."""
    spans = zip_with(
        "segments",
        exclusive_prefix_sums(transform("segments", lambda seg: length(seg.text))),
        lambda seg, start: when(
            seg.loss,
            struct(start.alias("start"), (start + length(seg.text)).alias("end")),
        ),
    )
    return df.withColumns(
        {
            "formatted": array_join("segments.text", ""),
            "loss_spans": array_compact(spans),
        }
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a formatted conversation."""
    return let(
        characters(formatted),
        lambda chars: transform(
            loss_spans,
            lambda span: ChatTemplate.unescape(between(chars, span.start, span.end)),
        ),
    )


def _collect_sorted(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))


def _progress(state: Column, n_accepted: Column) -> Column:
    return struct(state.alias("state"), n_accepted.cast("long").alias("accepted"))


def _validate_pages(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each page's ``opens`` flag and its conversation's state machine validation result."""

    def apply_turn(acc: Column, turn: Column) -> Column:
        return let(
            template.step(acc.state, turn.role),
            lambda state: _progress(
                state, acc.accepted + (state != REJECTED).cast("long")
            ),
        )

    def apply_page(acc: Column, page: Column) -> Column:
        outcome = page.outcomes[acc.state]
        return _progress(outcome.state, acc.accepted + outcome.accepted)

    outcomes = transform(
        sequence(lit(REJECTED), lit(len(template.states))),
        lambda state: aggregate("roles", _progress(state, lit(0)), apply_turn),
    )
    conversations = (
        turns.groupBy(_PAGE_KEYS)
        .agg(_collect_sorted("turn", "role").alias("roles"))
        .withColumn("outcomes", outcomes)
        .groupBy("conv_id")
        .agg(_collect_sorted("page", "outcomes").alias("pages"))
        .withColumn("end", aggregate("pages", _progress(lit(1), lit(0)), apply_page))
    )
    end = col("end")
    pages = conversations.select(
        "conv_id", "end", posexplode("pages.page").alias("at", "page")
    )
    return pages.select(
        *_PAGE_KEYS,
        (col("at") == 0).alias("opens"),
        (end.state != REJECTED).alias("valid"),
        end.state.isin([template.states[name] for name in template.final_states]).alias(
            "complete"
        ),
        when(end.state == REJECTED, end.accepted).alias("first_error"),
    )
