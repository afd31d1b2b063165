"""Repair conversation structure with a minimum-cost sequence of edits.

Spark classifies each row's fault and encodes the row as one symbol for ``edit_search``. A
conversation that fits in one page needs a single shuffle. Longer ones are split into pages, each
searched independently for every pair of entry and exit states. The results are merged
hierarchically, and the route selected at the top level is propagated back down. No task holds more
than a page, and the result is identical to a single search over the whole conversation.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from liftledger.llm import edit_search
from liftledger.llm.edit_search import (
    DONE,
    END,
    VALID_ROLE_PAIRS,
    OTHER_ROLE,
    START,
    UNUSABLE,
)
from liftledger.llm.expressions import let
from liftledger.operators.ordering import with_row_number
from liftledger.scaling import broadcast_if_small, join_null_safe, written_copy

# Maximum number of rows (or row ranges, at higher levels) in one search.
PAGE_ROWS = 128
FAULTS = ("blank", "duplicate", "truncated")

_PAGE = ["conv_id", "page"]
_EDITS = "array<struct<edit: string, cost: long, row: int, role: string>>"
_ROUTES = "array<struct<entry: int, goal: int, cost: long, via: array<int>>>"


@dataclass(frozen=True)
class RepairResult:
    """Repaired pages of single-page (``whole``) and multi-page (``paged``) conversations.

    Each page has ``conv_id``, the ``page`` number, the original ``rows`` with their faults, the
    preceding row (``before``), and ``edits``: each ``edit`` with its ``cost`` and resulting turn.
    """

    whole: DataFrame
    paged: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns, with ``turn`` renumbered from 0 in each conversation.

        ``edit`` is K for a kept row, R for a reassigned role and I for an inserted row.
        ``source_turn`` is the original turn number.
        """

        def explode_turns(pages: DataFrame) -> DataFrame:
            rows = pages.select(
                *_PAGE, posexplode(repaired_turns()).alias("step", "new")
            )
            return rows.select(*_PAGE, "step", "new.*")

        single_page = explode_turns(self.whole).withColumn("position", col("step") + 1)
        multi_page = with_row_number(
            explode_turns(self.paged), ["conv_id"], ["page", "step"]
        )
        return single_page.unionByName(multi_page).selectExpr(
            "conv_id", "position - 1 AS turn", "role", "text", "edit", "source_turn"
        )

    def summary(self) -> DataFrame:
        """Return one summary row per conversation. See ``summarise_repairs``."""
        return summarise_repairs(self.whole).unionByName(summarise_repairs(self.paged))


def repair_conversations(turns: DataFrame) -> RepairResult:
    """Repair each conversation to an optional system turn plus user/assistant pairs, or no turns.

    Reads only ``conv_id``, ``turn``, ``role`` and ``text``. Rows are ordered by turn (nulls first),
    then by role and text. Roles are identified by their first letter. A row's fault is the first
    that applies: *blank* (only ASCII whitespace), *duplicate* (same role and text as an earlier
    row) or *truncated* (does not end in ``.``, ``!`` or ``?``).

    Keeping a row costs 0, reassigning its role 3, inserting an empty turn 3 and deleting a row 4.
    Blank and duplicate rows are always deleted, and retaining a truncated row costs an extra 3.
    Ties between minimum-cost repairs are broken by the lexicographic order of their edit codes.

    A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and
    empty input returns empty results. Texts of any length are held in memory one page at a time.
    """
    string_exprs = [
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    ]
    rows = turns.selectExpr("conv_id", "bigint(turn) AS turn", *string_exprs)
    sizes = rows.groupBy("conv_id").agg(count("*").alias("size"))
    long_convs = written_copy(sizes.where(col("size") > PAGE_ROWS))
    max_size = long_convs.agg(F.max("size")).first()[0]
    if not max_size:
        whole = _apply_edits(_build_single_pages(rows))
        return RepairResult(whole, whole.limit(0))

    long_convs = broadcast_if_small(long_convs, stored=True)
    whole = _build_single_pages(
        join_null_safe(rows, long_convs, ["conv_id"], "left_anti")
    )
    pages = written_copy(
        _paginate_long_conversations(join_null_safe(rows, long_convs, ["conv_id"]))
    )
    routes = _make_page_udf(edit_search.routes_through_rows, _ROUTES)("symbols")
    selected = _select_routes(
        pages.select(*_PAGE, routes.alias("routes")), _page_count(max_size)
    )
    return RepairResult(
        _apply_edits(whole),
        _apply_edits(join_null_safe(pages, selected.drop("via"), _PAGE)),
    )


def repaired_turns() -> Column:
    """Return a page's turns after repair, excluding deleted rows."""
    return F.filter("edits", lambda step: step.edit != "D")


def summarise_repairs(pages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate faults and edits per conversation, along with any ``extra_aggs`` over its pages.

    ``gaps`` counts missing turn numbers between the first and last (null on 64-bit overflow). Each
    of the three fault columns counts the affected rows, and ``illegal`` counts adjacent rows with
    an invalid role transition. ``audit`` concatenates the edit codes, and ``cost`` is their total.
    """

    def count_where(condition: Callable[[Column, Column], Column]) -> Column:
        def matches(row: Column, idx: Column) -> Column:
            previous = when(idx > 0, get("rows", idx - 1)).otherwise(col("before"))
            return condition(previous, row)

        return F.sum(size(F.filter("rows", matches)))

    def is_invalid_transition(previous: Column, row: Column) -> Column:
        return ~concat(_role_initial(previous), _role_initial(row)).isin(
            *VALID_ROLE_PAIRS
        )

    def is_new_turn_number(previous: Column, row: Column) -> Column:
        return ~row.turn.eqNullSafe(previous.turn)

    min_turn = F.min(array_min("rows.turn"))
    max_turn = F.max(array_max("rows.turn"))
    n_missing = (
        max_turn.cast("decimal(20)") - min_turn + 1 - count_where(is_new_turn_number)
    )
    audit = struct("page", array_join("edits.edit", "").alias("initials"))
    return pages.groupBy("conv_id").agg(
        coalesce(n_missing, lit(0)).try_cast("long").alias("gaps"),
        *(
            count_where(lambda _, row: row.fault == fault).alias(fault)
            for fault in FAULTS
        ),
        count_where(is_invalid_transition).alias("illegal"),
        F.sum(expr("aggregate(edits, 0L, (total, step) -> total + step.cost)")).alias(
            "cost"
        ),
        array_join(sort_array(collect_list(audit))["initials"], "").alias("audit"),
        *extra_aggs,
    )


def _role_initial(row: Column) -> Column:
    return substring(row.role, 1, 1)


def _with_fault(row: Column, is_duplicate: Column) -> Column:
    """Add a ``fault`` field to the row struct, null if the row has no fault."""

    def classify(trimmed: Column) -> Column:
        is_complete = (
            trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
        )
        blank, duplicate, truncated = FAULTS
        return (
            when(trimmed == "", blank)
            .when(is_duplicate, duplicate)
            .when(~is_complete, truncated)
        )

    return row.withField(
        "fault", let(rtrim(row.text, lit(string.whitespace)), classify)
    )


def _encode_page_symbols(is_last: Column) -> Column:
    """Encode a page's rows as the symbol string that ``edit_search`` expects."""

    def encode_row(row: Column) -> Column:
        role = when(_role_initial(row).isin(*"sua"), _role_initial(row)).otherwise(
            OTHER_ROLE
        )
        symbol = when(isnull(row.fault), role).when(
            row.fault == "truncated", upper(role)
        )
        return symbol.otherwise(UNUSABLE)

    return concat_ws("", transform("rows", encode_row), when(is_last, END)).alias(
        "symbols"
    )


def _build_single_pages(rows: DataFrame) -> DataFrame:
    def flag_fault(row: Column, idx: Column) -> Column:
        def is_earlier_match(other: Column, other_idx: Column) -> Column:
            return (
                (other_idx < idx) & (other.text == row.text) & (other.role == row.role)
            )

        return _with_fault(row, size(F.filter("rows", is_earlier_match)) > 0)

    sorted_rows = sort_array(collect_list(struct("turn", "role", "text")))
    pages = rows.groupBy("conv_id").agg(sorted_rows.alias("rows"))
    return pages.withColumn("rows", transform("rows", flag_fault)).select(
        "conv_id",
        lit(0).cast("long").alias("page"),
        "rows",
        get("rows", -1).alias("before"),
        _encode_page_symbols(lit(True)),
        lit(START).alias("entry"),
        lit(DONE).alias("goal"),
    )


def _paginate_long_conversations(rows: DataFrame) -> DataFrame:
    """Split long conversations into pages. To avoid skew, never groups by ``conv_id`` alone."""
    numbered = with_row_number(rows, ["conv_id"], ["turn", "role", "text"])
    first_seen = (
        numbered.groupBy("conv_id", "role", sha2("text", 256))
        .agg(F.min("position").alias("position"))
        .select("conv_id", "position", lit(True).alias("original"))
    )
    row = _with_fault(struct("turn", "role", "text"), isnull("original"))
    row_page = f"(position - 1) div {PAGE_ROWS}"
    # Copy each page's last row to the next page for comparison with that page's first row.
    next_row_page = f"least(position, size - 1) div {PAGE_ROWS}"
    assigned = join_null_safe(
        numbered, first_seen, ["conv_id", "position"], "left"
    ).select(
        "conv_id",
        expr(f"explode(sequence({row_page}, {next_row_page}))").alias("page"),
        expr(row_page).alias("own_page"),
        expr("position = size").alias("is_last"),
        "position",
        row.alias("row"),
    )
    in_page = col("page") == col("own_page")
    page_rows = sort_array(collect_list(when(in_page, struct("position", "row"))))
    pages = assigned.groupBy(*_PAGE).agg(
        page_rows["row"].alias("rows"),
        F.max(when(~in_page, col("row"))).alias("before"),
        F.max("is_last").alias("is_last"),
    )
    return pages.select(*_PAGE, "rows", "before", _encode_page_symbols(col("is_last")))


def _page_count(n_rows: int) -> int:
    return math.ceil(n_rows / PAGE_ROWS)


def _select_routes(ranges: DataFrame, max_ranges: int) -> DataFrame:
    """Select the route through each row range, given at most ``max_ranges`` per conversation."""
    if max_ranges == 1:
        routes = ranges.select(*_PAGE, inline("routes"))
        return routes.where(col("entry") == START).drop("cost")
    ranges = written_copy(ranges)
    parents = ranges.groupBy(
        "conv_id", expr(f"page div {PAGE_ROWS}").alias("page")
    ).agg(sort_array(collect_list(struct("page", "routes")))["routes"].alias("routes"))
    merged = _make_page_udf(edit_search.routes_through_stretches, _ROUTES)("routes")
    parent_routes = _select_routes(
        parents.withColumn("routes", merged), _page_count(max_ranges)
    )
    child_states = parent_routes.selectExpr(
        "conv_id",
        f"""inline(transform(slice(via, 2, size(via)), (goal, at) -> named_struct(
                'page', page * {PAGE_ROWS} + at, 'entry', via[at], 'goal', goal)))""",
    )
    via_expr = "filter(routes, route -> route.entry = entry AND route.goal = goal)[0].via AS via"
    return join_null_safe(ranges, child_states, _PAGE).selectExpr(
        *_PAGE, "entry", "goal", via_expr
    )


def _apply_edits(pages: DataFrame) -> DataFrame:
    def apply_edit(step: Column) -> Column:
        row = get("rows", step.row)
        return struct(
            step.edit.alias("edit"),
            step.cost.alias("cost"),
            row.turn.alias("source_turn"),
            coalesce(step.role, row.role).alias("role"),
            coalesce(row.text, lit("")).alias("text"),
        )

    search_udf = _make_page_udf(edit_search.cheapest_edits, _EDITS, repeats=True)
    planned = pages.withColumn("edits", search_udf("symbols", "entry", "goal"))
    return planned.select(
        *_PAGE, "rows", "before", transform("edits", apply_edit).alias("edits")
    )


def _make_page_udf(
    func: Callable, schema: str, repeats: bool = False
) -> Callable[..., Column]:
    """Wrap a per-page function in an Arrow UDF. Set ``repeats`` to cache results per batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    @arrow_udf(schema)
    def process_batch(*columns: pa.Array) -> pa.Array:
        solve = cache(func) if repeats else func
        return pa.array(
            map(solve, *(column.to_pylist() for column in columns)), arrow_type
        )

    return process_batch
