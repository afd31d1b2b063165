"""Tests for conversation repair against an exhaustive search. All turns are synthetic."""

import hashlib
import heapq
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from liftledger.llm import conversation_repair, edit_search
from liftledger.llm.conversation_repair import repair_conversations
from liftledger.llm.edit_search import DONE, START, cheapest_edits
from liftledger.llm.queries import repair_report
from tests.comparing import assert_rows_equal
from tests.llm.corpora import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")
COULD_BE_SOUND = re.compile("s?(ua)*u?")


def find_violations(messages):
    for pos, (role, text) in enumerate(messages):
        stripped = text.strip(" \t\n\x0b\x0c\r")
        if not stripped:
            yield "blank"
        elif (role, text) in messages[:pos]:
            yield "duplicate"
        else:
            yield None if stripped[-1] in ".!?" else "truncated"


def brute_force_repair(messages, skip_visited=True):
    """Search edit scripts in (cost, audit) order, validating results only against the role regex."""
    violations = list(find_violations(messages))
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, pos, turns = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if not COULD_BE_SOUND.fullmatch(initials) or (pos, initials[-1:]) in visited:
            continue
        if skip_visited:
            visited.add((pos, initials[-1:]))
        if pos == len(messages) and SOUND.fullmatch(initials):
            return cost, audit, turns
        candidates = [("I", 3, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(messages):
            candidates.append(("D", 4, []))
            if violations[pos] in (None, "truncated"):
                penalty, text = 3 * bool(violations[pos]), messages[pos][1]
                candidates += [
                    ("R", 3 + penalty, [(role, text)]) for role in ("user", "assistant")
                ]
                candidates.append(("K", penalty, [messages[pos]]))
        for edit, edit_cost, new_turns in candidates:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    pos + (edit != "I"),
                    (*turns, *new_turns),
                ),
            )


def reference_repair(rows):
    """Return the expected report rows and repaired turns."""
    conversations = defaultdict(list)
    report = []
    repaired = []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        messages = [(role, text) for _, _, role, text in sorted(conv_rows)]
        turn_numbers = {turn for has_number, turn, _, _ in conv_rows if has_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        transitions = [a[:1] + b[:1] for (a, _), (b, _) in itertools.pairwise(messages)]
        n_illegal = sum(
            transition not in ("su", "ua", "au") for transition in transitions
        )
        violation_counts = map(
            Counter(find_violations(messages)).__getitem__, conversation_repair.FAULTS
        )
        cost, audit, turns = brute_force_repair(messages)
        digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        gaps = gaps if gaps < 2**63 else None
        report.append(
            (conv_id, gaps, *violation_counts, n_illegal, cost, audit, digest)
        )
        repaired += [(conv_id, number, *turn) for number, turn in enumerate(turns)]
    return report, repaired


def make_malformed_conversation(seed, conv_id, size):
    rng = random.Random(seed)
    for turn in range(size):
        expected_role = ("user", "assistant")[turn % 2]
        role = rng.choice(
            [expected_role] * 8
            + ["user", "assistant", "system", "tool", "User", "", None]
        )
        text = rng.choice(
            [f"Line {turn}."] * 6 + [f"cut {turn}", "Again? \n", " \t", None]
        )
        yield conv_id, rng.choice([turn] * 8 + [turn + 1, 3 * turn, None]), role, text


def turns_from_symbols(symbols):
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    return [
        (
            roles[symbol.lower()],
            "" if symbol == "x" else f"{pos}" + "." * symbol.islower(),
        )
        for pos, symbol in enumerate(symbols)
    ]


def run_repair_search(symbols):
    edits = cheapest_edits(symbols + "$", START, DONE)
    return sum(step["cost"] for step in edits), "".join(step["edit"] for step in edits)


def test_search_matches_brute_force_on_all_short_conversations():
    for size in range(5):
        for symbols in map("".join, itertools.product("suaoSUAOx", repeat=size)):
            assert (
                run_repair_search(symbols)
                == brute_force_repair(turns_from_symbols(symbols), size > 3)[:2]
            ), symbols


def test_search_matches_brute_force_on_full_pages():
    rng = random.Random(0)
    pages = [symbol * 128 for symbol in "suaoUx"] + ["uua" * 42, "sUa" * 42]
    pages += ["".join(rng.choices("suuaaoSUAOx", k=128)) for _ in range(20)]
    for symbols in pages:
        assert (
            run_repair_search(symbols)
            == brute_force_repair(turns_from_symbols(symbols))[:2]
        ), symbols


def test_memoizing_failed_states_keeps_search_polynomial(monkeypatch):
    calls = Counter()
    original_descend = edit_search.ShortestPathSearch._descend

    def descend_spy(search, *node):
        calls[node] += 1
        return original_descend(search, *node)

    monkeypatch.setattr(edit_search.ShortestPathSearch, "_descend", descend_spy)
    run_repair_search("".join(random.Random(1).choices("suaoUAx", k=128)))
    assert max(calls.values()) == 1 and len(calls) < 128**2


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello!"),
        (2, "user", "Why?"),
        (2, "user", "Why?"),
        (5, "user", "Because the"),
    ]
    repairs = repair_conversations(
        make_df(spark, [(7, *row) for row in rows], TURNS_SCHEMA)
    )
    assert_rows_equal(repairs.summary(), [(7, 2, 0, 1, 1, 3, 13, "KIKKDR")])
    assert_rows_equal(
        repairs.turns(),
        [
            (7, 0, "system", "Be brief.", "K", 0),
            (7, 1, "user", "", "I", None),
            (7, 2, "assistant", "Hello!", "K", 1),
            (7, 3, "user", "Why?", "K", 2),
            (7, 4, "assistant", "Because the", "R", 5),
        ],
    )


@pytest.mark.parametrize("page_rows", [128, 4])
def test_malformed_conversations_match_brute_force_at_any_page_size(
    spark, monkeypatch, page_rows
):
    monkeypatch.setattr(conversation_repair, "PAGE_ROWS", page_rows)
    rows = [
        row
        for conv_id in range(80)
        for row in make_malformed_conversation(conv_id, conv_id, 1 + conv_id % 20)
    ]
    rows += [
        *make_malformed_conversation(-1, None, 9),
        *make_malformed_conversation(-2, 100, 70),
        *[(101, 3, "user", "Same.")] * 16,
    ]
    rows += [(102, None, "tool", None)] * 9 + [(103, None, None, None)]
    rows += [
        (104, -(2**63), "user", "é😀" * 200_000 + "?"),
        (104, 2**63 - 1, "agent", "\x00"),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("page", "rows", "size", "position", "odd.name")
    }
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(conflicting_columns)

    expected_report, expected_turns = reference_repair(rows)
    assert_rows_equal(repair_report(turns_df), expected_report)
    repairs = repair_conversations(turns_df)
    assert_rows_equal(
        repairs.turns().select("conv_id", "turn", "role", "text"), expected_turns
    )
    assert (
        repairs.whole.union(repairs.paged).filter(F.size("rows") > page_rows).isEmpty()
    )


def test_empty_input_produces_no_repairs(spark):
    turns_df = make_df(spark, [], TURNS_SCHEMA)
    assert (
        repair_report(turns_df).isEmpty()
        and repair_conversations(turns_df).turns().isEmpty()
    )
