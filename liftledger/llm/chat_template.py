"""Declarative chat templates, and the column expressions that they compile to."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    when,
    zip_with,
)

from liftledger.llm.expressions import let

# The state that a turn out of order leads to, and that nothing leaves.
REJECTED = 0


@dataclass(frozen=True)
class ChatTemplate:
    """Which role may speak when, how turns are marked, and what a model is trained on.

    A conversation is ``opening`` and then, for each turn, ``role_start``, the role, ``role_end``,
    the text and ``turn_end``.
    """

    # For each state, the state that each role allowed in it leads to. The first is the start.
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked", "tool": "asked"},
        }
    )
    final_states: tuple[str, ...] = ("answered",)
    opening: str = "<s>"
    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    # Whether those roles also learn to end their turn.
    loss_on_turn_end: bool = False
    # Further strings that a tokenizer treats as special. The markers above are always reserved.
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        targets = {
            state for moves in self.transitions.values() for state in moves.values()
        }
        if unknown := targets.union(self.final_states) - set(self.transitions):
            raise ValueError(
                f"states without an entry in the transitions: {sorted(unknown)}"
            )
        if not all(
            marker.strip() for marker in (self.role_start, self.role_end, self.turn_end)
        ):
            raise ValueError(
                "roles and turns need visible markers, or they cannot be read back"
            )
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> list[str]:
        """The strings that no escaped text contains."""
        markers = (
            self.opening,
            self.role_start,
            self.role_end,
            self.turn_end,
            *self.reserved,
        )
        return [marker.strip() for marker in markers if marker.strip()]

    @property
    def states(self) -> dict[str, int]:
        """The number of each state. The start is 1."""
        return {name: number for number, name in enumerate(self.transitions, 1)}

    def step(self, state: Column, role: Column) -> Column:
        """The state after a role has spoken."""
        following = when(state == REJECTED, REJECTED)
        for source, moves in self.transitions.items():
            for speaker, target in moves.items():
                allowed = (state == self.states[source]) & (role == speaker)
                following = following.when(allowed, self.states[target])
        return following.otherwise(REJECTED)

    def escape(self, text: Column) -> Column:
        """Double each backslash, and put one after the first character of each control string."""
        inside = (
            f"(?<={re.escape(word[0])})(?={re.escape(word[1:])})"
            for word in self.controls
        )
        return regexp_replace(text, "|".join([r"(?=\\)", *inside]), r"\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """The header, the text and the end of a turn, each with its ``loss`` flag."""
        learnt = role.isin(*self.loss_roles)
        header = concat(lit(self.role_start), self.escape(role), lit(self.role_end))
        return array(
            segment(header, lit(False)),
            segment(self.escape(text), learnt),
            segment(lit(self.turn_end), learnt & lit(self.loss_on_turn_end)),
        )

    def parse(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted conversation."""
        markers = self.role_start, self.role_end, self.turn_end
        pattern = lit("(?s)" + "(.*?)".join(map(re.escape, markers)))
        return let(
            substr(formatted, lit(len(self.opening) + 1)),
            lambda turns: zip_with(
                regexp_extract_all(turns, pattern, 1),
                regexp_extract_all(turns, pattern, 2),
                lambda role, text: struct(
                    self.unescape(role).alias("role"), self.unescape(text).alias("text")
                ),
            ),
        )


def segment(text: Column, loss: Column) -> Column:
    """A piece of formatted text, and whether a model is trained on it."""
    return struct(text.alias("text"), loss.alias("loss"))
