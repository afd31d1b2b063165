"""SentencePiece text normaliser, implemented as a deterministic longest-match transducer."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

BOUNDARY = "▁"


@dataclass
class Normaliser:
    """Applies normalisation ``rules`` to text and converts word boundary markers to spaces."""

    rules: dict[str, str]
    dummy_prefix: str
    collapse_spaces: bool

    def __post_init__(self) -> None:
        self._longest = max(map(len, self.rules), default=0)
        # Every rule match falls entirely within one cluster, so other text can be skipped.
        single_char = _char_class_pattern(
            source for source in self.rules if len(source) == 1
        )
        continuation = _char_class_pattern(
            char for source in self.rules for char in source[1:]
        )
        self._cluster = re.compile(f"(?s).{continuation}+|{single_char}")

    def __call__(self, text: str) -> str:
        mapped = self._cluster.sub(self._rewrite, text) if self.rules else text
        if self.collapse_spaces:
            text = mapped = re.sub(" +", " ", mapped).lstrip(" ").rstrip(" " + BOUNDARY)
        return text and self.dummy_prefix + mapped.replace(BOUNDARY, " ")

    def _rewrite(self, match: re.Match) -> str:
        cluster, pos, parts = match[0], 0, []
        while pos < len(cluster):
            source = cluster[pos : pos + self._longest]
            while source[1:] and source not in self.rules:
                source = source[:-1]
            parts.append(self.rules.get(source, source))
            pos += len(source)
        return "".join(parts)


def parse_character_map(charsmap: bytes) -> dict[str, str]:
    """Parse rules from a precompiled character map (a double-array trie, then target strings)."""
    if not charsmap:
        return {}
    size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", size // 4, 4).tolist()
    targets = charsmap[4 + size :]

    def get_next_state(index: int) -> int:
        return index ^ (units[index] >> 10) << (8 if units[index] & 0x200 else 0)

    # A unit with the top bit set holds a target offset. Any other unit is a transition, stored at
    # index (state XOR label): its low byte is the label and the next bit flags a final state.
    transitions = defaultdict(list)
    for index, unit in enumerate(units):
        if (label := unit & 0xFF) and not unit >> 31:
            transitions[index ^ label].append(
                (bytes([label]), get_next_state(index), unit & 0x100)
            )

    rules, stack = {}, [(b"", get_next_state(0))]
    while stack:
        prefix, state = stack.pop()
        for label, next_state, is_final in transitions[state]:
            stack.append((prefix + label, next_state))
            if is_final:
                start = units[next_state] & 0x7FFFFFFF
                rules[(prefix + label).decode()] = targets[
                    start : targets.index(0, start)
                ].decode()
    return rules


def _char_class_pattern(chars: Iterable[str]) -> str:
    """Build a regex character class for ``chars``, using ranges for faster matching."""
    codes = set(map(ord, chars))
    starts = sorted(code for code in codes if code - 1 not in codes)
    ends = sorted(code for code in codes if code + 1 not in codes)
    ranges = "".join(rf"\U{start:08x}-\U{end:08x}" for start, end in zip(starts, ends))
    return f"[{ranges}]" if ranges else r"[^\s\S]"
