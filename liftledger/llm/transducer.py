"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

The transducer is the composition of three machines, expanded lazily for each input:

- the normaliser, which is deterministic and unweighted, maps characters and marks word boundaries;
- the lexicon, a trie whose states are the prefixes of pieces. A final state emits its id and
  returns to the root. An out-of-vocabulary character emits the ids of its bytes or, in a model
  without byte fallback, the unknown id once per run of such characters;
- for BPE models, an acceptor of the pairs of pieces that can be adjacent under the merge order.

A unigram piece's weight is its negated score. BPE scores are ranks, which are not additive, so a
BPE arc has zero weight if the acceptor allows it and infinite weight otherwise. Exactly one path
remains: the one that merging would produce. In both cases the encoding is the shortest path in the
tropical semiring.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable
from copy import copy
from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from liftledger.llm.arrays import run_start_mask
from liftledger.llm.normaliser import BOUNDARY, Normaliser, parse_character_map

# Unigram cost of an out-of-vocabulary character, added to the cost of the rarest piece.
_FALLBACK_PENALTY = 10
# Unigram score bonus for each byte of a user-defined piece after the first.
_USER_DEFINED_BONUS = 0.1
# If no piece spans a pair of characters, every path passes through the root between them, so the
# input can be split there and each segment encoded independently and cached. Each rule is a (split
# pattern, segment pattern) pair; a model uses the first rule that splits none of its pieces.
_PRETOKENIZE_RULES = (
    (
        r"[A-Za-zÀ-ÿ][.,;:!?]|[^ ][ \n]|\n.",
        r" *+(?:[A-Za-zÀ-ÿ]++(?=[ .,;:!?])|[^ \n]+|\n)| +",
    ),
    (r"[^ ] ", r" *+[^ ]+| +"),
    (r"(?!)", r"(?s).+"),
)
_REMEMBERED, _REMEMBERED_LENGTH = 1_000_000, 48

# One entry per BPE merge step of a piece: (first part, last part, rank of the next merge).
_MergeHistory = list[tuple[str, str, float]]


def compile_model(serialized: bytes) -> PieceTransducer:
    """Compile a serialized SentencePiece model. It must be a unigram or BPE model."""
    # Imported lazily, so that the other operators work without this optional dependency.
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    _require_supported(model)
    trainer = model.trainer_spec
    spec = model.normalizer_spec
    is_bpe = trainer.model_type == trainer.BPE
    rules = parse_character_map(spec.precompiled_charsmap)
    ids = {}
    costs = {}
    byte_ids = [trainer.unk_id] * 256
    surfaces = []
    user_defined = []
    for piece_id, entry in enumerate(model.pieces):
        piece = entry.piece.replace(BOUNDARY, " ")
        surface = piece.encode()
        if entry.type == piece_types.NORMAL:
            ids[piece], costs[piece] = piece_id, -entry.score
        elif entry.type == piece_types.USER_DEFINED:
            ids[piece], costs[piece] = piece_id, _USER_DEFINED_BONUS * (
                1 - len(entry.piece.encode())
            )
            user_defined.append(entry.piece)
        elif entry.type == piece_types.BYTE:
            surface = bytes.fromhex(entry.piece[3:5])
            byte_ids[surface[0]] = piece_id
        elif entry.type != piece_types.UNUSED:
            surface = (
                trainer.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
        surfaces.append(surface)

    # User-defined pieces take precedence over character map rules at the same position.
    if user_defined:
        match_user_defined = _longest_match_pattern(user_defined).match
        rules = {
            source: target
            for source, target in rules.items()
            if not match_user_defined(source)
        }
        rules.update(zip(user_defined, user_defined))
    return PieceTransducer(
        Normaliser(rules, " " * spec.add_dummy_prefix, spec.remove_extra_whitespaces),
        ids,
        costs,
        byte_ids,
        surfaces,
        unknown_id=trainer.unk_id,
        by_merges=is_bpe,
        frozen=[piece.replace(BOUNDARY, " ") for piece in user_defined if is_bpe],
    )


@dataclass
class PieceTransducer:
    """A compiled SentencePiece model. Word boundaries are represented internally as spaces."""

    normaliser: Normaliser
    ids: dict[str, int]
    costs: dict[str, float]
    byte_ids: list[int]
    # The UTF-8 input label of the arc that emits each id. Decoding inverts these arcs.
    surfaces: list[bytes]
    unknown_id: int
    by_merges: bool
    # Pieces that are always matched whole and never merged.
    frozen: list[str]

    def __post_init__(self) -> None:
        costs = dict.fromkeys(self.costs, 0.0) if self.by_merges else self.costs
        # A per-character offset makes all arc weights non-negative and affects every path equally.
        offset = max(0.0, *(-cost / len(piece) for piece, cost in costs.items()))
        self.fallback = (
            0.0 if self.by_merges else max(costs.values()) + _FALLBACK_PENALTY + offset
        )
        # Weight of the arc from each state back to the root. Any single character can fall back.
        states = {piece[:end] for piece in self.ids for end in range(1, len(piece) + 1)}
        self.weights = {
            state: math.inf if state[1:] else self.fallback for state in states
        }
        self.weights |= {
            piece: cost + offset * len(piece) for piece, cost in costs.items()
        }
        mergeable = self.ids.keys() - self.frozen
        self.stretch = next(
            re.compile(segment_pattern)
            for split_pattern, segment_pattern in _PRETOKENIZE_RULES
            if not any(map(re.compile(split_pattern).search, mergeable))
        )
        self._frozen = _longest_match_pattern(self.frozen)
        # Avoid reference cycles, so that a worker frees the caches as soon as it drops this object.
        histories = _BoundedCache(partial(_merge_history, self.costs))
        self._follows = _BoundedCache(
            partial(_is_valid_bpe_pair, self.costs, histories)
        )
        self._paths = _BoundedCache(copy(self)._shortest_path)

    def encode(self, text: str) -> bytes:
        """Encode a text as piece ids, packed as 32-bit integers."""
        symbols = self.normaliser(text)
        parts = self._frozen.split(symbols) if self.frozen else [symbols]
        parts[::2] = map(self._path, parts[::2])
        parts[1::2] = (array("i", [self.ids[piece]]).tobytes() for piece in parts[1::2])
        packed = b"".join(parts)
        if self.byte_ids[0] != self.unknown_id:
            return packed
        ids = np.frombuffer(packed, np.int32)
        return ids[(ids != self.unknown_id) | run_start_mask(ids)].tobytes()

    def _path(self, symbols: str) -> bytes:
        return b"".join(map(self._paths.__getitem__, self.stretch.findall(symbols)))

    def _shortest_path(self, symbols: str) -> bytes:
        """Run Dijkstra's algorithm on the input's lattice, breaking ties by furthest arc end."""
        get_weight, size = self.weights.get, len(symbols)
        backpointers, frontier = {0: ""}, []
        distance, pos, piece = 0.0, 0, ""
        while pos < size:
            end, state = pos + 1, symbols[pos]
            weight = get_weight(state, self.fallback)
            while weight is not None:
                if weight != math.inf:
                    heappush(frontier, (distance + weight, -end, piece, state))
                if end == size:
                    break
                state += symbols[end]
                end, weight = end + 1, get_weight(state)
            while pos in backpointers:
                distance, neg_end, previous, piece = heappop(frontier)
                if not self.by_merges or self._follows[previous, piece]:
                    pos = -neg_end
            backpointers[pos] = piece

        ids = array("i")
        while pos:
            piece = backpointers[pos]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend([self.byte_ids[byte] for byte in reversed(piece.encode())])
            pos -= len(piece)
        ids.reverse()
        return ids.tobytes()


def _longest_match_pattern(pieces: list[str]) -> re.Pattern:
    return re.compile(
        f"({'|'.join(map(re.escape, sorted(pieces, key=len, reverse=True)))})"
    )


def _merge_history(ranks: dict[str, float], piece: str) -> _MergeHistory:
    """Return the BPE merge steps that build a piece, or an empty list if it is unreachable."""
    parts, history = list(piece), []
    while True:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        rank = min(pair_ranks, default=math.inf)
        history.append((parts[0], parts[-1], rank))
        if rank == math.inf:
            return history if len(parts) == 1 else []
        pos = pair_ranks.index(rank)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]


def _is_valid_bpe_pair(
    ranks: dict[str, float], histories: dict[str, _MergeHistory], pair: tuple[str, str]
) -> bool:
    """Return whether BPE encodes the concatenation of two pieces as those same two pieces.

    Replays both merge histories and rejects the pair if a merge across the boundary outranks the
    next step of both. Ties go to the leftmost merge.
    """
    previous, piece = pair
    right_history = histories[piece]
    if not previous or not right_history:
        return bool(right_history)
    right_steps = iter(right_history)
    right_part, _, right_rank = next(right_steps)
    for _, left_part, left_rank in histories[previous]:
        while True:
            boundary_rank = ranks.get(left_part + right_part, math.inf)
            if left_rank > boundary_rank <= right_rank:
                return False
            if left_rank <= right_rank:
                break
            right_part, _, right_rank = next(right_steps)
    return True


class _BoundedCache(dict):
    """A memoisation cache that is cleared when full. Long keys are not cached."""

    def __init__(self, function: Callable) -> None:
        self.function = function

    def __missing__(self, key):
        result = self.function(key)
        if len(key) <= _REMEMBERED_LENGTH:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[key] = result
        return result


def _require_supported(model) -> None:
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    piece_types = model.SentencePiece
    unsupported = {
        "this model type": trainer.model_type not in (trainer.UNIGRAM, trainer.BPE),
        "character maps for decoding": model.denormalizer_spec.precompiled_charsmap,
        "boundaries other than a leading mark": trainer.treat_whitespace_as_suffix
        or not normaliser.escape_whitespaces,
        "BPE models with unused pieces": trainer.model_type == trainer.BPE
        and any(piece.type == piece_types.UNUSED for piece in model.pieces),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"not supported: {', '.join(found)}")
