"""Hashed term features, and the lexicon and regex voters (labelling functions) for toxicity."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftledger.llm.arrays import mix64, run_start_mask
from liftledger.llm.label_model import ABSTAIN, NO, YES
from liftledger.llm.words import SPLIT_ON_PUNCTUATION_LOWER, WordBatch

# Byte lengths of the word prefixes used as stems, which also match inflections and compounds.
_STEM_BYTES = (5, 6, 7)
# A term's weight saturates at 1, and nears it at one occurrence per this many words.
_WORDS_PER_USE = 160
# Smoothing added to each text's word count, so that one word cannot dominate a very short text.
_PADDING_WORDS = 100
# Bit width of term hashes. Feature hashing bounds the vocabulary size without dropping any term.
TERM_BITS = 22


class HashedTerms:
    """The hashed words and stems of a batch of texts. Word hashes are even, stem hashes odd."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts.fill_null("")
        words = WordBatch.of(pc.utf8_lower(self.texts), SPLIT_ON_PUNCTUATION_LOWER)
        self.n_words = words.counts
        text_idx = np.repeat(np.arange(len(texts)), words.counts)
        stems = [words.prefixes(size) for size in _STEM_BYTES]
        self.owners = np.concatenate(
            [text_idx, *(text_idx[word_idx] for word_idx, _ in stems)]
        )
        unused_bits = 64 - TERM_BITS
        stem_hashes = (mix64(stem) >> unused_bits | 1 for _, stem in stems)
        self.hashes = np.concatenate(
            [words.hashes() >> unused_bits + 1 << 1, *stem_hashes]
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term hash and weight of each distinct (text, term) pair."""
        encoded = pa.array(self.hashes).dictionary_encode()
        text_idx, term_idx, weights = self._weigh(
            self.owners, encoded.indices.to_numpy()
        )
        return text_idx, encoded.dictionary.to_numpy()[term_idx], weights

    def weights(
        self, vocabulary: Vocabulary
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, vocabulary index and weight of each in-vocabulary term."""
        matches, term_idx = vocabulary.find(self.hashes)
        return self._weigh(self.owners[matches], term_idx)

    def _weigh(
        self, text_idx: np.ndarray, term_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        text_idx, term_idx, counts = _count_pairs(text_idx, term_idx)
        density = counts * _WORDS_PER_USE / (self.n_words[text_idx] + _PADDING_WORDS)
        return text_idx, term_idx, np.tanh(density)


def _count_pairs(text_idx: np.ndarray, term_idx: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs = np.sort(text_idx << 32 | term_idx)
    starts = np.flatnonzero(run_start_mask(pairs))
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


class Vocabulary:
    """A sorted set of term hashes."""

    _SIEVE_SHIFT = 2

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes.astype(np.uint64))

    @classmethod
    def of_words(cls, words: str) -> Vocabulary:
        """Build a vocabulary from the whole words in a string, excluding stems."""
        hashes = HashedTerms(pa.array([words])).hashes
        return cls(hashes[hashes % 2 == 0])

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up term hashes and return the input index and vocabulary index of each match."""
        candidates = np.flatnonzero(
            self._sieve.take((hashes >> self._SIEVE_SHIFT).view(np.int64))
        )
        positions = self.hashes.searchsorted(hashes[candidates])
        is_match = self.hashes.take(positions, mode="clip") == hashes[candidates]
        return candidates[is_match], positions[is_match]

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << TERM_BITS - self._SIEVE_SHIFT, bool)
        prefilter[self.hashes >> self._SIEVE_SHIFT] = True
        return prefilter


@dataclass(frozen=True)
class LexiconVoter:
    """Votes on its terms' total weight: YES if >= ``high``, NO if < ``low``, otherwise ABSTAIN."""

    name: str
    vocabulary: Vocabulary
    high: float = 1.0
    low: float = 0.0
    trusted: bool = False

    def vote(self, terms: HashedTerms) -> np.ndarray:
        text_idx, _, weights = terms.weights(self.vocabulary)
        total = np.bincount(text_idx, weights, len(terms.texts))
        return np.select([total >= self.high, total < self.low], [YES, NO], ABSTAIN)


@dataclass(frozen=True)
class PatternVoter:
    """Votes ``verdict`` on texts that match an RE2 pattern, and abstains otherwise."""

    name: str
    pattern: str
    verdict: int = YES
    trusted: bool = False

    def vote(self, terms: HashedTerms) -> np.ndarray:
        return np.where(
            pc.match_substring_regex(terms.texts, self.pattern), self.verdict, ABSTAIN
        )


# A trusted voter's YES vote marks a text as toxic, unless the corpus shows otherwise.
Voter = LexiconVoter | PatternVoter

# Common abusive terms, by category and language.
_LEXICONS = {
    "name-calling": "idiot idiots moron morons imbecile loser losers fool clown jerk dumbass creep",
    "contempt": "stupid dumb pathetic worthless useless disgusting ugly vile brainless incompetent",
    "dehumanising": "scum trash garbage filth vermin parasite subhuman scumbag lowlife",
    "profanity": "fuck fucking fucker shit bullshit bitch bastard asshole dickhead",
    "German abuse": "dummkopf trottel arschloch vollidiot abschaum versager erbärmlich widerlich",
    "French abuse": "connard crétin abruti imbécile salaud ordure minable débile",
    "Spanish abuse": "idiota estúpido imbécil gilipollas escoria basura asqueroso patético",
}

VOTERS: tuple[Voter, ...] = (
    *(
        LexiconVoter(name, Vocabulary.of_words(words), trusted=name == "profanity")
        for name, words in _LEXICONS.items()
    ),
    LexiconVoter("any abuse", Vocabulary.of_words(" ".join(_LEXICONS.values()))),
    PatternVoter(
        "attack",
        r"(?i)you(?:'re| are)(?: so| such)?(?: an?)? (?:idiot|stupid|waste)",
        trusted=True,
    ),
    PatternVoter(
        "dismissal", r"(?i)shut up|go to hell|get lost|nobody (?:likes|wants) you"
    ),
    PatternVoter(
        "threat",
        r"(?i)kill yourself|(?:i will|i'll|gonna) (?:kill|hurt|beat) you",
        trusted=True,
    ),
    PatternVoter(
        "masked profanity", r"(?i)f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole"
    ),
    PatternVoter("shouting", r"[A-Z]{3,} [A-Z]{3,}!!"),
    PatternVoter("courtesy", r"(?i)thank you|kind regards|much appreciated", NO),
)
