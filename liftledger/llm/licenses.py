"""Licence detection by the Dice coefficient of word bigrams, using only DataFrame functions.

Sets A and B can reach ``2 |A ∩ B| / (|A| + |B|) >= t`` only if they share ``t / (2 - t)`` of the
bigrams of each. This bound is used for pruning twice: a template is a candidate only if the
document contains enough of its bigrams, and is then compared only with passages of compatible size.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    exists,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from liftledger.llm.expressions import let
from liftledger.llm.frames import text, with_struct_fields
from liftledger.llm.license_templates import TEMPLATES, Template

# Templates are embedded in the query plan as literals, so their total size is capped.
TEMPLATE_CHARS = 4 << 20

_COPYRIGHT_PATTERN = r"(?:copyright ?(?:\(c\)|©|[0-9]{4})|© ?[0-9]{4})"
# Licence notice prefixes, all normalised to one form, and each following word in that sentence.
_NOTICE_PATTERN = (
    r"(?:\b(?:licensed|released|distributed|published|available|provided|offered)\s++under"
    r"(?:\s++the\s++terms\s++of)?(?:\s++(?:the|an?)\b)?|spdx-license-identifier:)\s++"
)
_NOTICE_WORD_PATTERN = r"(?:(?<=\nlicensed under )|\G(?!\A))([^ \n]*+)(?<![.!?]) "
# Version prefixes and a trailing ".0", stripped so that "version 2.0" and "v2" both become "2".
_VERSION_PATTERN = r"(?:\b|(?<=gpl))v(?:ersion|\.)?\s*+(?=[0-9])|(?<=[0-9])\.0\b"
_SENTENCE_BREAK_PATTERN = r"[.!?]\s|\n"
# Prevents floating-point error from pruning a pair that lies exactly on a bound.
_EPSILON = 1e-9

# Passage boundaries are word offsets, end exclusive.
_MATCH_TYPE = "struct<negated: double, license: string, start: int, end: int>"
_RUN_TYPE = "struct<start: int, size: int>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find the templates that match a passage of each document with a Dice score >= ``threshold``.

    A passage is any run of consecutive sentences or lines, up to the whole text. It may also start
    at a notice such as "released under" or an SPDX tag, and end at any word of that sentence.
    Case, punctuation, the spelling of "licence", version formats and copyright holders are
    ignored. Each passage is assigned its best template; ties go to the licence that sorts first.
    A match is suppressed if over half its words overlap a higher-scoring match, or a longer one
    with the same score. This prevents part of a licence from being reported as a related licence.

    Adds ``licenses`` (each ``license`` with its highest ``dice``, in descending order), and the top
    entry as ``license`` and ``dice``. If nothing matches, as with null, empty or one-word text, the
    list is empty and both columns are null. Requires no shuffle and does not read ``doc_id``. Each
    text is held in memory in full, and run time is linear in its length.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    compiled = _compile_templates(docs.sparkSession, templates)
    vocabulary = sorted(
        {bigram for template in compiled for bigram in template.bigrams}
    )
    template_array = array(
        *(
            struct(
                lit(template.license).alias("license"),
                split(lit("\n".join(template.bigrams)), "\n").alias("bigrams"),
            )
            for template in compiled
        )
    )
    min_overlap = threshold / (2 - threshold) - _EPSILON
    min_bigrams = min_overlap * min(len(template.bigrams) for template in compiled)

    def find_candidates(bigrams: Column) -> Column:
        return when(
            F.size(bigrams) >= min_bigrams,
            _candidate_templates(bigrams, template_array, min_overlap),
        )

    def find_licenses(body: Column) -> Column:
        def match_passages(candidates: Column) -> Column:
            matches = _passage_matches(body, candidates, threshold, min_overlap)
            return when(F.size(candidates) > 0, _group_by_license(matches))

        bigrams = array_distinct(
            F.filter(_bigrams(body), lambda bigram: bigram.isin(vocabulary))
        )
        return coalesce(let(let(bigrams, find_candidates), match_passages), array())

    def build_result(licenses: Column) -> Column:
        top = get(licenses, 0)
        return struct(
            licenses.alias("licenses"),
            top.license.alias("license"),
            top.dice.alias("dice"),
        )

    return with_struct_fields(
        docs, let(let(_normalise_text(text(), templates), find_licenses), build_result)
    )


def _compile_templates(spark: SparkSession, templates: Sequence[Template]) -> list[Row]:
    """Return each template's ``license`` and ``bigrams``, preprocessed the same way as documents."""
    if not 0 < sum(len(template.text) for template in templates) <= TEMPLATE_CHARS:
        raise ValueError(
            f"templates must have between 1 and {TEMPLATE_CHARS} characters in all"
        )
    rows = array(*(struct(*map(lit, template)) for template in templates))
    templates_df = (
        spark.range(1, numPartitions=1).select(inline(rows)).toDF("license", "text")
    )
    bigrams = array_distinct(_bigrams(_normalise_text(col("text"), templates)))
    compiled = templates_df.select("license", bigrams.alias("bigrams")).collect()
    if not all(template.bigrams for template in compiled):
        raise ValueError("every template needs at least two words")
    return compiled


def _normalise_text(body: Column, templates: Sequence[Template]) -> Column:
    def replace_if_contains(
        column: Column, keywords: Sequence[str], pattern: str, replacement: str
    ) -> Column:
        def apply_replacement(value: Column) -> Column:
            has_keyword = array_contains(array(*map(value.contains, keywords)), True)
            return when(
                has_keyword, regexp_replace(value, pattern, replacement)
            ).otherwise(value)

        return let(column, apply_replacement)

    body = replace(lower(body), lit("licenc"), lit("licens"))
    body = replace_if_contains(
        body, ["under", "spdx"], _NOTICE_PATTERN, "\nlicensed under "
    )
    body = replace_if_contains(body, ["licens", "cc0"], _VERSION_PATTERN, " ")
    body = replace_if_contains(body, ["licensed under"], _NOTICE_WORD_PATTERN, "$1\n")
    return replace_if_contains(
        body, ["copyright", "©"], _copyright_holder_pattern(templates), ""
    )


def _copyright_holder_pattern(templates: Sequence[Template]) -> str:
    """Build a regex for a copyright notice, up to a sentence end, line end or template opening."""
    openings = {
        " ".join(re.findall(r"[^\W_]+", template.text.lower())[:2])
        for template in templates
    }
    return rf"(?m){_COPYRIGHT_PATTERN}[^\n]*?(?=\b(?:{'|'.join(sorted(openings))})\b|\. |$)"


def _split_words(passage: Column) -> Column:
    return array_remove(split(passage, r"[^\p{L}\p{N}]+"), "")


def _adjacent_pairs(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return transform(next_words, lambda word, i: concat(words[i], lit(" "), word))


def _bigrams(passage: Column) -> Column:
    return let(_split_words(passage), _adjacent_pairs)


def _count_shared_bigrams(bigrams: Column, template: Column) -> Column:
    return F.size(array_intersect(bigrams, template.bigrams))


def _candidate_templates(
    bigrams: Column, templates: Column, min_overlap: float
) -> Column:
    """Return the templates that a subset of the distinct ``bigrams`` could match."""

    def could_match(template: Column) -> Column:
        min_shared = min_overlap * F.size(template.bigrams)
        return (F.size(bigrams) >= min_shared) & (
            _count_shared_bigrams(bigrams, template) >= min_shared
        )

    return F.filter(templates, could_match)


def _passage_matches(
    body: Column, candidates: Column, threshold: float, min_overlap: float
) -> Column:
    """Find the best match, if any, for each run of sentences or lines in one pass over the text."""

    def build_state(window: Column, matches: Column) -> Column:
        return struct(window.alias("window"), matches.alias("found"))

    def collect_matches(acc: Column) -> Column:
        window = acc.window

        def score_runs(window_candidates: Column) -> Column:
            best_matches = transform(
                window.runs,
                lambda run: _best_match(
                    window, run, window_candidates, threshold, min_overlap
                ),
            )
            return when(
                F.size(window_candidates) > 0, array_compact(best_matches)
            ).otherwise(array())

        return concat(
            acc.found,
            let(
                _candidate_templates(window.recent, candidates, min_overlap), score_runs
            ),
        )

    def add_sentence(acc: Column, words: Column) -> Column:
        return build_state(
            _advance_window(acc.window, words, candidates, min_overlap),
            collect_matches(acc),
        )

    def empty_array(element_type: str) -> Column:
        return array().cast(f"array<{element_type}>")

    sentences = transform(split(body, _SENTENCE_BREAK_PATTERN), _split_words)
    initial = build_state(
        _build_window(
            empty_array("string"), lit(0), empty_array("string"), empty_array(_RUN_TYPE)
        ),
        empty_array(_MATCH_TYPE),
    )
    return aggregate(
        F.filter(sentences, lambda words: F.size(words) > 0),
        initial,
        add_sentence,
        collect_matches,
    )


def _build_window(
    last_word: Column, end: Column, recent_bigrams: Column, runs: Column
) -> Column:
    """Build the sliding window state for the sentence ``runs`` ending at ``end``, longest first.

    ``last_word`` holds their final word. The runs' bigram sets are nested, so each is the first
    ``size`` entries of the distinct ``recent_bigrams``.
    """
    return struct(
        last_word.alias("last"),
        end.alias("end"),
        recent_bigrams.alias("recent"),
        runs.alias("runs"),
    )


def _advance_window(
    window: Column, words: Column, candidates: Column, min_overlap: float
) -> Column:
    """Append a sentence to every run in the window and start a new run from it.

    Prunes runs that are too large to ever match a candidate, and runs with the same bigrams as a
    shorter run, which would always score the same. This bounds the window size by the template size.
    """

    def build_run(start: Column, size: Column) -> Column:
        return struct(start.alias("start"), size.alias("size"))

    def extend_window(sentence_bigrams: Column, added_bigrams: Column) -> Column:
        def extend_runs(seen_positions: Column) -> Column:
            def extend_run(run: Column) -> Column:
                n_seen = F.size(
                    F.filter(seen_positions, lambda position: position <= run.size)
                )
                return build_run(run.start, run.size + F.size(added_bigrams) - n_seen)

            return concat(
                transform(window.runs, extend_run),
                array(build_run(window.end, F.size(sentence_bigrams))),
            )

        def prune_runs(runs: Column) -> Column:
            def should_keep(run: Column, i: Column) -> Column:
                fits = exists(
                    candidates,
                    lambda template: F.size(template.bigrams) >= min_overlap * run.size,
                )
                return fits & ~run.size.eqNullSafe(get(runs, i + 1).size)

            return F.filter(runs, should_keep)

        def build_next_window(runs: Column) -> Column:
            max_size = coalesce(get(runs, 0).size, lit(0))
            recent_bigrams = F.slice(
                array_union(added_bigrams, window.recent), 1, max_size
            )
            return _build_window(
                F.slice(words, -1, 1), window.end + F.size(words), recent_bigrams, runs
            )

        positions = transform(
            added_bigrams, lambda bigram: array_position(window.recent, bigram)
        )
        return let(
            let(let(array_remove(positions, 0), extend_runs), prune_runs),
            build_next_window,
        )

    boundary_bigram = transform(
        window.last, lambda word: concat(word, lit(" "), words[0])
    )
    return let(
        array_distinct(_adjacent_pairs(words)),
        lambda bigrams: let(
            array_union(bigrams, boundary_bigram),
            lambda added: extend_window(bigrams, added),
        ),
    )


def _best_match(
    window: Column,
    run: Column,
    candidates: Column,
    threshold: float,
    min_overlap: float,
) -> Column:
    """Return a run's best match as (negated Dice coefficient, licence, start, end), or null."""

    def select_best(bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            sizes = F.size(bigrams), F.size(template.bigrams)
            dice = 2 * _count_shared_bigrams(bigrams, template) / (sizes[0] + sizes[1])
            match = struct(-dice, template.license, run.start, window.end).cast(
                _MATCH_TYPE
            )
            return when(least(*sizes) >= min_overlap * greatest(*sizes), match)

        return array_min(
            F.filter(
                transform(candidates, score_template), lambda m: -m.negated >= threshold
            )
        )

    return let(F.slice(window.recent, 1, run.size), select_best)


def _supersedes(other: Column, match: Column) -> Column:
    """Return whether ``other`` outranks ``match`` and covers more than half of its passage."""
    overlap = least(other.end, match.end) - greatest(other.start, match.start)
    lengths = other.end - other.start, match.end - match.start
    wins_tiebreak = (other.negated == match.negated) & (lengths[0] > lengths[1])
    return ((other.negated < match.negated) | wins_tiebreak) & (
        2 * overlap > lengths[1]
    )


def _group_by_license(matches: Column) -> Column:
    def select_best_per_license(sorted_matches: Column) -> Column:
        def add_match(acc: Column, match: Column) -> Column:
            is_duplicate = array_contains(acc.license, match.license)
            is_superseded = exists(
                sorted_matches, lambda other: _supersedes(other, match)
            )
            entry = struct(
                match.license.alias("license"), (-match.negated).alias("dice")
            )
            return when(is_duplicate | is_superseded, acc).otherwise(
                concat(acc, array(entry))
            )

        initial = array().cast("array<struct<license: string, dice: double>>")
        return aggregate(sorted_matches, initial, add_match)

    return let(sort_array(matches), select_best_per_license)
