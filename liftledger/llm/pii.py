"""Information-theoretic PII sanitisation using only DataFrame functions.

Masking an identifier is not enough if it can be inferred from context. Across N documents, an
entity c has information content ``IC(c) = log(N / n(c))``, of which a term t discloses
``PMI(c; t) = log(N * n(c, t) / (n(c) * n(t)))``. A term that discloses too large a fraction is
replaced with its most specific safe generalisation, or redacted if there is none.

Based on Sánchez and Batet, "C-sanitized" (2016), using the corpus as the knowledge base.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    lit,
    lower,
    repeat,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from liftledger.llm.disclosure import find_disclosing_terms
from liftledger.llm.expressions import (
    between,
    characters,
    let,
    sorted_contains,
    exclusive_scan,
)
from liftledger.llm.frames import row_key, text, with_struct_fields, with_lookup
from liftledger.llm.generalisations import Hierarchy, by_prefix
from liftledger.llm.identifiers import IDENTIFIERS, Identifier, contains_identifier
from liftledger.scaling import salted_join, written_copy

REDACTION_MARKER = "[REDACTED]"

# Listing a-z first avoids a Unicode category lookup for most characters.
_TERM_CHARS = r"a-z\p{L}\p{M}\p{N}"
_TERM = Identifier("term", f"[{_TERM_CHARS}]+")
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, kind: string, end: int, replacement: string>>"
)


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_support: int = 2,
    identifiers: Sequence[Identifier] = IDENTIFIERS,
    generalise: Hierarchy = by_prefix,
) -> DataFrame:
    """Mask identifiers and any terms in the same document that would disclose them.

    Terms are lowercased alphanumeric sequences. A term co-occurs with an entity if both appear
    anywhere in the same document. It is risky if they co-occur in at least ``min_support``
    documents and it discloses at least ``max_disclosure`` of the entity's information content.
    Every occurrence in those documents is then replaced. Generalisations are evaluated the same
    way, and count as occurring wherever any of their descendant terms does.

    Adds ``sanitised_text`` and ``spans`` (``kind``, ``start``, ``end``, ``replacement``). Offsets
    are in code points, end exclusive. Spans are sorted by start, then by ``identifiers`` order,
    with kind "term" last. Text without identifiers, including null or empty text, is unchanged and
    has no spans. Every row counts as a document, including duplicates and rows without an ID. Each
    text must fit in a single task's memory, as a character array if it contains an identifier.

    Intermediate results in the shared directory contain offsets and 64-bit hashes, but no raw text,
    terms or identifiers.
    """
    text_col = coalesce(text(), lit(""))
    has_pii = contains_identifier(identifiers, text_col)
    pii_docs = docs.filter(has_pii).select(
        row_key().alias("row"), text_col.alias("text")
    )
    pii_docs = pii_docs.withColumn("mentions", _find_mentions(col("text"), identifiers))
    context_text = _blank_mentions(col("text"), col("mentions"))
    profiles = pii_docs.withColumn("vocabulary", _vocabulary(context_text, generalise))
    # A term adjacent to an identifier, as in "host192.0.2.1", only appears after blanking.
    adjacent_terms = array_except("vocabulary", _vocabulary(col("text"), generalise))
    profiles = written_copy(
        profiles.select(
            "row",
            "mentions",
            sort_array(_hash_terms(col("vocabulary"))).alias("vocabulary"),
            _hash_terms(adjacent_terms).alias("uncovered"),
        )
    )

    entities = _frequent_entities(profiles, min_support)
    frequencies = _term_frequencies(
        docs.select(text_col.alias("text")), profiles, generalise
    )
    terms = _cooccurring_terms(
        entities, profiles, frequencies.filter(col("with_term") >= min_support)
    )
    risky_terms = find_disclosing_terms(
        entities, terms, docs.count(), max_disclosure, min_support
    )
    # Join the few risky terms back to each document to avoid shuffling all of its words.
    sorted_terms = sort_array(collect_list("term"))
    risky_by_doc = (
        written_copy(risky_terms).groupBy("row").agg(sorted_terms.alias("risky"))
    )
    lookup = (
        profiles.select("row", "mentions")
        .dropDuplicates(["row"])
        .join(risky_by_doc, "row", "left")
    )

    def build_result(spans: Column, sanitised: Column) -> Column:
        output_spans = transform(spans, lambda span: span.dropFields("rank"))
        return struct(output_spans.alias("spans"), sanitised.alias("sanitised_text"))

    def mask_document(match: Column) -> Column:
        mention_spans = transform(
            match.mentions, lambda mention: mention.dropFields("entity")
        )
        blanked = _blank_mentions(text_col, match.mentions)
        term_spans = _risky_term_spans(
            blanked, match.risky, len(identifiers), generalise
        )
        return let(
            sort_array(concat(mention_spans, term_spans)),
            lambda spans: build_result(
                spans, _rewrite(text_col, spans, lambda span, _: span.replacement)
            ),
        )

    masked_docs = with_lookup(docs.filter(has_pii), lookup, mask_document)
    return masked_docs.union(
        with_struct_fields(
            docs.filter(~has_pii), build_result(array().cast(_SPANS_TYPE), text())
        )
    )


def _find_mentions(text_col: Column, identifiers: Sequence[Identifier]) -> Column:
    """Return the sorted spans of all identifiers, each with a hashed ``entity`` key."""

    def find_spans(rank: int, identifier: Identifier) -> Column:
        return transform(
            identifier.spans(text_col),
            lambda span: _make_span(
                span.start,
                span.end,
                rank,
                identifier.kind,
                lit(f"[{identifier.kind.upper()}]"),
            ).withField("entity", xxhash64(lit(rank), lower(span.value))),
        )

    return sort_array(concat(*(find_spans(*pair) for pair in enumerate(identifiers))))


def _make_span(
    start: Column, end: Column, rank: int, kind: str, replacement: Column
) -> Column:
    return struct(
        start.alias("start"),
        lit(rank).alias("rank"),
        lit(kind).alias("kind"),
        end.alias("end"),
        replacement.alias("replacement"),
    )


def _rewrite(
    text_col: Column, spans: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    """Replace each sorted span with ``replace(span, size)``, skipping overlap with earlier ones."""
    prev_ends = exclusive_scan(spans.end, lambda max_end, end: greatest(max_end, end))

    def apply_replacements(chars: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            size = span.end - greatest(span.start, prev_end)
            replacement = when(size > 0, replace(span, size)).otherwise("")
            return concat(between(chars, prev_end, span.start), replacement)

        tail = between(chars, array_max(spans.end), F.size(chars))
        return concat(array_join(zip_with(spans, prev_ends, build_segment), ""), tail)

    return let(characters(text_col), apply_replacements)


def _blank_mentions(text_col: Column, mentions: Column) -> Column:
    """Replace ``mentions`` with spaces, preserving character offsets."""
    return _rewrite(text_col, mentions, lambda _, size: repeat(lit(" "), size))


def _vocabulary(text_col: Column, generalise: Hierarchy) -> Column:
    """Return the distinct terms in a text and all their generalisations."""
    terms = array_remove(
        array_distinct(split(lower(text_col), f"[^{_TERM_CHARS}]++")), ""
    )
    return let(terms, generalise.closure)


def _hash_terms(terms: Column) -> Column:
    return transform(terms, lambda term: xxhash64(term))


def _frequent_entities(profiles: DataFrame, min_support: int) -> DataFrame:
    """Return document-entity pairs and their ``copies`` for entities that meet ``min_support``."""
    doc_entities = written_copy(
        profiles.select(
            "row", explode(array_distinct("mentions.entity")).alias("entity")
        )
        .groupBy("row", "entity")
        .agg(count("*").alias("copies"))
    )
    entity_counts = (
        doc_entities.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"))
        .filter(col("with_entity") >= min_support)
    )
    return written_copy(salted_join(doc_entities, entity_counts, ["entity"], "inner"))


def _term_frequencies(
    corpus: DataFrame, profiles: DataFrame, generalise: Hierarchy
) -> DataFrame:
    """Compute the document frequency of each ``term``."""
    return (
        corpus.select(explode(_vocabulary(col("text"), generalise)).alias("name"))
        .select(xxhash64("name").alias("term"))
        .union(profiles.select(explode("uncovered")))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )


def _cooccurring_terms(
    entities: DataFrame, profiles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return terms and their ``frequencies`` for each distinct document in ``entities``."""
    doc_terms = written_copy(
        profiles.join(entities, "row", "left_semi")
        .select("row", "vocabulary")
        .dropDuplicates(["row"])
        .select("row", explode("vocabulary").alias("term"))
    )
    return salted_join(doc_terms, frequencies, ["term"], "inner")


def _risky_term_spans(
    text_col: Column, risky_hashes: Column, rank: int, generalise: Hierarchy
) -> Column:
    """Return spans for risky terms, each with its first safe generalisation or a redaction marker.

    ``risky_hashes`` is a sorted array of term hashes, or null if the text has no risky terms.
    """

    def is_risky(term: Column) -> Column:
        return sorted_contains(risky_hashes, xxhash64(term))

    def to_span(word: Column) -> Column:
        safe_terms = F.filter(
            generalise.ladder(lower(word.value)), lambda term: ~is_risky(term)
        )
        return _make_span(
            word.start,
            word.end,
            rank,
            _TERM.kind,
            array_append(safe_terms, REDACTION_MARKER)[0],
        )

    words = F.filter(
        let(text_col, _TERM.spans), lambda word: is_risky(lower(word.value))
    )
    return when(risky_hashes.isNotNull(), transform(words, to_span)).otherwise(array())
