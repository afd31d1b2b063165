"""Hierarchies that map a term to its generalisations, from most specific to most general."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    concat,
    flatten,
    lit,
    map_from_arrays,
    substring,
    transform,
    try_element_at,
)


@dataclass(frozen=True)
class Hierarchy:
    """A hierarchy whose ``ladder`` maps a lower-cased term to an array of its generalisations.

    If these depend only on the term's ``stem``, they are computed once per distinct stem.
    """

    ladder: Callable[[Column], Column]
    stem: Callable[[Column], Column] | None = None
    # Whether a generalisation may also occur as a term, such as a region name.
    overlaps_terms: bool = True

    def closure(self, terms: Column) -> Column:
        """Extend an array of distinct terms with all their generalisations, without duplicates."""
        stems = array_distinct(transform(terms, self.stem)) if self.stem else terms
        ancestors = flatten(transform(stems, self.ladder))
        if self.overlaps_terms:
            return array_union(terms, ancestors)
        return concat(terms, array_distinct(ancestors))


def _masked_prefixes(term: Column) -> Column:
    return array(*(concat(substring(term, 1, size), lit("*")) for size in (3, 1)))


# Generalises a term to its three-character prefix, then its first character, each followed by "*".
by_prefix = Hierarchy(
    _masked_prefixes, lambda term: substring(term, 1, 3), overlaps_terms=False
)


def by_taxonomy(
    taxonomy: Mapping[str, str], fallback: Hierarchy = by_prefix
) -> Hierarchy:
    """Build a hierarchy from a mapping of terms to their parents, such as towns to regions.

    Matching is case-insensitive, and terms outside the taxonomy use ``fallback``. The taxonomy is
    embedded in the query plan and scanned for each term, so keep it to hundreds of entries at most.
    """
    parents = {term.lower(): parent.lower() for term, parent in taxonomy.items()}

    def get_ancestors(term: str) -> Column:
        path = [term]
        while path[-1] in parents:
            if parents[path[-1]] in path:
                raise ValueError(f"the taxonomy has a cycle above {term!r}")
            path.append(parents[path[-1]])
        return lit(path[1:])

    if not parents:
        return fallback
    ancestor_map = map_from_arrays(
        lit(list(parents)), array(*map(get_ancestors, parents))
    )

    def generalise(term: Column) -> Column:
        return coalesce(try_element_at(ancestor_map, term), fallback.ladder(term))

    return Hierarchy(generalise)
