"""Find terms that disclose too much about an entity, without a full entity-term cross join.

A document such as a staff directory can contain thousands of entities and rare terms. Entities that
occur in exactly the same documents have identical counts, and likewise for terms. Both sides are
therefore reduced to equivalence classes, and only the classes are paired. Documents that still have
many classes are split into tiles, which are processed by separate tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    lit,
    log,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from liftledger.scaling import salted_join, written_copy

# Approximate number of a document's entity classes joined with its terms in each tile.
TILE_ENTITIES = 64
# Floating-point tolerance, so that a term exactly at its bound is not pruned.
_SLACK = 1e-9


def find_disclosing_terms(
    entities: DataFrame,
    terms: DataFrame,
    total: int,
    max_disclosure: float,
    min_support: int,
) -> DataFrame:
    """Return the distinct (``row``, ``term``) pairs where the term discloses an entity in that row.

    ``entities`` has ``row``, the row's number of ``copies``, ``entity`` and ``with_entity`` (its
    document frequency among ``total`` documents). ``terms`` likewise has ``row``, ``term`` and
    ``with_term``.
    """
    members, pairs = build_class_pairs(entities, terms, total, max_disclosure)
    counts = (
        pairs.groupBy("entity_class", "term_class", "with_entity", "with_term")
        .agg(F.sum("copies").alias("both"))
        .filter(col("both") >= min_support)
    )
    self_information = log(total / col("with_entity"))
    pmi = self_information + log(col("both") / col("with_term"))
    keys = ["entity_class", "term_class"]
    disclosing = counts.filter(
        try_divide(pmi, self_information) >= max_disclosure
    ).select(keys)
    flagged = (
        salted_join(pairs, disclosing, keys, "inner")
        .select("row", "term_class")
        .distinct()
    )
    return members.join(flagged, ["row", "term_class"], "left_semi").select(
        "row", "term"
    )


def build_class_pairs(
    entities: DataFrame, terms: DataFrame, total: int, max_disclosure: float
) -> tuple[DataFrame, DataFrame]:
    """Return terms with their ``term_class``, and per-row (``entity_class``, ``term_class``) pairs.

    Since ``n(c, t) <= n(c)``, a term can disclose a fraction d of an entity's information only if
    ``n(t) <= n(c) (N / n(c))^(1 - d)``. More frequent terms are pruned.
    """
    max_doc_freq = col("with_entity") * F.pow(
        total / col("with_entity"), 1 - max_disclosure
    )
    within_bound = col("with_term") <= col("commonest") * (1 + _SLACK)
    entity_classes = (
        _with_equivalence_class(entities, "entity", col("with_entity"))
        .drop("entity")
        .distinct()
    )
    entity_classes = written_copy(entity_classes.withColumn("commonest", max_doc_freq))
    row_stats = entity_classes.groupBy("row").agg(
        F.max("commonest").alias("commonest"),
        ceil(count("*") / TILE_ENTITIES).alias("tiles"),
    )
    rare_terms = written_copy(
        terms.join(row_stats, "row").filter(within_bound).drop("commonest")
    )
    members = written_copy(
        _with_equivalence_class(rare_terms, "term", col("with_term"))
    )

    entity_tile = pmod(xxhash64("entity_class"), col("tiles"))
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    sides = (
        entity_classes.join(row_stats.drop("commonest"), "row").withColumn(
            "tile", entity_tile
        ),
        members.drop("term").distinct().withColumn("tile", all_tiles),
    )
    # An explicit partition count stops AQE from coalescing tiles because their input is small.
    n_partitions = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.drop("tiles").repartition(n_partitions, "row", "tile") for side in sides
    )
    pairs = left.join(right.hint("merge"), ["row", "tile"]).filter(within_bound)
    return members, written_copy(pairs.drop("commonest"))


def _with_equivalence_class(
    occurrences: DataFrame, key: str, frequency: Column
) -> DataFrame:
    """Add ``<key>_class``, a 128-bit hash of the key's frequency and the rows it occurs in."""
    hash_halves = (
        bit_xor(xxhash64(lit(half), "row", frequency)).alias(half)
        for half in ("high", "low")
    )
    classes = occurrences.groupBy(key).agg(struct(*hash_halves).alias(f"{key}_class"))
    return salted_join(occurrences, classes, [key], "inner")
