"""Toxicity scoring with weak supervision.

1. Lexicon and regex voters (labelling functions) vote on every document. Optional hand labels add
   lexicons of predictive words and stems, which covers languages that the built-in voters miss.
2. A label model estimates the voters' accuracies and correlations from all votes.
3. A logistic regression on words and stems is trained on that model's posterior labels. It
   generalises to terms that no voter covers, and it alone produces the score. Each trusted voter's
   YES vote is also a feature, so explicit threats are detected even if the corpus contains none.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    log,
    nvl2,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from liftledger.llm.arrays import blocks, slice_by_bytes
from liftledger.llm.frames import doc_id, text
from liftledger.llm.label_model import (
    YES,
    LabelModel,
    expected_sufficient_stats,
    unlabelled_weight,
)
from liftledger.llm.toxicity_voters import (
    VOTERS,
    LexiconVoter,
    HashedTerms,
    Vocabulary,
    Voter,
)
from liftledger.llm.words import BLOCK_BYTES
from liftledger.scaling import broadcast_if_small, written_copy

# Minimum log-likelihood ratio for a term to enter each learnt lexicon.
_LEXICON_EVIDENCE = (3, 5, 9)
# Minimum precision of a predictive term. A high base rate raises the threshold, at most to the
# midpoint between the base rate and 1.
_MIN_PRECISION = 0.6
# Maximum number of distinct vote patterns to aggregate on the driver; above it, Spark is used.
_LOCAL_BALLOTS = 200_000
# Weight of each synthetic training example: one toxic example per trusted voter, with only that
# voter's feature set, and one clean example with no features.
_IMAGINED_TEXTS = 5.0
_TRAINING_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over a vocabulary, with the voters and label model used to train it."""

    vocabulary: Vocabulary
    coefficients: np.ndarray
    intercept: float
    voters: Sequence[Voter]
    label_model: LabelModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (probability that the text is toxic) and ``predicted`` (1 if score >= 0.5).

        Only ``text`` is read. Texts without words, including null and empty ones, score 0. Each
        text is held in memory in full, and scoring time is linear in its length.
        """
        vocabulary = self.vocabulary
        coefficients = self.coefficients
        intercept = self.intercept
        trusted = [voter for voter in self.voters if voter.trusted]

        def predict_proba(terms: HashedTerms) -> np.ndarray:
            text_idx, feature_idx, weights = _extract_features(
                terms, vocabulary, trusted
            )
            logits = np.bincount(
                text_idx, weights * coefficients[feature_idx], len(terms.texts)
            )
            return (terms.n_words > 0) * (1 + np.tanh((logits + intercept) / 2)) / 2

        scored = docs.withColumn("score", _apply_terms_udf(predict_proba, "double"))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    max_labelled: int = 50_000,
    max_training: int = 60_000,
) -> ToxicityModel:
    """Fit a model on documents and optional hand ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The label model is fitted on the votes for all documents. Lexicons are learnt from at most
    ``max_labelled`` labelled ids, and the classifier from at most ``max_training`` distinct texts.
    Rows are sampled by hash, and every predictive term in the sample is used. Label rows with a
    null are ignored, and conflicting labels resolve to toxic. If the data has no toxicity signal,
    as with an empty table, only the trusted voters can flag a text as toxic.
    """
    rows = docs.select(doc_id().alias("doc_id"), text().alias("text"))
    if labels is None:
        rows = rows.withColumn("label", lit(None).cast("double"))
    else:
        rows = rows.join(_sample_labels(labels, max_labelled), "doc_id", "left")
        voters = [*voters, *_learn_lexicons(rows.where("label IS NOT NULL"))]
    label_model = _fit_label_model(rows, voters)

    posterior = _apply_terms_udf(
        lambda terms: label_model.posterior(_vote_matrix(terms, voters)), "double"
    )
    examples = written_copy(
        _sample_texts(docs, max_training).withColumn("label", posterior)
    )
    vocabulary = Vocabulary(_select_predictive_terms(examples)["term"].to_numpy())
    trusted = [voter for voter in voters if voter.trusted]
    coefficients, intercept = _fit_classifier(examples, vocabulary, trusted)
    return ToxicityModel(vocabulary, coefficients, intercept, voters, label_model)


def _apply_terms_udf(func, result_type: str) -> Column:
    """Apply ``func`` to the ``HashedTerms`` of the text column, one block at a time."""

    @arrow_udf(result_type)
    def terms_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(HashedTerms(texts[rows])))
                for rows in slice_by_bytes(texts, BLOCK_BYTES)
            ]
        )

    return terms_udf(text())


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    raw_labels = labels.select(
        doc_id().alias("doc_id"), col("toxic").cast("double").alias("label")
    )
    doc_labels = (
        raw_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    return broadcast_if_small(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(size)
    )


def _sample_texts(docs: DataFrame, size: int) -> DataFrame:
    texts = docs.select(text().alias("text")).dropna()
    hashes = texts.select(xxhash64("text").alias("draw")).distinct()
    max_hash = hashes.orderBy("draw").limit(size).agg(F.max("draw")).first()[0]
    return texts.where(xxhash64("text") <= lit(max_hash)).distinct()


def _select_predictive_terms(examples: DataFrame) -> pa.Table:
    """Return the hashed terms that predict toxicity, with a log-likelihood ratio as ``evidence``.

    Each text is weighted by the term's weight in it, so one occurrence in a long clean text does
    not rule out an insult, and a long toxic text does not mark all of its terms as toxic.
    """
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    counts = (
        examples.select("text", "label")
        .mapInArrow(_term_counts, "term long, toxic double, total double")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    rate = col("toxic") / col("total")

    def kl_term(observed: Column, expected: float) -> Column:
        return coalesce(observed * log(try_divide(observed, lit(expected))), lit(0))

    evidence = col("total") * (
        kl_term(rate, base_rate) + kl_term(1 - rate, 1 - base_rate)
    )
    return (
        counts.where(
            rate >= max(_MIN_PRECISION, min(2 * base_rate, (1 + base_rate) / 2))
        )
        .select("term", F.round(evidence, 6).alias("evidence"))
        .where(col("evidence") >= min(_LEXICON_EVIDENCE))
        .toArrow()
    )


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text", 4 * BLOCK_BYTES):
        text_idx, terms, weights = HashedTerms(batch["text"]).distinct()
        toxic = weights * batch["label"].to_numpy()[text_idx]
        occurrences = pa.table(
            {"term": terms.view(np.int64), "toxic": toxic, "total": weights}
        )
        counts = occurrences.group_by("term", use_threads=False).aggregate(
            [("toxic", "sum"), ("total", "sum")]
        )
        yield from counts.rename_columns(["term", "toxic", "total"]).to_batches()


def _learn_lexicons(labelled: DataFrame) -> Iterator[LexiconVoter]:
    predictive = _select_predictive_terms(labelled)
    terms = predictive["term"].to_numpy()
    evidence = predictive["evidence"].to_numpy()
    for parity, kind in enumerate(("words", "stems")):
        for threshold in _LEXICON_EVIDENCE:
            if len(selected := terms[(terms % 2 == parity) & (evidence >= threshold)]):
                yield LexiconVoter(
                    f"learnt {kind} from {threshold}", Vocabulary(selected), 1.2, 0.4
                )


def _vote_matrix(terms: HashedTerms, voters: Sequence[Voter]) -> np.ndarray:
    return np.column_stack([voter.vote(terms) for voter in voters]).astype(np.uint8)


def _fit_label_model(rows: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    packed_votes = _apply_terms_udf(
        lambda terms: [*map(bytes, _vote_matrix(terms, voters))], "binary"
    )
    votes = rows.select(packed_votes.alias("ballot"), "label")
    votes = written_copy(votes.groupBy("ballot", "label").count())
    if votes.count() <= _LOCAL_BALLOTS:
        return LabelModel.fit(*_vote_arrays(votes.toArrow(), len(voters)))

    sizes = dict(votes.groupBy(isnotnull("label")).sum("count").collect())
    scale = unlabelled_weight(sizes.get(True, 0), sizes.get(False, 0))
    weighted = votes.withColumn(
        "count", col("count") * nvl2("label", lit(1), lit(scale))
    )

    def run_e_step(model: LabelModel | None) -> np.ndarray:
        compute_stats = partial(
            _partial_sufficient_stats, model=model, voters=len(voters)
        )
        totals = (
            weighted.mapInArrow(compute_stats, "at long, part double")
            .groupBy("at")
            .sum("part")
        )
        return totals.toArrow().sort_by("at")[1].to_numpy()

    return LabelModel.fit_by(run_e_step)


def _vote_arrays(
    votes: pa.Table | pa.RecordBatch, voters: int
) -> tuple[np.ndarray, ...]:
    vote_matrix = np.frombuffer(
        b"".join(votes["ballot"].to_pylist()), np.uint8
    ).reshape(-1, voters)
    return (
        vote_matrix,
        votes["count"].to_numpy(),
        votes["label"].to_numpy(zero_copy_only=False),
    )


def _partial_sufficient_stats(
    batches: Iterable[pa.RecordBatch], model: LabelModel | None, voters: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats = expected_sufficient_stats(model, *_vote_arrays(batch, voters))
        yield pa.record_batch({"at": np.arange(len(stats)), "part": stats})


def _extract_features(
    terms: HashedTerms, vocabulary: Vocabulary, trusted: Sequence[Voter]
) -> list[np.ndarray]:
    """Return text indices, feature indices and values, sorted by text index.

    Voter features are indexed after the vocabulary.
    """
    features = [terms.weights(vocabulary)]
    for feature_idx, voter in enumerate(trusted, len(vocabulary)):
        flagged = np.flatnonzero(voter.vote(terms) == YES)
        features.append(
            (flagged, np.full(len(flagged), feature_idx), np.ones(len(flagged)))
        )
    columns = [np.concatenate(column) for column in zip(*features)]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


def _fit_classifier(
    examples: DataFrame, vocabulary: Vocabulary, trusted: Sequence[Voter]
) -> tuple[np.ndarray, float]:
    """Fit on soft labels: each example becomes a toxic and a clean row, weighted by posterior."""
    width = max(len(vocabulary) + len(trusted), 1)
    n_trusted = len(trusted)
    schema = StructType().add("features", VectorUDT()).add("chance", "double")
    to_vectors = partial(
        _feature_vectors, vocabulary=vocabulary, trusted=trusted, width=width
    )
    one_hot_votes = (
        np.arange(n_trusted),
        len(vocabulary) + np.arange(n_trusted),
        np.ones(n_trusted),
    )
    labels = [1.0] * n_trusted + [0.0]
    synthetic_batch = pa.record_batch(
        [_to_sparse_vectors(*one_hot_votes, len(labels), width), labels], schema.names
    )
    one_row = examples.sparkSession.range(1, numPartitions=1)
    synthetic = one_row.mapInArrow(
        lambda batches: (synthetic_batch for _ in batches), schema
    )
    observed = examples.mapInArrow(to_vectors, schema).withColumn("texts", lit(1.0))
    vectors = observed.union(synthetic.withColumn("texts", lit(_IMAGINED_TEXTS)))
    weighted = vectors.selectExpr(
        "features",
        "stack(2, 1.0D, texts * chance, 0.0D, texts * (1 - chance)) AS (label, weight)",
    )
    total_weight = examples.count() + _IMAGINED_TEXTS * len(synthetic_batch)
    training = written_copy(weighted).coalesce(
        math.ceil(total_weight / _TRAINING_ROWS_PER_TASK)
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=0.1 / total_weight,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = regression.fit(training)
    return model.coefficients.toArray(), model.intercept


def _feature_vectors(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    trusted: Sequence[Voter],
    width: int,
) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text", BLOCK_BYTES):
        vectors = _to_sparse_vectors(
            *_extract_features(HashedTerms(batch["text"]), vocabulary, trusted),
            len(batch),
            width,
        )
        yield pa.record_batch({"features": vectors, "chance": batch["label"]})


def _to_sparse_vectors(
    row_idx: np.ndarray,
    feature_idx: np.ndarray,
    values: np.ndarray,
    n_rows: int,
    width: int,
) -> pa.Array:
    """Build ``n_rows`` sparse vectors in Spark's ``VectorUDT`` storage format."""
    offsets = np.searchsorted(row_idx, np.arange(n_rows + 1))
    vectors = pa.StructArray.from_arrays(
        [
            np.zeros(n_rows, np.int8),
            np.full(n_rows, width, np.int32),
            pa.ListArray.from_arrays(offsets, feature_idx.astype(np.int32)),
            pa.ListArray.from_arrays(offsets, values),
        ],
        ["type", "size", "indices", "values"],
    )
    return vectors.cast(to_arrow_type(VectorUDT.sqlType()))
