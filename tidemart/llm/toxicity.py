"""Toxicity scoring with weak supervision.

Labeling functions (word lists and regex patterns) vote on every document. A label model estimates
each function's reliability from the votes across the corpus and produces probabilistic labels. A
logistic regression is trained on those labels, so scoring does not need the label model.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    struct,
    udf,
    xxhash64,
)

from tidemart.llm.arrays import to_list_array, find_run_offsets
from tidemart.llm.batches import (
    Columns,
    select_id_and_text,
    map_batches,
    whole_text,
    with_arrow_column,
)
from tidemart.llm.label_model import LabelModel, sigmoid
from tidemart.llm.toxicity_voters import (
    PATTERNS,
    WORD_LISTS,
    LabelingFunctions,
    learn_word_lists,
)
from tidemart.llm.words import ALPHANUMERIC, Words
from tidemart.sources.workspace import materialize

SAMPLE_SIZE = 20_000
THRESHOLD = 0.5

# Bounds the vote patterns collected to the driver. Only a small fraction occur in a given corpus.
MAX_LABELING_FUNCTIONS = 24

_WORD_HASH_BITS = 16
_MAX_HIT_FEATURE_VALUE = 0.25
# L1 regularization shrinks most word weights to zero.
_LASSO_PENALTY = 5e-4


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions (`voters`), the fitted `label_model` and the classifier weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        word_lists: Mapping[str, str] = WORD_LISTS,
        patterns: Mapping[str, str] = PATTERNS,
        sample_documents: int = SAMPLE_SIZE,
    ) -> "ToxicityModel":
        """Fit the model on document `text` and any available `labels` (`doc_id`, `toxic`).

        The label model is fitted on all documents. Additional word lists are learned from at most
        `sample_documents` labeled documents, and the classifier from at most as many documents,
        labeled or not. Conflicting labels and values other than 0 and 1 are treated as missing.
        With no labels or documents, the model falls back on the given word lists and patterns.
        """
        texts = select_id_and_text(docs)
        valid_labels = _get_valid_labels(labels)
        labeled_docs = texts.join(
            broadcast(_sample_by_hash(valid_labels, sample_documents)), "doc_id"
        )
        seed_lists = {name: terms.split() for name, terms in word_lists.items()}
        labeling_fns = LabelingFunctions(
            seed_lists | learn_word_lists(labeled_docs), dict(patterns)
        )
        if len(labeling_fns.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"at most {MAX_LABELING_FUNCTIONS} voters can be weighed; merge some lists"
            )
        votes_df = materialize(
            _apply_labeling_functions(texts, labeling_fns).join(
                valid_labels, "doc_id", "left"
            ),
            "votes",
        )
        label_model, posteriors = _fit_label_model(votes_df, labeling_fns)
        examples = texts.join(
            broadcast(
                _sample_training_examples(votes_df, posteriors, sample_documents)
            ),
            "doc_id",
        )
        return cls(
            labeling_fns, label_model, *_train_classifier(examples, labeling_fns)
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace `output_col` with the probability that the full `text` is toxic.

        The score depends only on the text. Null and empty texts score the same as a text with no
        words. Preserves all rows and does not shuffle.
        """
        labeling_fns = self.voters
        weights = self.weights
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> np.ndarray:
            rows, features, values = _extract_features(texts, labeling_fns)
            return sigmoid(
                intercept + np.bincount(rows, weights[features] * values, len(texts))
            )

        return with_arrow_column(
            docs, output_col, "double", predict_proba, whole_text("text")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, with their original columns."""
        scored = self.score(docs.select(struct("*").alias("row"), "text"))
        return scored.filter(col("score") < threshold).select("row.*")


def _get_valid_labels(labels: DataFrame) -> DataFrame:
    toxic = col("toxic").cast("int")
    labels_by_doc = labels.filter(toxic.isin(0, 1)).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    return labels_by_doc.agg(avg(toxic).alias("toxic")).filter("toxic IN (0, 1)")


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample up to `sample_size` rows by the hash of `doc_id`."""
    return df.orderBy(xxhash64("doc_id")).limit(sample_size)


def _apply_labeling_functions(
    texts: DataFrame, labeling_fns: LabelingFunctions
) -> DataFrame:
    """Return each `doc_id` with a `votes` bitmask holding one bit per labeling function."""

    def compute_votes(batch: pa.RecordBatch) -> Columns:
        bits = 1 << np.arange(len(labeling_fns.names))
        return {
            "doc_id": batch["doc_id"],
            "votes": labeling_fns.votes(batch["text"]) @ bits,
        }

    return map_batches(texts, compute_votes, "doc_id long, votes long")


def _fit_label_model(
    votes_df: DataFrame, labeling_fns: LabelingFunctions
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and its posterior (`belief`) per observed `votes` pattern."""
    vote_counts = votes_df.groupBy("votes", "toxic").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    vote_masks, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    votes = vote_masks[:, None] >> np.arange(len(labeling_fns.names)) & 1 == 1
    model = LabelModel.fit(votes, counts, labels, guess=votes[:, -1])
    vote_masks, first_indices = np.unique(vote_masks, return_index=True)
    posteriors = pa.table(
        {"votes": vote_masks, "belief": model.posterior(votes[first_indices])}
    )
    return model, votes_df.sparkSession.createDataFrame(posteriors)


def _sample_training_examples(
    votes_df: DataFrame, posteriors: DataFrame, sample_size: int
) -> DataFrame:
    """Sample ids with their soft label (`chance`), up to half of `sample_size` per class."""
    soft_labels = votes_df.join(broadcast(posteriors), "votes").select(
        "doc_id", coalesce("toxic", "belief").alias("chance")
    )
    is_toxic = col("chance") >= THRESHOLD
    return _sample_by_hash(soft_labels.filter(is_toxic), sample_size // 2).union(
        _sample_by_hash(soft_labels.filter(~is_toxic), sample_size // 2)
    )


def _extract_features(
    texts: pa.Array, labeling_fns: LabelingFunctions
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a COO matrix (rows, columns, values) of hashed words, then labeling function hits.

    Counts are divided by the square root of the text length, so an isolated word has little effect
    in a long text while a sustained rate of abuse has more.
    """
    words = Words.of(texts, ALPHANUMERIC)
    scales = 1 / np.sqrt(words.counts() + 100)
    buckets = (words.hashes() >> (64 - _WORD_HASH_BITS)).view(np.int64)
    flat_indices = np.sort(words.texts() * 2**_WORD_HASH_BITS + buckets)
    rows, columns = np.divmod(
        flat_indices[find_run_offsets(flat_indices)[:-1]], 2**_WORD_HASH_BITS
    )
    hits = np.minimum(
        labeling_fns.hits(texts, words) * scales[:, None], _MAX_HIT_FEATURE_VALUE
    )
    hit_rows, hit_columns = np.nonzero(hits)
    return (
        np.concatenate([rows, hit_rows]),
        np.concatenate([columns, hit_columns + 2**_WORD_HASH_BITS]),
        np.concatenate([scales[rows], hits[hit_rows, hit_columns]]),
    )


def _train_classifier(
    examples: DataFrame, labeling_fns: LabelingFunctions
) -> tuple[np.ndarray, float]:
    """Train on soft labels, weighting each example `chance` as toxic and `1 - chance` as clean."""
    num_features = 2**_WORD_HASH_BITS + len(labeling_fns.names)

    def featurize(batch: pa.RecordBatch) -> Columns:
        rows, columns, values = _extract_features(batch["text"], labeling_fns)
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(batch.num_rows + 1))
        return {
            "chance": batch["chance"],
            "columns": to_list_array(columns[order], offsets),
            "values": to_list_array(values[order], offsets),
        }

    schema = "chance double, columns array<int>, values array<double>"
    # Support empty input with one featureless clean example and a toxic one per labeling function.
    clean_example = {"chance": 0.0, "columns": [], "values": []}
    toxic_examples = [
        {"chance": 1.0, "columns": [column], "values": [_MAX_HIT_FEATURE_VALUE]}
        for column in range(2**_WORD_HASH_BITS, num_features)
    ]
    prior = examples.sparkSession.createDataFrame(
        pa.Table.from_pylist([clean_example, *toxic_examples]), schema
    )
    to_sparse_vector = udf(
        lambda *args: SparseVector(num_features, *args), VectorUDT(), useArrow=False
    )
    label_weights = explode(create_map(lit(1.0), "chance", lit(0.0), 1 - col("chance")))
    train_df = (
        map_batches(examples, featurize, schema)
        .union(prior)
        .hint("rebalance")
        .select("*", label_weights.alias("label", "weight"))
        .filter("weight > 1e-4")
        .select(
            to_sparse_vector("columns", "values").alias("features"), "label", "weight"
        )
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_LASSO_PENALTY,
        elasticNetParam=1.0,
        maxIter=30,
        tol=1e-5,
    ).fit(materialize(train_df, "examples"))
    return model.coefficients.toArray(), model.intercept
