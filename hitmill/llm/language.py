"""Hierarchical language identification with linear support vector machines (SVMs).

Each text is classified first by language family, then by language within that family. Both stages
use one-vs-one voting, so each classifier within a family learns only the features that distinguish
two related languages. Features are hashed byte n-grams of the text's letters.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.llm.arrays import CharacterClassifier, TextBuffer, lengths_to_bounds
from hitmill.llm.frames import make_block_udf, text_of, with_struct_fields

UNDETERMINED = "und"
ANY_LETTER = r"\p{L}"

# ISO 639-1 codes grouped by language family. Unlisted labels are each treated as their own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 13
_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_BLOCK_BYTES = 128 << 10
# Sigmoid slope that gives a text on the SVM margin a confidence of 99.75%.
_MARGIN_SLOPE = 6.0
_LETTERS = CharacterClassifier(str.isalpha)

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, with the weights of each pairwise classifier."""

    families: Sequence[LanguageGroup]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predict(self, texts: pa.Array) -> dict[str, Sequence]:
        """Return `lang_pred` and `score` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = ngram_features(texts)
            has_letters = pc.match_substring_regex(texts, ANY_LETTER).to_numpy(
                zero_copy_only=False
            )
            family_pred, family_score = self._vote(self.families, features)
            for family_idx, labels in enumerate(self.families):
                rows = np.flatnonzero(has_letters & (family_pred == family_idx))
                label_idx, score = self._vote(
                    [(label,) for label in labels], features[rows]
                )
                languages[rows] = np.array(labels, object)[label_idx]
                scores[rows] = family_score[rows] * score
        return {"lang_pred": languages, "score": scores}

    def _vote(
        self, classes: Sequence[LanguageGroup], features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's winning class index and confidence from one-vs-one voting.

        Confidence is based on the class's smallest pairwise margin and is used to break ties.
        """
        votes = np.zeros((len(classes), len(features)))
        min_margins = np.full_like(votes, np.inf)
        for i, j in combinations(range(len(classes)), 2):
            # Unlike matmul, einsum rounds the same way regardless of a row's position in the block.
            margin = np.einsum(
                "ij,j->i", features, self.machines[classes[i], classes[j]]
            )
            for class_idx, class_margin in ((i, margin), (j, -margin)):
                votes[class_idx] += class_margin > 0
                min_margins[class_idx] = np.minimum(
                    min_margins[class_idx], class_margin
                )
        confidence = (1 + np.tanh(_MARGIN_SLOPE * min_margins / 2)) / 2
        winner = np.argmax(votes + confidence, axis=0)
        return winner, confidence[winner, np.arange(len(features))]


def train_language_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_language: int = 1500,
    max_languages: int = 100,
) -> LanguageModel:
    """Train the pairwise classifiers, each in its own task.

    Uses a hash-based sample of up to `examples_per_language` distinct, untruncated texts per
    language. Rows with a null label or no letters are ignored. `max_languages` limits the model
    size; exceeding it raises ValueError.
    """
    examples = labelled_df.select(
        text_of(text_column).alias("text"),
        F.col(label_column).cast("string").alias("label"),
    ).filter(F.col("label").isNotNull() & F.col("text").rlike(ANY_LETTER))
    distinct_counts = examples.groupBy("label").agg(F.approx_count_distinct("text"))
    label_counts = dict(distinct_counts.limit(max_languages + 1).collect())
    if len(label_counts) > max_languages:
        raise ValueError(f"{label_column} has more than {max_languages} values")

    groups = _group_by_family(sorted(label_counts), families)
    pairs = [*combinations(groups, 2)]
    pairs += [
        ((left,), (right,))
        for group in groups
        for left, right in combinations(group, 2)
    ]
    if not pairs:
        return LanguageModel(groups, {})

    pair_rows = [
        (label, pair_id, sign)
        for pair_id, pair in enumerate(pairs)
        for group, sign in zip(pair, (1.0, -1.0))
        for label in group
    ]
    pair_lookup = labelled_df.sparkSession.createDataFrame(
        pair_rows, "label STRING, duel INT, sign DOUBLE"
    )
    vectors = _sparse_vectors(
        _sample_per_label(examples, label_counts, examples_per_language)
    )
    # The lookup table is safe to broadcast because `max_languages` bounds its size.
    by_pair = vectors.join(F.broadcast(pair_lookup), "label").groupBy("duel")
    fitted = by_pair.applyInArrow(
        _fit_pairwise_classifier, "duel INT, weights BINARY"
    ).collect()
    return LanguageModel(
        groups, {pairs[i]: np.frombuffer(w, np.float32) for i, w in fitted}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and a confidence `score` in [0, 1] from the full text, without a shuffle.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model has
    no languages. Ties go to the label that sorts first. Duplicate rows get identical results, and
    existing columns with the output names are overwritten.
    """
    predict = make_block_udf(
        model.predict, "lang_pred STRING, score DOUBLE", _BLOCK_BYTES
    )
    return with_struct_fields(docs, predict(text_of(text_column)))


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows where `identify_languages` detects a language with a score of at least `min_score`.

    Rows are returned unchanged. If the model has no languages, only texts with no letters are
    dropped.
    """
    if not model.families:
        return docs.filter(text_of(text_column).rlike(ANY_LETTER))
    wrapped_docs = docs.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text")
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return identify_languages(wrapped_docs, model).filter(is_identified).select("row.*")


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative hashed n-gram frequencies."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = TextBuffer(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    is_letter = _LETTERS.of(padded).view(bool)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[padded.bounds[:-1]] = True
    data = (padded.data * is_letter)[keep_mask].astype(np.uint32)
    lengths = np.add.reduceat(keep_mask, padded.bounds[:-1], dtype=np.int32)
    starts = lengths_to_bounds(lengths)[:-1]

    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, lengths
    )
    counts = np.zeros(len(texts) * _FEATURES, np.float32)
    ngrams = data
    for n in range(2, _MAX_NGRAM_LENGTH + 1):
        ngrams = np.roll(ngrams, 1) << 8 | data
        ngrams[starts] = 0
        buckets = (ngrams + n * 0x01234567) * 0x9E3779B1 >> 32 - _FEATURE_BITS
        np.add.at(counts, row_offsets | buckets, np.float32(1))
    totals = (lengths * (_MAX_NGRAM_LENGTH - 1)).astype(np.float32)
    return np.sqrt(counts.reshape(-1, _FEATURES) / totals[:, None])


def fit_linear_svm(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: Sequence[float],
    dimensions: int,
    cost: float = 1.0,
    tolerance: float = 0.01,
) -> np.ndarray:
    """Fit a squared hinge loss SVM on sparse (indices, values) vectors and return its weights.

    Runs dual coordinate descent (Hsieh et al., 2008) until no gradient exceeds `tolerance`.
    """
    weights = np.zeros(dimensions)
    duals = np.zeros(len(vectors))
    ridge = 1 / (2 * cost)
    hessian_diag = [float(values @ values) + ridge for _, values in vectors]
    rng = np.random.default_rng(0)
    max_gradient = np.inf
    while max_gradient > tolerance:
        max_gradient = 0.0
        for row in rng.permutation(len(vectors)):
            indices, values = vectors[row]
            gradient = signs[row] * (weights[indices] @ values) - 1 + ridge * duals[row]
            if step := max(-duals[row], -gradient / hessian_diag[row]):
                duals[row] += step
                weights[indices] += step * signs[row] * values
                max_gradient = max(max_gradient, abs(step) * hessian_diag[row])
    return weights


def _group_by_family(
    labels: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[LanguageGroup]:
    family_of = {label: members for members in families.values() for label in members}
    groups = {
        tuple(x for x in labels if x in family_of.get(label, [label]))
        for label in labels
    }
    return sorted(groups)


def _sample_per_label(
    examples: DataFrame, counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` distinct texts per label, keeping those with the lowest hash (`lot`).

    A pre-filter drops nearly all other rows before the shuffle.
    """
    fractions = [min(1.0, 1.25 * limit / count) for count in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col("label")]
    rank = F.row_number().over(Window.partitionBy("label").orderBy("lot"))
    return (
        examples.withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
        .filter(F.col("lot") <= fraction)
        .distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= limit)
    )


def _sparse_vectors(sample: DataFrame) -> DataFrame:
    def vectorise(texts: pa.Array) -> dict[str, Sequence]:
        features = ngram_features(texts)
        indices = [np.flatnonzero(row).astype(np.int16) for row in features]
        return {
            "indices": indices,
            "values": [row[idx] for row, idx in zip(features, indices)],
        }

    vector_udf = make_block_udf(
        vectorise, "indices ARRAY<SMALLINT>, values ARRAY<FLOAT>", _BLOCK_BYTES
    )
    return with_struct_fields(sample, vector_udf(F.col("text"))).select(
        "label", "place", "indices", "values"
    )


def _fit_pairwise_classifier(examples: pa.Table) -> pa.Table:
    order = pc.sort_indices(
        examples, [("label", "ascending"), ("place", "ascending")]
    ).to_pylist()
    indices = examples["indices"]
    values = examples["values"]
    vectors = [
        (indices[row].values.to_numpy(), values[row].values.to_numpy()) for row in order
    ]
    weights = fit_linear_svm(vectors, examples["sign"].to_numpy()[order], _FEATURES)
    weight_bytes = weights.astype(np.float32).tobytes()
    return pa.table({"duel": examples["duel"][:1], "weights": [weight_bytes]})
