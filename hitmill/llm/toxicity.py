"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar is fixed. Training on labels learns additional corpus-specific abusive words and stems,
and calibrates the mapping from a text's matched clause weights to a probability.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.measures import sum_where
from hitmill.llm.abuse_grammar import ROLES, Role, abuse_grammar
from hitmill.llm.arrays import (
    GAP,
    MARK,
    WORD,
    CharacterClassifier,
    WordSpans,
    block_slices,
    positions_to_rows,
)
from hitmill.llm.frames import make_block_udf, text_of, with_struct_fields
from hitmill.llm.transducers import Transducer
from hitmill.workspace import materialize, temporary_tables

_SCORE_SCHEMA = (
    "score DOUBLE, n_clauses BIGINT, clause_weight DOUBLE, clause_density DOUBLE"
)
_CHARACTERS = CharacterClassifier(
    lambda c: WORD if c.isalnum() else MARK if c in ROLES else GAP
)
_BEFORE_QUOTE = list(b" \t\r\n([:")

# Under the prior, one untargeted insult scores below 0.7, while two, or a targeted one, reach it.
_PRIOR = (-5.0, 5.0, 0.5)
_PRIOR_STRENGTH = 0.3
_STEM_LENGTH_RANGE = (4, 10)
_MIN_STEM_BRANCHES = 3
# Lift (toxic-to-clean frequency ratio) required for a term to be learned, and to get full weight.
_MIN_LIFT = 25.0
_FULL_WEIGHT_LIFT = 100.0


@dataclass(frozen=True)
class ToxicityModel:
    """Learned abusive `words` and `stems` with weights up to 1, and the logistic `coefficients`."""

    words: Mapping[str, float] = field(default_factory=dict)
    stems: Mapping[str, float] = field(default_factory=dict)
    coefficients: Sequence[float] = _PRIOR
    grammar: Transducer = field(default_factory=abuse_grammar, repr=False)

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the `score_toxicity` output fields for each text."""
        tokens = _tokens(texts)
        clause_ends, weights = self._match_clauses(tokens)
        row_indices = positions_to_rows(tokens.bounds, clause_ends)
        total_weight = np.bincount(row_indices, weights, len(texts)).astype(float)
        density = 100 * total_weight / (np.diff(tokens.bounds) + 100)
        return {
            "score": _sigmoid(
                (_build_features(total_weight, density) * self.coefficients).sum(axis=1)
            ),
            "n_clauses": np.bincount(row_indices, minlength=len(texts)),
            "clause_weight": total_weight,
            "clause_density": density,
        }

    def _read(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up each token's role and weight, preferring a whole word to its longest stem."""
        tokens = tokens.dictionary_encode()
        weights = np.zeros(len(tokens.dictionary))
        for length in sorted({len(stem) for stem in self.stems}):
            prefixes = pc.utf8_slice_codeunits(tokens.dictionary, 0, length)
            weights = _lookup_terms(prefixes, self.stems, weights)
        weights = _lookup_terms(tokens.dictionary, self.words, weights)
        roles = _lookup_terms(tokens.dictionary, ROLES, Role.OTHER).astype(np.int8)
        is_learned = (roles == Role.OTHER) & (weights > 0)
        roles[is_learned], weights[~is_learned] = Role.ABUSE, 1.0
        indices = tokens.indices.to_numpy()
        return roles[indices], weights[indices]

    def _match_clauses(self, tokens: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token index and the weight of each matched clause.

        The grammar resets for each sentence and runs only on sentences with an abuse or harm token.
        Its first input symbol indicates whether the sentence starts inside a quotation.
        """
        roles, weights = self._read(tokens.strings())
        quotes = _pair_quotes(tokens, roles)
        sentence_bounds = np.union1d(
            tokens.bounds, np.flatnonzero(roles == Role.STOP) + 1
        )
        triggers = np.flatnonzero((roles == Role.ABUSE) | (roles == Role.HARM))
        clause_ends, arc_weights = [], []
        for sentence in np.unique(positions_to_rows(sentence_bounds, triggers)):
            start, end = sentence_bounds[sentence : sentence + 2]
            initial_role = Role.QUOTE if quotes.searchsorted(start) % 2 else Role.OTHER
            path = self.grammar.path([initial_role, *roles[start:end].tolist()])
            for position, arc in enumerate(path, start - 1):
                if arc.output == Role.MATCH:
                    clause_ends.append(position)
                    arc_weights.append(arc.weight)
        return np.array(clause_ends, np.int64), weights[clause_ends] * arc_weights


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for the full text, plus its features, without a shuffle.

    The features are `n_clauses` matched, their total `clause_weight`, and `clause_density`, the
    smoothed weight per hundred tokens. Null and empty texts score like texts with no matches.
    Duplicate rows get identical results, and existing columns with these names are overwritten.
    """
    return with_struct_fields(
        docs, make_block_udf(model.score, _SCORE_SCHEMA)(text_of(text_column))
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 20_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Train a model on the documents that have a `toxic` label in `labels`.

    Uses at most `max_examples` labels, sampled by id hash, and learns at most `max_terms` words and
    `max_terms` stems. Null labels and null ids are ignored. An id with multiple labels is toxic if
    any label is, and an id with multiple texts uses the last in byte order. Duplicate examples
    count once. Returns the untrained model unless both classes are present.
    """
    any_toxic = F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    labels_by_id = labels.groupBy(F.col(id_column).alias("id")).agg(any_toxic).dropna()
    sampled_labels = labels_by_id.orderBy(F.xxhash64("id")).limit(max_examples)
    texts = docs.select(
        F.col(id_column).alias("id"), text_of(text_column).alias("text")
    )
    labelled = texts.join(F.broadcast(sampled_labels), "id").groupBy("id", "toxic")

    with temporary_tables(docs.sparkSession):
        examples = materialize(
            labelled.agg(F.max("text").alias("text")).drop("id").distinct()
        )
        counts = materialize(_count_words(examples))
        totals = counts.agg(
            F.sum("toxic"), F.sum("clean"), F.count_if(F.col("toxic") > 0)
        ).first()
        if not all(totals):
            return ToxicityModel()
        words, stems = (
            _select_abusive_terms(terms, *totals, max_terms)
            for terms in (counts, _count_stems(counts))
        )
        model = ToxicityModel(words, stems)
        scored = score_toxicity(examples, model).select(
            "clause_weight", "clause_density", "toxic"
        )
        total_weight, density, is_toxic = (
            column.to_numpy() for column in scored.toArrow().columns
        )
    order = np.lexsort((is_toxic, density, total_weight))
    return replace(
        model,
        coefficients=_calibrate(
            _build_features(total_weight, density)[order], is_toxic[order]
        ),
    )


def _tokens(texts: pa.Array) -> WordSpans:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"['’]t\b", " not")
    return WordSpans(normalized, _CHARACTERS)


def _pair_quotes(tokens: WordSpans, roles: np.ndarray) -> np.ndarray:
    """Return alternating opening and closing quote indices, updating `roles` in place to match.

    Regardless of glyph, a quote attached to the previous token closes a quotation, and one attached
    only to the next token opens one. Quotations cannot span lines; unpaired quotes get Role.OTHER.
    """
    quotes = np.flatnonzero((roles == Role.QUOTE) | (roles == Role.UNQUOTE))
    if not len(quotes):
        return quotes
    data = tokens.texts.data
    text_bounds = tokens.texts.bounds
    starts = tokens.starts[quotes]
    ends = tokens.ends[quotes]
    after_delimiter = np.isin(data[starts - 1], _BEFORE_QUOTE) | np.isin(
        starts, text_bounds
    )
    attached_to_next = (data.take(ends, mode="clip") > ord(" ")) & ~np.isin(
        ends, text_bounds
    )
    before_word = ~np.isin(roles.take(quotes + 1, mode="clip"), (Role.PAUSE, Role.STOP))
    is_opening = after_delimiter & (
        (roles[quotes] == Role.QUOTE) | (attached_to_next & before_word)
    )
    lines = positions_to_rows(
        np.union1d(text_bounds, np.flatnonzero(data == ord("\n"))), starts
    )
    pair_starts = np.flatnonzero(
        is_opening[:-1] & ~is_opening[1:] & (lines[:-1] == lines[1:])
    )
    roles[quotes] = Role.OTHER
    roles[quotes[pair_starts]], roles[quotes[pair_starts + 1]] = (
        Role.QUOTE,
        Role.UNQUOTE,
    )
    return np.union1d(quotes[pair_starts], quotes[pair_starts + 1])


def _lookup_terms(
    terms: pa.Array, table: Mapping[str, float], default: np.ndarray
) -> np.ndarray:
    indices = (
        pc.index_in(terms, pa.array(table.keys(), terms.type)).fill_null(-1).to_numpy()
    )
    return np.where(indices < 0, default, np.array([*table.values(), 0])[indices])


def _build_features(total_weight: np.ndarray, density: np.ndarray) -> np.ndarray:
    return np.column_stack(
        (np.ones(len(total_weight)), np.log1p(total_weight), np.log1p(density))
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _count_words(examples: DataFrame) -> DataFrame:
    """For each `term`, count occurrences in `clean` texts and distinct contexts in `toxic` texts.

    The context count is the number of distinct preceding or following tokens, whichever is smaller.
    This stops near-duplicates of a single toxic text from marking all of its words as abusive.
    """

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"]):
                tokens = _tokens(batch["text"][block])
                terms, lengths = tokens.strings(), np.diff(tokens.bounds)
                is_toxic = np.repeat(
                    batch["toxic"][block].to_numpy(zero_copy_only=False), lengths
                )
                positions = np.arange(len(terms))
                prev_positions = np.maximum(
                    positions - 1, np.repeat(tokens.bounds[:-1], lengths)
                )
                next_positions = np.minimum(
                    positions + 1, np.repeat(tokens.bounds[1:] - 1, lengths)
                )
                contexts = [
                    terms.take(pa.array(indices, mask=~is_toxic))
                    for indices in (prev_positions, next_positions)
                ]
                occurrences = pa.table([terms, *contexts], ["term", "before", "after"])
                grouped = occurrences.group_by(
                    occurrences.column_names, use_threads=False
                )
                yield from grouped.aggregate([([], "count_all")]).to_batches()

    return (
        examples.mapInArrow(
            count_contexts, "term STRING, before STRING, after STRING, count_all LONG"
        )
        .groupBy("term")
        .agg(
            F.least(F.count_distinct("before"), F.count_distinct("after")).alias(
                "toxic"
            ),
            sum_where(F.col("before").isNull(), "count_all").alias("clean"),
        )
    )


def _count_stems(counts: DataFrame) -> DataFrame:
    """Sum counts by word prefix, keeping those with enough distinct successors in toxic texts."""
    length = F.explode(F.sequence(*map(F.lit, _STEM_LENGTH_RANGE)))
    next_char = F.when(F.col("toxic") > 0, F.substring("term", F.col("length") + 1, 1))
    return (
        counts.withColumn("length", length)
        .filter(F.col("length") <= F.length("term"))
        .groupBy(F.left("term", "length").alias("stem"))
        .agg(
            *(F.sum(c).alias(c) for c in ("toxic", "clean")),
            F.count_distinct(next_char).alias("n"),
        )
        .filter(F.col("n") >= _MIN_STEM_BRANCHES)
        .withColumnRenamed("stem", "term")
    )


def _select_abusive_terms(
    counts: DataFrame,
    total_toxic: int,
    total_clean: int,
    n_candidates: int,
    max_terms: int,
) -> dict[str, float]:
    """Return weights for terms with a high, statistically significant lift in toxic texts."""
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood_term(observed: Column, total: int) -> Column:
        expected = (toxic + clean) * (total / (total_toxic + total_clean))
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    log_likelihood_ratio = log_likelihood_term(
        toxic, total_toxic
    ) + log_likelihood_term(clean, total_clean)
    lift = toxic / total_toxic / ((clean + 0.5) / total_clean)
    significant_terms = counts.filter(
        (lift >= _MIN_LIFT) & (log_likelihood_ratio >= np.log(n_candidates))
    )
    weight = F.least(F.log(_FULL_WEIGHT_LIFT, lift), F.lit(1.0))
    top_terms = significant_terms.orderBy(log_likelihood_ratio.desc(), "term").limit(
        max_terms
    )
    return dict(top_terms.select("term", weight).collect())


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards the prior, using damped Newton steps."""
    coefficients = np.array(_PRIOR)
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (scores - labels) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR
        )
        hessian = (features.T * scores * (1 - scores)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(_PRIOR)), gradient
        )
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
    return tuple(coefficients.tolist())
