"""Word-level language identification, with support for code-switched text.

A linear-chain conditional random field (CRF) labels each word that contains a letter. A word's
features are its prefixes and suffixes, its character n-grams, and its membership in each language's
lexicon. Learned transition weights propagate evidence between neighbouring words through the
forward-backward algorithm.

Labels are only available per document, so code-switched training sequences are synthesised by
splicing document segments together.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, lit

from wardmetrics.llm.common.batches import Columns, map_chunks, to_struct_array
from wardmetrics.llm.common.counts import count_words_per_partition
from wardmetrics.llm.common.hashing import HashTable, mix64, window_hashes
from wardmetrics.llm.common.memo import WordCache
from wardmetrics.llm.common.ragged import Ragged
from wardmetrics.llm.common.training import sample_cost, sample_texts
from wardmetrics.llm.common.words import Words, code_points, window_starts
from wardmetrics.llm.crf import Posterior
from wardmetrics.storage.scratch import materialize

UNDETERMINED = "und"
# Maximum size of the CRF training sample, split equally between the languages.
MAX_TRAINING_BYTES = 4 * 2**20
MAX_LANGUAGES = 200
# A language's lexicon holds the words with a relative frequency of at least 1 / LEXICON_WORDS.
LEXICON_WORDS = 5000

_FEATURE_BITS = 16
_AFFIX_LENGTHS = (1, 2, 3, 4)
_NGRAM_LENGTHS = (1, 2, 3)
_STEPS = 200
_SEQUENCES_PER_STEP = 48
_SEQUENCE_WORDS = 32
_FEATURE_RATE, _TRANSITION_RATE = 0.1, 0.3
# Inference advances one word at a time, vectorised over all texts in a chunk, so chunks should be
# large. Memory use grows with the number of languages, so these limits are divided by it.
_CHUNK_BYTES, _MEMO_WORDS = 2**23, 2**23

_SCHEMA = (
    "doc_id long, lang_pred string, score double, "
    "spans array<struct<start: int, end: int, lang: string>>"
)


@dataclass
class LanguageIdentifier:
    """A fitted CRF. Weights have one row per hashed feature and one column per language."""

    languages: list[str]
    lexicon: HashTable
    spelling_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, max_training_bytes: int = MAX_TRAINING_BYTES
    ) -> "LanguageIdentifier":
        """Fit the model on the rows whose ``lang`` is not null.

        Lexicons are built from all labelled rows. The weights are fitted on a sample, which
        includes only an excerpt of any very long text.
        """
        labelled = docs.where(col("lang").isNotNull())
        lang_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        languages = sorted(lang for (lang,) in lang_rows) or [UNDETERMINED]
        label = array_position(lit(languages), col("lang")).cast("int") - 1
        examples = labelled.select(
            "doc_id", "text", label.alias("label"), sample_cost()
        )

        num_labels = len(languages)
        shapes = [
            (2**_FEATURE_BITS, num_labels),
            (num_labels, num_labels),
            (num_labels, num_labels),
        ]
        model = cls(
            languages,
            _build_lexicon(examples, num_labels),
            *(np.zeros(s, np.float32) for s in shapes),
        )
        model._train(sample_texts(examples, max_training_bytes, balanced=True))
        return model

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row.

        The prediction is the language with the highest expected word count, with ties broken by
        language order, and the score is its fraction of the words. ``spans`` are the monolingual
        segments, as code point offsets. A text that is null or has no letters is ``und`` with
        score 0, as is every text if the model had no training data.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_chunk(chunk: pa.RecordBatch) -> Columns:
            return {
                "doc_id": chunk["doc_id"],
                **broadcast_model.value.label_texts(chunk["text"]),
            }

        texts = docs.select("doc_id", "text")
        return map_chunks(texts, predict_chunk, _SCHEMA, self._share_of(_CHUNK_BYTES))

    def label_texts(self, texts: pa.Array) -> Columns:
        """Compute the prediction columns of ``predict`` for an array of texts."""
        words = Words.split(texts, fold_case=True)
        scores, is_scorable = self._memo.lookup(words)
        sequences = words.by_text(np.arange(len(words))).where(is_scorable)
        scores = sequences.with_values(scores.take(sequences.values, axis=0))
        marginals = Posterior(scores, self.transitions).marginals()
        expected_counts = sequences.with_values(marginals).sums(np.float64)

        labels = marginals.argmax(axis=1)
        switch_points = np.flatnonzero(np.diff(labels)) + 1
        bounds = np.union1d(switch_points, sequences.offsets)
        first, last = bounds[:-1], bounds[1:] - 1
        text_indices = np.searchsorted(sequences.offsets, first, side="right") - 1
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        spans = to_struct_array(
            start=words.characters_before(
                words.starts[sequences.values[first]], text_indices
            ),
            end=words.characters_before(
                words.ends[sequences.values[last]], text_indices
            ),
            lang=lang_codes.take(labels[first]),
        )
        predicted = np.where(
            sequences.lengths > 0, expected_counts.argmax(axis=1), len(self.languages)
        )
        return {
            "lang_pred": lang_codes.take(predicted),
            "score": np.minimum(
                expected_counts.max(axis=1) / np.maximum(sequences.lengths, 1), 1
            ),
            "spans": Ragged.from_owners(first, text_indices, len(texts)).nest(spans),
        }

    @cached_property
    def _memo(self) -> WordCache:
        def score_words(words: pa.Array) -> list[np.ndarray]:
            scores = self._scores(
                _extract_spelling_features(words), self._listed_in(words)
            )
            return [scores, _has_letter(words) & (self.languages != [UNDETERMINED])]

        return WordCache(score_words, self._share_of(_MEMO_WORDS))

    def _share_of(self, budget: int) -> int:
        return budget // max(len(self.languages), 4)

    def _listed_in(self, words: pa.Array) -> np.ndarray:
        bits = self.lexicon.get(Words.whole(words).hashes)
        return np.unpackbits(bits, axis=1, count=len(self.languages)).astype(np.float32)

    def _scores(
        self, spelling_features: Ragged, lexicon_features: np.ndarray
    ) -> np.ndarray:
        weights = self.spelling_weights.take(spelling_features.values, axis=0)
        return (
            spelling_features.with_values(weights).sums()
            + lexicon_features @ self.lexicon_weights
        )

    def _train(self, sample: pa.RecordBatch) -> None:
        """Maximise the likelihood of spliced sequences with AdaGrad (Duchi et al., 2011)."""
        words = Words.split(sample["text"], fold_case=True)
        _, first_indices, word_ids = np.unique(
            words.hashes, return_index=True, return_inverse=True
        )
        vocabulary = words.strings(first_indices)
        texts = words.by_text(word_ids).where(_has_letter(vocabulary)[word_ids])
        if not len(texts.values):
            return
        word_labels = sample["label"].to_numpy()[texts.owners]
        spelling_features = _extract_spelling_features(vocabulary)
        lexicon_features = self._listed_in(vocabulary)

        rng = np.random.default_rng(0)
        one_hot = np.eye(len(self.languages), dtype=np.float32)
        lengths = np.full(_SEQUENCES_PER_STEP, _SEQUENCE_WORDS)
        update_spelling = _AdaGrad(self.spelling_weights, _FEATURE_RATE)
        update_lexicon = _AdaGrad(self.lexicon_weights, _FEATURE_RATE)
        update_transitions = _AdaGrad(self.transitions, _TRANSITION_RATE)
        _, starts, sizes = np.unique(word_labels, return_index=True, return_counts=True)
        for _ in range(_STEPS):
            positions = _sample_spliced_sequences(starts, sizes, rng)
            batch = texts.values[positions.ravel()]
            targets = one_hot[word_labels[positions]]
            features = spelling_features.take(batch)
            scores = Ragged.from_lengths(
                self._scores(features, lexicon_features[batch]), lengths
            )
            posterior = Posterior(scores, self.transitions)

            errors = targets.reshape(len(batch), -1) - posterior.marginals()
            feature_ids, inverse = np.unique(features.values, return_inverse=True)
            gradients = [
                np.bincount(inverse, error[features.owners]) for error in errors.T
            ]
            observed = np.tensordot(
                targets[:, :-1], targets[:, 1:], axes=([0, 1], [0, 1])
            )
            update_spelling(np.column_stack(gradients), feature_ids)
            update_lexicon(lexicon_features[batch].T @ errors)
            update_transitions(observed - posterior.expected_transitions())


class _AdaGrad:
    """AdaGrad optimiser that updates weight rows in place by gradient ascent."""

    def __init__(self, weights: np.ndarray, rate: float):
        self._weights = weights
        self._rate = rate
        self._squares = np.ones_like(weights)

    def __call__(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[rows] += gradient**2
        self._weights[rows] += self._rate * gradient / np.sqrt(self._squares[rows])


def _build_lexicon(examples: DataFrame, num_labels: int) -> HashTable:
    """Map each frequent word to a bitmask of the languages in which it is frequent."""
    partial_counts = count_words_per_partition(examples.select("text", "label"))
    counts = materialize(
        partial_counts.groupBy("label", "word").agg(F.sum("count").alias("count"))
    )
    totals = broadcast(counts.groupBy("label").agg(F.sum("count").alias("total")))
    frequent = counts.join(totals, "label").where(
        col("count") >= col("total") / LEXICON_WORDS
    )
    # Exclude words seen only once, which would leak the label of the text they appear in.
    entries = frequent.where(col("count") > 1).select("word", "label").toArrow()

    hashes = Words.whole(entries["word"].combine_chunks()).hashes
    hashes, word_ids = np.unique(hashes, return_inverse=True)
    membership = np.zeros((len(hashes), num_labels), bool)
    membership[word_ids, entries["label"].to_numpy()] = True
    return HashTable(hashes, np.packbits(membership, axis=1))


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)


def _extract_spelling_features(words: pa.Array) -> Ragged:
    """Return the hashed prefixes, suffixes and n-grams of each word's lowercased letters."""
    letters = code_points(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    )
    char_hashes = mix64(letters.values)
    feature_groups = []
    for size in sorted({*_AFFIX_LENGTHS, *_NGRAM_LENGTHS}):
        ngrams = window_hashes(char_hashes, size)
        starts = window_starts(letters.offsets, size)
        eligible = np.flatnonzero(starts.lengths)
        if size in _AFFIX_LENGTHS:
            feature_groups.append(
                (eligible, ngrams[letters.offsets[eligible]] >> _FEATURE_BITS)
            )
            suffixes = ngrams[letters.offsets[eligible + 1] - size]
            feature_groups.append((eligible, suffixes >> 2 * _FEATURE_BITS))
        if size in _NGRAM_LENGTHS:
            feature_groups.append((starts.owners, ngrams[starts.values]))
    word_indices, hashes = map(np.concatenate, zip(*feature_groups, strict=True))
    features = (hashes & (2**_FEATURE_BITS - 1)).astype(np.int32)
    lengths = np.bincount(word_indices, minlength=len(words))
    return Ragged.from_lengths(features[word_indices.argsort(kind="stable")], lengths)


def _sample_spliced_sequences(
    starts: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample word position sequences from text grouped by language. About half are spliced once."""
    steps = np.arange(_SEQUENCE_WORDS)
    labels = rng.integers(len(starts), size=(2, _SEQUENCES_PER_STEP, 1))
    segments = starts[labels] + (rng.integers(sizes[labels]) + steps) % sizes[labels]
    splice_points = rng.integers(2 * _SEQUENCE_WORDS, size=(_SEQUENCES_PER_STEP, 1))
    return np.where(steps < splice_points, *segments)
