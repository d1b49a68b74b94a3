"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and lexicon membership. Their weights are
learned jointly with the language transitions. Labels are document-level, so training splices word
spans into synthetic code-switched sequences in which every word's language is known.
Forward-backward gives per-word probabilities, which are averaged to score the document.
"""

import sys
import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright.llm.crf import Posterior
from pagewright.llm.documents import key_columns, map_column, valid_text, filter_by_text
from pagewright.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    ranges,
    to_struct_list_array,
)
from pagewright.llm.sampling import SampleLimit, draw_sample, fit_on_executor
from pagewright.llm.words import (
    Words,
    code_points,
    distinct,
    lower_ascii,
    mix64,
    ngram_hashes,
)

UNDETERMINED = "und"

# Texts are split into chains of this many words so that long texts can be labelled in parallel.
CHAIN_WORDS = 256

_FEATURE_BITS = 18
_NGRAM_LENGTHS = (1, 2, 3)
_PREFIX, _SUFFIX = np.uint64(1), np.uint64(2)

_PREDICTION_SCHEMA = """
    lang_pred string, score double, n_words long,
    spans array<struct<lang: string, start: long, end: long, n_words: long>>
"""


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask of the code points that are letters or combining marks."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LM" for category in categories), bool)


def _split_words(texts: Ragged) -> Words:
    """Tokenize texts into runs of letters and marks. Only non-ASCII bytes need decoding."""
    texts = lower_ascii(texts)
    in_word = (texts.values >= ord("a")) & (texts.values <= ord("z"))
    non_ascii = np.flatnonzero(texts.values >= 0x80)
    encoded = texts.values[non_ascii]
    decoded = code_points(Ragged(encoded, np.array([0, len(non_ascii)]))).values
    in_word[non_ascii] = _word_character_mask()[decoded][np.cumsum(encoded >= 0xC0) - 1]
    return Words.of_runs(texts, in_word)


def _lowercase_code_points(words: Words, indices: np.ndarray) -> Ragged:
    """Return the lower-case code points of the words at ``indices``."""
    lowered = pc.utf8_lower(words.spelled(indices).to_binary().view(pa.string()))
    decoded = code_points(Ragged.of_bytes(lowered))
    return decoded.holding(decoded.values.astype(np.uint64))


def _hash_words(word_chars: Ragged) -> np.ndarray:
    position_encoded = word_chars.values | word_chars.positions().view(
        np.uint64
    ) << np.uint64(32)
    return word_chars.holding(mix64(position_encoded)).sums()


@dataclass(frozen=True)
class Lexicons:
    """Each language's most frequent words: sorted hashes, each with a lexicon membership hash."""

    words: np.ndarray
    listings: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, labels: np.ndarray, max_words: int
    ) -> "Lexicons":
        lexicons = []
        for label in np.unique(labels):
            words, counts = np.unique(word_hashes[labels == label], return_counts=True)
            top_indices = np.argsort(-counts, kind="stable")[:max_words]
            lexicons.append(words[top_indices[counts[top_indices] > 1]])
        # Append the maximum hash as a sentinel so that searchsorted always returns a valid index.
        words = np.unique(np.concatenate([*lexicons, np.array([2**64 - 1], np.uint64)]))
        lexicon_hashes = mix64(np.arange(len(lexicons)))
        return cls(
            words,
            sum(
                np.isin(words, lexicon) * h
                for lexicon, h in zip(lexicons, lexicon_hashes)
            ),
        )

    def listing(self, word_hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.words, word_hashes)
        return self.listings[indices] * (self.words[indices] == word_hashes)


def _extract_features(word_chars: Ragged, lexicons: Lexicons) -> Iterator[Ragged]:
    """Yield each word's hashed feature buckets, one feature group at a time."""

    def to_buckets(hashes: np.ndarray, offsets: np.ndarray) -> Ragged:
        return Ragged((hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64), offsets)

    yield to_buckets(
        mix64(lexicons.listing(_hash_words(word_chars))), np.arange(len(word_chars) + 1)
    )
    for length in _NGRAM_LENGTHS:
        ngrams = ngram_hashes(word_chars, length)
        yield to_buckets(ngrams.values, ngrams.offsets)
        has_ngrams = ngrams.lengths > 0
        for affix, indices in (
            (_PREFIX, ngrams.starts),
            (_SUFFIX, ngrams.offsets[1:] - 1),
        ):
            yield to_buckets(
                mix64(ngrams.values[indices[has_ngrams]] + affix),
                lengths_to_offsets(has_ngrams),
            )


def _emission_scores(weights: np.ndarray, features: Collection[Ragged]) -> np.ndarray:
    return sum(
        group.holding(weights.take(group.values, 0)).sums() for group in features
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. Uses 1 MB per language, regardless of corpus size."""

    languages: list[str]
    lexicons: Lexicons
    weights: np.ndarray
    transitions: np.ndarray

    def word_probabilities(self, words: Words) -> Ragged:
        """Return one row of language probabilities per word, grouped by text."""
        hashes = words.hashes()
        unique_indices, inverse = distinct(hashes.values)
        scores = _emission_scores(
            self.weights,
            _extract_features(
                _lowercase_code_points(words, unique_indices), self.lexicons
            ),
        )
        chain_offsets = np.append(
            np.flatnonzero(hashes.positions() % CHAIN_WORDS == 0), len(inverse)
        )
        posterior = Posterior(
            Ragged(scores.take(inverse, 0), chain_offsets), self.transitions
        )
        return hashes.holding(posterior.marginals().astype(np.float64))

    def tag(self, texts: Ragged) -> dict[str, np.ndarray | pa.Array]:
        """Compute the prediction columns of :func:`identify_languages` for one batch."""
        words = _split_words(texts)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        probabilities = self.word_probabilities(words)
        n_words = probabilities.lengths
        row_ids = probabilities.owners()
        mean_probs = probabilities.sums() / np.maximum(n_words, 1)[:, None]

        labels = probabilities.values.argmax(axis=1)
        boundaries = np.flatnonzero(
            np.diff(row_ids * len(lang_names) + labels, prepend=-1, append=-1)
        )
        first_words = boundaries[:-1]
        last_words = boundaries[1:] - 1
        text_starts = texts.starts[row_ids[first_words]]
        return {
            "lang_pred": lang_names.take(
                np.where(n_words > 0, mean_probs.argmax(axis=1), len(lang_names) - 1)
            ),
            "score": mean_probs.max(axis=1).clip(0, 1),
            "n_words": n_words,
            "spans": to_struct_list_array(
                np.searchsorted(first_words, words.offsets),
                lang=lang_names.take(labels[first_words]),
                start=words.starts[first_words] - text_starts,
                end=words.starts[last_words] + words.lengths[last_words] - text_starts,
                n_words=last_words - first_words + 1,
            ),
        }


@dataclass(frozen=True)
class TrainingConfig:
    """Trains the CRF with AdaGrad on the conditional likelihood of code-switched chains."""

    steps: int = 100
    chains: int = 96
    runs_per_chain: int = 3
    mean_run_words: int = 12
    rate: float = 0.1
    l2: float = 0.05
    lexicon_words: int = 1_000
    seed: int = 0

    def _splice(self, words: Words, rng: np.random.Generator) -> Ragged:
        """Build chains of word indices by concatenating spans from randomly sampled texts."""
        counts = np.diff(words.offsets)
        sampled = rng.choice(np.flatnonzero(counts), self.chains * self.runs_per_chain)
        lengths = np.minimum(
            rng.geometric(1 / self.mean_run_words, len(sampled)), counts[sampled]
        )
        starts = words.offsets[sampled] + rng.integers(counts[sampled] - lengths + 1)
        return ranges(starts, lengths).joined(
            np.arange(self.chains + 1) * self.runs_per_chain
        )

    def _gradients(
        self, model: LanguageModel, word_chars: Ragged, targets: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(row indices, gradients)`` for the weights, then for the transitions."""
        features = list(_extract_features(word_chars, model.lexicons))
        one_hot = np.eye(len(model.languages))
        posterior = Posterior(
            targets.holding(_emission_scores(model.weights, features)),
            model.transitions,
        )
        errors = posterior.marginals() - one_hot[targets.values]
        buckets = np.concatenate([group.values for group in features])
        word_indices = np.concatenate([group.owners() for group in features])
        unique_indices, inverse = distinct(buckets)
        weight_grads = np.stack(
            [np.bincount(inverse, column[word_indices]) for column in errors.T], axis=1
        )
        yield buckets[unique_indices], weight_grads

        transition_grads = posterior.expected_transitions()
        next_indices = np.flatnonzero(targets.positions())
        np.subtract.at(
            transition_grads,
            (targets.values[next_indices - 1], targets.values[next_indices]),
            1,
        )
        yield np.arange(len(transition_grads)), transition_grads

    def fit(self, labels: list[str], texts: Ragged) -> LanguageModel | None:
        """Fit a model on monolingual texts and their language labels."""
        words = _split_words(texts)
        if not len(words.starts):
            return None
        languages, text_labels = np.unique(labels, return_inverse=True)
        word_labels = np.repeat(text_labels, np.diff(words.offsets))
        unique_indices, inverse = distinct(words.hashes().values)
        word_hashes = _hash_words(_lowercase_code_points(words, unique_indices))[
            inverse
        ]
        model = LanguageModel(
            languages.tolist(),
            Lexicons.of(word_hashes, word_labels, self.lexicon_words),
            np.zeros((2**_FEATURE_BITS, len(languages)), np.float32),
            np.zeros((len(languages), len(languages)), np.float32),
        )
        parameters = model.weights, model.transitions
        accumulators = [np.full_like(param, 1e-2) for param in parameters]
        rng = np.random.default_rng(self.seed)
        for _ in range(self.steps):
            chains = self._splice(words, rng)
            targets = chains.holding(word_labels[chains.values])
            gradients = list(
                self._gradients(
                    model, _lowercase_code_points(words, chains.values), targets
                )
            )
            for param, accumulator, (rows, gradient) in zip(
                parameters, accumulators, gradients
            ):
                gradient = gradient + self.l2 * param[rows]
                accumulator[rows] += gradient**2
                param[rows] -= self.rate * gradient / np.sqrt(accumulator[rows])
        return model


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _text_if_has_letter() -> Column:
    return F.when(_has_letter(), valid_text()).otherwise("").alias("text")


def fit_language_model(
    examples: DataFrame,
    label_col: str = "lang",
    sample_limit: SampleLimit = SampleLimit(rows=4_000, bytes=8 * 2**20),
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel | None:
    """Fit a model on a bounded sample, balanced across the languages in ``label_col``.

    Rows with a null label or no letters are ignored. Returns None if no rows remain.
    """
    labelled = examples.where(F.col(label_col).isNotNull() & _has_letter())
    labelled = labelled.select(
        F.col(label_col).cast("string").alias("label"), valid_text()
    )
    return fit_on_executor(
        draw_sample(labelled, sample_limit, balanced=True), config.fit
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return ``doc_id, text_hash, lang_pred, score, n_words, spans`` per row, without a shuffle.

    ``score`` is the expected fraction of words in ``lang_pred``; ties are broken alphabetically.
    ``spans`` lists runs of same-language words with their UTF-8 byte offsets. Texts with no letters
    are labelled ``und`` with score 0, as are all texts when ``model`` is None.
    """
    if model is None:
        default_json = (
            f'{{"lang_pred": "{UNDETERMINED}", "score": 0, "n_words": 0, "spans": []}}'
        )
        return docs.select(
            *key_columns(),
            F.inline(F.array(F.from_json(F.lit(default_json), _PREDICTION_SCHEMA))),
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(*key_columns(), _text_if_has_letter())
    return map_column(
        texts,
        "text",
        lambda batch: broadcast_model.value.tag(batch),
        _PREDICTION_SCHEMA,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel | None,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Drop texts that have no letters or whose top language scores below ``min_score``.

    The default threshold keeps texts that mix two languages evenly. If ``languages`` is given, texts
    mainly in any other language are also dropped. If ``model`` is None, only texts with no letters
    are dropped. Filtering is map-side, so no text is shuffled regardless of how many rows are dropped.
    """
    if model is None:
        return docs.where(_has_letter())
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    allowed_languages = list(model.languages if languages is None else languages)

    def passes_filter(texts: Ragged) -> np.ndarray:
        predictions = broadcast_model.value.tag(texts)
        is_allowed = np.isin(predictions["lang_pred"].to_pylist(), allowed_languages)
        return (
            is_allowed
            & (predictions["n_words"] > 0)
            & (predictions["score"] >= min_score)
        )

    return filter_by_text(docs, _text_if_has_letter(), passes_filter)
