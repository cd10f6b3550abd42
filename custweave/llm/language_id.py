"""Word-level and document-level language identification with a linear-chain conditional random field (CRF).

Each word is scored on its prefixes, suffixes, character n-grams and membership in each language's lexicon. Learned
transition scores encourage adjacent words to share a label, and forward-backward computes each word's marginal
probabilities. A document is assigned the language with the largest expected share of its words; that share is its score.

Labels are per document, so code-switched training data is synthesized by concatenating segments of labelled documents.

A word is a run of ASCII letters and non-ASCII characters with at least one letter. Null texts and texts without words
are labelled `und` with score 0, as is every text if there was no training data. Ties are broken by language name,
in ascending order.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    create_map,
    greatest,
    length,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from custweave.llm.arrays import (
    run_start_mask,
    expand_ranges,
    flatten_binary,
    build_list_array,
    lengths_to_offsets,
    parent_indices,
    iter_text_slices,
)
from custweave.llm.corpus import read_documents
from custweave.llm.crf import forward_backward
from custweave.llm.words import Words, build_lowercase_table
from custweave.operators.sizing import repartition_small_scan

UNDETERMINED = "und"
MAX_LANGUAGES = 64
_LETTERS = build_lowercase_table(string.ascii_letters)
_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)
_HASH_BITS = 17
_HASH_MULTIPLIER = 0x9E3779B1
_LEXICON_WORDS = 2000
_LEXICON_MIN_COUNT = 3
_BATCH_BYTE_LANGUAGE_BUDGET = 4 << 20

_SEGMENT_WORDS = 12
_SEGMENTS_PER_SEQUENCE = 3
_BATCH_WORDS = 8000
_EPOCHS = 2
_MIN_UPDATES = 40
_LEARNING_RATE = 0.05
_TRANSITION_LEARNING_RATE = 0.5

_PREDICTION_SCHEMA = "lang_pred string, score double, n_words long, segments array<struct<start int, end int, lang string>>"


class _Tokens:
    """Dictionary-encoded tokens for a batch of texts, where `ids` indexes into the `distinct` vocabulary."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, _LETTERS)
        encoded = self.words.spellings().dictionary_encode()
        self.distinct = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        has_letter = pc.match_substring_regex(self.distinct, r"\pL").to_numpy(
            zero_copy_only=False
        )
        self.numbers = np.flatnonzero(has_letter[encoded.indices.to_numpy()])
        self.ids, self.texts = (
            encoded.indices.to_numpy()[self.numbers],
            parent_indices(self.words.counts)[self.numbers],
        )


class _Features(NamedTuple):
    """Sparse feature matrix for `n_words` words in coordinate format: word `words[i]` has feature `ids[i]`."""

    n_words: int
    words: np.ndarray
    ids: np.ndarray


def _extract_spelling_features(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and feature hashes for each n-gram and affix type."""
    code_points = np.frombuffer(
        flatten_binary(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    word_indices = parent_indices(lengths)
    ngram_hashes = np.ones_like(code_points)
    for size in range(1, max(*_NGRAM_SIZES, *_AFFIX_SIZES) + 1):
        ngram_hashes = (ngram_hashes ^ ngram_hashes >> 15) * _HASH_MULTIPLIER + np.roll(
            code_points, 1 - size
        )
        if size in _NGRAM_SIZES:
            ngram_starts = expand_ranges(
                offsets[:-1], np.maximum(lengths - size + 1, 0)
            )
            yield word_indices[ngram_starts], ngram_hashes[ngram_starts] * 3
        if size in _AFFIX_SIZES:
            eligible_words = np.flatnonzero(lengths >= size)
            yield eligible_words, ngram_hashes[offsets[eligible_words]] * 3 + 1
            yield eligible_words, ngram_hashes[
                offsets[eligible_words + 1] - size
            ] * 3 + 2


class LanguageModel:
    """Picklable CRF model. The weights take just over 0.5 MB per language."""

    def __init__(self, languages: Sequence[str], lexicons: Sequence[pa.Array]):
        self.languages = list(languages)
        self.lexicons = list(lexicons)
        self.weights = np.zeros(
            (len(languages), (1 << _HASH_BITS) + len(languages)), np.float32
        )
        self.transitions = np.zeros((len(languages), len(languages)), np.float32)

    def features(self, words: pa.Array) -> _Features:
        feature_groups = [
            (indices, hashes * _HASH_MULTIPLIER >> 32 - _HASH_BITS)
            for indices, hashes in _extract_spelling_features(words)
        ]
        for language_index, lexicon in enumerate(self.lexicons):
            lexicon_matches = np.flatnonzero(pc.is_in(words, lexicon))
            feature_groups.append(
                (
                    lexicon_matches,
                    np.full_like(lexicon_matches, (1 << _HASH_BITS) + language_index),
                )
            )
        return _Features(len(words), *map(np.concatenate, zip(*feature_groups)))

    def scores(self, features: _Features) -> np.ndarray:
        sums = [
            np.bincount(features.words, weights[features.ids], features.n_words)
            for weights in self.weights
        ]
        return np.array(sums, np.float32)

    def _label(self, texts: pa.Array) -> pa.StructArray:
        tokens = _Tokens(texts)
        language_names = pa.array(self.languages)
        is_text_start = run_start_mask(tokens.texts)
        n_words = np.bincount(tokens.texts, minlength=len(texts))
        scores = self.scores(self.features(tokens.distinct)).take(tokens.ids, axis=1)
        marginals = forward_backward(scores, self.transitions, is_text_start).labels
        shares = np.array(
            [np.bincount(tokens.texts, row, len(texts)) for row in marginals]
        ) / np.maximum(n_words, 1)

        labels = marginals.argmax(axis=0)
        is_segment_start = is_text_start | run_start_mask(labels)
        start, end = tokens.words.byte_range(
            tokens.numbers[is_segment_start],
            tokens.numbers[np.roll(is_segment_start, -1)] + 1,
        )
        segment_offsets = np.searchsorted(
            tokens.texts[is_segment_start], np.arange(len(texts) + 1)
        )
        return pa.record_batch(
            {
                "lang_pred": pc.if_else(
                    n_words > 0,
                    language_names.take(shares.argmax(axis=0)),
                    UNDETERMINED,
                ),
                "score": shares.max(axis=0).round(5),
                "n_words": n_words,
                "segments": build_list_array(
                    segment_offsets,
                    start=start,
                    end=end,
                    lang=language_names.take(labels[is_segment_start]),
                ),
            }
        ).to_struct_array()

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred`, `score`, `n_words` and `segments` (byte ranges of single-language spans)."""
        if not self.languages:
            unknown = struct(lit(UNDETERMINED), lit(0), lit(0), array())
            return unknown.cast(f"struct<{_PREDICTION_SCHEMA}>")

        def label_words(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices(
                texts, _BATCH_BYTE_LANGUAGE_BUDGET // len(self.languages)
            )
            return pa.concat_arrays([self._label(texts[rows]) for rows in slices])

        return arrow_udf(label_words, _PREDICTION_SCHEMA)(
            make_valid_utf8(coalesce(text, lit("")))
        )


class _TrainingBatch(NamedTuple):
    """A batch of training sequences: token `i` is word `ids[i]` in `features`, with language label `labels[i]`."""

    features: _Features
    ids: np.ndarray
    labels: np.ndarray
    first: np.ndarray


def _build_lexicon(tokens: _Tokens, language_mask: np.ndarray) -> pa.Array:
    counts = np.bincount(tokens.ids[language_mask])
    most_frequent = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    return tokens.distinct.take(
        most_frequent[counts[most_frequent] >= _LEXICON_MIN_COUNT]
    )


def _generate_code_switched_batches(
    model: LanguageModel, tokens: _Tokens, labels: np.ndarray
) -> Iterator[_TrainingBatch]:
    """Split texts into random-length segments, shuffle them, and concatenate a few at a time into sequences."""
    rng = np.random.default_rng(0)
    segment_starts = np.flatnonzero(
        run_start_mask(tokens.texts) | (rng.random(len(labels)) < 1 / _SEGMENT_WORDS)
    )
    segment_order = rng.permutation(len(segment_starts))
    lengths = np.diff(segment_starts, append=len(labels))[segment_order]
    token_indices = expand_ranges(segment_starts[segment_order], lengths)
    sequence_ids = parent_indices(lengths) // _SEGMENTS_PER_SEQUENCE
    for start in range(0, len(token_indices), _BATCH_WORDS):
        batch_slice = slice(start, start + _BATCH_WORDS)
        vocab_ids, ids = np.unique(
            tokens.ids[token_indices[batch_slice]], return_inverse=True
        )
        yield _TrainingBatch(
            model.features(tokens.distinct.take(vocab_ids)),
            ids,
            labels[token_indices[batch_slice]],
            run_start_mask(sequence_ids[batch_slice]),
        )


def _compute_gradients(
    model: LanguageModel, batch: _TrainingBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients (observed minus expected counts) for the weights and transitions."""
    features, ids, labels, is_sequence_start = batch
    expected = forward_backward(
        model.scores(features).take(ids, axis=1), model.transitions, is_sequence_start
    )
    observed = np.eye(len(model.languages), dtype=np.float32)[:, labels]
    word_errors = (
        np.bincount(ids, errors, features.n_words)
        for errors in observed - expected.labels
    )
    weight_gradients = [
        np.bincount(features.ids, errors[features.words], model.weights.shape[1])
        for errors in word_errors
    ]
    return (
        np.array(weight_gradients, np.float32),
        (observed[:, :-1] * ~is_sequence_start[1:]) @ observed[:, 1:].T
        - expected.moves,
    )


def _fit(sample: pa.Table) -> LanguageModel:
    """Fit the model by maximizing the conditional likelihood with AdaGrad."""
    tokens = _Tokens(sample["text"].combine_chunks())
    if not len(tokens.ids):
        return LanguageModel([], [])
    languages, text_labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    labels = text_labels[tokens.texts]
    model = LanguageModel(
        languages,
        [_build_lexicon(tokens, labels == label) for label in range(len(languages))],
    )
    batches = list(_generate_code_switched_batches(model, tokens, labels))
    parameters = [
        (model.weights, _LEARNING_RATE),
        (model.transitions, _TRANSITION_LEARNING_RATE),
    ]
    accumulators = [np.full_like(values, 0.1) for values, _ in parameters]
    for step in range(max(_MIN_UPDATES, _EPOCHS * len(batches))):
        gradients = _compute_gradients(model, batches[step % len(batches)])
        for (values, learning_rate), accumulator, gradient in zip(
            parameters, accumulators, gradients
        ):
            accumulator += gradient**2
            values += learning_rate * gradient / np.sqrt(accumulator)
    return model


def _sample_by_hash(
    labelled: DataFrame,
    fractions: dict[str, float],
    texts_per_language: int,
    excerpt_chars: int,
) -> pa.Table:
    """Sample each language by text hash at the given fraction and return excerpts of the lowest-hash texts."""
    hashed = labelled.withColumn("hash", shiftrightunsigned(xxhash64("text"), 1))
    fraction = create_map(*(lit(x) for entry in fractions.items() for x in entry))[
        col("lang")
    ]
    is_sampled = (
        col("lang").isin(*fractions)
        & (col("hash") / 2.0**63 <= fraction)
        & col("text").rlike(r"\p{L}")
    )
    start = col("hash") % greatest(length("text") - excerpt_chars + 1, lit(1)) + 1
    excerpt = make_valid_utf8(substring("text", start.cast("int"), excerpt_chars))
    sampled = hashed.filter(is_sampled).withColumn("text", excerpt).distinct()
    ranked = sampled.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("hash"))
    )
    return ranked.filter(col("rank") <= texts_per_language).toArrow()


def train_language_model(
    labelled: DataFrame, texts_per_language: int = 1000, excerpt_chars: int = 400
) -> LanguageModel:
    """Train the CRF on the `text` and `lang` columns of a bounded sample of rows, ignoring null labels.

    The sample contains at most `texts_per_language` distinct texts per language, each reduced to `excerpt_chars`
    characters from a pseudo-random offset. Both the texts and the offsets are selected by text hash, so the model does
    not depend on partitioning or duplicate rows. Raises `ValueError` if there are more than `MAX_LANGUAGES` labels.

    The texts are scanned once. A language is resampled only if most of its rows are duplicates or contain no letters.
    """
    labelled = labelled.select("lang", "text").filter(col("lang").isNotNull())
    row_counts = dict(labelled.groupBy("lang").count().head(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not row_counts:
        return LanguageModel([], [])

    # Downsample to about twice the required number of texts first, to avoid sorting all rows of a language.
    fractions, samples = {
        lang: 2 * texts_per_language / count for lang, count in row_counts.items()
    }, {}
    while fractions:
        sampled = _sample_by_hash(
            labelled, fractions, texts_per_language, excerpt_chars
        )
        samples |= {
            lang: sampled.filter(pc.equal(sampled["lang"], lang)) for lang in fractions
        }
        undersampled = [
            lang
            for lang, fraction in fractions.items()
            if fraction < 1 and len(samples[lang]) < texts_per_language
        ]
        fractions = {
            lang: fractions[lang] * 2 * texts_per_language / max(len(samples[lang]), 1)
            for lang in undersampled
        }
    return _fit(
        pa.concat_tables(samples.values()).sort_by(
            [("lang", "ascending"), ("rank", "ascending")]
        )
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id` and the `LanguageModel.predict` fields for each row, based only on that row's full text."""
    texts = repartition_small_scan(documents.select("doc_id", "text"), "doc_id")
    return texts.select("doc_id", model.predict(col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any) with at least `min_score`, preserving all columns."""
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    prediction = model.predict(col("text"))
    return repartition_small_scan(documents, "doc_id").filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def query_language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document, excluding the third flagged as `held_out` from training."""
    documents = read_documents(spark, tables)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    n_segments = F.size("segments").alias("n_segments")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "n_words",
        n_segments,
    )
