"""Language identification with span-level labels for mixed-language text.

Each word's scripts determine its candidate languages, which are scored by a naive Bayes model over character
unigrams and trigrams. Viterbi decoding with a language-switch penalty then labels every word of the text.

Training is a single aggregation over all labelled texts, and prediction needs no shuffle.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import (
    lists,
    concat_ranges,
    reduce_segments,
    split_by_budget,
    to_struct_array,
)
from shelfwatch.llm.frames import with_struct_fields
from shelfwatch.llm.tasks import Batches, map_batches, make_nondeterministic_udf
from shelfwatch.llm.viterbi import find_best_spans
from shelfwatch.llm.words import Words, is_whitespace

UNDETERMINED = "und"

# Code point ranges of the common writing systems. All other letters fall into one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Minimum fraction of a language's letters that a script must cover to be associated with that language.
MIN_SCRIPT_FRACTION = 0.02

# The model has one 16-bit weight per feature and language, so these limits bound the collect and broadcast sizes.
FEATURE_BITS = 17
MAX_LANGUAGES = 256
# Interpolation weight for smoothing each language's frequencies with the mean over all languages.
SMOOTHING = 0.01

# Scores are quantized to this many integer units per nat, so that ties break identically on every machine.
UNITS_PER_NAT = 16
# Maximum penalty, in nats, that one word can contribute against a language that uses its script.
WORD_EVIDENCE = 8
MAX_SWITCH_PENALTY = 500
# Size budget for one decoding chunk, in bytes of text times the number of languages.
STEP_CELLS = 1 << 25

_N_FEATURES = 1 << FEATURE_BITS
_N_SCRIPTS = len(SCRIPT_RANGES) + 1


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters: sorted ``languages``, a ``scripts`` bitmask per language, and ``weights[feature, language]``."""

    languages: list[str]
    scripts: np.ndarray
    weights: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null in either or with no letters."""
    partial_counts = map_batches(
        docs.select("lang", "text").dropna(),
        _count,
        "lang string, feature bigint, n bigint",
    )
    totals = partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    by_language = totals.groupBy("lang").agg(
        F.collect_list(F.struct("feature", "n")).alias("counts")
    )
    collected = by_language.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if len(collected) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")

    counts = np.zeros((_N_FEATURES + _N_SCRIPTS, len(collected)), np.float32)
    for language, language_counts in enumerate(collected["counts"]):
        features, feature_counts = (
            field.to_numpy() for field in language_counts.values.flatten()
        )
        counts[features, language] = feature_counts
    ngram_freqs, script_freqs = (
        part / part.sum(axis=0) for part in np.split(counts, [_N_FEATURES])
    )
    background = (
        ngram_freqs.sum(axis=1, keepdims=True) / max(1, len(collected))
        + 1 / _N_FEATURES
    )
    weights = UNITS_PER_NAT * np.log(
        (1 - SMOOTHING) * ngram_freqs / background + SMOOTHING
    )
    script_masks = (1 << np.arange(_N_SCRIPTS)) @ (script_freqs >= MIN_SCRIPT_FRACTION)
    return LanguageModel(
        collected["lang"].to_pylist(), script_masks, weights.round().astype(np.int16)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` based only on ``text``, replacing any columns with those names.

    ``spans`` lists ``(start, end, lang)`` with zero-based, end-exclusive character offsets. Each language switch costs
    ``switch_penalty`` nats. ``lang_pred`` is the language whose spans contain the most letters, with ties broken
    alphabetically. ``score`` is that language's fraction of the letters times its probability over those spans.

    A text that is null or has no letters is labelled ``und``, with score 0 and no spans. The same applies to every
    text if the model has no languages.
    """
    if not 0 <= switch_penalty <= MAX_SWITCH_PENALTY:
        raise ValueError(
            f"the switch penalty must be between 0 and {MAX_SWITCH_PENALTY}"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    penalty = round(switch_penalty * UNITS_PER_NAT)

    def identify(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        chunks = split_by_budget(
            sizes, STEP_CELLS // max(1, len(broadcast_model.value.languages))
        )
        return pa.concat_arrays(
            [
                _identify_batch(texts[chunk], broadcast_model.value, penalty)
                for chunk in chunks
            ]
        )

    schema = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"
    if not model.languages:
        return with_struct_fields(
            docs,
            F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
                f"struct<{schema}>"
            ),
        )
    return with_struct_fields(
        docs, make_nondeterministic_udf(docs.sparkSession, identify, schema)("text")
    )


class _Vocabulary:
    """A batch's distinct words and their character features. ``entries`` maps each word to its vocabulary index."""

    def __init__(self, words: Words) -> None:
        encoded = pa.array(words.hashes).dictionary_encode()
        self.entries = encoded.indices.to_numpy()
        representatives = np.zeros(len(encoded.dictionary), np.int64)
        representatives[self.entries] = np.arange(len(self.entries))
        # Include each word's trailing whitespace byte as a delimiter.
        word_bytes = words.bytes[
            concat_ranges(
                words.starts[representatives],
                words.ends[representatives] - words.starts[representatives] + 1,
            )
        ]
        lowercased = " " + word_bytes.tobytes().decode(errors="replace").lower()
        code_points = np.frombuffer(lowercased.encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(code_points.view("U1"))
        letter_indices = np.flatnonzero(is_letter)
        self.bounds = np.searchsorted(
            letter_indices, np.flatnonzero(is_whitespace(code_points))
        )

        code_points = code_points * is_letter
        unigrams = code_points[letter_indices]
        trigrams = (
            code_points[letter_indices - 1] * 0x01000193 + unigrams + 1
        ) * 0x01000193 + code_points[letter_indices + 1]
        self.features = [
            (ngrams * 0x9E3779B1 >> 32 - FEATURE_BITS).astype(np.intp)
            for ngrams in (unigrams, trigrams)
        ]
        self.scripts = _build_script_table()[unigrams]


def _build_script_table() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    for script, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            table[first : last + 1] = script
    return table


def _count(batches: Batches) -> Batches:
    """Count feature occurrences per language within one task. Script feature ids follow the n-gram feature ids."""
    counts = defaultdict(lambda: np.zeros(_N_FEATURES + _N_SCRIPTS))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            vocabulary = _Vocabulary(
                Words(batch["text"].filter(pc.equal(batch["lang"], language)))
            )
            occurrences = np.repeat(
                np.bincount(vocabulary.entries).astype(float),
                np.diff(vocabulary.bounds),
            )
            for features in vocabulary.features:
                counts[language][:_N_FEATURES] += np.bincount(
                    features, occurrences, _N_FEATURES
                )
            counts[language][_N_FEATURES:] += np.bincount(
                vocabulary.scripts, occurrences, _N_SCRIPTS
            )
    for language, language_counts in counts.items():
        feature_ids = np.flatnonzero(language_counts)
        columns = {
            "feature": feature_ids,
            "n": language_counts[feature_ids].astype(np.int64),
        }
        yield pa.record_batch({"lang": pa.repeat(language, len(feature_ids))} | columns)


def _score_words(
    vocabulary: _Vocabulary, model: LanguageModel, penalty: int
) -> np.ndarray:
    """Return ``[language, distinct word]`` scores. The best candidate gets 0; non-candidates cost over two switches."""
    letter_scores = sum(
        model.weights.take(features, axis=0) for features in vocabulary.features
    )
    scores = np.stack(
        [
            reduce_segments(np.add, language_scores, vocabulary.bounds)
            for language_scores in letter_scores.T
        ]
    )
    word_scripts = reduce_segments(
        np.bitwise_or, np.int32(1) << vocabulary.scripts, vocabulary.bounds, np.int32
    )
    matched_scripts = word_scripts & model.scripts[:, None]
    # Prefer languages that use all of the word's scripts, then fall back to partial matches, then to all languages.
    match_level = (matched_scripts == word_scripts).astype(np.int8) + (
        matched_scripts != 0
    )
    is_candidate = match_level == match_level.max(axis=0)
    scores -= np.where(is_candidate, scores, np.iinfo(np.int64).min).max(axis=0)
    floor = -WORD_EVIDENCE * UNITS_PER_NAT
    return np.where(
        is_candidate, np.maximum(scores, floor), floor - 2 * penalty
    ).astype(np.int16)


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: int
) -> pa.StructArray:
    words = Words(texts)
    vocabulary = _Vocabulary(words)
    scores = _score_words(vocabulary, model, penalty).take(vocabulary.entries, axis=1)
    span_offsets, labels = find_best_spans(scores, words.bounds, penalty)
    text_indices = np.searchsorted(words.bounds, span_offsets[:-1], side="right") - 1

    letter_counts = np.zeros((len(texts), len(model.languages)), np.int64)
    np.add.at(
        letter_counts,
        (text_indices, labels),
        reduce_segments(
            np.add, np.diff(vocabulary.bounds)[vocabulary.entries], span_offsets
        ),
    )
    predicted = letter_counts.argmax(axis=1)
    n_letters = letter_counts.sum(axis=1)
    log_scores = np.zeros(letter_counts.shape)
    is_predicted = labels == predicted[text_indices]
    np.add.at(
        log_scores,
        text_indices[is_predicted],
        np.stack(
            [
                reduce_segments(np.add, language_scores, span_offsets)
                for language_scores in scores
            ],
            axis=1,
        )[is_predicted],
    )
    odds = np.exp((log_scores - log_scores.max(axis=1, keepdims=True)) / UNITS_PER_NAT)
    probability = odds[np.arange(len(texts)), predicted] / odds.sum(axis=1)

    language_names = pa.array([*model.languages, UNDETERMINED])
    valid_spans = np.flatnonzero(n_letters[text_indices])
    byte_offsets = (
        words.text_starts[text_indices[valid_spans]],
        words.starts[span_offsets[valid_spans]],
        words.ends[span_offsets[valid_spans + 1] - 1],
    )
    continuation_offsets = np.flatnonzero(words.bytes >> 6 == 0b10)
    text_start, start, end = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in byte_offsets
    )
    spans = to_struct_array(
        start=start - text_start,
        end=end - text_start,
        lang=language_names.take(labels[valid_spans]),
    )
    return to_struct_array(
        lang_pred=language_names.take(
            np.where(n_letters > 0, predicted, len(model.languages))
        ),
        score=probability * letter_counts.max(axis=1) / np.maximum(n_letters, 1),
        spans=lists(
            np.searchsorted(text_indices[valid_spans], np.arange(len(texts) + 1)), spans
        ),
    )
