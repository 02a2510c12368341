"""Language-agnostic document statistics that distinguish prose from noise, transformed to be roughly Gaussian."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfwatch.llm.arrays import unique_per_segment, reduce_segments
from shelfwatch.llm.words import Words

# To stabilise variance, sizes get a log transform and ratios an arcsine square root transform.
SIZE_STATISTICS = ("words", "word_length", "line_length")
RATIO_STATISTICS = (
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "short_words",
    "words_ending_in_symbol",
    "commonest_word",
    "repeated_words",
    "doubled_words",
    "repeated_trigrams",
)
STATISTICS = SIZE_STATISTICS + RATIO_STATISTICS

SHORT_WORD_BYTES = 3

_PUNCTUATION = ".,;:?'\"()-"


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_UPPERCASE_MASK = _build_byte_mask(string.ascii_uppercase)
_DIGIT_MASK = _build_byte_mask(string.digits)
_PUNCTUATION_MASK = _build_byte_mask(_PUNCTUATION)
_SYMBOL_MASK = _build_byte_mask(string.punctuation) & ~_PUNCTUATION_MASK


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. All values are 0 for a text that is null or has no words."""
    words = Words(texts)
    histogram = np.zeros((len(texts), 256))
    for text_index, (start, end) in enumerate(pairwise(words.text_starts.tolist())):
        histogram[text_index] = np.bincount(words.bytes[start:end], minlength=256)
    word_lengths = words.ends - words.starts
    n_bytes = reduce_segments(np.add, word_lengths, words.bounds)

    _, word_frequencies, unique_word_offsets = unique_per_segment(
        words.hashes, words.bounds
    )
    trigrams = words.windows(3)
    _, _, unique_trigram_offsets = unique_per_segment(trigrams.hashes, trigrams.bounds)
    repeats_previous = np.zeros(len(word_lengths) + 1, bool)
    repeats_previous[1:-1] = words.hashes[1:] == words.hashes[:-1]
    repeats_previous[words.bounds] = False

    def byte_ratio(mask: np.ndarray) -> np.ndarray:
        return histogram @ mask / (n_bytes + 1)

    def word_ratio(count: np.ndarray) -> np.ndarray:
        return count / (words.counts + 1)

    values = {
        "words": words.counts,
        "word_length": n_bytes / np.maximum(words.counts, 1),
        # Each text in the batch is followed by a newline, so the divisor is never zero.
        "line_length": words.counts / histogram[:, ord("\n")],
        "capitals": byte_ratio(_UPPERCASE_MASK),
        "digits": byte_ratio(_DIGIT_MASK),
        "symbols": byte_ratio(_SYMBOL_MASK),
        "punctuation": byte_ratio(_PUNCTUATION_MASK),
        "short_words": word_ratio(
            reduce_segments(np.add, word_lengths <= SHORT_WORD_BYTES, words.bounds)
        ),
        "words_ending_in_symbol": word_ratio(
            reduce_segments(
                np.add, _SYMBOL_MASK[words.bytes[words.ends - 1]], words.bounds
            )
        ),
        "commonest_word": word_ratio(
            reduce_segments(np.maximum, word_frequencies - 1, unique_word_offsets)
        ),
        "repeated_words": word_ratio(words.counts - np.diff(unique_word_offsets)),
        "doubled_words": word_ratio(
            reduce_segments(np.add, repeats_previous[:-1], words.bounds)
        ),
        "repeated_trigrams": word_ratio(
            np.diff(trigrams.bounds) - np.diff(unique_trigram_offsets)
        ),
    }
    transformed = [np.log1p(values[name]) for name in SIZE_STATISTICS] + [
        np.arcsin(np.sqrt(values[name])) for name in RATIO_STATISTICS
    ]
    return np.stack(transformed, axis=1)
