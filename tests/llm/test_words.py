"""Test vectorized word splitting and hashing against a pure Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.words import Words

PARTS = [
    "a",
    "A",
    "é",
    "\x00",
    "\xa0",
    " ",
    "\n",
    "\t\r",
    "\x0b\x0c",
    "abcdefgh",
    "x" * 63,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PARTS), max_size=25).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_window_hashes_match_iff_words_match(texts, width, whole_if_short):
    expected = []
    for words in ((text or "").encode().lower().split() for text in texts):
        ngrams = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        expected.append(ngrams or [tuple(words)] * (whole_if_short and bool(words)))
    windows = Words(pa.array(texts, pa.string()), fold_ascii_case=True).windows(
        width, whole_if_short
    )
    assert list(windows.bounds[1:] - windows.bounds[:-1]) == list(map(len, expected))
    ngrams = [ngram for text_ngrams in expected for ngram in text_ngrams]
    assert (
        len(set(zip(ngrams, windows.hashes)))
        == len(set(ngrams))
        == len(set(windows.hashes))
    )
