"""Detect benchmark contamination in documents by winnowing, using only DataFrame operations.

Winnowing keeps the minimum k-gram hash in each sliding window as a fingerprint (Schleimer, Wilkerson and Aiken,
2003). Identical passages have identical fingerprints, so joining documents to benchmark items on fingerprint finds
every shared span of the guaranteed length. Each match is then expanded to nearby spans, which are compared exactly.

A document's full word array is never shuffled. Its fingerprints are prefiltered with a bounded-size Bloom filter,
and only the few that pass are shuffled, each with a few words of context.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    ascii_lower,
    null_to_empty,
    stored,
    materialize_with_cleanup,
    unpack_row,
    pack_row,
)

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Maximum number of 64-bit rows in the broadcast Bloom filter of item fingerprints, regardless of benchmark size.
BITMAP_ROWS = 1 << 21


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, span_words: int = 10
) -> DataFrame:
    """Flag document words that fall in a run of ``span_words`` words shared with a benchmark item.

    Shorter items must match in full. A to Z are lowercased, and non-alphanumeric ASCII characters separate words.
    Adds or replaces these columns: ``n_words``; ``n_hit``; ``spans``, the 0-based, end-exclusive ranges of matched
    words; ``item_ids``, the sorted ids of matching items; and ``contaminated``.

    Null text is treated as empty in both inputs. Each row of ``docs`` is evaluated on its text, regardless of id.
    Item ids are deduplicated, and items with a null id still match but are omitted from ``item_ids``.
    """
    keyed = docs.select(
        pack_row(),
        _row_key(),
        F.regexp_count(null_to_empty("text"), F.lit(WORD)).alias("n_words"),
    )
    return unpack_row(
        keyed.join(_find_contaminated_docs(docs, benchmark, span_words), "key", "left"),
        n_words=F.col("n_words").cast("bigint"),
        n_hit=F.coalesce("n_hit", F.lit(0)).cast("bigint"),
        spans=F.coalesce("spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.isnotnull("n_hit"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, span_words: int = 10
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, unchanged."""
    contaminated = _find_contaminated_docs(docs, benchmark, span_words)
    return unpack_row(
        docs.select(pack_row(), _row_key()).join(contaminated, "key", "left_anti")
    )


def winnow(texts: DataFrame, min_match_words: int) -> DataFrame:
    """Return one row with ``fingerprint`` and ``position`` per fingerprint of the array column ``words``.

    For every run of ``min_match_words`` words, the minimum k-gram hash is emitted with a position at the start of
    the run or less than one window of k-grams before it.
    """
    k, window = _winnowing_params(min_match_words)
    hashed = texts.withColumn(
        "grams", F.transform("words", lambda word: F.xxhash64(word))
    )
    gram_length = 1
    while gram_length < k:
        # Each pass combines two shorter n-grams, doubling their length up to k.
        shift = min(gram_length, k - gram_length)
        shifted_grams = F.slice("grams", shift + 1, F.size("grams"))
        hashed = hashed.withColumn(
            "grams",
            F.zip_with(
                "grams", shifted_grams, lambda left, right: F.xxhash64(left, right)
            ),
        )
        gram_length += shift

    position = F.col("position")
    last_start = F.size("grams") - min_match_words
    starts = hashed.withColumn(
        "position", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    outgoing, *overlap, incoming = (
        F.get("grams", position + offset) for offset in range(-1, window)
    )
    if overlap:
        # The minimum hash changes only when the old minimum leaves the window or a new one enters.
        starts = starts.filter(
            (position == 0) | (F.least(outgoing, incoming) <= reduce(F.least, overlap))
        )
    # Minima are skewed toward low values, so rehash them to spread them over all 64 bits.
    return starts.select(
        *texts.columns,
        position,
        F.xxhash64(reduce(F.least, overlap, incoming)).alias("fingerprint"),
    )


def _winnowing_params(min_match_words: int) -> tuple[int, int]:
    """Return the k-gram length in words and window size in k-grams that together span ``min_match_words`` words."""
    window = max(1, min_match_words // 2)
    return min_match_words - window + 1, window


def _row_key() -> Column:
    """Build a join key that tolerates null or duplicate ids. Including the id avoids hot keys for duplicate texts."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    ).alias("key")


def _words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(null_to_empty("text")), F.lit(WORD), 0
    ).alias("words")


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, span_words: int
) -> DataFrame:
    """Return a materialized table with one row per contaminated document."""

    def build() -> DataFrame:
        items = benchmark.select("item_id", _words()).withColumn(
            "length", F.least(F.size("words"), F.lit(span_words))
        )
        items = stored(items.filter("length > 0"))
        lengths = [
            length for (length,) in items.select("length").distinct().collect()
        ] or [span_words]
        texts = docs.select(_row_key(), _words())
        candidates = (
            _find_candidate_spans(texts, items, bucket)
            for bucket in _group_span_lengths(lengths, span_words)
        )
        return _merge_matches_by_document(
            reduce(DataFrame.union, candidates).join(
                _extract_item_phrases(items), "phrase"
            )
        )

    return materialize_with_cleanup(docs.sparkSession, build)


def _group_span_lengths(lengths: list[int], span_words: int) -> list[list[int]]:
    """Bucket span lengths to search together. Short items need short k-grams, which are too unselective for the rest."""
    buckets: dict[int, list[int]] = {}
    for length in sorted(lengths):
        buckets.setdefault(
            0 if length == span_words else length.bit_length(), []
        ).append(length)
    return list(buckets.values())


def _extract_item_phrases(items: DataFrame) -> DataFrame:
    starts = items.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    )
    phrase = F.array_join(F.slice("words", "start", "length"), " ").alias("phrase")
    return stored(starts.select(phrase, "length", "item_id").distinct())


def _find_candidate_spans(
    texts: DataFrame, items: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return ``(key, start, phrase)`` for spans of the given ``lengths`` around each fingerprint shared with an item."""
    min_match_words = min(lengths)
    _, window = _winnowing_params(min_match_words)
    item_fingerprints = stored(
        winnow(items.filter(F.col("length").isin(lengths)), min_match_words)
        .select("fingerprint")
        .distinct()
    )
    context = F.slice("words", F.col("position") + 1, window - 1 + max(lengths)).alias(
        "context"
    )
    prefiltered = _apply_bloom_filter(
        winnow(texts, min_match_words), item_fingerprints
    ).select("key", "position", "fingerprint", context)
    span_specs = [
        F.struct(F.lit(shift).alias("shift"), F.lit(n).alias("n"))
        for shift in range(window)
        for n in lengths
    ]
    candidates = prefiltered.join(item_fingerprints, "fingerprint").select(
        "*", F.inline(F.array(*span_specs))
    )
    phrase = F.array_join(F.slice("context", F.col("shift") + 1, "n"), " ")
    return candidates.select(
        "key",
        (F.col("position") + F.col("shift")).alias("start"),
        phrase.alias("phrase"),
    )


def _apply_bloom_filter(
    fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Keep rows that may match ``item_fingerprints``, using a Bloom filter with three bits per key in one 64-bit row."""
    bitmap_row = F.pmod(F.shiftright("fingerprint", 18), F.lit(BITMAP_ROWS)).alias(
        "bitmap_row"
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bitmap = item_fingerprints.groupBy(bitmap_row).agg(F.bit_or(mask).alias("bits"))
    joined = fingerprints.select("*", bitmap_row).join(
        F.broadcast(bitmap), "bitmap_row"
    )
    return joined.filter(F.col("bits").bitwiseAND(mask) == mask)


def _merge_matches_by_document(matches: DataFrame) -> DataFrame:
    """Merge each document's matches. Group size is bounded by the document's own spans and its matching items."""
    doc_matches = matches.groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("matches"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    match_positions = F.transform(
        "matches", lambda match: F.sequence(match.start, match.start + match.length - 1)
    )
    hits = doc_matches.select(
        "key",
        "item_ids",
        F.sort_array(F.array_distinct(F.flatten(match_positions))).alias("hit"),
    )
    span_starts = F.filter(
        "hit", lambda position, i: ~F.get("hit", i - 1).eqNullSafe(position - 1)
    )
    span_ends = F.filter(
        "hit", lambda position, i: ~F.get("hit", i + 1).eqNullSafe(position + 1)
    )
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return hits.select(
        "key", "item_ids", F.size("hit").alias("n_hit"), spans.alias("spans")
    )
