"""Remove substrings that occur in an earlier document, using relative Lempel-Ziv parsing.

Documents are hash-partitioned into blocks, and each is factored greedily against its block's indexed reference
(Kuruppu, Puglisi and Zobel, 2010). Factors of at least ``min_words`` words are the duplicate spans.

Using every earlier document as the reference would be quadratic in the corpus size. However, a section of text can
only produce a long factor if it shares a full window with the block, and one earlier occurrence of each window is
enough. Spark therefore finds those sections and sends each block only the ones it needs:

1. Window fingerprints are shuffled into buckets, where each later occurrence requests an earlier one's section.
2. The sections are extracted from their documents and sent to the requesting blocks.
3. Each block indexes its reference in chunks of bounded size and parses its documents against every chunk.

Windows are deduplicated per batch before the shuffle, so repeated passages and duplicate texts cause no bucket skew.
Requests for a window are spread over a tree, so its earliest occurrence does not become a hot key either.
The partition key is the ``name`` column: the document id, salted if many rows share that id.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import (
    flat,
    lists,
    mix64,
    parent_indices,
    find_indices,
    concat_ranges,
    reduce_segments,
    run_offsets,
    split_by_budget,
    to_struct_array,
    to_utf8_bytes,
)
from shelfwatch.llm.frames import (
    null_to_empty,
    stored,
    materialize_with_cleanup,
    unpack_row,
)
from shelfwatch.llm.tasks import (
    ROW_OVERHEAD_BYTES,
    Batches,
    coalesce_batches,
    group_count,
    map_batches,
    map_groups,
    pack_by_group,
    group_consecutive,
    estimate_text_bytes,
    with_constant_column,
)
from shelfwatch.llm.words import Windows, Words

# Text bytes per block. Each bucket receives the fingerprints for the same amount of text.
BLOCK_BYTES = 6 << 20
# Number of window start positions per reference section.
SECTION_WORDS = 64
# Reference bytes indexed at a time. A full reference can be far larger than its block: up to one section per word.
REFERENCE_BYTES = 2 << 20
# Fan-out of the request tree: how many documents sharing a window request the same earlier one in a single step.
ASKERS_PER_HOLDER = 64
# Input bytes that a task processes at a time, and section words that it emits at a time.
STEP_BYTES = 32 << 20
STEP_WORDS = 1 << 19
# Ids with more rows than this are salted to spread them across blocks.
HOT_ID_ROWS = 8

# A message lists windows by fingerprint or, once resolved (``settled``), salted ids and sections by requesting block.
_MESSAGE_SCHEMA = "group bigint, keys array<bigint>, doc_ids array<bigint>, sections array<bigint>, settled boolean"
# These bits hold a text's salt, which is also the base offset of its section numbers.
_SALT_MASK = -1 << 32
_SECTION_SCHEMA = "group bigint, doc_id bigint, text string"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 13, passes: int = 2
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Returns each row with its remaining ``text``, its original ``n_words``, ``n_removed``, and the removed ``spans``
    as zero-based, end-exclusive word indices. These overwrite columns of the same names. Words are split on ASCII
    whitespace and compared by 64-bit hash without normalization. Matching uses the original input, not the text
    left after removal. Whitespace around the remaining words is preserved.

    Null text stays null and has no words. Duplicates within a document, or across rows with the same id, are
    kept. Rows with a null id have no words removed and cause no removals from other rows.

    Fingerprints are larger than their text, so they are shuffled in ``passes``, one subset per pass. More passes
    use less disk but scan the texts more often; the result is the same.
    """
    if min(min_words, passes) < 1:
        raise ValueError("min_words and passes must be at least 1")
    spark = docs.sparkSession
    n_bytes = estimate_text_bytes(docs)
    n_blocks, n_buckets = (
        group_count(spark, size, BLOCK_BYTES) for size in (n_bytes, n_bytes // passes)
    )
    passthrough_columns = [name for name in docs.columns if name.lower() != "text"]
    rows = docs.select(
        F.lit(True).alias("is_document"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        "text",
        F.struct(*(F.col(f"`{name}`") for name in passthrough_columns)).alias("row"),
    )
    keyed_rows = _add_salted_id(rows).withColumn(
        "group", _hash_to_block(F.col("name"), n_blocks)
    )
    sources = keyed_rows.drop("row").dropna()

    def build_references() -> DataFrame:
        partitions = (
            _WindowPartition(pass_idx, passes, n_buckets) for pass_idx in range(passes)
        )
        requests = reduce(
            DataFrame.union,
            (
                _build_section_requests(sources, min_words, n_blocks, partition)
                for partition in partitions
            ),
        )
        extract = partial(_extract_sections, width=min_words)
        return map_groups(
            _union_with_documents(requests, sources),
            n_blocks,
            extract,
            _SECTION_SCHEMA,
            order=["is_document"],
        )

    schema = f"{_RESULT_SCHEMA}, {keyed_rows.select('row').schema.toNullable().toDDL()}"
    blocks = _union_with_documents(
        materialize_with_cleanup(spark, build_references), keyed_rows
    )
    deduplicated = map_groups(
        blocks,
        n_blocks,
        partial(_deduplicate_block, width=min_words),
        schema,
        order=[F.desc("is_document")],
    )

    result = unpack_row(
        deduplicated,
        **{name: F.col(name) for name in ("text", "n_words", "n_removed", "spans")},
    )
    input_positions = {
        name.lower(): position for position, name in enumerate(docs.columns)
    }
    output_columns = sorted(
        result.columns,
        key=lambda name: input_positions.get(name.lower(), len(docs.columns)),
    )
    return result.select(*(f"`{name}`" for name in output_columns))


def _add_salted_id(rows: DataFrame) -> DataFrame:
    """Add the partition key ``name``: ``doc_id`` (0 if null), XORed with a salt if the id is a hot key.

    Nearby duplicates of a text get the same salt, so their windows are still emitted only once per batch.
    """
    rows = rows.withColumn("name", F.coalesce("doc_id", F.lit(0)))
    hot_ids = stored(
        rows.groupBy("name").count().filter(F.col("count") > HOT_ID_ROWS).select("name")
    )
    if hot_ids.isEmpty():
        return rows
    rows_per_range = F.ceil(
        F.lit(BLOCK_BYTES / 4)
        / (F.octet_length(null_to_empty("text")) + ROW_OVERHEAD_BYTES)
    )
    range_id = F.call_function("div", F.monotonically_increasing_id(), rows_per_range)
    salted_id = F.col("name").bitwiseXOR(
        F.xxhash64("text", range_id).bitwiseAND(_SALT_MASK)
    )
    # Salts depend on row order, so materialize them to keep them consistent across passes.
    salted_rows = stored(
        rows.join(hot_ids, "name", "left_semi").withColumn("name", salted_id)
    )
    return rows.join(hot_ids, "name", "left_anti").unionByName(salted_rows)


def _hash_to_block(name: Column | np.ndarray, n_blocks: int) -> Column | np.ndarray:
    """Map a salted id to a block with a multiplicative hash that is identical in Spark and NumPy."""
    prime = (1 << 31) - 1
    return (name % prime + prime) * 950_706_376 % prime % n_blocks


def _union_with_documents(messages: DataFrame, documents: DataFrame) -> DataFrame:
    return messages.withColumn("is_document", F.lit(False)).unionByName(
        documents, allowMissingColumns=True
    )


class _WindowPartition(NamedTuple):
    """The subset of windows where ``fingerprint % of == number``, and its bucket count."""

    number: int
    of: int
    n_buckets: int


def _build_section_requests(
    sources: DataFrame, width: int, n_blocks: int, share: _WindowPartition
) -> DataFrame:
    """Build requests, keyed by the source document's block, that list which blocks need which of its sections."""
    # Sort so that a retried task produces the same batches and therefore resolves the same windows.
    texts = sources.select("doc_id", "name", "text").sortWithinPartitions(
        "doc_id", "name", "text"
    )
    windows = map_batches(
        texts,
        partial(_emit_windows, width=width, n_blocks=n_blocks, share=share),
        _MESSAGE_SCHEMA,
    )
    requests = map_groups(
        windows,
        share.n_buckets,
        partial(_resolve_bucket, n_blocks=n_blocks),
        _MESSAGE_SCHEMA,
        ["settled"],
    )
    return stored(requests.drop("settled"))


class _Holders(NamedTuple):
    """Window occurrences: each fingerprint with the document and section in which the window starts."""

    keys: np.ndarray
    doc_ids: np.ndarray
    sections: np.ndarray

    def take(self, selection: np.ndarray) -> "_Holders":
        return self._make(column[selection] for column in self)

    @property
    def names(self) -> np.ndarray:
        return self.doc_ids ^ (self.sections & _SALT_MASK)


def _emit_windows(
    batches: Batches, width: int, n_blocks: int, share: _WindowPartition
) -> Batches:
    for batch in batches:
        words = Words(batch["text"])
        windows = words.windows(width)
        selected = np.flatnonzero(windows.hashes % share.of == share.number)
        starts = windows.starts[selected]
        hashes = windows.hashes[selected]
        text_idx = parent_indices(windows.bounds)[selected]
        doc_ids = batch["doc_id"].to_numpy()
        salts = doc_ids ^ batch["name"].to_numpy()
        sections = salts[text_idx] + (starts - words.bounds[text_idx]) // SECTION_WORDS
        occurrences = _Holders(hashes.view(np.int64), doc_ids[text_idx], sections)
        requests, is_earliest = _resolve_duplicate_windows(occurrences, n_blocks)
        yield requests
        # Bucket by a second hash, so fingerprints only need to be collision-free within a bucket.
        buckets = mix64(hashes + words.hashes[starts])[is_earliest] % share.n_buckets
        yield with_constant_column(
            pack_by_group(buckets, **occurrences.take(is_earliest)._asdict()),
            "settled",
            False,
        )


def _resolve_bucket(_: int, batches: Batches, n_blocks: int) -> Batches:
    for is_resolved, group_batches in group_consecutive(batches, "settled"):
        if is_resolved:
            yield from group_batches
            continue
        occurrences = _Holders(*np.zeros((3, 0), np.int64))
        for table in coalesce_batches(group_batches, STEP_BYTES):
            occurrences = _Holders._make(
                np.concatenate([previous, flat(table[name])])
                for name, previous in occurrences._asdict().items()
            )
            requests, is_earliest = _resolve_duplicate_windows(occurrences, n_blocks)
            yield requests
            occurrences = occurrences.take(is_earliest)


def _resolve_duplicate_windows(
    occurrences: _Holders, n_blocks: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return section requests for each window's later occurrences, and a mask selecting its earliest occurrence.

    Ties for the smallest id keep one occurrence per salted id, since each may still need a request for its own block.
    """
    order = np.argsort(occurrences.keys)
    counts = np.diff(run_offsets(occurrences.keys[order]))
    duplicate_idx = order[np.repeat(counts > 1, counts)]
    duplicate_idx = duplicate_idx[np.lexsort(occurrences.take(duplicate_idx)[::-1])]
    offsets = run_offsets(occurrences.keys[duplicate_idx])
    doc_ids = occurrences.doc_ids[duplicate_idx]
    window_idx = parent_indices(offsets)
    earlier_idx = find_earlier_occurrences(doc_ids, offsets)
    is_later = earlier_idx >= 0
    tied_idx = duplicate_idx[~is_later]
    _, first_per_salt = np.unique(
        occurrences.sections[tied_idx] & _SALT_MASK | window_idx[~is_later],
        return_index=True,
    )
    is_earliest = np.ones(len(order), bool)
    is_earliest[duplicate_idx] = False
    is_earliest[tied_idx[first_per_salt]] = True

    requesters = occurrences.take(duplicate_idx[is_later])
    sources = occurrences.take(duplicate_idx[earlier_idx[is_later]])
    requests = _Holders(
        _hash_to_block(requesters.names, n_blocks),
        sources.names,
        sources.sections & ~_SALT_MASK,
    )
    table = _concat_distinct(pa.table(requests._asdict()))
    columns = {name: table[name].to_numpy() for name in requests._fields}
    return (
        with_constant_column(
            pack_by_group(_hash_to_block(columns["doc_ids"], n_blocks), **columns),
            "settled",
            True,
        ),
        is_earliest,
    )


def find_earlier_occurrences(doc_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each occurrence of a window, return the index of an occurrence with a smaller id, or -1 if there is none.

    Occurrences must be sorted by id within each window. The index points to the first occurrence of the parent id
    in a tree over the window's distinct ids.
    """
    is_new_id = np.zeros(len(doc_ids) + 1, bool)
    is_new_id[run_offsets(doc_ids)] = is_new_id[offsets] = True
    node = np.cumsum(is_new_id[:-1]) - 1
    root = np.repeat(node[offsets[:-1]], np.diff(offsets))
    parent = root + np.maximum(node - root - 1, 0) // ASKERS_PER_HOLDER
    return np.where(node > root, np.flatnonzero(is_new_id)[parent], -1)


def _concat_distinct(*tables: pa.Table) -> pa.Table:
    return (
        pa.concat_tables(tables)
        .group_by(tables[0].column_names, use_threads=False)
        .aggregate([])
    )


def _deduplicate_tables(tables: Iterator[pa.Table]) -> pa.Table:
    result = _concat_distinct(next(tables))
    for table in tables:
        result = _concat_distinct(result, table)
    return result


def _extract_sections(_: int, batches: Batches, width: int) -> Batches:
    requested_ranges = None
    for is_document, group_batches in group_consecutive(batches, "is_document"):
        if not is_document:
            requested_ranges = _merge_section_ranges(group_batches)
        elif requested_ranges is not None:
            for batch in group_batches:
                yield from _extract_batch_sections(batch, *requested_ranges, width)


def _merge_section_ranges(requests: Batches) -> tuple[np.ndarray, ...]:
    """Merge adjacent requested sections into ranges of (salted id, requesting block, first section, last section)."""
    tables = coalesce_batches(requests, STEP_BYTES)
    flattened = (
        pa.table({name: flat(table[name]) for name in _Holders._fields})
        for table in tables
    )
    blocks, salted_ids, sections = (
        column.to_numpy()
        for column in _deduplicate_tables(flattened).select(_Holders._fields)
    )
    order = np.lexsort((sections, blocks, salted_ids))
    blocks = blocks[order]
    salted_ids = salted_ids[order]
    sections = sections[order]
    is_adjacent = (
        (salted_ids[1:] == salted_ids[:-1])
        & (blocks[1:] == blocks[:-1])
        & (np.diff(sections) == 1)
    )
    is_range_start = np.append(True, ~is_adjacent)
    is_range_end = np.append(~is_adjacent, True)
    return (
        salted_ids[is_range_start],
        blocks[is_range_start],
        sections[is_range_start],
        sections[is_range_end],
    )


def _extract_batch_sections(
    batch: pa.RecordBatch,
    names: np.ndarray,
    blocks: np.ndarray,
    first_sections: np.ndarray,
    last_sections: np.ndarray,
    width: int,
) -> Batches:
    is_requested = np.isin(batch["name"].to_numpy(), names)
    sources = _concat_distinct(
        pa.table(batch.select(["name", "doc_id", "text"]).filter(is_requested))
    )
    words = Words(sources["text"])
    doc_ids = sources["doc_id"].to_numpy()
    low, high = (
        np.searchsorted(names, sources["name"].to_numpy(), side)
        for side in ("left", "right")
    )
    range_idx, text_idx = concat_ranges(low, high - low), np.repeat(
        np.arange(len(sources)), high - low
    )
    starts = words.bounds[text_idx] + first_sections[range_idx] * SECTION_WORDS
    ends = np.minimum(
        words.bounds[text_idx]
        + (last_sections[range_idx] + 1) * SECTION_WORDS
        + width
        - 1,
        words.bounds[text_idx + 1],
    )
    # When several texts share a salted id, a short one may end before the requested section.
    range_idx, text_idx, starts, ends = (
        column[starts < ends] for column in (range_idx, text_idx, starts, ends)
    )
    for row_slice in split_by_budget(ends - starts, STEP_WORDS):
        texts = [
            words.raw[start:end]
            for start, end in zip(
                words.starts[starts[row_slice]], words.ends[ends[row_slice] - 1]
            )
        ]
        yield pa.record_batch(
            {
                "group": blocks[range_idx[row_slice]],
                "doc_id": doc_ids[text_idx[row_slice]],
                "text": _to_string_array(texts),
            }
        )


class _ReferenceIndex:
    """A window index over one chunk of a block's reference sections, ordered by document id."""

    def __init__(self, sections: pa.Table, width: int) -> None:
        sections = sections.sort_by("doc_id")
        words = Words(sections["text"])
        self._width = width
        self._words = words.hashes
        self._windows = words.windows(width)
        section_idx = parent_indices(self._windows.bounds)
        self._doc_ids = sections["doc_id"].to_numpy()[section_idx]
        self._ends = words.bounds[section_idx + 1]

    def factors(
        self, words: Words, windows: Windows, doc_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a block's factors of at least ``width`` words, left to right, as end-exclusive word ranges.

        A factor starts at a window that matches an earlier document and extends as far as the match does. Plain
        greedy parsing would resume at its end and miss a match that crosses that boundary, so parsing resumes at
        the first window that extends past the factor. Words between factors are literals.
        """
        entries = find_indices(windows.hashes, self._windows.hashes)
        text_idx = parent_indices(windows.bounds)
        candidates = np.flatnonzero(entries >= 0)
        candidates = candidates[
            self._doc_ids[entries[candidates]] < doc_ids[text_idx[candidates]]
        ]
        starts = windows.starts[candidates]
        entries = entries[candidates]
        text_ends = words.bounds[text_idx[candidates] + 1]
        cursor = 0
        while cursor < len(starts):
            start = int(starts[cursor])
            entry = entries[cursor]
            source = self._words[self._windows.starts[entry] : self._ends[entry]]
            length = _common_prefix_length(
                words.hashes[start : text_ends[cursor]], source
            )
            if length >= self._width:
                yield start, start + length
            cursor = starts.searchsorted(start + max(1, length - self._width + 1))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    max_length, start = min(len(left), len(right)), 0
    while start < max_length:
        end = min(max_length, 4 * start + 256)
        mismatches = left[start:end] != right[start:end]
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return start + first_mismatch
        start = end
    return max_length


def _deduplicate_block(_: int, batches: Batches, width: int) -> Batches:
    groups = group_consecutive(batches, "is_document")
    block = pa.concat_batches(next(groups)[1])
    words = Words(block["text"])
    doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    # End index of the longest factor starting at each word, or 0 if there is none.
    ends = np.zeros(len(words.hashes), np.int64)
    for _, sections in groups:
        windows = words.windows(width)
        for chunk in _iter_reference_chunks(sections):
            for start, end in _ReferenceIndex(chunk, width).factors(
                words, windows, doc_ids
            ):
                ends[start] = max(ends[start], end)
    starts = np.flatnonzero(ends)
    yield _remove_spans(block, words, starts, np.maximum.accumulate(ends[starts]))


def _iter_reference_chunks(sections: Batches) -> Iterator[pa.Table]:
    for table in coalesce_batches(sections, REFERENCE_BYTES):
        for row_slice in split_by_budget(
            pc.binary_length(table["text"]).to_numpy(), REFERENCE_BYTES
        ):
            yield table[row_slice].select(["doc_id", "text"])


def _remove_spans(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx = text_idx[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))

    # Remove each span together with its trailing whitespace, up to the next word or the end of the text.
    byte_starts = (words.starts[starts] - words.text_starts[text_idx]).tolist()
    byte_ends = (
        np.append(words.starts, len(words.raw))[ends] - words.text_starts[text_idx]
    ).tolist()
    texts = to_utf8_bytes(batch["text"])
    for row in np.unique(text_idx):
        span_slice = slice(offsets[row], offsets[row + 1])
        retained_ranges = zip(
            [0, *byte_ends[span_slice]], [*byte_starts[span_slice], None]
        )
        texts[row] = b"".join(texts[row][start:end] for start, end in retained_ranges)
    return pa.record_batch(
        {
            "text": _to_string_array(
                texts, batch["text"].is_null().to_numpy(zero_copy_only=False)
            ),
            "n_words": words.counts,
            "n_removed": reduce_segments(np.add, ends - starts, offsets),
            "spans": lists(
                offsets,
                to_struct_array(
                    start=starts - words.bounds[text_idx],
                    end=ends - words.bounds[text_idx],
                ),
            ),
            "row": batch["row"],
        }
    )


def _to_string_array(
    encoded: list[bytes], is_null: np.ndarray | None = None
) -> pa.Array:
    return pa.array(encoded, pa.binary(), mask=is_null).view(pa.string())
