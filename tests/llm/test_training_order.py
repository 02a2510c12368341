"""Test token shards: lossless round trips, deterministic output across partitionings, and job resumption."""

from dataclasses import replace
from itertools import groupby
from random import Random

import numpy as np
import pytest

from shelfwatch.llm import copies, training_order
from shelfwatch.llm.feistel import FeistelPermutation
from shelfwatch.llm.training_order import (
    ShardSettings,
    read_training_shards,
    write_training_shards,
)
from tests.llm.corpus import make_docs_df, prose, with_conflicting_columns
from tests.support import SimulatedFailure, stop, sorted_tuples

SETTINGS = ShardSettings(sequence_length=64, sequences_per_shard=100)


@pytest.fixture
def rows(monkeypatch, in_small_steps):
    monkeypatch.setattr(training_order, "STREAM_BYTES", 20_000)
    rng = Random(15)
    texts = [
        *(prose(rng, rng.randrange(100)) for _ in range(150)),
        prose(rng, 8_000),
        None,
        "",
    ]
    return [*enumerate(texts), (None, "no id"), (0, texts[0]), (0, "another text")]


def shard_bytes(output_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted((output_dir / "shards").iterdir())
    }


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert sorted(slots) == list(indices) == list(permutation.inverse(slots))


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indices), key).forward(indices)
        for key in ("one", "other")
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, np.roll(slots_a, 1), slots_b]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**15, "one")
    assert list(large_permutation.inverse(large_permutation.forward(indices))) == list(
        indices
    )


def test_shards_contain_each_document_exactly_once(spark, piece_model, rows, tmp_path):
    manifest_df = write_training_shards(
        with_conflicting_columns(make_docs_df(spark, rows), "place"),
        piece_model,
        str(tmp_path),
        SETTINGS,
    )
    sequences = sorted_tuples(read_training_shards(spark, str(tmp_path)))
    files = shard_bytes(tmp_path)
    slots, _, sequence_ids, tokens = zip(*sequences)
    assert (
        list(slots)
        == sorted(sequence_ids)
        == list(range(len(slots)))
        != list(sequence_ids)
    )
    assert b"".join(files.values()) == b"".join(tokens)
    assert sorted_tuples(manifest_df.select("file", "n_bytes")) == [
        (name, len(content)) for name, content in files.items()
    ]
    assert {len(content) for content in list(files.values())[:-1]} == {100 * 64 * 2}

    ids = np.frombuffer(
        b"".join(token_bytes for _, token_bytes in sorted(zip(sequence_ids, tokens))),
        "<u2",
    )
    documents = [
        doc_tokens[doc_tokens > 2].tolist()
        for doc_tokens in np.split(ids, np.flatnonzero(ids == 1))[1:]
    ]
    assert sorted(documents) == sorted(
        piece_model.processor().encode([text or "" for _, text in rows])
    )
    assert (
        sorted_tuples(read_training_shards(spark, str(tmp_path), first_slot=250))
        == sequences[250:]
    )


def test_resumed_job_with_different_partitioning_writes_identical_shards(
    spark, piece_model, rows, tmp_path, monkeypatch
):
    def write_shards(name, docs_df, settings=SETTINGS):
        return write_training_shards(
            docs_df, piece_model, str(tmp_path / name), settings
        )

    def make_failing_writer(allow_first_pass):
        return lambda *args: (
            write_pass(*args) if (args[2].start == 0) == allow_first_pass else stop()
        )

    write_shards("straight", make_docs_df(spark, rows))
    write_pass = training_order._write_pass
    docs_df = make_docs_df(spark, rows[::-1]).coalesce(1)
    monkeypatch.setattr(
        training_order, "_write_pass", make_failing_writer(allow_first_pass=True)
    )
    with pytest.raises(SimulatedFailure):
        write_shards("resumed", docs_df)
    monkeypatch.setattr(
        training_order, "_write_pass", make_failing_writer(allow_first_pass=False)
    )
    write_shards("resumed", docs_df)
    assert shard_bytes(tmp_path / "resumed") == shard_bytes(tmp_path / "straight")
    with pytest.raises(ValueError, match="other inputs or settings"):
        write_shards("resumed", docs_df, replace(SETTINGS, key="epoch-1"))


def test_duplicate_rows_are_interleaved_with_other_documents(
    spark, piece_model, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(copies, "RUN_ROWS", 64)
    rows += [(7, "the same again")] * 300
    for name, docs_df in {
        "one": make_docs_df(spark, rows),
        "other": make_docs_df(spark, rows[::-1]).coalesce(1),
    }.items():
        write_training_shards(
            docs_df, piece_model, str(tmp_path / name), replace(SETTINGS, passes=1)
        )
    assert shard_bytes(tmp_path / "one") == shard_bytes(tmp_path / "other")

    sequences = sorted_tuples(
        read_training_shards(spark, str(tmp_path / "one")).select("sequence", "tokens")
    )
    ids = np.frombuffer(b"".join(tokens for _, tokens in sequences), "<u2")
    documents = [
        doc_tokens[doc_tokens > 2].tolist()
        for doc_tokens in np.split(ids, np.flatnonzero(ids == 1))[1:]
    ]
    assert sorted(documents) == sorted(
        piece_model.processor().encode([text or "" for _, text in rows])
    )
    assert max(len(list(run)) for _, run in groupby(documents)) < 50


def test_empty_input_writes_no_shards(spark, piece_model, tmp_path):
    assert (
        write_training_shards(
            make_docs_df(spark, []), piece_model, str(tmp_path)
        ).collect()
        == []
    )
    assert read_training_shards(spark, str(tmp_path)).collect() == []
