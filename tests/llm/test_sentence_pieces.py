"""Test chunk-based tokenization against SentencePiece run on full texts."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm import chunks, sentence_pieces
from shelfwatch.llm.chunks import (
    ChunkTokenCache,
    PieceModel,
    chunk_texts,
    concat_token_ids,
    segment,
)
from shelfwatch.llm.sentence_pieces import bucket_count, decode_token_ids, encode
from shelfwatch.llm.spellings import PieceDecoder
from shelfwatch.session import create_small_df
from tests.llm.corpus import make_docs_df, prose, with_conflicting_columns
from tests.support import sorted_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  a",
    "a  b ",
    "a▁ b",
    "▁",
    "\n",
    "a\r\n\tb",
    "\x00",
    "<s> </s>",
    "😀 日本語",
    " " * 40 + "x",
]


@pytest.fixture(scope="module")
def processor(piece_model):
    return piece_model.processor()


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from(" ▁\nthe.") | st.characters(codec="utf-8")),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(processor, texts):
    table, codes, offsets = chunk_texts([pa.array(texts)])
    actual = [
        ids
        for _, batch in concat_token_ids(
            codes, offsets, segment(processor, table), 1, 2
        )
        for ids in batch.to_pylist()
    ]
    assert actual == processor.encode(texts, add_bos=True, add_eos=True)


def test_encode_and_decode_across_multiple_blocks(
    spark, piece_model, processor, monkeypatch, in_small_steps
):
    for name, value in {
        "BLOCK_BYTES": 10_000,
        "BUCKET_TEXT_BYTES": 20_000,
        "STEP_BYTES": 1_500,
    }.items():
        monkeypatch.setattr(sentence_pieces, name, value)
    for name, value in {
        "TABLE_CHUNKS": 400,
        "SEGMENT_STEP": 50,
        "JOIN_STEP": 300,
    }.items():
        monkeypatch.setattr(chunks, name, value)
    rng = Random(14)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randrange(150)) for _ in range(200)),
        prose(rng, 30_000),
        "x" * 70_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (20, texts[20]), (20, "another text")]
    encoded_df = encode(
        with_conflicting_columns(make_docs_df(spark, rows), "ids"), piece_model
    )
    expected = [
        (doc_id, processor.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    result_df = encoded_df.select(
        "doc_id", "ids", decode_token_ids(spark, "ids", piece_model)
    )
    assert sorted_tuples(result_df) == sorted_tuples(
        (doc_id, ids, processor.decode(ids)) for doc_id, ids in expected
    )


def test_decodes_encoded_texts_without_processor_fallback(
    piece_model, processor, monkeypatch
):
    decoder = PieceDecoder(piece_model)
    rows = processor.encode(
        [text for text in EDGE_CASE_TEXTS if text], add_bos=True, add_eos=True
    )
    expected = processor.decode(rows)
    monkeypatch.delattr(PieceModel, "processor")
    assert decoder.texts(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == expected


def test_decoding_arbitrary_ids_matches_sentencepiece(piece_model, processor):
    rng, vocab_size = Random(15), len(processor)
    edge_case_ids = processor.piece_to_id(
        [
            "<unk>",
            "<s>",
            "</s>",
            "▁",
            "▁▁",
            "▁a",
            *(f"<0x{n:02X}>" for n in "▁é \0".encode()),
        ]
    )
    sequences = [
        [rng.choice([*edge_case_ids, rng.randrange(vocab_size)]) for _ in range(n % 7)]
        for n in range(20_000)
    ]
    sequences += [
        ids
        for token_id in range(vocab_size)
        for ids in ([token_id, token_id], [edge_case_ids[3], token_id])
    ]
    rows = [
        ids for sequence in sequences for ids in ([1, *sequence, 2], sequence) if ids
    ]
    actual = PieceDecoder(piece_model).texts(
        pa.array([None, [], *rows, [], None], pa.list_(pa.int32()))
    )
    assert actual.to_pylist() == [None, "", *processor.decode(rows), "", None]


def test_detects_denormalization_rules(piece_model):
    assert not piece_model.rewrites_decoded_text()
    assert PieceModel(piece_model.content + b"\x2a\x00").rewrites_decoded_text()


def test_bucket_count_scales_with_vocabulary():
    assert [
        bucket_count(n_groups, n_cores=12) for n_groups in (1, 16, 625, 62_500)
    ] == [1, 12, 50, 500]


def test_cache_tokenizes_each_chunk_once(processor, monkeypatch):
    tokenized = []
    monkeypatch.setattr(
        chunks,
        "segment",
        lambda _, uncached: tokenized.extend(uncached.to_pylist())
        or segment(processor, uncached),
    )
    cache = ChunkTokenCache(processor)
    cache.ids(pa.array([b" a", b" b", b" a"]))
    assert cache.ids(pa.array([b" c", b" a"])).to_pylist() == processor.encode(
        ["c", "a"]
    )
    assert tokenized == [b" a", b" b", b" c"]


def test_rejects_model_with_pieces_spanning_whitespace(piece_model, tmp_path):
    # Deliberately corrupt a copy of the model so that one piece ends with the whitespace marker.
    (tmp_path / "model").write_bytes(
        piece_model.content.replace("\n\x06▁the".encode(), "\n\x06the▁".encode())
    )
    with pytest.raises(ValueError, match="cross white space"):
        PieceModel.load(str(tmp_path / "model"))


def test_encode_and_decode_handle_empty_and_null_input(spark, piece_model):
    assert encode(make_docs_df(spark, []), piece_model).collect() == []
    assert sorted_tuples(encode(make_docs_df(spark, [(1, None)]), piece_model)) == [
        (1, [1, 2])
    ]
    ids_df = create_small_df(spark, [(None,), ([],)], "ids array<int>")
    assert sorted_tuples(
        ids_df.select(decode_token_ids(spark, "ids", piece_model))
    ) == [(None,), ("",)]
