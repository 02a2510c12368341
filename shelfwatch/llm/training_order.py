"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are tokenized and packed into fixed-length sequences. A keyed Feistel permutation assigns each sequence
a global slot without a sort or a lookup table. Each shard holds a contiguous range of slots at a fixed stride, so a
trainer can read the files sequentially and resume from any slot with a single seek.

The output depends only on the input rows and settings, not on the cluster or the input partitioning.
"""

import hashlib
import math
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.numeric import total
from shelfwatch.llm.arrays import flat
from shelfwatch.llm.chunks import (
    PieceModel,
    to_binary_array,
    chunk_texts,
    concat_token_ids,
    segment,
)
from shelfwatch.llm.copies import add_copy_index
from shelfwatch.llm.feistel import FeistelPermutation
from shelfwatch.llm.frames import null_to_empty, stored
from shelfwatch.llm.shard_files import committed_file, open_file
from shelfwatch.llm.tasks import (
    BATCH_BYTES,
    ROW_OVERHEAD_BYTES,
    Batches,
    coalesce_batches,
    map_groups,
    make_nondeterministic_udf,
)
from shelfwatch.operators.ordering import with_running_totals
from shelfwatch.session import releasing_shuffles
from shelfwatch.sources.folders import Folder
from shelfwatch.sources.outputs import OutputFolder
from shelfwatch.sources.scratch import new_scratch_folder, scratch_scope

# Approximate text size of each packing stream. Only a stream's last sequence needs padding.
STREAM_BYTES = 24 << 20
# Duplicate rows whose combined size exceeds this fraction of a stream are salted across all streams.
HOT_KEY_FRACTION = 1 / 4

_LAYOUT_FILE = "layout.json"
_MANIFEST_SCHEMA = (
    "shard bigint, file string, n_sequences bigint, n_bytes bigint, sha256 string"
)


@dataclass(frozen=True)
class ShardSettings:
    """``key`` seeds the permutation. Shards are written in ``passes``, each shuffling only the data for its shards."""

    key: str = "epoch-0"
    sequence_length: int = 2048
    sequences_per_shard: int = 4096
    passes: int = 2


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards.

    Slot s is in shard ``s // sequences_per_shard``. Token ids are unsigned and little-endian.
    """

    settings: ShardSettings
    id_bytes: int
    n_sequences: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShardLayout":
        metadata = Folder(spark, path).read_json(_LAYOUT_FILE)
        return cls(**metadata | {"settings": ShardSettings(**metadata["settings"])})

    @property
    def stride(self) -> int:
        return self.settings.sequence_length * self.id_bytes

    @property
    def n_shards(self) -> int:
        return math.ceil(self.n_sequences / self.settings.sequences_per_shard)

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in packing order to its slot."""
        return FeistelPermutation(self.n_sequences, self.settings.key)

    @property
    def passes(self) -> list[range]:
        """The range of shards that each pass writes."""
        n_passes = max(1, min(self.settings.passes, self.n_shards))
        return [
            range(*bounds)
            for bounds in pairwise(
                self.n_shards * pass_index // n_passes
                for pass_index in range(n_passes + 1)
            )
        ]


DEFAULT_SHARD_SETTINGS = ShardSettings()


def write_training_shards(
    docs_df: DataFrame,
    model: PieceModel,
    path: str,
    settings: ShardSettings = DEFAULT_SHARD_SETTINGS,
) -> DataFrame:
    """Tokenize ``docs_df``, write the tokens to ``path/shards``, and return the manifest with one row per shard.

    Each row's token ids are wrapped in BOS and EOS, so a null or empty text produces only those two tokens. Duplicate
    rows are kept. ``doc_id`` only affects where a text is packed, and may be null. Long texts continue into the next
    sequence, and EOS is used for padding. Empty input produces no shards.

    ``layout.json`` is written last as the completion marker. A restarted job skips completed passes. An output folder
    initialised with different input or settings is rejected.
    """
    spark = docs_df.sparkSession
    folder = Folder(docs_df.sparkSession, path)
    texts_df = docs_df.select(
        F.xxhash64("doc_id", "text").alias("place"), null_to_empty("text").alias("text")
    )
    output = OutputFolder(spark, path)
    tokenizer_hash = hashlib.sha256(model.content).hexdigest()
    with scratch_scope(), releasing_shuffles(spark):
        bytes_per_key = F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES).alias(
            "weight"
        )
        key_stats_df = stored(
            texts_df.groupBy("place").agg(bytes_per_key, F.count("*").alias("copies"))
        )
        n_bytes, checksum = key_stats_df.agg(
            total("weight"), total(F.col("place") % 1_000_003 * F.col("copies"))
        ).first()
        output.claim(
            {
                "input": [n_bytes, checksum],
                "tokenizer": tokenizer_hash,
                "settings": asdict(settings),
            }
        )
        if not output.has(_LAYOUT_FILE):
            id_bytes = 2 if len(model.processor()) <= 1 << 16 else 4
            pack_stream = partial(
                _pack_stream,
                model=model,
                length=settings.sequence_length,
                id_bytes=id_bytes,
            )
            sequences, n_sequences = _build_numbered_sequences(
                _salt_hot_keys(texts_df, key_stats_df),
                n_bytes // STREAM_BYTES + 1,
                pack_stream,
            )
            layout = ShardLayout(settings, id_bytes, n_sequences)
            for pass_index, shards in enumerate(layout.passes):
                output.table(
                    f"manifest/pass-{pass_index}",
                    partial(_write_pass, sequences, layout, shards, folder),
                )
            folder.write_json(_LAYOUT_FILE, asdict(layout))
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    passes = range(len(ShardLayout.load(spark, path).passes))
    return reduce(
        DataFrame.union,
        (
            spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest/pass-{n}")
            for n in passes
        ),
    )


def read_training_shards(
    spark: SparkSession, path: str, first_slot: int = 0
) -> DataFrame:
    """Read ``(slot, shard, sequence, tokens)`` starting at ``first_slot``. ``sequence`` is the index in packing order."""
    layout = ShardLayout.load(spark, path)
    manifest_df = read_manifest(spark, path).filter(
        F.col("shard") >= first_slot // layout.settings.sequences_per_shard
    )
    read_shard = partial(
        _read_shard,
        layout=layout,
        folder_uri=(Folder(spark, path) / "shards").uri,
        first_slot=first_slot,
    )
    schema = "slot bigint, shard bigint, sequence bigint, tokens binary"
    return map_groups(
        manifest_df.withColumnRenamed("shard", "group"),
        layout.n_shards,
        read_shard,
        schema,
    )


def _salt_hot_keys(texts_df: DataFrame, key_stats_df: DataFrame) -> DataFrame:
    """Salt the partition key ``place`` of heavily duplicated rows, so that each copy gets its own key."""
    hot_keys_df = key_stats_df.filter(
        (F.col("copies") > 1) & (F.col("weight") > HOT_KEY_FRACTION * STREAM_BYTES)
    ).select("place")
    salted_key = F.when(F.col("copy") > 0, F.xxhash64("place", "copy")).otherwise(
        F.col("place")
    )
    return add_copy_index(texts_df, stored(hot_keys_df)).select(
        salted_key.alias("place"), "text"
    )


def _build_numbered_sequences(
    texts_df: DataFrame, n_streams: int, pack_stream
) -> tuple[DataFrame, int]:
    """Return the packed ``(sequence, tokens)`` rows, numbered consecutively from 0, and their count."""
    spark = texts_df.sparkSession
    streams_df = texts_df.withColumn("group", F.pmod("place", F.lit(n_streams)))
    packed_df = map_groups(
        streams_df,
        n_streams,
        pack_stream,
        "stream bigint, number bigint, tokens binary",
        ["place", "text"],
    )
    # Token ids only compress well with entropy coding, which the default codec lacks.
    scratch_path = new_scratch_folder(spark, "sequences").path
    packed_df.write.option("parquet.compression.codec.zstd.level", "1").parquet(
        scratch_path, compression="zstd"
    )
    packed_df = spark.read.schema(packed_df.schema).parquet(scratch_path)

    stream_sizes_df = packed_df.groupBy("stream").agg(F.count("*").alias("size"))
    end_offsets_df = stored(
        with_running_totals(stream_sizes_df, ["stream"], {"end": F.col("size")})
    )
    numbered_df = packed_df.join(end_offsets_df, "stream").selectExpr(
        "`end` - size + number AS sequence", "tokens"
    )
    return numbered_df, end_offsets_df.agg(total("size")).first()[0]


def _pack_stream(
    stream: int, batches: Batches, model: PieceModel, length: int, id_bytes: int
) -> Batches:
    processor = model.processor()
    dtype = f"<u{id_bytes}"

    def build_sequence_batch(start_index: int, token_ids: np.ndarray) -> pa.RecordBatch:
        count = len(token_ids) // length
        tokens = to_binary_array(np.arange(count + 1) * length * id_bytes, token_ids)
        return pa.record_batch(
            {
                "stream": np.full(count, stream),
                "number": start_index + np.arange(count),
                "tokens": tokens,
            }
        )

    n_emitted, buffer = 0, np.zeros(0, dtype)
    for table in coalesce_batches(batches, STREAM_BYTES * 3 // 2):
        chunks, codes, offsets = chunk_texts(table["text"].chunks)
        for _, token_ids in concat_token_ids(
            codes,
            offsets,
            segment(processor, chunks),
            processor.bos_id(),
            processor.eos_id(),
        ):
            buffer = np.concatenate([buffer, flat(token_ids).astype(dtype)])
            packed_ids, buffer = np.split(buffer, [len(buffer) - len(buffer) % length])
            yield build_sequence_batch(n_emitted, packed_ids)
            n_emitted += len(packed_ids) // length
    yield build_sequence_batch(
        n_emitted,
        np.pad(buffer, (0, -len(buffer) % length), constant_values=processor.eos_id()),
    )


def _write_pass(
    sequences: DataFrame, layout: ShardLayout, shards: range, folder: Folder
) -> DataFrame:
    permute_udf = make_nondeterministic_udf(
        folder.spark,
        lambda indices: pa.array(layout.permutation.forward(indices.to_numpy())),
        "bigint",
    )
    permuted_df = sequences.select(permute_udf("sequence").alias("slot"), "tokens")
    sharded_df = permuted_df.withColumn(
        "group", F.expr(f"slot div {layout.settings.sequences_per_shard}")
    )
    pass_df = sharded_df.filter(F.col("group").between(shards.start, shards.stop - 1))
    return map_groups(
        pass_df,
        len(shards),
        partial(_write_shard, folder_uri=(folder / "shards").uri),
        _MANIFEST_SCHEMA,
        ["slot"],
    )


def _write_shard(shard: int, batches: Batches, folder_uri: str) -> Batches:
    file_name = f"shard-{shard:08d}.bin"
    n_sequences = 0
    with committed_file(folder_uri, file_name) as file:
        for batch in batches:
            file.write(b"".join(batch["tokens"].to_pylist()))
            n_sequences += len(batch)
    entry = {
        "shard": shard,
        "file": file_name,
        "n_sequences": n_sequences,
        "n_bytes": file.n_bytes,
        "sha256": file.sha256,
    }
    yield pa.RecordBatch.from_pylist([entry])


def _read_shard(
    shard: int, batches: Batches, layout: ShardLayout, folder_uri: str, first_slot: int
) -> Batches:
    (entry,) = pa.Table.from_batches(batches).to_pylist()
    shard_start = shard * layout.settings.sequences_per_shard
    shard_end = shard_start + entry["n_sequences"]
    batch_size = max(1, BATCH_BYTES // layout.stride)
    with open_file(folder_uri, entry["file"], entry["n_bytes"]) as file:
        for start in range(max(shard_start, first_slot), shard_end, batch_size):
            slots = np.arange(start, min(start + batch_size, shard_end))
            content = file.read_at(
                len(slots) * layout.stride, (start - shard_start) * layout.stride
            )
            yield pa.record_batch(
                {
                    "slot": slots,
                    "shard": np.full(len(slots), shard),
                    "sequence": layout.permutation.inverse(slots),
                    "tokens": to_binary_array(
                        np.arange(len(slots) + 1) * layout.stride, content
                    ),
                }
            )
