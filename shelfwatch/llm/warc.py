"""Read and write sharded WARC archives. The output bytes depend only on the input rows and settings.

Records are sorted by URL and range-partitioned using exact running totals of their sizes rather than sampling. One
task writes each range, rolling over to a new file whenever the compressed size would exceed the limit. A file gets
its final name only when complete and is read only if the manifest lists it, so failed or duplicate task attempts do
not affect the output.

Payloads are shuffled once, and revisit payloads are dropped before the shuffle. Duplicate rows may span several ranges.
"""

import gzip
import io
import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.functions.numeric import total
from shelfwatch.llm.copies import add_copy_index
from shelfwatch.llm.frames import null_to_empty, stored
from shelfwatch.llm.shard_files import committed_file, open_file
from shelfwatch.llm.tasks import (
    BATCH_BYTES,
    Batches,
    map_groups,
    make_nondeterministic_udf,
)
from shelfwatch.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from shelfwatch.operators.ordering import with_running_totals
from shelfwatch.session import releasing_shuffles
from shelfwatch.sources.folders import Folder
from shelfwatch.sources.outputs import OutputFolder
from shelfwatch.sources.scratch import scratch_scope

# Estimated size of a record, excluding its payload.
HEADER_BYTES = 512
# Shard boundaries are sent with each task, so these two limits cap their size. At MAX_SHARDS, shards grow instead.
MAX_SHARDS = 50_000
SORT_KEY_URL_CHARS = 200
# Small inputs are still split into this many shards, as long as each gets at least MIN_SHARD_BYTES.
TARGET_SHARDS = 48
MIN_SHARD_BYTES = 1 << 20

_MANIFEST_SCHEMA = "shard bigint, part bigint, file string, n_records bigint, n_bytes bigint, sha256 string, first_url string"
_RECORD_SCHEMA = (
    "file string, page_id bigint, url string, record_id string, record_type string, refers_to bigint, "
    "refers_to_record string, payload_bytes bigint, payload_digest string, payload binary"
)


@dataclass(frozen=True)
class WarcSettings:
    """``file_bytes`` limits the compressed size per file, and ``shard_bytes`` the uncompressed size per task.

    Pages have no capture timestamp, so all records use ``date``.
    """

    file_bytes: int = 10**9
    shard_bytes: int = 8 << 30
    least_revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"


DEFAULT_WARC_SETTINGS = WarcSettings()


def write_warc(
    pages_df: DataFrame, path: str, settings: WarcSettings = DEFAULT_WARC_SETTINGS
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to ``path/archives``, and return the file manifest.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it. Rows that tie for that id are all responses, and null ids sort first.
    Null html and null URLs are written as empty, and whitespace in a URL is percent-encoded. Duplicate rows each get
    a record, other columns are ignored, and empty input produces no files. A record larger than ``file_bytes`` is
    written to its own file.

    A completed output folder is left unchanged, and one initialised with different input or settings is rejected.
    """
    spark = pages_df.sparkSession
    output = OutputFolder(spark, path)
    records_df = _add_page_metadata(pages_df)
    with scratch_scope(), releasing_shuffles(spark):
        metadata_df = stored(records_df.drop("payload"))
        total_bytes, checksum = metadata_df.agg(
            total(F.col("n_bytes") + HEADER_BYTES), total(F.hash("key") % 1_000_003)
        ).first()
        output.claim({"input": [total_bytes, checksum], "settings": asdict(settings)})

        def write_archives() -> DataFrame:
            shard_bytes = _shard_size(total_bytes, settings)
            hot_keys_df = _find_hot_keys(metadata_df, shard_bytes)
            boundaries = _compute_shard_boundaries(
                _salt_hot_keys(metadata_df, hot_keys_df), shard_bytes
            )
            shard_udf = make_nondeterministic_udf(
                spark, partial(_assign_shards, borders=boundaries), "bigint"
            )
            sharded_df = _link_revisits_to_originals(
                _salt_hot_keys(records_df, hot_keys_df), metadata_df, settings
            ).withColumn("group", shard_udf("key"))
            write_shard = partial(
                _write_shard,
                folder_uri=(Folder(spark, path) / "archives").uri,
                settings=settings,
            )
            return map_groups(
                sharded_df,
                len(boundaries) + 1,
                write_shard,
                _MANIFEST_SCHEMA,
                order=["key"],
            )

        return output.table("manifest", write_archives)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read one row per response or revisit record from the files in the manifest, verifying all digests.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For a revisit, ``payload`` is null, and
    ``refers_to`` and ``refers_to_record`` identify the original page and record. If ``payloads`` is false,
    ``payload`` is always null.
    """
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    files_df = manifest_df.select(
        (F.col("shard") + F.col("part") * (MAX_SHARDS + 1)).alias("group"),
        "file",
        "n_bytes",
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    read_file = partial(
        _read_file,
        folder_uri=(Folder(spark, path) / "archives").uri,
        schema=schema,
        payloads=payloads,
    )
    return map_groups(files_df, files_df.count(), read_file, _RECORD_SCHEMA)


def _add_page_metadata(pages_df: DataFrame) -> DataFrame:
    """Return each page with its payload size, payload digest and a sort ``key`` shared only by duplicate rows."""
    payload = null_to_empty("html").cast("binary")
    records_df = pages_df.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("bigint").alias("n_bytes"),
        F.sha1(payload).alias("digest"),
    )
    row_hash = F.sha1(
        F.concat_ws(
            " ", null_to_empty(F.col("page_id").cast("string")), "digest", "url"
        )
    )
    sort_key = F.concat_ws(
        "\x00", F.substring(null_to_empty("url"), 1, SORT_KEY_URL_CHARS), row_hash
    )
    return records_df.withColumn("key", sort_key.cast("binary"))


def _link_revisits_to_originals(
    records_df: DataFrame, metadata_df: DataFrame, settings: WarcSettings
) -> DataFrame:
    """For each revisit, set ``original`` to the id and URL of its response and set ``payload`` to null."""
    eligible_df = metadata_df.where(F.col("n_bytes") >= settings.least_revisit_bytes)
    digest_groups_df = eligible_df.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("last"), F.count("*").alias("n_pages")
    )
    joined_df = records_df.join(
        stored(digest_groups_df.where("n_pages > 1").drop("n_pages")), "digest", "left"
    )
    is_revisit = F.isnotnull("last") & ~F.col("last.page_id").eqNullSafe(
        F.col("page_id")
    )
    column_updates = {
        "original": F.when(is_revisit, F.col("last")),
        "payload": F.when(~is_revisit, F.col("payload")),
    }
    return joined_df.withColumns(column_updates).drop("last")


def _shard_size(total_bytes: int, settings: WarcSettings) -> int:
    shard_bytes = min(
        settings.shard_bytes,
        max(MIN_SHARD_BYTES, math.ceil(total_bytes / TARGET_SHARDS)),
    )
    return max(shard_bytes, math.ceil(total_bytes / MAX_SHARDS))


def _find_hot_keys(metadata_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Return the keys of duplicate rows whose combined size exceeds ``shard_bytes``."""
    aggregations = F.count("*").alias("copies"), F.sum(
        F.col("n_bytes") + HEADER_BYTES
    ).alias("weight")
    return stored(
        metadata_df.groupBy("key")
        .agg(*aggregations)
        .where(f"copies > 1 AND weight > {shard_bytes}")
        .select("key")
    )


def _salt_hot_keys(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Add a ``copy`` index to the rows of each hot key and append it to the key, so they can be split across shards."""
    salt = F.when(F.col("copy") > 0, F.lpad(F.hex("copy"), 16, "0")).otherwise("")
    return add_copy_index(df, hot_keys_df).withColumn(
        "key", F.concat("key", salt.cast("binary"))
    )


def _compute_shard_boundaries(metadata_df: DataFrame, shard_bytes: int) -> list[bytes]:
    """Return the sorted start keys of all shards except the first."""
    sizes_df = metadata_df.select(
        "key", (F.col("n_bytes") + HEADER_BYTES).alias("weight")
    )
    running_totals_df = with_running_totals(
        sizes_df, ["key"], {"so_far": F.col("weight")}
    )
    boundaries_df = running_totals_df.where(
        f"(so_far - 1) div {shard_bytes} > (so_far - weight - 1) div {shard_bytes}"
    )
    return sorted({bytes(key) for (key,) in boundaries_df.select("key").collect()})


def _assign_shards(keys: pa.Array, borders: list[bytes]) -> pa.Array:
    return pa.array(
        [bisect_right(borders, key) for key in keys.to_pylist()], pa.int64()
    )


def _iter_gzip_members(
    batches: Batches, date: str
) -> Iterator[tuple[str | None, bytes]]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for _, duplicates in groupby(pages, itemgetter("key")):
        for duplicate_index, page in enumerate(duplicates):
            yield page["url"], build_page_record(
                page, page["copy"] + duplicate_index, date
            )


def _write_shard(
    shard: int, batches: Batches, folder_uri: str, settings: WarcSettings
) -> Batches:
    members = _iter_gzip_members(batches, settings.date)
    url, member = next(members)
    for part in count():
        file_name = f"pages-{shard:05d}-{part:05d}.warc.gz"
        first_url = url or ""
        n_records = 0
        with committed_file(folder_uri, file_name) as file:
            file.write(build_warcinfo_record(file_name, settings.date))
            while member and (
                not n_records or file.n_bytes + len(member) <= settings.file_bytes
            ):
                file.write(member)
                n_records += 1
                url, member = next(members, (None, None))
        entry = {
            "shard": shard,
            "part": part,
            "file": file_name,
            "n_records": n_records,
            "n_bytes": file.n_bytes,
        }
        yield pa.RecordBatch.from_pylist(
            [entry | {"sha256": file.sha256, "first_url": first_url}]
        )
        if not member:
            return


def _read_file(
    _: int, batches: Batches, folder_uri: str, schema: pa.Schema, payloads: bool
) -> Batches:
    (entry,) = pa.Table.from_batches(batches).to_pylist()
    constant_fields = {"file": entry["file"]} | ({} if payloads else {"payload": None})
    buffer, buffered_bytes = [], 0
    with open_file(folder_uri, entry["file"], entry["n_bytes"]) as file, gzip.open(
        io.BufferedReader(file)
    ) as stream:
        for page in read_pages(stream):
            buffer.append(page | constant_fields)
            buffered_bytes += HEADER_BYTES + len(buffer[-1]["payload"] or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
