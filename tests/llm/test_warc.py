"""Test WARC archives: lossless round trips, deterministic output, and corruption detection. All pages are synthetic."""

import gzip
import hashlib
import zlib
from random import Random

import pytest
from pyspark.errors import PythonException

from shelfwatch.llm.shard_files import committed_file
from shelfwatch.llm.warc import WarcSettings, read_warc, write_warc
from shelfwatch.session import create_small_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import SimulatedFailure, sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
SETTINGS = WarcSettings(file_bytes=6_000, shard_bytes=30_000)
SHARED, SMALL = "é" * 500, "s" * 999


@pytest.fixture(scope="module")
def rows():
    rng = Random(16)
    pages = [
        (n, f"http://site{n % 7}.test/{n}", prose(rng, rng.randrange(200)))
        for n in range(80)
    ]
    pages += [(n, "http://copy.test/", SHARED) for n in (None, *range(100, 140), 139)]
    pages += [
        (200, None, None),
        (201, "http://a.test/", ""),
        (202, "http://a.test/", SMALL),
        (203, None, SMALL),
        pages[0],
    ]
    return [
        *pages,
        (204, "http://a.test/ü", "\r\n\r\nWARC/1.1\r\n\x00"),
        (None, None, prose(rng, 20_000)),
    ]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "with space"
    write_warc(
        with_conflicting_columns(
            create_small_df(spark, rows, PAGES_SCHEMA).repartition(4), "payload"
        ),
        str(path),
        SETTINGS,
    )
    return path


def read_archives(output_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted((output_dir / "archives").iterdir())
    }


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def test_round_trip_preserves_all_pages(spark, rows, folder):
    def make_expected_record(page_id, url, html):
        payload = (html or "").encode()
        type_fields = (
            ("revisit", 139, None)
            if html == SHARED and page_id != 139
            else ("response", None, payload)
        )
        return (
            page_id,
            url,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_fields,
        )

    records_df = read_warc(spark, str(folder))
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sorted_tuples(records_df.select(*columns)) == sorted_tuples(
        make_expected_record(*row) for row in rows
    )
    records_by_id = {row.record_id: row for row in records_df.collect()}
    assert len(records_by_id) == len(rows)
    assert {
        records_by_id[row.refers_to_record].page_id
        for row in records_by_id.values()
        if row.refers_to
    } == {139}


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, rows, folder):
    files = read_archives(folder)
    records = {
        name: list(iter_gzip_members(content)) for name, content in files.items()
    }
    manifest_df = spark.read.parquet(str(folder / "manifest"))
    expected_manifest = [
        (
            name,
            len(records[name]) - 1,
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        for name, content in files.items()
    ]
    assert (
        sorted_tuples(manifest_df.select("file", "n_records", "n_bytes", "sha256"))
        == expected_manifest
    )
    assert all(
        n_bytes <= 6_000 or n_records == 1
        for _, n_records, n_bytes, _ in expected_manifest
    )
    assert min(manifest_df.selectExpr("max(shard)", "max(part)").first()) > 1
    assert all(
        b"WARC-Type: warcinfo" in file_records[0] for file_records in records.values()
    )
    urls = [
        record.split(b"WARC-Target-URI: ")[1].split(b"\r\n")[0]
        for file_records in records.values()
        for record in file_records[1:]
    ]
    assert urls == sorted((url or "").encode() for _, url, _ in rows)


def test_write_is_partition_independent_and_rejects_changed_input(
    spark, rows, folder, tmp_path, in_small_steps
):
    write_warc(
        create_small_df(spark, rows[::-1], PAGES_SCHEMA), str(tmp_path), SETTINGS
    )
    assert read_archives(tmp_path) == read_archives(folder)
    with pytest.raises(ValueError, match="other inputs or settings"):
        write_warc(
            create_small_df(spark, rows[1:], PAGES_SCHEMA), str(tmp_path), SETTINGS
        )


def test_duplicate_rows_span_multiple_shards(spark, tmp_path, in_small_steps):
    rows = [(9, "http://copy.test/", SHARED)] * 150 + [
        (1, "http://a.test/", SHARED),
        *[(None, None, None)] * 70,
    ]
    manifest_df = write_warc(
        create_small_df(spark, rows, PAGES_SCHEMA).repartition(3),
        str(tmp_path),
        SETTINGS,
    )
    assert (
        max(
            n_records
            for _, n_records in manifest_df.groupBy("shard").sum("n_records").collect()
        )
        < 70
    )
    records = read_warc(spark, str(tmp_path)).collect()
    assert sorted_tuples((row.page_id, row.url) for row in records) == sorted_tuples(
        row[:2] for row in rows
    )
    records_by_id = {row.record_id: row for row in records}
    (revisit,) = (row for row in records if row.record_type == "revisit")
    assert (
        len(records_by_id) == len(rows)
        and records_by_id[revisit.refers_to_record].payload == SHARED.encode()
    )


def test_prevents_url_header_injection_and_detects_corruption(spark, tmp_path):
    write_warc(
        create_small_df(
            spark, [(1, "http://a.test/\r\nPage-ID: 2", "content")], PAGES_SCHEMA
        ),
        str(tmp_path),
    )
    assert sorted_tuples(read_warc(spark, str(tmp_path)).select("page_id", "url")) == [
        (1, "http://a.test/%0D%0APage-ID:%202")
    ]
    (file,) = (tmp_path / "archives").iterdir()
    # Deliberately corrupt the payload, then pad the file to the size recorded in the manifest.
    corrupted = gzip.compress(
        gzip.decompress(file.read_bytes()).replace(b"\ncontent", b"\nCONTENT")
    )
    file.write_bytes(corrupted.ljust(file.stat().st_size, b"\0"))
    with pytest.raises(PythonException, match="Digest of record .* does not fit"):
        read_warc(spark, str(tmp_path)).collect()


def test_file_commit_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(SimulatedFailure), committed_file(
        tmp_path.as_uri(), "file"
    ) as file:
        file.write(b"half")
        raise SimulatedFailure
    assert not list(tmp_path.iterdir())
    with committed_file(tmp_path.as_uri(), "file") as first, committed_file(
        tmp_path.as_uri(), "file"
    ) as second:
        first.write(b"whole")
        second.write(b"whole")
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("file", b"whole")
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        write_warc(create_small_df(spark, [], PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path)).collect() == []
