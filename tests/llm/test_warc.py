"""Tests for writing and reading WARC archives. All pages and corrupt archives are synthetic."""

import io
import random
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from cohortwise.llm import warc
from cohortwise.llm.warc_format import (
    FrameReader,
    WarcError,
    base32_sha1,
    format_record,
    parse_record,
)
from cohortwise.plans.frames import create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2026-01-01T00:00:00Z",
}
RECORDS = [
    format_record(WARC_HEADERS, prose(random.Random(n), 200).encode())
    for n in range(60)
]


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read_frames(archive, max_bytes=2**20):
    return list(FrameReader(io.BytesIO(archive), max_bytes))


def test_payloads_round_trip_across_multiple_archives(spark, tmp_path):
    rng = random.Random(1)
    htmls = [f"<p>{prose(rng, 300)}</p>" for _ in range(200)]
    htmls += [
        "é\x00😀",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        rng.randbytes(3_000_000).hex(),
    ]
    rows = [(n, f"http://host.invalid/{n}", html) for n, html in enumerate(htmls)]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, PAGES_SCHEMA)
    ).coalesce(1)
    output_dir = tmp_path / "crawl [1] 100%"

    archives_df = warc.write_warc(pages_df, output_dir, archive_bytes=60_000)
    (output_dir / f"left-by-a-lost-executor{warc.SUFFIX}").write_bytes(b"unfinished")
    records = warc.read_warc(warc.list_archives(spark, output_dir)).collect()

    assert_same_rows([(r.page_id, r.url, r.payload.decode()) for r in records], rows)
    assert archives_df.count() > 1

    # Random access: any record can be decompressed independently, given the dictionary and its offset.
    record = next(r for r in records if r.page_id == 5)
    content = Path(record.path.removeprefix("file:")).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    frame = (
        zstandard.ZstdDecompressor(dictionary)
        .decompressobj()
        .decompress(content[record.offset :])
    )
    assert (
        magic == 0x184D2A5D
        and frame.startswith(b"WARC/1.1\r\n")
        and frame.endswith(record.payload + b"\r\n\r\n")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_warc(pages_df, output_dir)


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, min_revisit_bytes
):
    rows = [(n, "http://host.invalid/", "same") for n in [*range(50), 49, None]]
    rows += [
        (60, None, None),
        (61, "http://host.invalid/a b\r\nX: é", ""),
        (62, "", "Same"),
    ]
    archives_df = warc.write_warc(
        create_local_dataframe(spark, rows, PAGES_SCHEMA).repartition(3),
        tmp_path,
        min_revisit_bytes,
    )

    records_df = warc.resolve_revisits(warc.read_warc(archives_df))

    duplicate_meta = (4, base32_sha1(b"same"))
    empty_meta = (0, "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ")
    expected = [(n, *duplicate_meta, "revisit", 49) for n in [*range(49), None]] + [
        (49, *duplicate_meta, "response", None)
    ] * 2
    expected += [
        (
            60,
            *empty_meta,
            *(("response", None) if min_revisit_bytes else ("revisit", 61)),
        )
    ]
    expected += [
        (61, *empty_meta, "response", None),
        (62, 4, base32_sha1(b"Same"), "response", None),
    ]
    result_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(collect_rows(result_df), expected)
    urls = dict(
        collect_rows(records_df.filter("page_id >= 60").select("page_id", "url"))
    )
    assert urls == {
        60: "about:blank",
        61: "http://host.invalid/a%20b%0D%0AX:%20%C3%A9",
        62: "about:blank",
    }


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = warc.write_warc(
        create_local_dataframe(spark, [], PAGES_SCHEMA), tmp_path
    )
    assert (
        archives_df.collect()
        == warc.resolve_revisits(warc.read_warc(archives_df)).collect()
        == []
    )


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary_and_ignores_other_skippable_frames(pack):
    dictionary = zstandard.train_dictionary(4096, RECORDS)
    frames = list(map(zstandard.ZstdCompressor(dict_data=dictionary).compress, RECORDS))
    body = make_skippable_frame(0x184D2A50, b"an index").join(frames)
    assert (
        read_frames(
            make_skippable_frame(0x184D2A5D, pack(dictionary.as_bytes())) + body
        )
        == RECORDS
    )
    with pytest.raises(WarcError, match="cannot be decoded"):
        read_frames(body)


@pytest.mark.parametrize(
    ("archive", "message"),
    [
        (zstandard.compress(RECORDS[0])[:-3], "cut off"),
        (make_skippable_frame(0x184D2A5D, b"dictionary")[:-1], "cut off"),
        (zstandard.compress(RECORDS[0]) + b"trailing bytes", "cannot be decoded"),
        (zstandard.compress(bytes(2**21)), "more than"),
    ],
    ids=["frame", "dictionary", "tail", "size"],
)
def test_rejects_invalid_frames(archive, message):
    with pytest.raises(WarcError, match=message):
        read_frames(archive)


@pytest.mark.parametrize(
    ("old", "new", "message"),
    [
        (b"WARC/1.1", b"HTTP/1.1", "WARC header"),
        (b"WARC-Type: ", b"WARC-Type ", "WARC header"),
        (b"WARC-Date", b"Other-Date", "lacks warc-date"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"Length: 5", b"Length: five", "Content-Length"),
        (b"block\r\n\r\n", b"block", "Content-Length"),
        (b"block\r\n\r\n", b"block\r\n\r\nWARC/1.1\r\n\r\n", "Content-Length"),
        (b"block", b"clock", "warc-block-digest"),
        (
            b"WARC-Type",
            b"WARC-Payload-Digest: sha1:AAAA\r\nWARC-Type",
            "warc-payload-digest",
        ),
    ],
)
def test_rejects_invalid_records(old, new, message):
    record = format_record({**WARC_HEADERS, "Folded": "one\r\n two"}, b"block")
    assert (
        parse_record(record).payload == b"block"
        and parse_record(record).fields["folded"] == "one two"
    )
    with pytest.raises(WarcError, match=message):
        parse_record(record.replace(old, new))


def test_read_errors_raise_in_strict_mode_and_become_rows_otherwise(spark, tmp_path):
    valid_frame = zstandard.compress(RECORDS[0])
    (tmp_path / "a b.warc.zst").write_bytes(
        valid_frame + zstandard.compress(b"no record") + valid_frame + valid_frame[:-5]
    )
    (tmp_path / "short.warc.zst").write_bytes(valid_frame)
    archives_df = warc.list_archives(spark, tmp_path).fillna({"n_records": 2})

    records = (
        warc.read_warc(archives_df, strict=False).orderBy("path", "offset").collect()
    )

    error_suffixes = [row.error and row.error.split()[-1] for row in records]
    assert error_suffixes == [None, "header", None, "off", None, "2"]
    with pytest.raises(PythonException, match=f"warc.zst at byte {len(valid_frame)}"):
        warc.read_warc(archives_df).collect()


def test_non_bigint_page_id_is_read_as_null(spark, tmp_path):
    page_ids = [2**63 - 1, -(2**63), 2**63, -(2**63) - 1, "seven"]
    frames = (
        zstandard.compress(
            format_record({**WARC_HEADERS, "Page-ID": page_id}, b"block")
        )
        for page_id in page_ids
    )
    (tmp_path / "foreign.warc.zst").write_bytes(b"".join(frames))

    records = (
        warc.read_warc(warc.list_archives(spark, tmp_path)).orderBy("offset").collect()
    )

    assert [row.page_id for row in records] == [*page_ids[:2], None, None, None]
