"""Read and write Zstandard WARC archives with payload deduplication.

Tasks stream files through Arrow's file systems (local or mounted, HDFS, S3, GCS), so an archive of any size only
needs memory for one record. Each task attempt writes uniquely named files, and only attempts that Spark commits are
listed in the folder's manifest. A lost executor can leave an orphaned file, but never a duplicate record.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.llm import warc_format, workers
from cohortwise.llm.warc_format import FrameReader, WarcError, base32_sha1
from cohortwise.plans.joins import lookup_join
from cohortwise.plans.staging import stage
from cohortwise.sources import folders

SUFFIX = ".warc.zst"

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "path string, n_records bigint"
_RECORD_SCHEMA = (
    "path string, offset bigint, record_id string, record_type string, page_id bigint, url string, date string, "
    "refers_to_record string, payload_digest string, payload_bytes bigint, payload binary, error string"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# Characters allowed unescaped in a URI, in addition to letters, digits and '_.-~'.
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_DICTIONARY_SAMPLE_BYTES = 2**21
_BATCH_BYTES = 2**22
_MAX_TASKS = 100_000


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**28,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the archive manifest.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the largest id is the ``response``, and the others are ``revisit`` records. An archive is closed once it
    reaches ``archive_bytes``. The write fails if the folder already has a manifest, and nothing is ever deleted.

    Null HTML becomes an empty payload. A null or empty URL is written as ``about:blank``, and invalid URI characters
    are percent-encoded. Null ids rank lowest, ties are broken by URL, and duplicate rows produce duplicate records.
    Other columns are ignored. Empty input produces no archives.
    """
    spark = pages.sparkSession
    workers.ship_library(spark)
    output_dir = folders.qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in workers.iter_slices(batch["payload"])
        )
        records = (
            _format_page(page, date) for chunk in chunks for page in chunk.to_pylist()
        )
        while samples := _take_bytes(
            records, min(_DICTIONARY_SAMPLE_BYTES, archive_bytes)
        ):
            path = folders.join_path(output_dir, f"{uuid.uuid4().hex}{SUFFIX}")
            n_records = _write_archive(path, samples, records, archive_bytes)
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    archives = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_archives, _MANIFEST_SCHEMA
    )
    manifest = archives.withColumn("path", F.substring_index("path", "/", -1))
    manifest.write.parquet(folders.join_path(folder, _MANIFEST))
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path`` and ``n_records`` from a folder's manifest, or list every ``*.warc.zst`` if it has none."""
    manifest_path = folders.join_path(folder, _MANIFEST)
    if folders.exists(spark, manifest_path):
        prefix = F.lit(folders.join_path(folders.qualify_path(spark, folder), ""))
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            folders.escape_glob(manifest_path)
        )
        return manifest.withColumn("path", F.concat(prefix, "path"))
    read_options = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": True}
    files = spark.read.load(folders.escape_glob(folder), "binaryFile", **read_options)
    return files.selectExpr("path", "bigint(NULL) AS n_records")


def read_warc(
    archives: DataFrame, strict: bool = True, max_record_bytes: int = 2**30
) -> DataFrame:
    """Read the listed archives into one row per record, including its ``path`` and frame ``offset``.

    Each frame must contain exactly one record with the mandatory fields and the declared length and digests, and
    each archive's record count must match the manifest. A validation error fails the job if ``strict`` is set, and
    otherwise produces a row with an ``error``. Reading then continues after an invalid record, but a corrupt frame
    skips the rest of that archive.

    ``payload`` is the body after the HTTP header. Revisits have no payload; see :func:`resolve_revisits`. Missing
    fields are null, as is a ``page_id`` that is not a valid bigint. An empty archive produces no rows.
    """
    workers.ship_library(archives.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            for row in _read_archive(
                archive["path"], archive["n_records"], max_record_bytes
            ):
                if strict and "error" in row:
                    raise WarcError(
                        f"{row['path']} at byte {row['offset']}: {row['error']}"
                    )
                rows.append(row)
                buffered_bytes += len(row.get("payload") or b"") + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # The path list is tiny compared with the archives, so without repartitioning Spark would read them all in one task.
    n_tasks = min(max(archives.count(), 1), _MAX_TASKS)
    return (
        archives.select("path", "n_records")
        .repartitionByRange(n_tasks, "path")
        .mapInArrow(read_archives, _RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and join each revisit to its response to get ``payload_bytes`` and the page id (``refers_to``).

    Both are null if the referenced response is not in ``records``.
    """
    index = stage(records.drop("payload"), "warc-index")
    responses = (
        index.where("record_type <> 'revisit'")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = lookup_join(
        index.where(is_revisit).drop("payload_bytes"), responses, "refers_to_record"
    )
    return index.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload``, payload ``digest`` and the ``original`` it duplicates, if any."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page = F.struct(
        F.col("page_id").cast("bigint").alias("id"),
        F.make_valid_utf8("url").alias("url"),
    )
    rows = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Materialize the lookup table so Spark knows its size and can avoid shuffling the payloads when it is small.
    joined = lookup_join(rows, stage(originals, "warc-originals"), "digest")
    return joined.withColumn("original", F.nullif("original", "page"))


def _format_page(row: dict, date: str) -> bytes:
    def make_record_id(page: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['id'], page['url'], row['digest'], date))).urn}>"

    def make_target_uri(page: dict) -> str:
        return quote(page["url"] or "about:blank", _URI_CHARACTERS)

    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": make_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if not original:
        return warc_format.format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": make_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.format_record({**fields, **revisit_fields}, http_header)


def _take_bytes(records: Iterator[bytes], byte_budget: int) -> list[bytes]:
    batch = []
    while byte_budget > 0 and (record := next(records, None)):
        batch.append(record)
        byte_budget -= len(record)
    return batch


def _write_archive(
    path: str,
    samples: list[bytes],
    remaining_records: Iterator[bytes],
    archive_bytes: int,
) -> int:
    """Write all samples, then more records until the archive is full. Return the number of records written."""
    file_system, fs_path = fs.FileSystem.from_uri(folders.to_arrow_uri(path))
    file_system.create_dir(fs_path.rpartition("/")[0])
    dictionary_frame, compressor = warc_format.begin_archive(samples)
    with file_system.open_output_stream(
        fs_path, compression=None, buffer_size=2**20
    ) as archive:
        bytes_written = archive.write(dictionary_frame)
        for n_records, record in enumerate(chain(samples, remaining_records), 1):
            bytes_written += archive.write(compressor.compress(record))
            if bytes_written >= archive_bytes and n_records >= len(samples):
                break
    return n_records


def _read_archive(
    path: str, expected_count: int | None, max_record_bytes: int
) -> Iterator[dict]:
    file_system, fs_path = fs.FileSystem.from_uri(folders.to_arrow_uri(path))
    with file_system.open_input_stream(
        fs_path, compression=None, buffer_size=2**20
    ) as stream:
        reader, n_records = FrameReader(stream, max_record_bytes), 0
        try:
            for n_records, frame in enumerate(reader, 1):
                yield {"path": path, "offset": reader.offset, **_frame_to_row(frame)}
            if expected_count not in (None, n_records):
                raise WarcError(
                    f"The archive has {n_records} records instead of {expected_count}"
                )
        except WarcError as error:
            yield {"path": path, "offset": reader.offset, "error": str(error)}


def _as_bigint(field: str) -> int | None:
    is_bigint = re.fullmatch(r"-?[0-9]{1,19}", field) and -(2**63) <= int(field) < 2**63
    return int(field) if is_bigint else None


def _frame_to_row(frame: bytes) -> dict:
    try:
        fields, payload = warc_format.parse_record(frame)
    except WarcError as error:
        return {"error": str(error)}
    row = {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": _as_bigint(fields.get("page-id", "")),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "refers_to_record": fields.get("warc-refers-to"),
    }
    if fields["warc-type"] == "revisit":
        return {
            **row,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            or None,
        }
    return {
        **row,
        "payload_digest": base32_sha1(payload),
        "payload_bytes": len(payload),
        "payload": payload,
    }
