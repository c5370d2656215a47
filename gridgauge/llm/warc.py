"""Write web pages to WARC archives, and read archives, reassembling segmented records."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, sha2, struct, when

from gridgauge.llm import warc_format
from gridgauge.llm.storage import resolve_filesystem, shuffles_released, stored
from gridgauge.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    map_batches,
    iter_rows,
    text_or_empty,
)
from gridgauge.llm.warc_format import CorruptRecordError, parse_int64
from gridgauge.sinks import folders
from gridgauge.sinks.workspace import cleaned_up

RECORD_SCHEMA = (
    "record_id string, record_type string, url string, page_id long, refers_to_record string, "
    "payload binary, status string"
)
_SEGMENT_SCHEMA = (
    "origin_id string, number long, headers map<string, string>, block binary"
)

# The standard WARC profile for a revisit record whose payload matches another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class WarcLayout:
    """Size settings that control how pages map to records, and records to files."""

    min_revisit_bytes: int = 1000
    chunk_bytes: int = 4096
    segment_bytes: int = 16_384
    records_per_file: int = 60_000


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, repr(key_parts)).urn}>"


def _serialize_page_records(
    page: tuple, date: str, layout: WarcLayout
) -> Iterator[bytes]:
    page_id, url, payload, content_hash, is_revisit, response_page_id = page
    record_id = _record_id(page_id, content_hash)
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda m: quote(m[0]), url or "about:blank"
        ),
    }
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if is_revisit:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(response_page_id, content_hash)
        yield warc_format.serialize_record(headers, _HTTP_HEAD)
        return

    block = _HTTP_HEAD + warc_format.chunked(payload, layout.chunk_bytes)
    starts = range(0, len(block), layout.segment_bytes)
    for segment_no, start in enumerate(starts, 1):
        if segment_no > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(record_id, segment_no),
                **common_headers,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_no == len(starts) else None
                ),
            }
        headers["WARC-Segment-Number"] = segment_no if len(starts) > 1 else None
        yield warc_format.serialize_record(
            headers, block[start : start + layout.segment_bytes]
        )


def _batch_rows(rows: Iterable[dict], binary_column: str) -> Iterator[Columns]:
    """Group rows into columnar batches, bounded by the byte size of `binary_column`."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row[binary_column] or b"") + 512
        if n_bytes >= CHUNK_BYTES:
            yield {name: [r[name] for r in buffer] for name in row}
            buffer, n_bytes = [], 0
    if buffer:
        yield {name: [r[name] for r in buffer] for name in buffer[0]}


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: WarcLayout = WarcLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of `page_id`, `url` and `html` to `folder`, which must not exist.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    the response record and the others become revisit records. Responses use chunked transfer
    encoding, and long ones are split into segments, which may end up in different files. Each
    record is a separate gzip member, as WARC indexers expect. The folder is committed atomically.

    A null `html` becomes an empty payload and a null `url` becomes `about:blank`. A null id ranks
    below all others. Duplicate rows are all written, with the same record id. Empty input produces
    an archive with no records. Other columns are ignored.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    shared_payloads = (
        hashed_pages.where(length("payload") >= layout.min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_page"), count("*").alias("n_pages"))
        .where(col("n_pages") > 1)
    )
    is_revisit = col("n_pages").isNotNull() & ~col("page_id").eqNullSafe(
        col("response_page")
    )
    columns = ["page_id", "url", "payload", "content", "revisits", "response_page"]

    def serialize(batches: Batches) -> Iterator[Columns]:
        records = (
            r
            for page in iter_rows(batches, *columns)
            for r in _serialize_page_records(page, date, layout)
        )
        return _batch_rows(
            ({"line": warc_format.compress_gzip_member(r)[:-1]} for r in records),
            "line",
        )

    with cleaned_up(spark):
        annotated = hashed_pages.join(
            stored(shared_payloads, "shared_payloads"), "content", "left"
        )
        annotated = annotated.withColumn("revisits", is_revisit).select(columns)
        _write_files(map_batches(annotated, serialize, "line binary"), folder, layout)


def _write_files(lines: DataFrame, folder: str, layout: WarcLayout) -> None:
    """Write gzip members as `.warc.gz` files in a staging folder, then move them to `folder`.

    Spark's text writer copies bytes unchanged and commits each task's files exactly once. It
    requires a line separator, so each `line` is a gzip member without its trailing zero byte.
    """
    spark = lines.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    options = {
        "lineSep": "\0",
        "maxRecordsPerFile": layout.records_per_file,
        "compression": "none",
    }
    staging = folders.create_temp_folder(
        spark, folders.split_path(spark, folder)[0], "_staging"
    )
    try:
        parts = f"{staging}/parts"
        with shuffles_released(spark):
            lines.select(col("line").cast("string")).write.options(**options).text(
                parts
            )
        for name in folders.list_names(spark, parts):
            folders.move(
                spark, f"{parts}/{name}", f"{parts}/{name.replace('.txt', '.warc.gz')}"
            )
        folders.move(spark, parts, folder)
    finally:
        folders.delete_temp_folder(spark, staging)


def _read_file_records(
    batches: Batches,
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Stream records from the listed files. A gzip error ends a file with a truncated record."""
    for (uri,) in iter_rows(batches, "uri"):
        fs, path = resolve_filesystem(unquote(uri))
        with fs.open_input_stream(path, compression=None) as raw:
            try:
                decompressed = (
                    gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                )
                yield from warc_format.records(io.BufferedReader(decompressed, 1 << 16))
            except (EOFError, gzip.BadGzipFile, zlib.error):
                yield {"warc-target-uri": uri}, None


def _verify_digest(declared_digest: str, payload: bytes) -> None:
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256"):
        digest = hashlib.new(algorithm, payload).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if value.rstrip("=") not in encoded_digests:
            raise CorruptRecordError("digest_mismatch")


def _extract_payload(headers: dict[str, str], block: bytes | None) -> bytes | None:
    if block is None:
        raise CorruptRecordError("truncated")
    if headers.get("warc-type") == "revisit":
        return None
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = warc_format.extract_http_payload(block) if is_http else block
    _verify_digest(headers.get("warc-payload-digest", ""), payload)
    return payload


def _build_row(headers: dict[str, str], payload: bytes | None, status: str) -> dict:
    return {
        "record_id": headers.get(
            "warc-segment-origin-id", headers.get("warc-record-id")
        ),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": parse_int64(headers.get("page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload,
        "status": status,
    }


def _decode_record(headers: dict[str, str], block: bytes | None) -> dict:
    try:
        return _build_row(headers, _extract_payload(headers, block), "ok")
    except CorruptRecordError as error:
        return _build_row(headers, None, str(error))


def _is_segment(headers: dict[str, str]) -> bool:
    return "warc-segment-number" in headers and "warc-record-id" in headers


def _parse_unsegmented_records(batches: Batches) -> Iterator[Columns]:
    records = (
        record for record in _read_file_records(batches) if not _is_segment(record[0])
    )
    return _batch_rows((_decode_record(*record) for record in records), "payload")


def _segments(batches: Batches) -> Iterator[Columns]:
    rows = (
        {
            "origin_id": headers.get(
                "warc-segment-origin-id", headers["warc-record-id"]
            ),
            "number": parse_int64(headers["warc-segment-number"]),
            "headers": list(headers.items()),
            "block": block,
        }
        for headers, block in _read_file_records(batches)
        if _is_segment(headers)
    )
    return _batch_rows(rows, "block")


def _reassemble_segments(segments: Iterable[tuple]) -> list[dict]:
    """Reassemble a record from sorted segments, returning a row per copy of its first segment."""
    blocks = {}
    first_headers = None
    n_copies = 0
    has_conflict = False
    for _, segment_no, headers, block in segments:
        last_headers = dict(headers)
        first_headers = first_headers or last_headers
        n_copies = n_copies + (segment_no == 1)
        if block is not None:
            has_conflict |= blocks.setdefault(segment_no, block) != block

    total_length = parse_int64(last_headers.get("warc-segment-total-length"))
    is_complete = segment_no in blocks and list(blocks) == [*range(1, len(blocks) + 1)]
    if has_conflict:
        row = _build_row(first_headers, None, "conflicting_segments")
    elif total_length is None or not is_complete:
        row = _build_row(first_headers, None, "missing_segment")
    elif sum(map(len, blocks.values())) != total_length:
        row = _build_row(first_headers, None, "length_mismatch")
    else:
        row = _decode_record(first_headers, b"".join(blocks.values()))
    return [row] * max(n_copies, 1)


def _parse_segmented_records(batches: Batches) -> Iterator[Columns]:
    segments = iter_rows(batches, "origin_id", "number", "headers", "block")
    rows = (
        row
        for _, group in groupby(segments, itemgetter(0))
        for row in _reassemble_segments(group)
    )
    return _batch_rows(rows, "payload")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files into one `RECORD_SCHEMA` row per logical record.

    Files are streamed, so they may be of any size. Only segments are shuffled: they are grouped by
    origin record across files, sorted and validated against the declared total length. Transfer
    encoding is then decoded and the payload is verified against its declared digest.

    `status` is `ok`, or the reason the payload is null: `truncated`, `missing_segment`,
    `conflicting_segments`, `length_mismatch`, `bad_chunking`, `bad_compression` or
    `digest_mismatch`. Continuation segments are deduplicated; duplicate records are kept.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(folder).select(col("_metadata.file_path").alias("uri"))
    segments = map_batches(files, _segments, _SEGMENT_SCHEMA)
    sorted_segments = segments.repartition("origin_id").sortWithinPartitions(
        "origin_id", "number"
    )
    unsegmented = map_batches(files, _parse_unsegmented_records, RECORD_SCHEMA)
    return unsegmented.unionByName(
        map_batches(sorted_segments, _parse_segmented_records, RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from its response, and add that page's id as `refers_to`.

    A revisit without a valid response gets nulls and the status `missing_response`. `records`
    is scanned several times, so it should be materialized.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    referenced_ids = revisits.select("refers_to_record").distinct()
    responses = (
        records.where(~is_revisit & (col("status") == "ok"))
        .select(
            col("record_id").alias("refers_to_record"),
            struct("page_id", *columns).alias("response"),
        )
        .join(referenced_ids, "refers_to_record", "left_semi")
        .dropDuplicates(["refers_to_record"])
    )
    response = col("response")
    joined = revisits.join(stored(responses, "responses"), "refers_to_record", "left")
    resolved = joined.withColumns(
        {
            **{name: response[name] for name in columns},
            "refers_to": response["page_id"],
            "status": when(response.isNull(), "missing_response").otherwise(
                col("status")
            ),
        }
    )
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.unionByName(resolved.drop("response"))
