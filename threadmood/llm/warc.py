"""Write and read WARC archives, and assemble their records into captures.

All I/O goes through Spark's built-in text source and sink, so archives can be on any storage that
Spark supports, and task retries do not leave duplicate files.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.execution import spread
from threadmood.llm.corpus import arrow_schema
from threadmood.llm.kernels import warc_format
from threadmood.llm.kernels.words import SLICE_BYTES, iter_slices
from threadmood.operators.grouping import aggregate
from threadmood.operators.skew import skew_join
from threadmood.sources import storage
from threadmood.sources.scratch import ScratchDirectory, releasing_shuffles, stored

RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, start_line string, "
    "fields map<string, string>, payload binary, payload_bytes bigint, payload_digest string, "
    "intact boolean"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def _record_id(capture_key: str, record_type: str) -> str:
    digest = hashlib.sha1(f"{capture_key} {record_type}".encode()).digest()
    return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"


def _build_page_records(page: dict, date: str) -> Iterator[bytes]:
    """Yield the response (or revisit), request and metadata records for a page."""
    uri = quote(page["url"] or "about:blank", _URI_SAFE_CHARS)
    host, _, target = uri.partition("#")[0].partition("://")[2].partition("/")
    main_id = _record_id(page["capture"], "response")

    def build_record(
        record_type: str, content_type: str, block: bytes, headers: dict
    ) -> bytes:
        common_headers = {
            "WARC-Type": record_type,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return warc_format.format_record(
            common_headers | headers | {"Content-Type": content_type}, block
        )

    def build_companion(record_type: str, content_type: str, text: str) -> bytes:
        id_headers = {
            "WARC-Record-ID": _record_id(page["capture"], record_type),
            "WARC-Concurrent-To": main_id,
        }
        return build_record(record_type, content_type, text.encode(), id_headers)

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    message = (
        f"HTTP/1.1 200 OK\r\n{warc_format.format_fields(http_headers)}\r\n".encode()
    )
    digest = warc_format.format_digest(hashlib.sha1(page["payload"]).digest())
    headers = {"WARC-Record-ID": main_id, "WARC-Payload-Digest": digest}
    if page["original"] in (None, page["capture"]):
        record_type, message = "response", message + page["payload"]
    else:
        record_type, original_id = "revisit", _record_id(page["original"], "response")
        headers |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": original_id}
    yield build_record(
        record_type, "application/http; msgtype=response", message, headers
    )
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    yield build_companion("request", "application/http; msgtype=request", request)
    fields = warc_format.format_fields({"page-id": page["page_id"]})
    yield build_companion("metadata", "application/warc-fields", fields)


def _compress_for_text_sink(records: Iterable[bytes], level: int) -> bytes:
    """Gzip each record and strip the final NUL, which the text sink restores as the line separator.

    A gzip member ends with the high byte of its uncompressed size. If the last byte is nonzero, an
    empty member is appended so that the output ends in NUL.
    """
    members = b"".join([zlib.compress(record, level, wbits=31) for record in records])
    return (members + zlib.compress(b"", wbits=31) if members[-1] else members)[:-1]


def _rename_part_files(spark: SparkSession, directory: str) -> None:
    for name in storage.glob_basenames(spark, f"{directory}/part-*.txt"):
        file_system, src_path = storage.get_filesystem_and_path(
            spark, f"{directory}/{name}"
        )
        _, dst_path = storage.get_filesystem_and_path(
            spark, f"{directory}/{name.removesuffix('.txt')}.warc.gz"
        )
        if not file_system.rename(src_path, dst_path):
            raise OSError(f"cannot rename {directory}/{name}")


def write_warc(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 1_000,
    date: datetime | None = None,
    level: int = 3,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new directory.

    Each page produces a response with its UTF-8 HTML, a request, and a metadata record with its
    ``page-id``. Each record is a gzip member compressed at ``level``. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as the
    response and the others as revisits of it.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and characters
    that are invalid in a URI are percent-encoded. A null id sorts first and is omitted from the
    metadata. Duplicate rows are written again with the same record ids. Extra columns are ignored,
    and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["payload"]):
                lines = [
                    _compress_for_text_sink(_build_page_records(p, timestamp), level)
                    for p in batch[row_slice].to_pylist()
                ]
                yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.selectExpr("*", "sha2(payload, 256) AS content").selectExpr(
        "*", "md5(to_json(struct(page_id, url, content))) AS capture"
    )
    large_payloads = payloads.where(f"length(payload) >= {min_revisit_bytes}")
    original_expr = "max(struct(page_id, capture)).capture"
    originals = (
        aggregate(large_payloads, ["content"], original=original_expr, n="count(*)")
        .where("n > 1")
        .drop("n")
    )
    with ScratchDirectory(spark, "originals") as scratch, releasing_shuffles(spark):
        with_originals = skew_join(
            payloads, scratch.table(originals), "content", "left"
        )
        lines = spread(with_originals, pages).mapInArrow(serialize, "line binary")
        lines.selectExpr("string(line)").write.text(
            directory, compression="none", lineSep="\0"
        )
    _rename_part_files(spark, directory)


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``.warc.gz`` files in a directory into one ``RECORD_SCHEMA`` row per record.

    Each file is streamed by one task, so memory use does not depend on file size. ``fields`` holds
    the HTTP headers or metadata fields, and ``payload`` the bytes after them. ``intact`` is false
    for records that are truncated or fail digest validation.
    """
    output_schema = arrow_schema(RECORD_SCHEMA)

    def restore_delimiters(chunks: Iterable[tuple[str, bytes]]) -> Iterator[bytes]:
        for i, (_, chunk) in enumerate(chunks):
            yield warc_format.VERSION_PREFIX + chunk if i else chunk

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["piece"])
        )
        chunks = (
            row
            for sub_batch in sub_batches
            for row in zip(*sub_batch.to_pydict().values())
        )
        rows, n_bytes = [], 0
        for archive, archive_chunks in groupby(chunks, itemgetter(0)):
            for header, block in warc_format.split_records(
                restore_delimiters(archive_chunks)
            ):
                rows.append(
                    warc_format.parse_record(header, block) | {"archive": archive}
                )
                if (n_bytes := n_bytes + len(header) + len(block)) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, output_schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, output_schema)

    raw_df = spark.read.text(
        directory,
        lineSep=warc_format.VERSION_PREFIX.decode(),
        pathGlobFilter="*.warc.gz",
    )
    chunks_df = raw_df.selectExpr(
        "_metadata.file_path AS archive", "binary(value) AS piece"
    )
    return chunks_df.mapInArrow(parse, RECORD_SCHEMA)


_IS_MAIN = "coalesce(record_type IN ('response', 'revisit', 'resource'), false)"
_IS_COMPANION = "coalesce(record_type IN ('request', 'metadata'), false)"


def _resolve_capture_ids(records: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map the ``record_id`` of each companion reachable from a main record to its ``capture_id``.

    WARC writers differ in which record references the other, and some link metadata to the request.
    Links are therefore treated as undirected, and the breadth-first search continues until it finds
    no new companions.
    """
    directed_edges = records.selectExpr("record_id", "explode(concurrent_to) AS other")
    edges = directed_edges.union(directed_edges.select("other", "record_id"))
    unresolved = records.where(_IS_COMPANION).select("record_id").dropna().distinct()
    frontier = (
        records.where(_IS_MAIN)
        .selectExpr("record_id", "record_id AS capture_id")
        .distinct()
    )
    resolved = frontier.limit(0)
    while True:
        neighbors = skew_join(
            edges, frontier.toDF("other", "capture_id"), "other", right_is_even=True
        )
        min_capture_ids = aggregate(
            neighbors, ["record_id"], capture_id="min(capture_id)"
        )
        joined = scratch.table(unresolved.join(min_capture_ids, "record_id", "left"))
        frontier = joined.where("capture_id IS NOT NULL")
        unresolved = joined.where("capture_id IS NULL").select("record_id")
        resolved = resolved.union(frontier)
        if not all(
            joined.selectExpr(
                "count(capture_id)", "count_if(capture_id IS NULL)"
            ).first()
        ):
            return resolved


def assemble_captures(records: DataFrame, max_companions: int = 1_000) -> DataFrame:
    """Join records on ``concurrent_to`` into one nested row per capture.

    Each row has the ``capture_id``, the ``response`` (a response, revisit or resource record) and
    arrays of its companion ``requests`` and ``metadata``, sorted by record id. Each nested record
    keeps all columns of ``records``, so drop ``payload`` first if it is not needed. Other record
    types are dropped.

    A companion linked to several responses is assigned to the smallest id, and an orphaned one gets
    a row with a null response. Companions are deduplicated, but a duplicate response duplicates its
    row. A capture with more than ``max_companions`` companions is split into rows of about that
    size, numbered by ``part``; only part 0 has the response.
    """
    scratch = ScratchDirectory(records.sparkSession, "captures")
    record_id_col = F.coalesce("record_id", F.sha1(F.to_json(F.struct("*")))).alias(
        "record_id"
    )
    records = records.select(
        record_id_col, "record_type", "concurrent_to", F.struct("*").alias("record")
    )
    records = scratch.table(records)
    capture_ids = _resolve_capture_ids(records, scratch)
    part_counts = aggregate(
        capture_ids, ["capture_id"], n_parts=f"ceil(count(*) / {max_companions})"
    )
    capture_ids = skew_join(
        capture_ids,
        scratch.table(part_counts.where("n_parts > 1")),
        "capture_id",
        "left",
    )
    companions = records.where(_IS_COMPANION).dropDuplicates(["record_id"])
    companions = companions.join(capture_ids, "record_id", "left").selectExpr(
        "coalesce(capture_id, record_id) AS capture_id",
        "int(pmod(xxhash64(record_id), coalesce(n_parts, 1))) AS part",
        "record",
    )
    id_comparator = "(a, b) -> if(a.record_id < b.record_id, -1, if(a.record_id > b.record_id, 1, 0))"
    sorted_records = f"array_sort(collect_list(record), {id_comparator})"
    grouped_companions = aggregate(
        companions, ["capture_id", "part"], companions=sorted_records
    )
    main_records = records.where(_IS_MAIN).selectExpr(
        "record_id capture_id", "0 part", "record response"
    )
    return main_records.join(
        grouped_companions, ["capture_id", "part"], "full"
    ).selectExpr(
        "capture_id",
        "part",
        "response",
        "filter(coalesce(companions, array()), c -> c.record_type = 'request') AS requests",
        "filter(coalesce(companions, array()), c -> c.record_type = 'metadata') AS metadata",
    )


def summarize_captures(captures: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``payload_bytes``, ``payload_digest`` and ``record_type``.

    A revisit takes its size and SHA-1 from the original response, whose page id is reported in
    ``refers_to``. All three are null if the original is not in ``captures``.
    """
    pages = captures.where("response IS NOT NULL").selectExpr(
        "capture_id",
        "try_cast(get(metadata, 0).fields['page-id'] AS bigint) AS page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        "response.refers_to AS original_id",
    )
    pages = stored(pages, "pages")
    non_revisits = pages.where("record_type != 'revisit'")
    originals = non_revisits.selectExpr(
        "capture_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = pages.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    revisits = skew_join(revisits, originals.distinct(), "original_id", "left")
    summary = non_revisits.unionByName(revisits, allowMissingColumns=True)
    return summary.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
