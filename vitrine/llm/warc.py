"""Write web pages to WARC archives and read archives in parallel.

Every record is a gzip member of its own, so reading can start at any of them.
A reading task gets a byte range of a file, looks for the gzip magic in it,
takes a place as a record only if what it decodes to begins with a WARC
header, and reads all records that start in its range, the last one to its end.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_blocks import row_key
from vitrine.session import cut_lineage, ensure_checkpoint_dir, scratch_path

RANGE_BYTES = 32 << 20
_READ = 1 << 20
_MAGIC = b"\x1f\x8b\x08"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: dict, date: str) -> bytes:
    """One record: the HTTP response, or for a revisit only its headers."""
    payload = page["payload"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n".encode()
    block = head if page["refers_to"] is not None else head + payload
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or f"urn:page:{page['page_id']}")
    fields = {"WARC-Type": "response" if page["refers_to"] is None else "revisit", "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
              "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}"}
    if page["refers_to"] is not None:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the largest id holds the payload and the others refer to it.  A null
    html is an empty payload.  Repeated rows are written as often as they come,
    of which each is a response if its id is the largest.

    Returns the manifest: ``path`` and ``size`` of every archive.  Each task
    attempt writes to a new file, and only files of finished tasks are listed,
    so what a lost executor leaves behind is never read.  ``folder`` must be on
    storage that all executors share.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    given = pages.select(row_key("page_id", "html").alias("row"), "page_id", "url", payload.alias("payload"))
    light = given.select("row", "page_id", F.octet_length("payload").alias("size"), F.sha1("payload").alias("digest")).dropDuplicates(["row"])
    holders = light.groupBy("digest").agg(F.max("page_id").alias("holder"))
    refers = F.when((F.col("size") >= min_revisit_bytes) & (F.col("page_id") != F.col("holder")), F.col("holder"))
    # The small columns meet by digest; payloads move once, by row, whatever number of pages share them.
    found = light.join(holders, "digest").select("row", "size", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = fs.FileSystem.from_uri(folder)
        storage.create_dir(path, recursive=True)
        name, size, out = f"{uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page in batch.to_pylist():
                out = out or storage.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(_record(page, date)) + packer.flush()
                out.write(member)
                size += len(member)
        if out:
            out.close()
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([size])], ["path", "size"])

    return cut_lineage(given.join(found, "row").drop("row").mapInArrow(write, "path string, size long"))


class _Range:
    """Bytes of a file from a place on, read in pieces."""

    def __init__(self, file: pa.NativeFile, begin: int):
        self._file, self.begin, self.data = file, begin, b""
        file.seek(begin)

    def more(self) -> bool:
        piece = self._file.read(_READ)
        self.data += piece
        return bool(piece)

    def skip(self, count: int) -> None:
        self.data = self.data[count:]
        self.begin += count


def _records(file: pa.NativeFile, begin: int, end: int) -> Iterator[bytes]:
    """All records that start from ``begin`` on and before ``end``."""
    view = _Range(file, begin)
    due = 0  # where a record must begin: at the start of the file and behind each record
    while view.begin < end:
        at = view.data.find(_MAGIC)
        if at < 0:
            view.skip(max(0, len(view.data) - len(_MAGIC) + 1))
            if not view.more():
                return
            continue
        view.skip(at)
        if view.begin >= end:
            return
        record = _member(view, view.begin == due)
        if record is None:
            view.skip(1)
        else:
            due = view.begin
            yield record


def _first_bytes(member: bytes) -> bytes:
    try:
        return zlib.decompressobj(31).decompress(member, 5)
    except zlib.error:
        return b""


def _member(view: _Range, due: bool) -> bytes | None:
    """Decode the gzip member at the view's place and move behind it; None if it is no WARC record.

    A member that is cut off or damaged fails the read if a record is ``due``
    here or it begins like one.  Any other is taken for a chance gzip magic.
    """
    unpacker, parts, seen, used = zlib.decompressobj(31), [], b"", 0
    while not unpacker.eof:
        try:
            if used == len(view.data) and not view.more():
                raise zlib.error("the file ends inside it")
            parts.append(unpacker.decompress(view.data[used:used + _READ]))
        except zlib.error as error:
            if due or _first_bytes(view.data) == b"WARC/":
                raise ValueError(f"damaged WARC record at byte {view.begin}: {error}") from error
            return None
        used = min(len(view.data), used + _READ)
        if len(seen) < 5:
            seen += parts[-1][:5]
            if not b"WARC/".startswith(seen[:5]):
                return None
    view.skip(used - len(unpacker.unused_data))
    return b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_archives(manifest: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The response and revisit records of the archives named by ``path`` and ``size``.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload`` (null for revisits), ``payload_bytes`` and ``payload_digest``
    (bare base32 SHA-1), both of the full payload.  A payload that does not
    fit its digest fails the read, and so does a record that is cut off or damaged.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "url", "refers_to", "payload", "payload_bytes", "payload_digest"]
        types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]
        for batch in batches:
            for part in batch.to_pylist():
                storage, path = fs.FileSystem.from_uri(part["path"])
                rows, size = [], 0
                with storage.open_input_file(path) as file:
                    for record in _records(file, part["begin"], part["end"]):
                        head, _, block = record.partition(b"\r\n\r\n")
                        fields = _fields(head)
                        if fields.get("warc-type") not in ("response", "revisit"):
                            continue
                        http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if fields["warc-type"] == "revisit":
                            payload, count = None, int(_fields(http)["content-length"])
                        else:
                            count = len(payload)
                            if b32encode(sha1(payload).digest()).decode() != digest:
                                raise ValueError(f"{part['path']}: the payload of {fields['warc-record-id']} does not fit its digest")
                        rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"), payload, count, digest))
                        size += len(payload or b"")
                        if size > _READ:
                            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    parts = manifest.select("path", "size", starts.alias("begin")).withColumn("end", F.least(F.col("begin") + range_bytes, "size"))
    return parts.repartition(F.col("path"), F.col("begin")).mapInArrow(
        scan, "record_id string, record_type string, url string, refers_to string, payload binary, payload_bytes long, payload_digest string")


def run_archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then list the records as read back from the archives."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    ensure_checkpoint_dir(spark)
    records = read_archives(write_archives(pages, scratch_path(spark, "archives")))
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
