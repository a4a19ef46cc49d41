"""Web archives of pages, with a two-level capture index for reading them back.

Every page becomes one WARC record, compressed on its own so that it can be
read by a range.  Of pages with equal payloads only the first is stored whole;
the others are revisits that refer to it.

The index sorts captures by reversed-host URL key.  Each index file holds
compressed blocks of consecutive captures and, beside it, a sparse directory
with the first key of each block.  A look-up finds the file by the files' key
ranges and the block by binary search in the directory, then reads one block
and the range of each record, never a whole archive.

Files are written by the tasks through the file system that the folder's URI
names.  Each attempt of a task writes files of its own and only those of
successful attempts are referred to, so a lost executor does no harm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import stored

BLOCK_CAPTURES = 1000
#: URLs whose records one task reads, about.
URLS_PER_TASK = 10_000
RECORD_DATE = "2024-01-01T00:00:00Z"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_CAPTURE = "url_key string, page_id long, archive string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sortable key of a URL: host parts reversed, then path and query; plain ASCII without white space."""
    text = (url or "").strip()
    try:
        parts = urlsplit(text)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        text = f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "") if host else text
    except ValueError:
        pass
    return quote(text.encode("utf-8", "surrogatepass"), safe="/%:=&?~+!$,;'@()*[]")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def warc_record(kind: str, page_id: int, url: str | None, digest: str, size: int, payload: bytes, refers_to: int | None = None) -> bytes:
    """One compressed WARC record; a revisit has no payload and names the page that has it."""
    block = _HTTP.format(size).encode() + payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": quote((url or "").encode("utf-8", "surrogatepass"), safe="/%:=&?~+!$,;'@()*[]#"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return _gzip(head.encode() + block + b"\r\n\r\n")


def parse_record(data: bytes) -> dict:
    """Fields and payload of one compressed record; the digest of a stored payload is checked."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def number(name: str) -> int | None:
        return int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None

    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": int(http.rsplit(b": ", 1)[1]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": payload,
    }


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class _Writer:
    """Appends to a new file below a folder and says where each piece went."""

    def __init__(self, folder: str, suffix: str):
        system, path = pafs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        self.name, self.at = f"{uuid.uuid4().hex}{suffix}", 0
        self._file = system.open_output_stream(f"{path}/{self.name}", compression=None)

    def add(self, data: bytes) -> int:
        start, self.at = self.at, self.at + len(data)
        self._file.write(data)
        return start

    def close(self) -> None:
        self._file.close()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every page below ``folder`` and return the captures: key, page and place.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty
    payload, a null url has the empty key, rows without ``page_id`` are an error.
    Payloads of ``least_bytes`` or more are stored once, for the smallest page id.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    copies = stored(
        pages.filter(F.octet_length(html) >= least_bytes)
        .groupBy(F.sha1(html).alias("sha1"))
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .filter("first < last"),
        "shared-payloads",
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compress before the shuffle: records travel in the form in which they are stored."""
        for batch in batches:
            out = []
            for page, url, text in zip(*(column.to_pylist() for column in batch.columns)):
                payload = (text or "").encode("utf-8", "surrogatepass")
                digest = payload_digest(payload)
                record = warc_record("response", page, url, digest, len(payload), payload)
                out.append((page, url, base64.b32decode(digest).hex(), len(payload), record))
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["page_id", "url", "sha1", "size", "record"])

    records = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        packed, "page_id long, url string, sha1 string, size long, record binary"
    )
    refers = F.when((F.col("first") < F.col("page_id")) & (F.col("size") >= least_bytes), F.col("first"))
    placed = records.join(copies, "sha1", "left").withColumn("first", refers).select(
        "page_id", "url", "sha1", "size", "first", F.when(F.col("first").isNull(), F.col("record")).alias("record")
    )

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            archive = archive or _Writer(folder, ".warc.gz")
            rows = []
            for page, url, sha1, size, first, record in zip(*(column.to_pylist() for column in batch.columns)):
                if record is None:
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    record = warc_record("revisit", page, url, digest, size, b"", first)
                rows.append({"url_key": url_key(url), "page_id": page, "archive": archive.name, "offset": archive.add(record), "length": len(record)})
            yield from pa.Table.from_pylist(rows, schema=_capture_schema()).to_batches()
        if archive:
            archive.close()

    return stored(placed.mapInArrow(written, _CAPTURE), "captures")


def _capture_schema() -> pa.Schema:
    return pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def write_index(captures: DataFrame, folder: str, block_captures: int = BLOCK_CAPTURES) -> DataFrame:
    """Write the two-level index below ``folder``; returns one row per index file: ``first_key``, ``last_key``, ``file``."""
    order = ["url_key", "page_id"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, directory, lines, last = None, [], [], ""

        def flush() -> None:
            data = _gzip("\n".join(lines).encode())
            directory.append([lines[0].split(" ", 1)[0], index.add(data), len(data)])
            lines.clear()

        for batch in batches:
            index = index or _Writer(folder, ".cdx.gz")
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                lines.append(" ".join(map(str, row)))
                last = row[0]
                if len(lines) == block_captures:
                    flush()
        if index:
            if lines:
                flush()
            index.close()
            system, path = pafs.FileSystem.from_uri(folder)
            with system.open_output_stream(f"{path}/{index.name}.directory") as file:
                file.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([directory[0][0]]), pa.array([last]), pa.array([index.name])], names=["first_key", "last_key", "file"]
            )

    ranged = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.mapInArrow(blocks, "first_key string, last_key string, file string"), "index-files")


def look_up(urls: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Read every record captured for the distinct URLs in the first column of ``urls``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``, one row per record; unknown URLs have none.
    """
    # One entry per index file, so bounded by the number of tasks that wrote the index.
    files = sorted(tuple(row) for row in index.select("first_key", "last_key", "file").collect())

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lasts = [last for _, last, _ in files]
        for batch in batches:
            found = []
            for key in {url_key(u) for u in batch.column(0).to_pylist()}:
                for first, _, name in files[bisect_left(lasts, key) :]:
                    if first > key:
                        break
                    found.append((name, key))
            names, keys = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(keys, pa.string())], names=["file", "key"])

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = pafs.FileSystem.from_uri(folder)
        opened: dict[str, pa.NativeFile] = {}

        def read(name: str, start: int, length: int) -> bytes:
            if name not in opened:
                if len(opened) >= 64:
                    opened.pop(next(iter(opened))).close()
                opened[name] = system.open_input_file(f"{path}/{name}")
            return opened[name].read_at(length, start)

        current, directory, firsts, block_at, block = None, [], [], -1, []
        for batch in batches:
            rows = []
            for name, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != current:
                    with system.open_input_file(f"{path}/{name}.directory") as file:
                        directory = json.loads(file.read())
                    current, firsts, block_at = name, [entry[0] for entry in directory], -1
                # A key may start within the block before the first one that begins with it.
                for at in range(max(bisect_left(firsts, key) - 1, 0), len(directory)):
                    if firsts[at] > key:
                        break
                    if at != block_at:
                        block = [line.split(" ") for line in zlib.decompress(read(name, *directory[at][1:]), 31).decode().split("\n")]
                        block_at = at
                    for entry in block[bisect_left(block, [key]) :]:
                        if entry[0] != key:
                            break
                        record = parse_record(read(entry[2], int(entry[3]), int(entry[4])))
                        rows.append({k: v for k, v in record.items() if k != "payload"})
            yield from pa.Table.from_pylist(rows, schema=schema).to_batches()

    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )
    wanted = urls.mapInArrow(routed, "file string, key string").distinct()
    # Keys are short but their records are not, so tasks are dealt by number, not by the size of the keys.
    return wanted.repartitionByRange(1 + urls.count() // URLS_PER_TASK, "file", "key").sortWithinPartitions("file", "key").mapInArrow(
        fetched, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
