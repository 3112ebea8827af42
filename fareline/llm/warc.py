"""Web archives: writing pages as WARC files and reading them back in sequence.

Each record is a gzip member of its own, so a reader can start at any record and
a damaged one does not spoil the rest of the file's framing. Payloads that an
earlier page already has are written as ``revisit`` records, which hold no body.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READ_BYTES = 1 << 18
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcError(ValueError):
    """An archive that is cut off, misframed or does not match its digests."""


class WarcRecord(NamedTuple):
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The body behind the HTTP header of a response or revisit."""
        return self.block.partition(b"\r\n\r\n")[2]


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as one gzip member, with its length and block digest."""
    headers = headers | {"Content-Length": str(len(block)),
                         "WARC-Block-Digest": "sha256:" + hashlib.sha256(block).hexdigest()}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """Contents of the gzip members of a stream, inflated piece by piece."""
    data = stream.read(READ_BYTES)
    while data:
        inflater, parts = zlib.decompressobj(wbits=31), []
        while not inflater.eof:
            if not data:
                raise WarcError("the archive ends inside a record")
            try:
                parts.append(inflater.decompress(data))
            except zlib.error as e:
                raise WarcError(f"not a gzip member: {e}") from e
            data = inflater.unused_data if inflater.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """The records of an archive in order, each checked against its content
    length and its block and payload digests. Raises ``WarcError`` on a mismatch."""
    for member in _members(stream):
        head, found, rest = member.partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers.get("Content-Length", -1))
        if not version.startswith("WARC/") or not found or rest[length:] != b"\r\n\r\n":
            raise WarcError("a record is not framed by its content length")
        record = WarcRecord(headers, rest[:length])
        digests = [("WARC-Block-Digest", record.block)]
        if headers["WARC-Type"] == "response":
            digests.append(("WARC-Payload-Digest", record.payload))
        for name, data in digests:
            if name in headers and headers[name] != "sha256:" + hashlib.sha256(data).hexdigest():
                raise WarcError(f"{name} does not match in record {headers.get('WARC-Record-ID')}")
        yield record


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _page_uri(page_id: str | None) -> str:
    return f"<urn:page:{quote(str(page_id), safe='')}>" if page_id is not None else "<urn:page>"


def _page_record(page_id: str | None, url: str | None, payload: bytes, digest: str, first: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": _page_uri(page_id),
               "WARC-Date": date, "Content-Type": "application/http; msgtype=response",
               "WARC-Payload-Digest": f"sha256:{digest}"}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if first is not None:
        headers |= {"WARC-Refers-To": _page_uri(first), "WARC-Profile": _REVISIT_PROFILE}
        payload = b""
    return write_record(headers, http.encode() + payload)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives under ``folder``,
    which all executors share, one file per partition. Returns ``file`` and ``records``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest
    ``page_id`` is a response and the others refer to it; shorter payloads are always
    responses, and so are pages without an id. NULL ``html`` is an empty payload. If an
    id repeats, all its rows with that payload are responses.

    A task that runs again writes another file; only files named in the result, which
    is stored before it is returned, belong to the archive.
    """
    spark = pages.sparkSession
    hashed = (pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
              .withColumn("digest", F.sha2("payload", 256)))
    shared = (hashed.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
              .where("first < last").select(F.col("digest").alias("shared_digest"), "first"))
    # As a table, the repeated digests have a known size: small ones reach the pages without a shuffle.
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    rows = (hashed.join(shared, F.col("digest") == F.col("shared_digest"), "left")
            .select(F.col("page_id").cast("string").alias("page_id"), "url", "payload", "digest",
                    F.when(F.col("page_id") != F.col("first"), F.col("first")).cast("string").alias("first")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        name, records, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or store.open_output_stream(name, compression=None)
            for row in batch.itertuples(index=False):
                out.write(_page_record(*[None if pd.isna(x) else x for x in row[:2]], bytes(row[2]), row[3],
                                       None if pd.isna(row[4]) else row[4], date))
                records += 1
        if out:
            out.close()
            yield pd.DataFrame({"file": [name.rpartition("/")[2]], "records": [records]})

    store, root = _store(folder)
    store.create_dir(root)
    rows.mapInPandas(write, "file string, records long").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archives(files: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """The records of the archives named in ``files`` (column ``file``): ``page_id``,
    ``url``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, ``refers_to`` and ``html`` (NULL for revisits)."""

    def page(uri: str | None) -> str | None:
        return unquote(uri[10:-1]) if uri and uri.startswith("<urn:page:") else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        for name in (n for batch in batches for n in batch["file"]):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for record in read_records(stream):
                    h = record.headers
                    http = dict(x.split(": ", 1) for x in record.block.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:])
                    body = record.payload.decode("utf-8") if h["WARC-Type"] == "response" else None
                    rows.append((page(h["WARC-Record-ID"]), h.get("WARC-Target-URI"), int(http["Content-Length"]),
                                 h["WARC-Payload-Digest"].removeprefix("sha256:"), h["WARC-Type"],
                                 page(h.get("WARC-Refers-To")), body))
                    held += len(record.block)
                    if held > 16 << 20:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    schema = ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'string'}" for n in names)
    spread = files.select("file").repartition(max(1, files.count()))
    return spread.mapInPandas(read, schema).withColumns(
        {n: F.col(n).cast(id_type) for n in ("page_id", "refers_to")})
