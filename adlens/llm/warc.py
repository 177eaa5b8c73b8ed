"""Web archives (WARC 1.1): write pages as records, and read archives record by record.

Every record is a gzip member of its own, so a reader can start at any record.
Pages with the same payload are stored once: one is a response, the others are
revisits that refer to it.  Tasks write and read archive files straight on the
storage that holds the folder.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.tables import stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
PIECE = 1 << 20
#: An archive file is closed once it has grown to this size.
ARCHIVE_BYTES = 1 << 30
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, level: int) -> bytes:
    """One page as a compressed record; a revisit keeps the HTTP header but not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda page: f"<{PAGE_URN}{page}>"
    header = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>" if page_id is None else name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": name(refers_to) if revisit else None,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items() if v is not None)
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Member:
    """The decompressed bytes of one gzip member, read piece by piece."""

    def __init__(self, source: BinaryIO, ahead: bytes):
        self.source, self.ahead = source, ahead
        self.unpacker, self.ready = zlib.decompressobj(wbits=31), b""

    def more(self) -> bool:
        """Decompress one more piece; False at the end of the member."""
        while not self.unpacker.eof:
            packed = self.unpacker.unconsumed_tail or self.ahead or self.source.read(PIECE)
            self.ahead = b""
            if not packed:
                raise ValueError("the archive ends within a record")
            if piece := self.unpacker.decompress(packed, PIECE):
                self.ready += piece
                return True
        return False

    def until(self, mark: bytes) -> bytes:
        while mark not in self.ready:
            if not self.more():
                raise ValueError("a record's header does not end")
        found, _, self.ready = self.ready.partition(mark)
        return found

    def pieces(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            piece, self.ready = self.ready[:length], self.ready[length:]
            length -= len(piece)
            yield piece


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """The records of an archive in order: WARC fields, HTTP fields and payload.

    A record must be as long as it says, and its block and payload must have
    the digests that it states; anything else raises ``ValueError``.
    """
    ahead = source.read(PIECE)
    while ahead:
        member = _Member(source, ahead)
        warc = _fields(member.until(b"\r\n\r\n"))
        block = b"".join(member.pieces(int(warc["content-length"])))
        while member.more():
            pass
        if member.ready != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = {"block": block} if warc["warc-type"] == "revisit" else {"block": block, "payload": payload}
        for part, data in stated.items():
            if (digest := warc.get(f"warc-{part}-digest")) and digest != _digest(data):
                raise ValueError(f"the {part} of {warc.get('warc-record-id')} does not have its digest")
        yield warc, _fields(http), payload
        ahead = member.unpacker.unused_data or source.read(PIECE)


def _page(reference: str | None) -> int | None:
    found = re.fullmatch(rf"<{PAGE_URN}(-?\d+)>", reference or "")
    return int(found[1]) if found else None


def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """The pages (page_id, digest, refers_to) whose payload a page with a larger id also has."""
    keys = stored(pages.select("page_id", F.octet_length("payload").alias("bytes"), "digest"), "page-digests")
    originals = keys.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    again = keys.where(F.col("bytes") >= min_bytes).join(originals, "digest").where("page_id < refers_to")
    return again.select("page_id", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: str = "2024-01-01T00:00:00Z",
    level: int = 6,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write a record per page into archives in ``folder``; returns their paths (``path``, ``records``).

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is the response and the others are revisits.  A NULL html is
    an empty payload, a NULL url is left out, and a page with a NULL id is
    always a response.  Rows that repeat are all written.

    Only the archives in the returned table count: a task that is run again
    writes a new file, and the file of the lost attempt is in no table.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    payloads = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.encode(html, "UTF-8").alias("payload")
    ).withColumn("digest", F.sha1("payload"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, top = fs.FileSystem.from_uri(folder)
        storage.create_dir(top)
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name, records = f"{uuid.uuid4().hex}.warc.gz", 0
            with storage.open_output_stream(f"{top}/{name}", compression=None) as out:
                while row is not None and out.tell() < ARCHIVE_BYTES:
                    number = lambda x: None if pd.isna(x) else int(x)
                    page, target = number(row.page_id), None if pd.isna(row.url) else row.url
                    out.write(record(page, target, row.payload, number(row.refers_to), date, level))
                    row, records = next(rows, None), records + 1
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})

    decided = payloads.join(_revisits(payloads, min_revisit_bytes), ["page_id", "digest"], "left")
    whole_ids = decided.select("url", "payload", *[F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")])
    return stored(whole_ids.mapInPandas(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives at ``path``, each file read from start to end by one task.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hexadecimal digits)
    describe the full payload, also of a revisit, which does not hold it.  Any
    damage to a record fails the read.
    """

    def rows(path: str) -> Iterator[tuple]:
        storage, at = fs.FileSystem.from_uri(path)
        with storage.open_input_stream(at, compression=None) as source:
            for warc, http, payload in read_records(source):
                revisit = warc["warc-type"] == "revisit"
                digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
                yield (
                    _page(warc.get("warc-record-id")),
                    warc.get("warc-target-uri"),
                    warc["warc-type"],
                    _page(warc.get("warc-refers-to")),
                    int(http["content-length"]) if revisit else len(payload),
                    digest,
                )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        table = lambda held: pd.DataFrame(held, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
        for batch in batches:
            for path in batch["path"]:
                held = []
                for row in rows(path):
                    held.append(row)
                    if len(held) == 5000:
                        yield table(held)
                        held = []
                yield table(held)

    files = max(1, min(archives.count(), 10_000))
    return archives.select("path").repartition(files, "path").mapInPandas(read, RECORD_SCHEMA)
