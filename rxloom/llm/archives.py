"""Web archives: WARC records in ZIP packages, read by byte range without unpacking.

A package stores ``archive/data.warc.gz``, in which every record is a gzip
member of its own, and ``indexes/index.bin``, the records' offsets.  Both are
stored without further compression, so a record is a byte range of the package.
Readers parse the end record and the central directory, ZIP64 forms included,
to find the two, and then fetch ranges of records in parallel.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.llm.common import open_store, read, staged
from rxloom.session import new_run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.bin"
#: Payloads shorter than this are stored each time; a reference would be as long.
SMALLEST_SHARED = 100
#: Bytes that one range request asks for, unless a single record is longer.
RANGE_BYTES = 8 << 20
COMPRESSION = 1
CAPTURED = "2026-01-01T00:00:00Z"

END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


def warc_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response record with the payload, or a revisit that names the record that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    kind = ("revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
            f"WARC-Refers-To: <urn:page:{refers_to}>" if refers_to else "response")
    target = " ".join((url or "").split())
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{page_id or ''}>\r\nWARC-Date: {CAPTURED}\r\n"
            f"WARC-Target-URI: {target}\r\nWARC-Payload-Digest: sha256:{digest}\r\n"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(body)}\r\n\r\n")
    return head.encode() + body + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse_record(record: bytes) -> tuple:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload) of a record.

    The length and digest of a response are taken from its payload, those of a
    revisit from its headers.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    page = warc["WARC-Record-ID"].removeprefix("<urn:page:")[:-1] or None
    url = warc.get("WARC-Target-URI") or None
    if warc["WARC-Type"] == "revisit":
        return (page, url, int(_fields(http)["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha256:"),
                "revisit", warc["WARC-Refers-To"].removeprefix("<urn:page:")[:-1], None)
    return page, url, len(payload), hashlib.sha256(payload).hexdigest(), "response", None, payload


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one record per row to packages in ``folder``, one package per task; returns ``path`` and ``records``.

    Of equal payloads of at least 100 bytes the one with the smallest id is
    stored, the others refer to it.  Null pages have an empty payload.  A task
    that is run again writes a new package; only packages in the returned table,
    which is written before anything reads it, count.
    """
    pages = pages.select(F.col(id_col).cast("string").alias("page_id"), F.col(id_col).alias("order"),
                         F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    shared = (pages.where(F.octet_length("html") >= SMALLEST_SHARED).groupBy("digest")
              .agg(F.min("order").cast("string").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1 and first_id is not null").select(F.col("digest").alias("known"), "first_id"))
    planned = pages.join(shared.hint("shuffle_hash"), F.col("digest") == F.col("known"), "left").select(
        "page_id", "url", "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, at = open_store(folder)
        store.create_dir(at, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        sizes: list[int] = []
        with store.open_output_stream(f"{at}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                for rows in batches:
                    for row in rows.itertuples(index=False):
                        packer = zlib.compressobj(COMPRESSION, wbits=31)
                        record = packer.compress(warc_record(row.page_id, row.url, row.html.encode(), row.digest,
                                                             row.refers_to)) + packer.flush()
                        sizes.append(len(record))
                        member.write(record)
            package.writestr(INDEX, np.cumsum([0, *sizes], dtype="<u8").tobytes())
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(sizes)]})

    return staged(planned.mapInPandas(run, "path string, records long"), "archives")


def members(file) -> dict[str, tuple[int, int]]:
    """Offset and length of every stored member of a ZIP file, from its central directory."""
    size = file.size()
    tail_at = max(0, size - 22 - FULL16)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file: no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if count == FULL16 or FULL32 in (length, start):
        locator = file.read_at(20, tail_at + end - 20)
        if locator[:4] != LOCATOR64:
            raise ValueError("ZIP64 locator missing")
        record = file.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        if record[:4] != END64:
            raise ValueError("ZIP64 end record missing")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("central directory broken")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_len, extra_len, note_len = struct.unpack_from("<IIHHH", directory, at + 20)
        local, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len:at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            tag, n = struct.unpack_from("<HH", extra)
            if tag == 1:  # 64-bit values, only for the fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == FULL32 else plain
                packed = next(wide) if packed == FULL32 else packed
                local = next(wide) if local == FULL32 else local
            extra = extra[4 + n:]
        at += 46 + name_len + extra_len + note_len
        if method == zipfile.ZIP_STORED:
            head = file.read_at(30, local)
            if head[:4] != LOCAL:
                raise ValueError(f"no local header for {name}")
            found[name] = (local + 30 + sum(struct.unpack_from("<HH", head, 26)), packed)
    return found


def _ranges(path: str) -> list[tuple[str, int, np.ndarray]]:
    """Runs of whole records of a package: where each begins and how long its records are."""
    store, at = open_store(path)
    with store.open_input_file(at) as file:
        found = members(file)
        start, _ = found[RECORDS]
        offset, length = found[INDEX]
        bounds = np.frombuffer(file.read_at(length, offset), "<u8").astype(np.int64)
    out, begin = [], 0
    while begin < len(bounds) - 1:
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + RANGE_BYTES, "right")) - 1)
        out.append((path, start + int(bounds[begin]), np.diff(bounds[begin:end + 1])))
        begin = end
    return out


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages in column ``path``.

    Columns: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` (ids as text) and ``payload`` (null for revisits).
    """

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame([r for path in rows["path"] for r in _ranges(path)], columns=["path", "at", "sizes"])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for path, at, sizes in rows.itertuples(index=False):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    data = memoryview(file.read_at(int(sizes.sum()), at))
                ends = np.cumsum(sizes).tolist()
                records = (zlib.decompress(data[end - size:end], wbits=31)
                           for end, size in zip(ends, sizes.tolist(), strict=True))
                yield pd.DataFrame(map(parse_record, records), columns=[
                    "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    ranges = packages.select("path").repartition("path").mapInPandas(locate, "path string, at long, sizes array<long>")
    return ranges.repartition("path", "at").mapInPandas(fetch, (
        "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, "
        "payload binary"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list the records."""
    written = write_archives(read(spark, base_dir, "pages"), new_run_dir(spark, "packages"))
    return read_archives(written).select(F.col("page_id").cast("long"), "payload_bytes", "payload_digest",
                                         "record_type", F.col("refers_to").cast("long"))
