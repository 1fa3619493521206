"""Legacy ARC web archives as WARC files.

An ARC file opens with a version block that names the fields of its record lines; each line then
declares how many bytes follow it.  WARC asks for more than ARC holds, so identifiers, time stamps,
record types and digests are made from what is there, and always come out the same.

WARC files are written by Spark's text writer: a record is a row of bytes, and the two line ends
that close every WARC record are the row separator.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The most records of a WARC file, since readers take a file as a whole.
FILE_RECORDS = 4000
#: Bytes of records handed on at a time.
_BATCH_BYTES = 8 << 20
_END = b"\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_END = re.compile(rb"\r?\n\r?\n")

_COLUMNS = {
    "record_id": pa.string(),
    "warc_type": pa.string(),
    "warc_date": pa.string(),
    "target_uri": pa.string(),
    "ip_address": pa.string(),
    "content_type": pa.string(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "refers_to": pa.string(),
    "http": pa.binary(),
    "payload": pa.binary(),
}
_KINDS = ", ".join(f"{name} {'long' if kind == pa.int64() else kind}" for name, kind in _COLUMNS.items())


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder, each with its ``path`` and ``content``."""
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def sha1_text(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def unzipped(data: bytes) -> bytes:
    """The content of a file that may be compressed, as a whole or record by record."""
    out = []
    while data.startswith(b"\x1f\x8b"):
        member = zlib.decompressobj(wbits=31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) or data


def _rows(read: Callable[[str, bytes], Iterator[dict]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads files with ``read`` and hands their records on in batches of bounded size."""

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r.get(n) for r in rows], k) for n, k in _COLUMNS.items()], names=list(_COLUMNS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                for row in read(path.as_py(), unzipped(content.as_py())):
                    rows.append(row)
                    held += len(row["http"] or b"") + len(row["payload"] or b"")
                    if held >= _BATCH_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
        yield batch(rows)

    return run


def _parts(block: bytes) -> tuple[bytes | None, bytes]:
    """The HTTP header of a record's block, if it has one, and its payload."""
    end = _HTTP_END.search(block) if block.startswith(b"HTTP/") else None
    return (block[: end.end()], block[end.end() :]) if end else (None, block)


def _arc_rows(path: str, data: bytes) -> Iterator[dict]:
    fields, at = [], 0
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at : len(data) if end < 0 else end].strip(b"\r")
        if not line:  # records are set apart by line ends
            at += 1 if end == at else 2
            continue
        length = line.rpartition(b" ")[2]
        if end < 0 or not length.isdigit() or end + 1 + int(length) > len(data):
            raise ValueError(f"{path} has no whole ARC record at byte {at}")
        start, at, place = end + 1, end + 1 + int(length), at
        block = data[start:at]
        if line.startswith(b"filedesc:"):
            fields = block.split(b"\n")[1].decode().lower().split()  # the version decides which there are
            continue
        # an address may hold spaces, the other fields don't
        own = dict(zip(fields, line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)))
        http, payload = _parts(block)
        date = own["archive-date"].ljust(14, "0")
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{place}')}",
            "warc_type": "response" if http else "resource",
            "warc_date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
            "target_uri": own["url"],
            "ip_address": own["ip-address"],
            "content_type": "application/http; msgtype=response" if http else own["content-type"],
            "payload_digest": sha1_text(payload),
            "payload_bytes": len(payload),
            "http": http,
            "payload": payload,
        }


def read_arc(files: DataFrame) -> DataFrame:
    """The records of ARC files, of either version, as WARC knows them.

    Identifiers follow from the file's path and the record's place in it.  Version blocks are no
    records.  A record that its file breaks off, or a line without a length, is an error.
    """
    return files.mapInArrow(_rows(_arc_rows), _KINDS)


def mark_revisits(records: DataFrame, order: Sequence[Column | str] = ("warc_date",), smallest: int = 0) -> DataFrame:
    """``records`` in which only the first of several equal payloads stays a response.

    The others become revisits: they lose their payload and name the first in ``refers_to``.  The
    first is the least by ``order``, then by identifier.  Payloads below ``smallest`` bytes all stay.
    """
    same = ["payload_digest", "payload_bytes"]
    large = records.where((F.col("warc_type") == "response") & (F.col("payload_bytes") >= smallest))
    first = large.groupBy(*same).agg(
        F.min(F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"_{i}") for i, c in enumerate(order)], "record_id")).alias("_first"),
        F.count("*").alias("_copies"),
    )
    several = first.where("_copies > 1").select(*same, F.col("_first.record_id").alias("_of"))
    again = (F.col("warc_type") == "response") & (F.col("_of") != F.col("record_id"))
    changed = {
        "warc_type": F.when(again, "revisit").otherwise(F.col("warc_type")),
        "refers_to": F.when(again, F.col("_of")),
        "payload": F.when(~F.coalesce(again, F.lit(False)), F.col("payload")),
    }
    return records.join(several, same, "left").select(*[changed[c].alias(c) if c in changed else c for c in records.columns])


def _warc_record(row: dict) -> bytes:
    """One record without the line ends that close it."""
    block = (row["http"] or b"") + (row["payload"] or b"")
    digest = row["payload_digest"] and f"sha1:{row['payload_digest']}"
    fields = {
        "WARC-Type": row["warc_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["warc_date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-IP-Address": row["ip_address"],
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": row["refers_to"] and _SAME_PAYLOAD,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": f"sha1:{sha1_text(block)}",
        "Content-Type": row["content_type"],
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + _END + block


def write_warc(records: DataFrame, folder: str, software: str = "panora") -> None:
    """Writes ``records`` as compressed WARC files into a new folder, each opened by a ``warcinfo`` record."""
    about = f"software: {software}\r\nformat: WARC File Format 1.1\r\n".encode()
    opening = dict.fromkeys(_COLUMNS) | {"warc_type": "warcinfo", "warc_date": "1970-01-01T00:00:00Z", "content_type": "application/warc-fields", "payload": about}

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            out, held = [], 0
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in _COLUMNS}
                if written % FILE_RECORDS == 0:
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"before {row['record_id']}")
                    out.append(_warc_record(opening | {"record_id": f"urn:uuid:{name}"}))
                    written += 1
                out.append(_warc_record(row))
                written, held = written + 1, held + len(out[-1])
                if held >= _BATCH_BYTES:
                    yield pa.record_batch([pa.array(out, pa.binary())], names=["value"])
                    out, held = [], 0
            yield pa.record_batch([pa.array(out, pa.binary())], names=["value"])

    rows = records.select(*_COLUMNS).mapInArrow(lay_out, "value binary").select(F.col("value").cast("string"))
    rows.write.options(lineSep=_END.decode(), compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(folder)


def _warc_rows(path: str, data: bytes) -> Iterator[dict]:
    at = 0
    while at < len(data):
        end = data.find(_END, at)
        version, *lines = data[at : max(end, at)].decode("utf-8", "replace").split("\r\n")
        own = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + len(_END)
        size = own.get("content-length", "")
        if not version.startswith("WARC/") or not size.isdigit() or start + int(size) > len(data):
            raise ValueError(f"{path} has no whole WARC record at byte {at}")
        at = start + int(size) + len(_END)
        http, payload = _parts(data[start : start + int(size)])
        again = own["warc-type"] == "revisit"
        yield {
            "record_id": own["warc-record-id"].strip("<>"),
            "warc_type": own["warc-type"],
            "warc_date": own["warc-date"],
            "target_uri": own.get("warc-target-uri"),
            "ip_address": own.get("warc-ip-address"),
            "content_type": own.get("content-type"),
            "payload_digest": own.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": None if again else len(payload),
            "refers_to": own["warc-refers-to"].strip("<>") if "warc-refers-to" in own else None,
            "http": http,
            "payload": None if again else payload,
        }


def read_warc(files: DataFrame) -> DataFrame:
    """The records of WARC files; a revisit has no payload and no ``payload_bytes`` of its own."""
    return files.mapInArrow(_rows(_warc_rows), _KINDS)


def http_field(name: str) -> Column:
    """A field of the records' HTTP header, null where it is absent."""
    found = F.regexp_extract(F.col("http").cast("string"), rf"(?i)\n{re.escape(name)}: *([^\r\n]*)", 1)
    return F.when(found != "", found)
