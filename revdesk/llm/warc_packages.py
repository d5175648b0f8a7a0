"""Web archives in ZIP packages: written by Spark tasks, read back by byte ranges.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``,
one gzip stream per WARC record, and ``indexes/index.cdxj``, one line with the
offset and length of each record.  The reader takes the members' places from
the package's central directory, ZIP64 fields included, and reads records
straight out of the package; nothing is unpacked.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revdesk.llm.files import list_files, locate, new_file, read_range
from revdesk.session import shared_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RANGE_BYTES = 4 << 20
#: Bytes of packages that one task reads, and indexes.
TASK_BYTES = 32 << 20
TASK_INDEXES = 16
_RECORD = "urn:x-page:"


def write_packages(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", least_bytes: int = 0, date: dt.datetime | None = None
) -> DataFrame:
    """Write one WARC record per row into packages in ``folder``, one package per task; returns (file, n_records).

    The payload is the body in UTF-8 (null: empty).  Of equal payloads of at
    least ``least_bytes`` bytes, the one with the smallest id is a response
    record and the others are revisits that name it and carry no payload; rows
    that repeat that id are responses too.  Smaller payloads are all responses.
    A body of any length is one record; an empty table writes packages without
    records or none.
    """
    body = F.coalesce(F.col(body_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), body.alias("body"))
    rows = rows.withColumn("key", F.unhex(F.sha2("body", 256)))
    # Equal payloads meet as hashes; the bodies then join by their own ids, so copies of a common page stay spread out.
    shared_dir(pages.sparkSession)
    keys = rows.where(F.octet_length("body") >= least_bytes).select("id", "key").distinct().checkpoint()
    first = keys.groupBy("key").agg(F.min("id").alias("first"))
    revisits = keys.join(first, "key").where(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")))
    revisits = revisits.select(F.col("id").alias("of"), F.col("key").alias("of_key"), "first")
    rows = rows.join(revisits, F.col("id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("of_key")), "left")
    rows = rows.select(F.col("id").cast("string").alias("id"), "url", "body", F.col("first").cast("string").alias("first"))
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, lines, at = f"{folder}/pages-{TaskContext.get().partitionId():06d}.wacz", [], 0
        with new_file(uri) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                for batch in batches:
                    for row in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "body", "first"))):
                        record = gzip.compress(_record(*row, stamp), 1, mtime=0)
                        data.write(record)
                        lines.append(json.dumps({"offset": at, "length": len(record)}))
                        at += len(record)
            package.writestr(INDEX, "\n".join(lines))
        yield pa.RecordBatch.from_pylist([{"file": uri, "n_records": len(lines)}])

    return rows.mapInArrow(write, "file string, n_records long")


def _record(page: str | None, url: str | None, body: bytes, first: str | None, stamp: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = http + (b"" if first else body)
    fields = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": f"<{_RECORD}{page or ''}>",
        "WARC-Target-URI": "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or ""),
        "WARC-Date": stamp,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{_RECORD}{first}>" if first else "",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if first else "",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_packages(spark: SparkSession, folder: str, suffix: str = ".wacz") -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload, file, offset) of every record.

    ``page_id`` and ``refers_to`` are strings.  A revisit has no payload; its
    size and digest are those of the payload it stands for.  A response whose
    payload does not match its digest stops the job.  An empty folder gives no
    rows.
    """
    found = list_files(folder, suffix)
    files = spark.createDataFrame([(uri,) for uri, _ in found], "file string")
    # The rows are tiny but stand for many bytes each, so the numbers of tasks follow from the files.
    ranges = files.repartition(max(1, -(-len(found) // TASK_INDEXES)), "file").mapInArrow(_ranges, "file string, start long, lengths array<long>")
    schema = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary, file string, offset long"
    n_tasks = max(1, -(-sum(size for _, size in found) // TASK_BYTES))
    return ranges.repartition(n_tasks, "file", "start").mapInArrow(_read_ranges, schema)


def member_start(uri: str, name: str) -> tuple[int, int]:
    """Position and size of a stored member's bytes within its package."""
    store, path = locate(uri)
    with store.open_input_file(path) as file, zipfile.ZipFile(file) as package:
        member = package.getinfo(name)
        if member.compress_type != zipfile.ZIP_STORED:
            raise ValueError(f"{name} in {uri} is compressed; only stored members can be read by range")
        file.seek(member.header_offset)
        header = file.read(30)
        return member.header_offset + 30 + int.from_bytes(header[26:28], "little") + int.from_bytes(header[28:30], "little"), member.file_size


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring records of about RANGE_BYTES, from each package's index."""
    schema = pa.schema({"file": pa.string(), "start": pa.int64(), "lengths": pa.list_(pa.int64())})
    for batch in batches:
        for uri in batch.column("file").to_pylist():
            data, _ = member_start(uri, DATA)
            lengths, start, size = [], data, 0
            for line in read_range(uri, *member_start(uri, INDEX)).splitlines():
                entry = json.loads(line)
                if lengths and size + entry["length"] > RANGE_BYTES:
                    yield pa.RecordBatch.from_pylist([{"file": uri, "start": start, "lengths": lengths}], schema)
                    lengths, size = [], 0
                if not lengths:
                    start = data + entry["offset"]
                lengths.append(entry["length"])
                size += entry["length"]
            if lengths:
                yield pa.RecordBatch.from_pylist([{"file": uri, "start": start, "lengths": lengths}], schema)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary(), "offset": pa.int64()}
    names = ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload", "file", "offset")
    schema = pa.schema({name: kinds.get(name, pa.string()) for name in names})
    for batch in batches:
        for run in batch.to_pylist():
            whole, at, rows, size = read_range(run["file"], run["start"], sum(run["lengths"])), 0, [], 0
            for length in run["lengths"]:
                rows.append(_parse(gzip.decompress(whole[at : at + length])) | {"file": run["file"], "offset": run["start"] + at})
                at, size = at + length, size + rows[-1]["payload_bytes"]
                if size > RANGE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
    page, refers_to = (fields.get(k, "").strip("<>").removeprefix(_RECORD) or None for k in ("warc-record-id", "warc-refers-to"))
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of page {page} does not match its digest")
    return {
        "page_id": page,
        "url": fields.get("warc-target-uri"),
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": refers_to,
        "payload": None if revisit else payload,
    }


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
