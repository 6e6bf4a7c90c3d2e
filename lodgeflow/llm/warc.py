"""A deterministic, sharded writer and reader of web archives (WARC 1.1).

Pages are sorted by range of page_id into shards that hold about the same
number of bytes; the ranges depend on the pages alone, not on the cluster.  Each
shard is one task.  It streams its records, one gzip member each, into files and
begins a new file at a given compressed size.  Headers, lengths and digests are
made anew from the payloads.

Of records with equal payloads of at least 1000 bytes, that with the largest
page_id is the response; the others are revisits that refer to it.

Tasks write under temporary names that no other attempt uses.  Only successful
attempts are listed, and their files get their final names before the manifest
is written.  Readers follow the manifest, so a lost executor leaves no trace in
an archive but unlisted temporary files.

Odd rows: a null html is an empty payload; a null page_id counts as smaller than
all others; of repeated rows the first is the response and the others revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.tables import written
from lodgeflow.session import scratch_location

SMALLEST_SHARED = 1000
SHARD_BYTES = 16 << 20
FILE_BYTES = 1 << 30
RANGES = 1 << 15
_MANIFEST = "shard int, file string, temporary string, records long, compressed_bytes long"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _sharded(pages: DataFrame) -> tuple[DataFrame, int]:
    """``pages`` with their shard, and the number of shards."""
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // RANGES))
    cell = F.coalesce(F.floor((F.col("page_id") - F.lit(low or 0)) / width), F.lit(0)).cast("int")
    # Bytes by range of ids: a bounded table, whatever the number of pages.
    sizes = sorted(pages.groupBy(cell.alias("cell")).agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 500)).collect())
    shards, filled, shard = [], 0, 0
    for at, size in sizes:
        if filled and filled + size > SHARD_BYTES:
            shard, filled = shard + 1, 0
        filled += size
        shards.append((at, shard))
    table = pages.sparkSession.createDataFrame(shards, "cell int, shard int")
    return pages.withColumn("cell", cell).join(F.broadcast(table), "cell").drop("cell"), shard + 1


def _record(page: int | None, repeat: int, url: str | None, payload: bytes, revisit: bool, refers_to: int | None,
            date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <urn:page:{'' if page is None else page}:{repeat}>",
            "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}:0>"]
    body = http if revisit else http + payload
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def write_archive(pages: DataFrame, location: str, file_bytes: int = FILE_BYTES,
                  date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page under ``location`` and return the archive's manifest."""
    digest = F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary"))
    keyed, shards = _sharded(pages.select(F.col("page_id").cast("long"), "url", "html"))
    keyed = keyed.withColumn("digest", digest)
    narrow = keyed.filter(F.octet_length("html") >= SMALLEST_SHARED).select("shard", "page_id", "digest")
    shared = narrow.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).filter("n > 1")
    # A note ahead of each revisiting page travels to its shard, so that the
    # payloads themselves are shuffled once.
    notes = (narrow.join(shared, "digest").filter(F.coalesce(F.col("page_id") < F.col("response"), F.col("response").isNotNull()))
             .select("shard", "page_id", "digest", "response").distinct()
             .withColumns({"url": F.lit(None).cast("string"), "html": F.lit(None).cast("string"), "is_page": F.lit(False)}))
    rows = (keyed.withColumns({"response": F.lit(None).cast("long"), "is_page": F.lit(True)}).unionByName(notes)
            .repartitionById(shards, "shard").sortWithinPartitions("shard", "page_id", "digest", "is_page", "url"))
    folder = location.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        attempt, out, listed = uuid.uuid4().hex, None, []
        last, noted, repeat = None, None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                page = None if pd.isna(row.page_id) else int(row.page_id)
                if (page, row.digest) != last:
                    last, noted, repeat = (page, row.digest), None, 0
                if not row.is_page:
                    noted = (int(row.response),)
                    continue
                payload = row.html.encode("utf-8", "surrogatepass") if isinstance(row.html, str) else b""
                revisit = noted is not None or (repeat > 0 and len(payload) >= SMALLEST_SHARED)
                data = gzip.compress(_record(page, repeat, row.url if isinstance(row.url, str) else None, payload, revisit,
                                             noted[0] if noted else page, date), mtime=0)
                repeat += 1
                if out is None or listed[-1][4] + len(data) > file_bytes:
                    if out is not None:
                        out.close()
                    name = f"pages-{row.shard:06d}-{len(listed):04d}.warc.gz"
                    listed.append([row.shard, name, f"{name}.{attempt}.tmp", 0, 0])
                    system.create_dir(base, recursive=True)
                    out = system.open_output_stream(f"{base}/{listed[-1][2]}", compression=None)
                out.write(data)
                listed[-1][3] += 1
                listed[-1][4] += len(data)
        if out is not None:
            out.close()
        yield pd.DataFrame(listed, columns=["shard", "file", "temporary", "records", "compressed_bytes"])

    def commit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, temporary in zip(batch["file"], batch["temporary"], strict=True):
                # A repeated attempt finds the file already under its final name.
                if system.get_file_info(f"{base}/{temporary}").type != fs.FileType.NotFound:
                    system.move(f"{base}/{temporary}", f"{base}/{name}")
            yield batch

    drafted = written(rows.mapInPandas(write, _MANIFEST), "archive-draft")
    drafted.mapInPandas(commit, _MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _headers(stream: gzip.GzipFile) -> dict[str, str] | None:
    line = stream.readline()
    if not line:
        return None
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "surrogatepass").partition(": ")
        found[name] = value
    return found


def _page_of(name: str | None) -> int | None:
    page = name.split(":")[2] if name else ""
    return int(page) if page else None


def read_archive(spark: SparkSession, location: str, payloads: bool = True) -> DataFrame:
    """The records of an archive; digests and lengths of responses are checked on the way."""
    folder = location.rstrip("/")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        columns = [x.split()[0] for x in _RECORD.split(", ")]
        for name in (n for batch in batches for n in batch["file"]):
            rows, held = [], 0
            with system.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                while (head := _headers(stream)) is not None:
                    body = stream.read(int(head["Content-Length"]))
                    stream.read(4)
                    http, _, payload = body.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    revisit = head["WARC-Type"] == "revisit"
                    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"{name}: damaged record {head['WARC-Record-ID']}")
                    rows.append((_page_of(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), size, digest, head["WARC-Type"],
                                 _page_of(head.get("WARC-Refers-To")), payload if payloads and not revisit else None))
                    held += len(payload)
                    if held > 8 << 20:
                        yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInPandas(read, _RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read the archives back: one row per record."""
    location = scratch_location(spark, "archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), location)
    return read_archive(spark, location, payloads=False) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
