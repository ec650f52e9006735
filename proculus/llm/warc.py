"""Web archives (WARC) written in parallel, the same bytes for the same pages, and read back with their digests checked.

Pages are dealt to shards by ranges of their ids, whose borders depend on the ids alone. A task writes each file under a
temporary name and renames it when it is whole; a task that runs again writes the same file. Only files that the
manifest lists count, and it is written last.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Payload bytes that a shard holds on average, and compressed bytes after which a file is closed and the next begun.
SHARD_BYTES, FILE_BYTES = 32 << 20, 256 << 20
#: Most shards; beyond them shards grow and hold several files each. Bounds the ids that the driver sees.
MOST_SHARDS = 20_000
#: Ids looked at for each shard to find its borders.
BORDER_IDS = 50
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _digest(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """One archive record, compressed on its own. A revisit keeps the HTTP header but not the payload."""
    name = lambda page: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + (b"" if is_revisit else payload)
    head = {
        "WARC-Type": "revisit" if is_revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else f"urn:page:{page_id}",
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}", "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if page_id is not None:
        head["Page-ID"] = page_id
    if is_revisit:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": name(refers_to), "Refers-To-Page-ID": refers_to}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive file: page_id, url, payload (None for revisits), payload_bytes, payload_digest, record_type, refers_to.

    Raises ValueError if a payload or block doesn't match its digest.
    """
    plain = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)

    def header() -> dict[str, str]:
        return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(plain.readline, b"\r\n"))

    number = lambda text: None if text is None else int(text)
    while plain.readline():
        head = header()
        block = plain.read(int(head["Content-Length"]))
        plain.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = head["WARC-Type"] == "revisit"
        if head["WARC-Block-Digest"] != f"sha1:{_digest(block)}" or not revisit and head["WARC-Payload-Digest"] != f"sha1:{_digest(payload)}":
            raise ValueError(f"{head['WARC-Record-ID']} doesn't match its digest")
        yield {
            "page_id": number(head.get("Page-ID")), "url": head["WARC-Target-URI"], "payload": None if revisit else payload,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": head["WARC-Payload-Digest"][5:],
            "record_type": head["WARC-Type"], "refers_to": number(head.get("Refers-To-Page-ID")),
        }


def _shard_borders(pages: DataFrame) -> np.ndarray:
    """Ids at which shards begin. They come from the ids whose hashes are smallest, so equal pages give equal borders."""
    total = pages.agg(F.sum("bytes").alias("b"), F.count("*").alias("n")).first()
    shards = min(MOST_SHARDS, -(-(total.b or 0) // SHARD_BYTES))
    if shards < 2:
        return np.zeros(0, np.int64)
    every = max(1, total.n // (shards * BORDER_IDS))
    ids = np.sort([r[0] for r in pages.where(f"page_id is not null and pmod(xxhash64(page_id), {every}) = 0").select("page_id").collect()])
    return np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else ids


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page below folder, which must be shared by all executors and new.

    NULL payloads are empty. Of pages with equal payloads the one with the largest id is stored as response, the others
    as revisits that refer to it. Pages without an id are always responses. Other columns are ignored.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.encode(payload_col, "UTF-8"), F.lit(b"")).alias("payload"))
    pages = pages.withColumns({"bytes": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    borders = _shard_borders(pages.select("page_id", "bytes"))

    @arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, ids.fill_null(0).to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        shard, roll, out, size, records, temporary = None, 0, None, 0, 0, ""
        noted, firsts = None, {}

        def close() -> pa.RecordBatch:
            out.close()
            name = f"pages-{shard:06d}-{roll:04d}.warc.gz"
            store.move(temporary, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"file": [name], "records": [records], "bytes": [size]})

        for batch in batches:
            for row in zip(*batch.columns):
                own, page, is_page, url, payload, digest, first = (x.as_py() for x in row)
                if not is_page:  # notes on a page's payloads come right before it
                    noted, firsts = page, firsts if noted == page else {}
                    firsts[digest] = first
                    continue
                if out and (own != shard or size >= FILE_BYTES):
                    yield close()
                    out, roll = None, roll + 1 if own == shard else 0
                if not out:
                    shard, size, records, temporary = own, 0, 0, f"{root}/.{uuid.uuid4().hex}.tmp"
                    out = store.open_output_stream(temporary)
                first = firsts.get(digest) if page is not None and page == noted else None
                data = record(page, url, payload, first, first is not None, date)
                out.write(data)
                size += len(data)
                records += 1
        if out:
            yield close()

    store, root = _open(folder)
    store.create_dir(root)
    # Repeats are found from ids and digests. Notes on them travel to the pages' shards, so payloads are shuffled once.
    seen = pages.where("page_id is not null").select("page_id", "digest", "bytes")
    again = seen.groupBy("digest", "bytes").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    notes = seen.join(again, ["digest", "bytes"]).where("page_id != first").select("page_id", F.lit(False).alias("is_page"), "digest", "first")
    rows = pages.select("page_id", F.lit(True).alias("is_page"), "url", "payload", "digest").unionByName(notes, allowMissingColumns=True)
    dealt = (rows.select(shard_of("page_id").alias("shard"), "page_id", "is_page", "url", "payload", "digest", "first")
             .repartitionById(len(borders) + 1, F.col("shard")).sortWithinPartitions("shard", "page_id", "is_page", "url", "payload"))
    dealt.mapInArrow(write, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """All records of the files that the manifest below folder lists; payloads: with their (binary) payload."""
    kind = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * payloads
    names = [x.split()[0] for x in kind.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for name in batch.column(0):
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    held, size = [], 0
                    for row in read_records(stream):
                        held.append({k: row[k] for k in names})
                        size += row["payload_bytes"] * payloads + 200
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, types[t]) for n, t in (x.split() for x in kind.split(", "))])
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))), "file").mapInArrow(read, kind)
