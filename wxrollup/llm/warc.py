"""WARC archives: one gzip member for each record and an index of where each begins.

Archives that were compressed as a whole can only be read from the start.
``normalise`` inflates each such file once, as a stream, and rewrites every
record as a gzip member of its own beside an index file, so that a reader can
fetch any record with one seek.

Spark writes the whole-file archives itself (its text sink, gzip-compressed).
The rewriting and reading tasks open files with pyarrow, so the session's
shared folder must be on a file system that pyarrow reaches: mounted or
local, HDFS or an object store.
"""

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup.llm import tables
from wxrollup.sources.scratch import run_dir

#: Payloads shorter than this are always stored, never replaced by a reference.
MIN_REVISIT_BYTES = 100

#: Pages carry no fetch time; the format asks for one.
CAPTURED_AT = "1970-01-01T00:00:00Z"

RECORDS_PER_ARCHIVE = 10_000
READ_BYTES = 1 << 20
MAX_TASKS = 10_000

_ARCHIVES = "archive string, index string, records bigint, bytes bigint"
_RECORDS = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, "
            "record_type string, refers_to bigint, payload string")


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Adds payload_bytes, payload_digest, record_type and refers_to to page_id, url and html.

    Among pages with equal payloads of at least MIN_REVISIT_BYTES, the one
    with the smallest page_id is stored and the others refer to it. A null
    html is an empty payload. Rows that share the smallest page_id are all
    stored; rows without a page_id refer to the smallest one there is.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"),
                        F.sha2(html, 256).alias("payload_digest"))
    first = (rows.filter(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
             .select(F.col("payload_digest").alias("key"), "first_id"))
    # Short payloads get keys that match nothing, so they spread over all tasks.
    key = F.when(F.col("payload_bytes") >= MIN_REVISIT_BYTES, F.col("payload_digest")).otherwise(
        F.coalesce(F.col("page_id"), F.xxhash64("url")).cast("string"))
    refers = F.when(F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return (rows.withColumn("key", key).join(first, "key", "left").withColumn("refers_to", refers)
            .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
            .drop("key", "first_id"))


def _record(pages: DataFrame) -> Column:
    """The text of a page's record, without the two line ends that close it."""
    crlf = "\r\n"
    col, lit = F.col, F.lit
    page_urn = lambda c: F.concat(lit("<urn:page:"), F.coalesce(c.cast("string"), lit("none")), lit(">"))
    http = F.concat(lit(f"HTTP/1.1 200 OK{crlf}Content-Type: text/html; charset=utf-8{crlf}Content-Length: "),
                    col("payload_bytes").cast("string"), lit(crlf * 2))
    block = F.concat(http, F.when(col("record_type") == "response", col("html")).otherwise(""))
    url = F.regexp_replace(col("url"), r"\s", "%20")
    return F.concat(
        lit(f"WARC/1.1{crlf}WARC-Type: "), col("record_type"), lit(f"{crlf}WARC-Record-ID: "), page_urn(col("page_id")),
        lit(f"{crlf}WARC-Date: {CAPTURED_AT}{crlf}WARC-Payload-Digest: sha256:"), col("payload_digest"),
        F.coalesce(F.concat(lit(f"{crlf}WARC-Target-URI: "), url), lit("")),
        F.when(col("refers_to").isNotNull(), F.concat(lit(f"{crlf}WARC-Refers-To: "), page_urn(col("refers_to")))).otherwise(""),
        lit(f"{crlf}Content-Type: application/http;msgtype=response{crlf}Content-Length: "),
        F.octet_length(block).cast("string"), lit(crlf * 2), block)


def write_whole(pages: DataFrame, folder: str, records_per_archive: int = RECORDS_PER_ARCHIVE) -> None:
    """Writes a record for each page to gzip files in ``folder``, each compressed as a whole."""
    marked = mark_revisits(pages)
    (marked.select(_record(marked).alias("value")).write.option("compression", "gzip").option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", records_per_archive).text(folder))


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def inflated_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an archive, whatever its gzip members hold; keeps one record in memory.

    Raises ValueError where the stream ends inside a record.
    """
    inflate, text, need = zlib.decompressobj(31), bytearray(), 0
    for chunk in chunks:
        while chunk:
            text += inflate.decompress(chunk)
            chunk = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
            while len(text) >= max(need, 1):
                end = text.find(b"\r\n\r\n") if not need else 0
                if end < 0:
                    break
                if not need:
                    length = re.search(rb"\r\nContent-Length: *(\d+)", text[:end + 2], re.IGNORECASE)
                    if not length:
                        raise ValueError("a WARC record has no Content-Length")
                    need = end + 4 + int(length[1]) + 4
                    continue
                yield bytes(text[:need])
                del text[:need]
                need = 0
    if text:
        raise ValueError("a WARC archive ends inside a record")


def _chunks(stream) -> Iterator[bytes]:
    while data := stream.read(READ_BYTES):
        yield data


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrites every archive in ``source`` record by record into ``target``.

    Returns archive, index, records and bytes for each file. An index has a
    line for each record: its offset and length in the archive. A task that
    runs again writes new files; only those in the result count.
    """
    def rewrite(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = _open(path)
                out_store, out = _open(f"{target}/{uuid.uuid4().hex}.warc.gz")
                out_store.create_dir(out.rpartition("/")[0], recursive=True)
                lines, offset = [], 0
                with store.open_input_stream(name, compression=None) as read, out_store.open_output_stream(out, compression=None) as write:
                    for record in inflated_records(_chunks(read)):
                        squeeze = zlib.compressobj(wbits=31)
                        member = squeeze.compress(record) + squeeze.flush()
                        write.write(member)
                        lines.append(f"{offset} {len(member)}\n")
                        offset += len(member)
                with out_store.open_output_stream(f"{out}.idx", compression=None) as write:
                    write.write("".join(lines).encode())
                yield pa.RecordBatch.from_pydict({"archive": [out], "index": [f"{out}.idx"], "records": [len(lines)], "bytes": [offset]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    located = tables.stored(files.mapInArrow(rewrite, _ARCHIVES), "warc-archives")
    scheme = re.match(r"(\w[\w+.-]+://[^/]*)?", target)[0]
    return located.withColumns({c: F.concat(F.lit(scheme), c) for c in ("archive", "index")}) if scheme else located


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    urn = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    return {"page_id": urn("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "record_type": fields["WARC-Type"], "refers_to": urn("WARC-Refers-To"),
            "payload": payload.decode("utf-8", "replace") if fields["WARC-Type"] == "response" else None}


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of normalised archives, each fetched by its index entry.

    page_id, url, payload_bytes, payload_digest, record_type, refers_to and
    payload (null for a revisit).
    """
    schema = pa.schema([(n, {"string": pa.string(), "bigint": pa.int64()}[t]) for n, t in (f.split() for f in _RECORDS.split(", "))])

    def read(batches):
        for batch in batches:
            for archive, index in zip(*(batch.column(c).to_pylist() for c in ("archive", "index")), strict=True):
                (store, name), (_, places) = _open(archive), _open(index)
                with store.open_input_stream(places, compression=None) as f:
                    entries = [tuple(map(int, line.split())) for line in f.read().decode().splitlines()]
                rows, size = [], 0
                with store.open_input_file(name) as f:
                    for offset, length in entries:
                        f.seek(offset)
                        rows.append(_parse(zlib.decompress(f.read(length), 31)))
                        size += rows[-1]["payload_bytes"]
                        if size > 8 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartition(min(MAX_TASKS, max(1, archives.count()))).mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, normalises the archives and reads them back.

    Returns page_id, payload_bytes, payload_digest, record_type (response or
    revisit) and refers_to, as found in the normalised archives.
    """
    folder = run_dir(spark, "warc")
    write_whole(tables.read(spark, data_dir, "pages"), f"{folder}/whole")
    archives = normalise(spark, f"{folder}/whole", f"{folder}/records")
    return read_archives(archives).drop("payload", "url")
