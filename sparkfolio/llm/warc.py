"""Web archives in the WARC format, written with an index and read through it.

Every record is a gzip member of its own, so it can be read alone.  Writing
returns the index: file, offset, length, URL and payload digest of each record.
Reading takes any selection of index rows, sorts them by place and joins
neighbouring byte ranges into one read.  Archives are reached through Arrow's
file systems, so the folder may be local, HDFS, S3, GCS or ABFS.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import materialize, run_id, work_dir
from sparkfolio.sources.tables import read_table

_RECORD_ID = "urn:x-page:"
#: Ranges closer than the first are read at once, up to the second in all.
_GAP_BYTES, _READ_BYTES = 1 << 16, 1 << 23


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC files give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    name = f"{_RECORD_ID}{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{_RECORD_ID}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record that ``make_record`` made; the payload is checked
    against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if whole and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(f"Damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        value = fields.get(name, "").strip("<>")
        return int(value.removeprefix(_RECORD_ID)) if value.startswith(_RECORD_ID) else None

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload": payload if whole else None}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page into archives in ``folder`` and return the index:
    ``page_id``, ``url``, ``payload_digest``, ``file``, ``offset`` and ``length``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the smallest id is a response and the others revisit it.  Null html
    is an empty payload, a null URL is left out, and pages with a null id are
    always responses.  Rows that repeat an id are written each.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(html_col, F.lit("")).alias("html"))
    keys = pages.where("page_id IS NOT NULL").select(
        "page_id", F.sha1(F.encode("html", "utf-8")).alias("digest"), F.octet_length("html").alias("size")).where(
        F.col("size") >= least_revisit_bytes)
    firsts = materialize(keys.groupBy("digest", "size").agg(F.min("page_id").alias("refers_to"),
                                                            F.max("page_id").alias("last"))
                         .where("refers_to < last").drop("last"))
    revisits = keys.join(firsts, ["digest", "size"]).where("page_id > refers_to").select(
        "page_id", "refers_to").distinct()
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Named for the attempt: one that fails leaves a file no index row names.
        name = f"pages-{TaskContext.get().partitionId():06}-{TaskContext.get().taskAttemptId()}.warc.gz"
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        offset = 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for frame in frames:
                rows = []
                for page_id, url, html, refers_to in frame.itertuples(index=False, name=None):
                    payload = html.encode("utf-8", "surrogatepass")
                    ids = [None if pd.isna(value) else int(value) for value in (page_id, refers_to)]
                    squeeze = zlib.compressobj(3, wbits=31)
                    member = squeeze.compress(make_record(ids[0], url, payload, ids[1], date)) + squeeze.flush()
                    out.write(member)
                    rows.append((ids[0], url, payload_digest(payload), f"{folder}/{name}", offset, len(member)))
                    offset += len(member)
                yield pd.DataFrame(rows, columns=["page_id", "url", "payload_digest", "file", "offset", "length"]
                                   ).astype({"page_id": "Int64"})

    return materialize(pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
                       .mapInPandas(write, "page_id long, url string, payload_digest string, file string, "
                                           "offset long, length long"))


def read_archives(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that rows of an index name: ``page_id``, ``url``,
    ``payload_bytes``, ``payload_digest``, ``record_type`` (response or revisit),
    ``refers_to`` and, unless left out, ``payload`` (null for revisits)."""
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long" + ", payload binary" * payloads)
    names = [part.split()[0] for part in schema.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, ranges in frame.groupby("file", sort=False):
                system, path = fs.FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    for first, members in _joined_reads(ranges["offset"].tolist(), ranges["length"].tolist()):
                        data = source.read_at(members[-1][1] - first, first)
                        records = [parse_record(zlib.decompress(data[start - first:stop - first], wbits=31))
                                   for start, stop in members]
                        yield pd.DataFrame(records, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    places = index.select("file", "offset", "length")
    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInPandas(read, schema)


def _joined_reads(offsets: list[int], lengths: list[int]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Sorted byte ranges in groups to read at once, each with its first byte."""
    members: list[tuple[int, int]] = []
    for offset, length in zip(offsets, lengths, strict=True):
        if members and (offset - members[-1][1] > _GAP_BYTES or offset + length - members[0][0] > _READ_BYTES):
            yield members[0][0], members
            members = []
        members.append((offset, offset + length))
    if members:
        yield members[0][0], members


def run_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, read every record back and describe it."""
    index = write_archives(read_table(spark, folder, "pages"), work_dir(spark, "archives", run_id()))
    return read_archives(index, payloads=False).drop("url")
