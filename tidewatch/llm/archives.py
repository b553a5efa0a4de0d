"""WARC archives: writing captures, reading them back, and one index of all capture histories.

Each archive gives a run of index entries sorted by URL key and time. The runs
are merged by a loser tree, a range of keys in each task, so that the captures
of a URL follow each other in time across all archives.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.storage import shared_path

#: Smaller payloads are always written in full.
MIN_REVISIT_BYTES = 1000
#: Records in one archive file at most.
ARCHIVE_RECORDS = 2000
#: Time of captures that have none.
NO_TIME = "1970-01-01T00:00:00Z"
_END = "\r\n\r\n"
_RECORD = "page_id bigint, url string, captured_at string, archive string, offset bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
_PAYLOAD_BATCH = 32 << 20


def with_revisits(pages: DataFrame) -> DataFrame:
    """Captures with ``digest`` and ``refers_to``, the capture that holds the same payload (null: this one does).

    Of equal payloads of at least MIN_REVISIT_BYTES, the one with the largest
    ``page_id`` is the response, and the others revisit it.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    captures = pages.withColumn("html", html).withColumn("digest", F.sha1("html")).withColumn("bytes", F.octet_length("html"))
    large = captures.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("response"))
    found = captures.join(large.where("n > 1").select("digest", "response"), "digest", "left")
    return found.withColumn("refers_to", F.when(F.coalesce("page_id", F.lit(-1)) != F.col("response"), F.col("response"))).drop("response")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a WARC record for each row of ``page_id``, ``url``, ``html`` and, if there, ``captured_at`` (ISO text).

    The files are compressed with gzip. Null html is an empty payload, and
    white space and control characters in URLs are written as ``%20``. A
    revisit has the HTTP headers of its response, but no payload.
    """
    captures = with_revisits(pages if "captured_at" in pages.columns else pages.withColumn("captured_at", F.lit(NO_TIME)))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"), line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    headers = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Target-URI", url),
        line("WARC-Date", F.coalesce("captured_at", F.lit(NO_TIME))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), line("WARC-Refers-To", record_id(F.col("refers_to"))))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # Two empty lines end a record, so the text writer can put them between rows.
    captures.select(F.concat(headers, block)).write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def parse_records(archive: str, data: bytes) -> Iterator[dict]:
    """The records of an unpacked archive, found by their stated lengths."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = _fields(data[at : body - 4])
        end = body + int(fields["Content-Length"])
        payload = data.index(b"\r\n\r\n", body, end) + 4
        http = _fields(data[body : payload - 4])
        revisit = fields["WARC-Type"] == "revisit"
        yield {
            "page_id": _page(fields["WARC-Record-ID"]),
            "url": fields["WARC-Target-URI"],
            "captured_at": fields["WARC-Date"],
            "archive": archive,
            "offset": at,
            "record_type": fields["WARC-Type"],
            "refers_to": _page(fields.get("WARC-Refers-To")),
            "payload_bytes": int(http["Content-Length"]) if revisit else end - payload,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(data[payload:end]).hexdigest(),
            "payload": None if revisit else data[payload:end],
        }
        at = end + len(_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for every record of the archives: its fields, its place, and its payload (null for revisits)."""
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _RECORD.split(","))])

    def read(batches):
        for batch in batches:
            for archive, packed in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, size = [], 0
                for record in parse_records(archive, zlib.decompress(packed.as_py(), wbits=31)):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > _PAYLOAD_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content").mapInArrow(read, _RECORD)


class LoserTree:
    """Merges sorted runs: every inner node keeps the loser of its match, and the winner goes on.

    After the winner is taken, only the matches on its way to the root are
    played again.
    """

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs, self.size = runs, len(runs)
        self.heads = [next(run, None) for run in runs]
        self.losers = [0] * self.size
        winners = [0] * self.size + list(range(self.size))
        for node in range(self.size - 1, 0, -1):
            left, right = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (left, right) if self._wins(left, right) else (right, left)
        self.winner = winners[1] if self.size > 1 else 0

    def _wins(self, a: int, b: int) -> bool:
        """An ended run loses to all others."""
        return self.heads[a] is not None and (self.heads[b] is None or self.heads[a] <= self.heads[b])

    def __iter__(self):
        while self.size and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            node = (run + self.size) // 2
            while node:
                if self._wins(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def merge_indexes(records: DataFrame) -> DataFrame:
    """All records without payload, ordered by ``url_key``, time and place.

    ``url_key`` has the host's parts from the last to the first and then the
    path, so that a site's pages stand together. Ranges of keys are merged
    side by side; a key with very many captures can span several ranges.
    """
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract("url", r"://[^/?#]*([^#]*)", 1))
    entries = records.drop("payload").withColumn("url_key", key)
    order = ["url_key", "captured_at", "archive", "offset"]
    runs = entries.repartitionByRange(*order).sortWithinPartitions("archive", "url_key", "captured_at", "offset")

    def merge(batches):
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        columns = [table.column(c).to_pylist() for c in order]
        archives = columns[2]
        starts = [i for i in range(len(archives)) if not i or archives[i] != archives[i - 1]] + [len(archives)]
        run = lambda a, b: ((*(c[i] for c in columns), i) for i in range(a, b))
        merged = LoserTree([run(a, b) for a, b in zip(starts, starts[1:], strict=False)])
        yield from table.take(pa.array([entry[-1] for entry in merged], pa.int64())).to_batches()

    return runs.mapInArrow(merge, runs.schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to new archives on shared storage, and return the merged index of what was read back."""
    path = shared_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    return merge_indexes(read_archives(pages.sparkSession, path))
