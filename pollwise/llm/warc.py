"""Web archives: pages as WARC records, and an index of all captures in global order.

Writing: each page becomes a record with its HTTP answer. Of pages with the same
payload one is kept whole, and the others are short revisit records that refer to
it. Archives are gzipped WARC 1.1 files, written by all tasks at once.

Reading: a task walks each archive from record to record by their stated lengths, so
payloads may hold anything, record separators included. It checks the digests.

Indexing: each archive gives a run of captures, sorted by URL key and time where it
was read. The runs are merged by ranges of that order: the task of a range takes its
part of every run and merges them with a loser tree.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.functions.timestamps import format_stamp
from pollwise.llm.tables import SLICE_BYTES, read, stored
from pollwise.sources.storage import fresh_dir

#: Captures in one sorted run, and in one merged range. Both bound a task's memory.
RUN_CAPTURES = 200_000
#: What the index is ordered by: URL key, time, and what tells repeated captures apart.
ORDER = ("url_key", "captured_at", "page_id", "archive", "offset")

_END = "\r\n\r\n"
_CAPTURES = "archive string, offset bigint, length bigint, record_type string, page_id bigint, refers_to bigint, url string, url_key string, captured_at string, payload_bytes bigint, payload_digest string, intact boolean, run bigint, place bigint"
_ARROW = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}
_URL = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::(\d*))?([^#]*)", re.IGNORECASE)


def _record_id(page_id: Column) -> Column:
    """A page's record id: its number written as a UUID, so that it can be read back; all ones for null."""
    text = F.lpad(F.lower(F.hex(page_id)), 16, "0")
    parts = [text.substr(1, 8), text.substr(9, 4), F.concat(F.lit("8"), text.substr(13, 3)), F.concat(F.lit("8"), text.substr(16, 1), F.lit("00")), F.lit("0" * 12)]
    return F.when(page_id.isNotNull(), F.concat_ws("-", *parts)).otherwise("ffffffff-ffff-ffff-ffff-ffffffffffff")


def _page_id(record_id: str | None) -> int | None:
    """The page number in a record id."""
    digits = (record_id or "").removeprefix("<urn:uuid:").rstrip(">").replace("-", "")
    if not digits or digits == "f" * 32:
        return None
    number = int(digits[:12] + digits[13:16] + digits[17], 16)
    return number - (1 << 64) if number >> 63 else number


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text in base 32, as web archives write it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(digest.substr(1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None, least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as archives into ``folder``, which must be new.

    Pages with equal payloads of at least ``least_bytes`` bytes are one response,
    that of the smallest page_id, and revisits of it. A null html is an empty
    payload. Without ``captured_at``, a timestamp, pages carry the start of 1970.
    Blanks and line breaks in a URL are written in percent form.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), (F.timestamp_seconds(F.lit(0)) if captured_at is None else captured_at).alias("at"))
    payload = F.sha2("html", 256)
    same = pages.where(F.octet_length("html") >= least_bytes).groupBy(payload.alias("payload")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = stored(same.where("n > 1").drop("n"), "repeated-payloads")  # most pages are unique: Spark can often broadcast this
    known = pages.join(repeated, payload == F.col("payload"), "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))

    size = F.octet_length("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(_END))
    url = F.col("url")
    for character, escaped in ((" ", "%20"), ("\t", "%09"), ("\r", "%0D"), ("\n", "%0A")):
        url = F.replace(url, F.lit(character), F.lit(escaped))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), _record_id(F.col("page_id")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.regexp_replace(format_stamp("at"), r"\+00:00$", "Z")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32_sha1(F.col("html"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:uuid:"), _record_id(F.col("first")), F.lit(">"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.when(revisit, 0).otherwise(size)).cast("string")),
    ]
    # A record ends with two line breaks, which the writer puts after each row.
    record = F.concat(F.concat_ws("\r\n", *fields), F.lit(_END), http, F.when(revisit, "").otherwise(F.col("html")))
    known.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(folder)


def url_key(url: str | None) -> str:
    """A URL in sorting form: host names from the top domain down, then the path.

    Scheme, user, default port, a leading www, and the fragment don't count.
    """
    found = _URL.match(url or "")
    if not found:
        return (url or "").lower()
    host, port, rest = found.groups()
    names = host.lower().removeprefix("www.").split(".")
    return ",".join(reversed(names)) + (f":{port}" if port not in (None, "", "80", "443") else "") + ")" + (rest or "/")


def _capture(archive: str, offset: int, head: bytes, block: bytes) -> dict:
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(_END.encode())
    size = int(re.search(rb"(?im)^content-length: *(\d+)", http)[1])
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    digest = b32encode(hashlib.sha1(payload).digest()).decode() if whole else stated
    url = fields.get("WARC-Target-URI")
    return {
        "archive": archive, "offset": offset, "length": len(head) + len(block) + 2 * len(_END), "record_type": fields["WARC-Type"],
        "page_id": _page_id(fields["WARC-Record-ID"]), "refers_to": _page_id(fields.get("WARC-Refers-To")), "url": url, "url_key": url_key(url),
        "captured_at": fields["WARC-Date"], "payload_bytes": len(payload) if whole else size, "payload_digest": digest,
        "intact": digest == stated and (not whole or len(payload) == size), "html": payload.decode("utf-8", "replace") if whole else None,
    }


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The records of archives that arrive in pieces, which were cut at some of their blank lines."""
    end = _END.encode()
    archive, offset, parts, size, head, wanted = None, 0, [], 0, 0, None
    for batch in batches:
        for path, piece in zip(batch["archive"].to_pylist(), batch["value"].to_pylist(), strict=True):
            if path != archive:
                if wanted:
                    raise ValueError(f"{archive} ends within the record at {offset}")
                archive, offset, parts, size = path, 0, [], 0
            parts += [piece, end]
            size += len(piece) + len(end)
            while True:
                if wanted is None:
                    data = b"".join(parts)
                    while data.startswith(end):  # blank lines between records
                        data, offset = data[len(end) :], offset + len(end)
                    parts, size, head = [data], len(data), data.find(end)
                    if head < 0:
                        break
                    wanted = head + 2 * len(end) + int(re.search(rb"(?m)^Content-Length: (\d+)", data[:head])[1])
                if size < wanted:
                    break
                data = b"".join(parts)
                yield _capture(archive, offset, data[:head], data[head + len(end) : wanted - len(end)])
                parts, size, offset, wanted = [data[wanted:]], size - wanted, offset + wanted, None
    if wanted:
        raise ValueError(f"{archive} ends within the record at {offset}")


def _batch(rows: list[dict], ddl: str) -> pa.RecordBatch:
    fields = (field.split(" ") for field in ddl.split(", "))
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(name, _ARROW[kind]) for name, kind in fields]))


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    # Gzipped files aren't split, so a task meets the pieces of an archive in order.
    text = spark.read.option("lineSep", _END).text(folder)
    return text.select(F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("value"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives with their payloads: archive, offset, record_type, page_id, refers_to, url, captured_at, html."""
    ddl = "archive string, offset bigint, record_type string, page_id bigint, refers_to bigint, url string, captured_at string, html string"

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for record in _records(batches):
            rows.append(record)
            size += record["length"]
            if size > SLICE_BYTES:
                yield _batch(rows, ddl)
                rows, size = [], 0
        yield _batch(rows, ddl)

    return _pieces(spark, folder).mapInArrow(pages, ddl)


def _order(row: dict) -> tuple:
    """A capture's place in the index; nulls come first."""
    return tuple((row[c] is not None, row[c] if row[c] is not None else 0) for c in ORDER)


def sorted_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archives in sorted runs: ``run`` is where one starts in its archive, ``place`` counts within it."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run() -> pa.RecordBatch:
            start = gathered[0]["offset"]
            gathered.sort(key=_order)
            return _batch([row | {"run": start, "place": place} for place, row in enumerate(gathered)], _CAPTURES)

        gathered = []
        for record in _records(batches):
            if gathered and (record["archive"] != gathered[0]["archive"] or len(gathered) == RUN_CAPTURES):
                yield run()
                gathered = []
            del record["html"]
            gathered.append(record)
        if gathered:
            yield run()

    return _pieces(spark, folder).mapInArrow(runs, _CAPTURES)


def merged(runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """Merge sorted ``runs`` with a loser tree: (run, place) of each item, smallest first; ties go to the first run.

    Each inner node keeps the loser of the match below it, so that replacing the
    winner takes one comparison per level.
    """
    k = len(runs)
    places = [0] * k

    def beats(a: int, b: int) -> bool:
        """Whether the head of run a comes before that of run b; an empty run never does."""
        if a < 0 or b < 0:  # a place not yet taken by any run wins, so that it moves up and out
            return a < 0
        done_a, done_b = places[a] >= len(runs[a]), places[b] >= len(runs[b])
        if done_a or done_b:
            return done_b and (not done_a or a < b)
        head_a, head_b = runs[a][places[a]], runs[b][places[b]]
        return head_a < head_b or (head_a == head_b and a < b)

    losers = [-1] * max(k, 1)

    def replay(run: int) -> None:
        """Let ``run`` play its way up; losers[0] is the winner of all."""
        node = (run + k) // 2
        while node > 0:
            if beats(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        losers[0] = run

    for run in range(k):
        replay(run)
    for _ in range(sum(map(len, runs))):
        winner = losers[0]
        yield winner, places[winner]
        places[winner] += 1
        replay(winner)


def _merged_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge what the runs have in one range; rows come run by run."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = [_order(row) for row in table.select(ORDER).to_pylist()]
    names = list(zip(table["archive"].to_pylist(), table["run"].to_pylist(), strict=True))
    starts = [i for i, name in enumerate(names) if i == 0 or name != names[i - 1]]
    runs = [keys[start:end] for start, end in zip(starts, [*starts[1:], len(keys)], strict=True)]
    yield from table.take(pa.array([starts[run] + place for run, place in merged(runs)], pa.int64())).to_batches(10_000)


def capture_histories(runs: DataFrame) -> DataFrame:
    """All captures ordered by URL key and time, over partitions and within them."""
    runs = stored(runs, "capture-runs")
    ranges = 1 + runs.count() // RUN_CAPTURES
    dealt = runs.repartitionByRange(ranges, *ORDER).sortWithinPartitions("archive", "run", "place")
    return dealt.mapInArrow(_merged_range, _CAPTURES).drop("run", "place")


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and read the archives' merged index: page_id, payload_bytes, payload_digest, record_type, refers_to and more."""
    folder = fresh_dir(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), folder)
    index = capture_histories(sorted_runs(spark, folder))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *[c for c in index.columns if c not in first])
