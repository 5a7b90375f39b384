"""Web archives (WARC 1.1) that store each payload once.

Records that repeat a payload become revisits: a header that names the record which has the
payload.  Which one that is comes from the headers alone.  They are shuffled by a digest of the
payload, and each record is joined to the response it revisits.  Then the pages are written in
archives of bounded size by Spark's text writer, whose line end is the blank line that closes a
record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.frames import settled
from tidepool.workspace import read_table, run_dir

#: Bytes of payload in an archive, about; a reader holds a whole archive.
ARCHIVE = 24 << 20
#: Payloads that more than one of so many records have are joined by broadcast: fewer than so many exist.
FREQUENT = 10_000
CRLF, BLANK = "\r\n", "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: each five hexadecimal digits make four letters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(headers: DataFrame) -> DataFrame:
    """``record`` and ``refers_to`` (a page) of each record whose payload a later page has too.

    ``headers`` holds ``record``, ``page_id`` and ``content``, a digest of the payload.  Groups are counted
    before they meet their records, and the few that have many records don't move them.
    """
    groups = settled(headers.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("records"))
                     .where("records > 1 and refers_to is not null"))
    many = headers.count() // FREQUENT
    often = groups.where(F.col("records") > many).select("content", "refers_to")
    seldom = groups.where(F.col("records") <= many).select("content", "refers_to")
    met = headers.join(F.broadcast(often), "content", "left")
    rest = met.where("refers_to is null").drop("refers_to").join(seldom, "content")
    return (met.where("refers_to is not null").unionByName(rest).where("not page_id <=> refers_to")
            .select("record", "refers_to").distinct())


def _record_id(page_id: Column, content: Column) -> Column:
    """A name-based URI, the same in each run."""
    name = F.md5(F.concat_ws(":", page_id.cast("string"), content).cast("binary"))
    parts = [F.substring(name, start, size) for start, size in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), parts[0], F.lit("-"), parts[1], F.lit("-8"), parts[2], F.lit("-8"), parts[3], F.lit("-"), parts[4], F.lit(">"))


def write_archives(pages: DataFrame, folder: str, least: int = 0, archive_bytes: int = ARCHIVE, compression: str = "gzip") -> None:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into a new folder.

    The payload is the html in UTF-8, nothing for null.  Of records with equal payloads of at
    least ``least`` bytes, that with the largest page id holds the payload and the others
    revisit it.  A row without an id revisits too, if any row of its payload has an id.  Rows that
    repeat both id and payload of a response are responses like it.  Line ends in a url become
    spaces.  Other columns are ignored.  An archive is compressed as a whole; tools that jump to
    single records need ``compression="none"``.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    read = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload")).withColumn("content", F.sha2("payload", 256))
    read = read.withColumn("record", _record_id(F.col("page_id"), F.col("content")))
    headers = settled(read.select("record", "page_id", "content", F.octet_length("payload").cast("long").alias("size")))
    rows, size = headers.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    together = max(1, rows * archive_bytes // (size + 1))
    met = read.join(revisits(headers.where(F.col("size") >= least)), "record", "left")

    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(BLANK))

    def line(name: str, value: Column) -> Column:
        """A header line, nothing for null."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))

    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"), line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.col("record")), line("WARC-Date", date),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("payload")))),
        line("WARC-Profile", F.when(again, F.lit(PROFILE))), line("WARC-Refers-To", F.when(again, _record_id(F.col("refers_to"), F.col("content")))),
        line("Page-Id", F.col("page_id").cast("string")), line("Refers-To-Page-Id", F.col("refers_to").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(again, 0).otherwise(F.octet_length("payload"))).cast("string")))
    body = F.when(again, F.lit("")).otherwise(F.col("payload").cast("string"))
    (met.select(F.concat(header, F.lit(CRLF), http, body).alias("value"))
     .write.option("maxRecordsPerFile", min(together, 1 << 30)).option("compression", compression).text(folder, lineSep=BLANK))


def _fields(head: bytes) -> dict[str, str]:
    """The header lines after the first; the names have no case."""
    lines = (row.partition(":") for row in head.decode("utf-8", "surrogateescape").split(CRLF)[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def records(whole: bytes) -> Iterator[tuple]:
    """The records of an archive; checks each stored payload against its digest."""
    whole = gzip.decompress(whole) if whole.startswith(b"\x1f\x8b") else whole
    at, gap = 0, BLANK.encode()
    while at < len(whole):
        start = whole.index(gap, at) + len(gap)
        fields = _fields(whole[at:start - len(gap)])
        at = start + int(fields["content-length"])
        inner = whole.index(gap, start) + len(gap)
        size, digest = int(_fields(whole[start:inner - len(gap)])["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
        payload = None
        if fields["warc-type"] == "response":
            payload = whole[inner:at]
            if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged payload of {fields['warc-record-id']}")
        page, refers = (int(fields[name]) if name in fields else None for name in ("page-id", "refers-to-page-id"))
        yield page, fields.get("warc-target-uri"), fields["warc-type"], digest, size, refers, payload
        at += len(gap)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ids, url, type, digest and size of the full payload, and the payload if it is here."""
    names = [field.split()[0] for field in RECORD.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                found = list(records(archive.as_py()))
                columns = zip(*found, strict=True) if found else [[]] * len(types)
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD)


def with_payloads(archived: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the full ``payload`` of every record; revisits get that of their response."""
    stored = archived.where("record_type = 'response'")
    again = archived.where("record_type = 'revisit'").select("page_id", "url", "refers_to", "payload_digest")
    source = stored.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload").dropDuplicates(["refers_to", "payload_digest"])
    return stored.select("page_id", "url", "payload").union(again.join(source, ["refers_to", "payload_digest"]).select("page_id", "url", "payload"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each web page is stored once its archives are written and read back."""
    folder = f"{run_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
