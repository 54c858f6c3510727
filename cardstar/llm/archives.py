"""Legacy ARC archives turned into WARC.

An ARC file is a version block followed by records: one header line whose fields depend on the
version, then as many bytes as its last field declares. The conversion gives every record what a
WARC record needs besides: an identifier, a date in the newer form, a type and digests. Of
records with equal payloads one keeps the payload; the others refer to it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.llm.tables import stored
from cardstar.session import fresh_folder

# Fields of a record's header line, by the version that the file's first line states.
ARC_FIELDS = {
    1: ["url", "ip", "date", "mime", "length"],
    2: ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"],
}
ARC_RECORDS = ("file string, position long, url string, ip string, date string, mime string, http binary, payload binary, "
               "problem string")
# A header line starts with a URL and ends with a length.
HEADER_LINE = re.compile(rb"^[A-Za-z][A-Za-z0-9+.-]*:[^\n]* [0-9]+\r?$", re.M)
URL_FIRST = re.compile(rb"[A-Za-z][A-Za-z0-9+.-]*:[^\s]+[ \r\n]")
BLANK = re.compile(rb"[\r\n]*")
HTTP_END = re.compile(rb"\r?\n\r?\n")  # old servers and crawlers sent bare line feeds
ROW_BYTES = 4 << 20
FILE_ROWS = 8  # so a file holds about 32 MB, or one larger record


def unpacked(content: bytes) -> bytes:
    """The content of a file that may be gzipped, in one or more members; as much as there is of one that is cut off."""
    if content[:2] != b"\x1f\x8b":
        return content
    out = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        try:
            out.append(member.decompress(content))
        except zlib.error:  # damaged from here on
            break
        content = member.unused_data
    return b"".join(out)


def parted_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the empty line after them, and the payload. Other blocks are payload only."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = HTTP_END.search(block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


def arc_records(content: bytes) -> Iterator[dict]:
    """Records of one ARC file, gzipped or not. Lengths are in bytes.

    Where a header line or its length is wrong, a record with a ``problem`` and no payload stands for what can't be
    read, and the next header line goes on.
    """
    content = unpacked(content)
    at, version = BLANK.match(content).end(), 1
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        # Old crawlers left spaces in URLs, so fields are counted from the end.
        values = content[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        first = values[0].startswith("filedesc://")
        fields = ARC_FIELDS[version]
        length = int(values[-1]) if re.fullmatch("[0-9]{1,18}", values[-1]) else -1
        after = BLANK.match(content, end + 1 + length).end() if length >= 0 else 0
        problem = None
        if length < 0 or not first and len(values) < len(fields):
            problem = "no header line"
        elif end + 1 + length > len(content):
            problem = "cut off"
        elif after < len(content) and not URL_FIRST.match(content, after):
            problem = "wrong length"
        block = content[end + 1:end + 1 + length] if not problem else b""
        if first and not problem:
            stated = block.split(b" ", 1)[0]
            version = int(stated) if stated in (b"1", b"2") else version  # others are read like the version before
        else:
            head = max(len(values) - len(fields) + 1, 1)
            record = dict.fromkeys(fields, "") | dict(zip(fields, [" ".join(values[:head]), *values[head:]]))
            http, payload = parted_http(block)
            yield {"position": at, "url": record["url"], "ip": record["ip"], "date": record["date"],
                   "mime": record["mime"], "http": http, "payload": payload, "problem": problem}
        if problem:
            found = HEADER_LINE.search(content, end + 1)
            after = found.start() if found else len(content)
        at = after


def read_arc(files: DataFrame) -> DataFrame:
    """Records of ARC files. files: ``path`` and ``content``, as Spark's binaryFile source reads them.

    Damaged ones have a ``problem`` ("no header line", "cut off" or "wrong length") and no payload.
    """
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [x.split()[0] for x in ARC_RECORDS.split(", ")]
        for frame in frames:
            held, size = [], 0  # many small files make one frame, a large one makes several
            for path, content in zip(frame["path"], frame["content"]):
                for record in arc_records(content):
                    held.append({"file": path} | record)
                    size += len(record["payload"])
                    if size >= ROW_BYTES:
                        yield pd.DataFrame(held, columns=columns)
                        held, size = [], 0
            if held:
                yield pd.DataFrame(held, columns=columns)

    return files.select("path", "content").mapInPandas(parse, ARC_RECORDS)


def record_id(file: str, position: int) -> str:
    """The same identifier whenever the same record is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{position}')}>"


def warc_date(date: str) -> str:
    """2001-02-03T04:05:06Z for 20010203040506; missing parts read as their first value."""
    digits = re.sub(r"\D", "", date)[:14]
    digits += "19700101000000"[len(digits):]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"


def sha1(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(row: dict) -> bytes:
    """One WARC record without the blank lines that end it. A revisit keeps the HTTP headers only."""
    revisit = row["first_file"] is not None
    block = row["http"] if revisit else row["http"] + row["payload"]
    head = {
        "WARC-Type": "revisit" if revisit else "response" if row["http"] else "resource",
        "WARC-Record-ID": record_id(row["file"], row["position"]), "WARC-Date": warc_date(row["date"]),
        "WARC-Target-URI": row["url"], "WARC-IP-Address": row["ip"],
        "Content-Type": "application/http; msgtype=response" if row["http"] else row["mime"],
        "WARC-Payload-Digest": f"sha1:{sha1(row['payload'])}", "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "X-Payload-Length": len(row["payload"])}
    if revisit:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": record_id(row["first_file"], row["first_position"]),
                 "WARC-Refers-To-Target-URI": row["first_url"], "WARC-Refers-To-Date": warc_date(row["first_date"])}
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block


def write_warc(records: DataFrame, preferred: Column) -> str:
    """Convert ARC records to gzipped WARC files; returns their folder.

    Of records with equal payloads the one with the largest ``preferred``, an expression over
    the records, keeps the payload, and the others become revisits of it. Empty payloads are
    equal too. Among equals the last file and position win. Records with a ``problem`` are left out.
    """
    records = records.where("problem IS NULL")
    digest = F.sha1("payload").alias("digest")
    rank = F.struct(preferred.alias("rank"), "file", "position", "url", "date")
    # Stored first: Spark can then split the rows of a payload that occurs very often.
    kept = stored(records.select(digest, rank.alias("of")).groupBy("digest").agg(F.max("of").alias("kept"),
                                                                                   F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > 1).drop("n"), "kept-payloads")
    revisit = (F.col("kept").isNotNull()
               & ~((F.col("kept.file") == F.col("file")) & (F.col("kept.position") == F.col("position"))))
    typed = (records.withColumn("digest", digest).join(kept, "digest", "left").drop("digest")
             .select("*", *[F.when(revisit, F.col(f"kept.{x}")).alias(f"first_{x}")
                            for x in ("file", "position", "url", "date")]).drop("kept"))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            frame["first_position"] = frame["first_position"].astype("Int64")
            for row in frame.to_dict("records"):
                held.append(warc_record(row))
                size += len(held[-1])
                if size >= ROW_BYTES:
                    yield pd.DataFrame({"records": [b"\r\n\r\n".join(held)]})
                    held, size = [], 0
        if held:
            yield pd.DataFrame({"records": [b"\r\n\r\n".join(held)]})

    folder = fresh_folder(records.sparkSession, "warc")
    # The text writer puts out the bytes as they are, and the separator ends a WARC record.
    (typed.mapInPandas(pack, "records binary").select(F.col("records").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_ROWS)
     .text(folder))
    return folder


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of one WARC file, gzipped or not."""
    content = unpacked(content)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        head = dict(x.split(": ", 1) for x in content[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(head["Content-Length"])
        yield head, content[end + 4:at]


def read_warc(files: DataFrame) -> DataFrame:
    """One row per record: url, record_type, payload_bytes, payload_digest (base32 SHA-1) and refers_to_url.

    The payload of a record that holds one is measured anew; a digest that differs from the
    header's is an error. How long a revisited payload is only archives of this module say; elsewhere it is null.
    """
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                rows = []
                for head, block in warc_records(content):
                    if "WARC-Target-URI" not in head:  # a description of the file itself
                        continue
                    length, digest = head.get("X-Payload-Length"), head.get("WARC-Payload-Digest", "").removeprefix("sha1:")
                    if head["WARC-Type"] != "revisit":
                        payload = parted_http(block)[1] if head["WARC-Type"] == "response" else block
                        length, stated, digest = len(payload), digest, sha1(payload)
                        if stated and stated != digest:
                            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
                    rows.append((head["WARC-Target-URI"], head["WARC-Type"], None if length is None else int(length), digest,
                                 head.get("WARC-Refers-To-Target-URI")))
                found = pd.DataFrame(rows, columns=["url", "record_type", "payload_bytes", "payload_digest", "refers_to_url"])
                yield found.astype({"payload_bytes": "Int64"})

    return files.select("content").mapInPandas(
        parse, "url string, record_type string, payload_bytes long, payload_digest string, refers_to_url string")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files of a folder for ``read_arc`` and ``read_warc``."""
    return spark.read.format("binaryFile").load(folder)
