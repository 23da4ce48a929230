"""Derived WARC records: links, source headers and plain text of archived responses.

Each response gives two records that refer to it: ``metadata`` with its HTTP headers, digest, title and outgoing
links, and ``conversion`` with its plain text. Ids are made from the response's id, so a repeated run gives the
same records, and the metadata names its conversion.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 20_000
_READ = 1 << 16  # compressed bytes looked at together
SCHEMA = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, content_type string, "
          "block_digest string, content_length long, block string")

#: An svg tag that ends in /> is an empty element; the others hide what follows even then.
_HIDDEN = re.compile(r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^<>"']|"[^"]*+"|'[^']*+')*+(?<=/)>|"""
                     r"<(script|style|noscript|template|title|svg)\b[^>]*+>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TITLE = re.compile(r"<title\b[^>]*+>(.*?)</title\s*>", re.S | re.I)
_TAG = re.compile(r"""</?([a-zA-Z][\w:-]*+)(?:[^<>"']|"[^"]*+"|'[^']*+')*+>|<[!?/a-zA-Z][^>]*+>""")
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*+)"|'([^']*+)'|([^\s>"']++))""", re.I)
#: Elements that do not break a line.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())


def plain_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block, white space collapsed."""
    text = _TAG.sub(lambda m: "" if (m[1] or "").lower() in _INLINE else "\n", _HIDDEN.sub("", page))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _one_line(value: str | None) -> str:
    return " ".join((value or "").split())


def _derive(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for source in frame.itertuples(index=False):
            page = source.payload or ""
            uri, date = _one_line(source.target_uri), _one_line(source.warc_date)
            name = source.record_id or f"{uri} {date}"
            ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {kind}')}>" for kind in ("metadata", "conversion")}
            title = _TITLE.search(page)
            fields = [("conversion", ids["conversion"]), ("source-payload-digest", source.payload_digest or _digest(page.encode())),
                      *(("source-header", _one_line(h)) for h in (source.http_headers or "").splitlines() if h.strip()),
                      *([("title", _one_line(html.unescape(title[1])))] if title else []),
                      *(("outlink", _one_line(html.unescape(next(filter(None, m), "")))) for m in _LINK.findall(page))]
            blocks = {"metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields)),
                      "conversion": ("text/plain; charset=utf-8", plain_text(page))}
            for kind, (content_type, block) in blocks.items():
                data = block.encode("utf-8", "replace")
                rows.append((ids[kind], kind, source.record_id, uri, date, content_type, _digest(data), len(data), data.decode()))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])


def derived_records(responses: DataFrame) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for each response.

    ``responses`` has the strings ``record_id``, ``target_uri``, ``warc_date``, ``payload_digest``, ``http_headers`` (status
    line and headers, one a line) and ``payload`` (the HTML body); other columns are ignored. Returns the columns of
    ``SCHEMA``; ``refers_to`` is the response's id.

    A null payload counts as empty and gives an empty conversion. A missing digest is computed from the payload. A
    response without an id gives records that refer to none, named by its address and date. Repeated rows
    give equal records, and an empty table gives none.
    """
    return responses.select("record_id", "target_uri", "warc_date", "payload_digest", "http_headers", "payload").mapInPandas(_derive, SCHEMA)


def _member(data: bytes) -> bytes:
    """A record as a gzip member of its own, without its last byte, a zero.

    The member ends with the record's length in four bytes. The last of them is zero below 16 MB; a longer record is
    followed by an empty member, which ends in zeros too.
    """
    packed = gzip.compress(data, mtime=0)
    return (packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0))[:-1]


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as WARC 1.1 files, each record compressed by itself, at most ``RECORDS_PER_FILE`` to a file.

    So a reader can start at any record whose place it knows, and needs memory for one record only. Files are named
    ``*.warc.gz``. An empty table gives a folder without such files.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"member": [_member((
                f"WARC/1.1\r\nWARC-Type: {r.warc_type}\r\nWARC-Record-ID: {r.record_id}\r\n" + (f"WARC-Refers-To: {r.refers_to}\r\n" if r.refers_to else "")
                + f"WARC-Target-URI: {r.target_uri}\r\nWARC-Date: {r.warc_date}\r\nWARC-Block-Digest: {r.block_digest}\r\n"
                f"Content-Type: {r.content_type}\r\nContent-Length: {r.content_length}\r\n\r\n{r.block}\r\n\r\n").encode()) for r in frame.itertuples(index=False)]})

    # Spark's text writer puts out the bytes of a value as they are, then the separator: the zero that each member lacks.
    members = records.mapInPandas(run, "member binary").select(F.col("member").cast("string"))
    members.write.options(lineSep="\0", maxRecordsPerFile=RECORDS_PER_FILE).text(path)
    folder = records.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(records.sparkSession._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.endswith(".txt") and status.getLen():
            files.rename(status.getPath(), folder.suffix(f"/{name[:-4]}.warc.gz"))


def _members(data: bytes) -> Iterator[bytes]:
    """The records of a file, one after the other."""
    rest = memoryview(data)
    while len(rest):
        member, record, at = zlib.decompressobj(wbits=31), [], 0
        while not member.eof:
            if at >= len(rest):
                raise EOFError("a record breaks off at the end of its file")
            record.append(member.decompress(rest[at:at + _READ]))
            at += _READ
        rest = rest[min(at, len(rest)) - len(member.unused_data):]
        if any(record):
            yield b"".join(record)


def _parse(record: bytes) -> tuple:
    end = record.index(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in record[:end].decode().split("\r\n")[1:])
    size = int(headers["Content-Length"])
    return (headers["WARC-Record-ID"], headers["WARC-Type"], headers.get("WARC-Refers-To"), headers["WARC-Target-URI"], headers["WARC-Date"],
            headers["Content-Type"], headers["WARC-Block-Digest"], size, record[end + 4:end + 4 + size].decode())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records in the gzipped WARC files of a folder, as :func:`derived_records` gives them."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for frame in frames:
            for content in frame.content:
                rows = []
                for record in _members(content):
                    rows.append(_parse(record))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    return files.select("content").mapInPandas(run, SCHEMA)
