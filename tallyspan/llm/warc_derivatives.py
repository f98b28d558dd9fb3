"""Derive metadata and plain-text records from WARC response records."""

import json
import re
import uuid
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from tallyspan.llm import warc
from tallyspan.llm.columns import (
    elementwise_udf,
    stashed_column,
    stash_input_columns,
    packed_name,
    restore_input_columns,
)
from tallyspan.llm.web_content import Page, decode_body, parse_html
from tallyspan.workspace import store

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_STATUS_LINE_RE = re.compile(r"(HTTP/\S+) +([0-9]{3}) *(.*)")
# Headers copied from a response to its derived records.
_INHERITED_HEADERS = (
    "WARC-Date",
    "WARC-Target-URI",
    "WARC-Warcinfo-ID",
    "WARC-Truncated",
)


class Derivative(NamedTuple):
    """A derived record and its main headers. Only ``problem`` is set if derivation failed."""

    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    source_digest: str | None = None
    block_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


def derive_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Map each response to a ``metadata`` record, plus a ``conversion`` record for HTML or text.

    The output has the other input columns plus the ``Derivative`` fields, and can be passed
    directly to ``write_archives``. The metadata record is JSON containing the response's verbatim
    WARC and HTTP headers, its digests, and the page's title, meta elements and links. The
    conversion record contains all visible text as UTF-8. Both reference the response by id, URI
    and date, include its payload digest, and cross-reference each other. Record ids are
    deterministic, so reruns and duplicate rows produce identical records.

    Non-response records are dropped. A null or malformed record produces one row with only
    ``problem`` set. A digest mismatch or unreadable body is reported in ``problem`` on the rows
    that could still be derived. An empty page produces an empty conversion, and empty input
    produces no rows. No shuffle is required.
    """

    def derive(record: pa.Scalar) -> list[Derivative]:
        return build_derivatives(record.as_py())

    fields = ", ".join(f"{name}: string" for name in Derivative._fields[:-1])
    derive_udf = elementwise_udf(derive, f"array<struct<{fields}, record: binary>>")
    # With a named column, Spark would filter out empty arrays first and evaluate the UDF twice.
    derived = stash_input_columns(records).select(
        "*", inline(derive_udf(stashed_column(record_column).cast("binary")))
    )
    derived = derived.drop(packed_name(record_column))
    return restore_input_columns(
        derived, **{name: col(name) for name in Derivative._fields}
    )


def derive_archives(spark: SparkSession, source: str, target: str) -> None:
    """Derive ``metadata`` and ``conversion`` archives from the archives in ``source``.

    Both are written to new directories under ``target``, alongside a ``problems`` Parquet table
    with the locations of corrupt records.
    """
    derived = store(derive_records(warc.read_archives(spark, source)), "derivatives")
    for warc_type in ("metadata", "conversion"):
        warc.write_archives(
            derived.where(col("warc_type") == warc_type), f"{target}/{warc_type}"
        )
    problems = derived.where(
        "problem is not null and warc_type is distinct from 'conversion'"
    )
    problems.select("file", "offset", "target_uri", "problem").write.parquet(
        f"{target}/problems"
    )


def build_derivatives(record: bytes | None) -> list[Derivative]:
    """Build the ``derive_records`` output rows for a single record."""
    try:
        headers, block = warc.parse_record(record or b"")
    except ValueError as error:
        return [Derivative(problem=str(error))]
    if (headers.get("WARC-Type") or "").lower() != "response":
        return []
    if not (source_id := headers.get("WARC-Record-ID")):
        return [Derivative(problem="the response has no WARC-Record-ID")]

    response = _Response(block)
    digests = {"WARC-Block-Digest": block, "WARC-Payload-Digest": response.payload}
    problems = response.problems + [
        f"wrong {name}"
        for name, data in digests.items()
        if warc.digest_matches(headers.get(name), data) is False
    ]
    digests = {
        name: headers.get(name) or warc.digest(data) for name, data in digests.items()
    }
    envelope = {
        "WARC-Headers": headers,
        **digests,
        **response.metadata,
        "Problems": problems,
    }
    contents = {
        "metadata": ("application/json", json.dumps(envelope, ensure_ascii=False))
    }
    if response.page:
        contents["conversion"] = ("text/plain; charset=utf-8", response.page.text)

    source_key = f"{source_id} {digests['WARC-Block-Digest']}"
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_key}').urn}>"
        for warc_type in contents
    }
    inherited = {name: headers.get(name) for name in _INHERITED_HEADERS}
    uri = inherited["WARC-Target-URI"]
    source_digest = digests["WARC-Payload-Digest"]

    def build_record(warc_type: str, media_type: str, text: str) -> Derivative:
        content = text.encode(errors="replace")
        block_digest = warc.digest(content)
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_ids[warc_type]),
            *inherited.items(),
            ("WARC-Refers-To", source_id),
            ("WARC-Refers-To-Target-URI", uri),
            ("WARC-Refers-To-Date", inherited["WARC-Date"]),
            ("WARC-Refers-To-Payload-Digest", source_digest),
            *(
                ("WARC-Concurrent-To", record_ids[other_type])
                for other_type in record_ids
                if other_type != warc_type
            ),
            ("WARC-Block-Digest", block_digest),
            ("Content-Type", media_type),
        ]
        header_values = (
            warc_type,
            record_ids[warc_type],
            source_id,
            uri,
            source_digest,
            block_digest,
        )
        return Derivative(
            *header_values,
            "; ".join(problems) or None,
            warc.format_record(fields, content),
        )

    return [
        build_record(warc_type, *content) for warc_type, content in contents.items()
    ]


class _Response:
    """Best-effort parse of a response block. A non-HTTP block (e.g. DNS) is treated as payload."""

    def __init__(self, block: bytes):
        self.payload = block
        self.metadata = {}
        self.page = None
        self.problems = []
        if block.startswith(b"HTTP/"):
            try:
                self._read(block)
            except ValueError as error:
                self.problems.append(str(error))

    def _read(self, block: bytes) -> None:
        status_line, headers, self.payload = warc.split_message(block)
        self.metadata = {"HTTP-Headers": headers, "Payload-Length": len(self.payload)}
        if not (status := _STATUS_LINE_RE.fullmatch(status_line)):
            raise ValueError("malformed status line")
        self.metadata |= {
            "HTTP-Version": status[1],
            "Status": int(status[2]),
            "Reason": status[3],
        }
        media_type = (
            (headers.get("Content-Type") or "").partition(";")[0].strip().lower()
        )
        if media_type == "text/plain":
            self.page = Page(decode_body(headers, self.payload))
        elif media_type in _HTML_TYPES:
            page = self.page = parse_html(decode_body(headers, self.payload))
            self.metadata |= {
                "Title": page.title,
                "Metas": page.metas,
                "Links": page.links,
            }
