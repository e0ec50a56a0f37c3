"""Derive metadata (WAT) and plain-text conversion (WET) records from WARC responses.

Both derived records reference the response via WARC-Refers-To and keep its target URI and date.
The metadata record also contains the response's digests and all its WARC and HTTP headers, and
references the conversion record. Record ids depend only on the response, so task retries produce
identical output.
"""

from __future__ import annotations

import json
import uuid
from functools import partial
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.html_blocks import Page, parse_page
from playmart.llm.http_responses import (
    OversizedBodyError,
    Response,
    UnreadableBodyError,
)
from playmart.llm.tasks import add_computed_columns
from playmart.llm.warc import (
    Fields,
    MalformedRecordError,
    Record,
    is_digest_mismatch,
    compute_digest,
)

_COLUMNS = {
    "status": "string",
    "response_id": "string",
    "target_uri": "string",
    "payload_digest": "string",
    "digests_match": "boolean",
    "metadata_id": "string",
    "conversion_id": "string",
    "metadata_record": "binary",
    "conversion_record": "binary",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml")
# Maps each HTML tag to the attribute that holds its link URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "form": "action",
}


def derive_records(
    df: DataFrame, *, record: str = "record", max_unpacked_bytes: int | None = None
) -> DataFrame:
    """Derive WAT and WET records from each row's complete WARC ``record``, without a shuffle.

    All rows and other columns are preserved, and duplicate rows produce identical records. The
    following columns are added or overwritten, and are null where not applicable:
        status: ``converted``; ``not_text``, ``unreadable_body`` or ``oversized_body`` (metadata
            record only); or ``not_a_response`` or ``malformed`` (no derived records). A null
            record is treated as malformed.
        response_id, target_uri: copied from the response's WARC headers.
        payload_digest: digest computed from the actual payload.
        digests_match: false if a digest declared by the response does not match its content.
        metadata_id, conversion_id, metadata_record, conversion_record: the derived records.

    The conversion record contains the page title and all visible text, one line per block, and is
    empty for an empty body. Bodies are converted entirely in memory, compressed or not. To guard
    against decompression bombs, set ``max_unpacked_bytes``: bodies that decompress to more than
    this are marked as oversized.
    """
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    compute = partial(_derive_batch, max_unpacked_bytes)
    return add_computed_columns(df, [F.col(record).cast("binary")], compute, schema)


def _derive_batch(max_unpacked_bytes: int | None, records: pa.Array) -> dict:
    derived = [
        _derive_record(data or b"", max_unpacked_bytes) for data in records.to_pylist()
    ]
    return {name: [row.get(name) for row in derived] for name in _COLUMNS}


def _derive_record(data: bytes, max_unpacked_bytes: int | None) -> dict:
    try:
        source = Record.parse(data)
        if (source["WARC-Type"] or "").lower() != "response":
            return {"status": "not_a_response"}
        if not source["WARC-Record-ID"] or not source["WARC-Date"]:
            raise MalformedRecordError("no id or date to refer to")
        response = Response.parse(source.block)
    except MalformedRecordError:
        return {"status": "malformed"}

    payload = response.payload()
    # The WARC spec hashes the payload without chunked transfer framing; most crawlers include it.
    has_digest_mismatch = is_digest_mismatch(
        source["WARC-Block-Digest"], source.block
    ) or all(
        is_digest_mismatch(source["WARC-Payload-Digest"], body)
        for body in (payload, response.body)
    )
    status, page, text = _read_body(response, max_unpacked_bytes)
    result = {
        "status": status,
        "response_id": source["WARC-Record-ID"],
        "target_uri": source["WARC-Target-URI"],
        "payload_digest": compute_digest(payload),
        "digests_match": not has_digest_mismatch,
    }
    if text is not None:
        conversion = _build_derivative_record(
            source, "conversion", "text/plain; charset=utf-8", text
        )
        result["conversion_id"] = conversion["WARC-Record-ID"]
        result["conversion_record"] = conversion.to_bytes()
    metadata_json = json.dumps(
        _build_wat_metadata(source, response, page, result), ensure_ascii=False
    )
    metadata = _build_derivative_record(
        source, "metadata", "application/json", metadata_json
    )
    result["metadata_id"] = metadata["WARC-Record-ID"]
    result["metadata_record"] = metadata.to_bytes()
    return result


def _read_body(
    response: Response, max_unpacked_bytes: int | None
) -> tuple[str, Page | None, str | None]:
    media_type = response.media_type
    if media_type != "text/plain" and media_type not in _HTML_TYPES:
        return "not_text", None, None
    try:
        body = response.text(max_unpacked_bytes)
    except UnreadableBodyError:
        return "unreadable_body", None, None
    except OversizedBodyError:
        return "oversized_body", None, None
    if media_type == "text/plain":
        return "converted", None, body
    page = parse_page(body)
    lines = filter(None, [page.title, *(block.text for block in page.blocks)])
    return "converted", page, "\n".join(lines)


def _build_derivative_record(
    source: Record, warc_type: str, content_type: str, content: str
) -> Record:
    block = content.encode()
    source_id = source["WARC-Record-ID"]
    target_uri = source["WARC-Target-URI"]
    date = source["WARC-Date"]
    digest = compute_digest(block)
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {warc_type} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Refers-To": source_id,
        "WARC-Truncated": (
            source["WARC-Truncated"] if warc_type == "conversion" else None
        ),
        "WARC-Block-Digest": digest,
        "Content-Type": content_type,
    }
    return Record([(name, value) for name, value in fields.items() if value], block)


def _build_wat_metadata(
    source: Record, response: Response, page: Page | None, result: dict
) -> dict:
    """Build the response metadata, structured like a WAT envelope."""
    message = {
        "Version": response.version,
        "Status": response.status,
        "Reason": response.reason,
    }
    http_metadata = {
        "Response-Message": message,
        "Headers": _group_fields_by_name(response.headers),
        "Entity-Length": len(response.payload()),
        "Entity-Digest": result["payload_digest"],
    }
    if page:
        http_metadata["HTML-Metadata"] = _build_page_metadata(
            page, result["target_uri"] or ""
        )
    fields = [*source.fields, ("Content-Length", str(len(source.block)))]
    return {
        "Envelope": {
            "Format": source.version,
            "WARC-Header-Metadata": _group_fields_by_name(fields),
            "Digests-Match": result["digests_match"],
            "Conversion-Record-ID": result.get("conversion_id"),
            "Payload-Metadata": {"HTTP-Response-Metadata": http_metadata},
        }
    }


def _build_page_metadata(page: Page, target_uri: str) -> dict:
    """Return a page's head metadata and raw links; relative links resolve against ``Base``."""
    base_hrefs = (
        element.attributes.get("href")
        for element in page.elements
        if element.tag == "base"
    )
    try:
        base_url = urljoin(target_uri, next(base_hrefs, None))
    except ValueError:
        base_url = target_uri
    metas = [element.attributes for element in page.elements if element.tag == "meta"]
    links = [
        {"path": f"{element.tag.upper()}@/{name}", "url": element.attributes[name]}
        for element in page.elements
        if (name := _LINK_ATTRIBUTES.get(element.tag)) in element.attributes
    ]
    return {
        "Head": {"Title": page.title, "Base": base_url, "Metas": metas},
        "Links": links,
    }


def _group_fields_by_name(fields: Fields) -> dict[str, str | list[str]]:
    """Map each field name to its value, or to a list of values if the field is repeated."""
    grouped = {}
    for name, value in fields:
        grouped.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in grouped.items()
    }
