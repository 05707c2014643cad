"""Derive metadata and plain-text conversion records from WARC response records.

Each derived record references its response in ``WARC-Refers-To`` and copies its target URI and
date. Record IDs are deterministic, so task retries produce identical bytes. No shuffle is needed.
"""

import base64
import hashlib
import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from barmill.llm.batches import map_rows
from barmill.llm.http_messages import HttpMessage, decode_response_body
from barmill.llm.markup import BLOCK_TAGS, parse_attributes, plain, tokenize_html

# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_DERIVED_RECORD_SCHEMA = """struct<
    warc_type: string, record_id: string, refers_to: string, target_uri: string,
    source_digest: string, block_digest: string, content_length: long, problem: string,
    record: binary
>"""


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record from each response in the ``record`` column, plus a
    ``conversion`` record if the response contains HTML or plain text.

    - The metadata is JSON: all WARC and HTTP headers verbatim, the payload digest and length,
      and, for HTML, the title, meta elements and links.
    - The conversion contains all visible text in UTF-8, one line per block element.
    - ``source_digest`` is the response's payload digest, computed if the header is missing.
    - ``problem`` reports digest mismatches and payload decoding errors.

    A null, truncated or malformed record produces one row with a ``problem`` and a null record.
    Other record types are skipped. Responses are not deduplicated. Other columns are ignored.
    """
    derived = map_rows(
        records.select("record"),
        lambda record: (_derive_from_record(record),),
        f"derived array<{_DERIVED_RECORD_SCHEMA}>",
    )
    return derived.select(inline("derived"))


def _derive_from_record(record: bytes | None) -> list[dict]:
    source = HttpMessage(record or b"")
    base_row = {
        "refers_to": source.get("warc-record-id") or None,
        "target_uri": source.get("warc-target-uri") or None,
    }
    if not source.first_line.startswith("WARC/") or not base_row["refers_to"]:
        return [base_row | {"problem": "not a WARC record"}]
    if source.get("content-length").lstrip("0") != str(len(source.body)).lstrip("0"):
        return [base_row | {"problem": "block is not of the stated length"}]
    if source.get("warc-type").lower() != "response":
        return []

    response = HttpMessage(source.body) if source.body.startswith(b"HTTP/") else None
    payload = response.body if response else source.body
    digest_inputs = {"warc-block-digest": source.body, "warc-payload-digest": payload}
    problems = [
        f"wrong {name}"
        for name in digest_inputs
        if _is_digest_mismatch(source.get(name), digest_inputs[name])
    ]
    try:
        text, html_metadata = _extract_content(response) if response else (None, None)
    except ValueError as error:
        text, html_metadata = None, None
        problems.append(str(error))

    base_row["source_digest"] = source.get("warc-payload-digest") or _compute_digest(
        payload
    )
    base_row["problem"] = "; ".join(problems) or None
    metadata = {
        "warc": {"version": source.first_line, "fields": source.fields},
        "http": response
        and {"status_line": response.first_line, "fields": response.fields},
        "payload": {"digest": base_row["source_digest"], "length": len(payload)},
        "html": html_metadata,
        "problems": problems,
    }
    blocks = [("metadata", "application/json", json.dumps(metadata))]
    if text is not None:
        blocks.append(("conversion", "text/plain; charset=utf-8", text))
    return [base_row | _build_record(source, *block) for block in blocks]


def _extract_content(response: HttpMessage) -> tuple[str | None, dict | None]:
    """Extract a response's text and HTML metadata, or None for each that its media type lacks."""
    media_type = response.get("content-type").partition(";")[0].strip().lower()
    if media_type == "text/plain":
        return decode_response_body(response), None
    if media_type not in _HTML_TYPES:
        return None, None

    html_metadata = {"title": None, "metas": [], "links": []}
    lines, fragments = [], []
    for tag, attributes, content, text in tokenize_html(decode_response_body(response)):
        if tag in _LINK_ATTRIBUTES:
            if url := parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]):
                html_metadata["links"].append({"element": tag, "url": url})
        elif tag == "meta":
            html_metadata["metas"].append(parse_attributes(attributes))
        elif tag == "title" and html_metadata["title"] is None:
            html_metadata["title"] = plain([content])
        elif fragments and tag.lstrip("/") in BLOCK_TAGS:
            lines.append(plain(fragments))
            fragments = []
        if text:
            fragments.append(text)
    return "\n".join(filter(None, [*lines, plain(fragments)])), html_metadata


def _build_record(
    source: HttpMessage, warc_type: str, content_type: str, content: str
) -> dict:
    block = content.encode("utf-8", "replace")
    uuid_name = f"{warc_type} {source.get('warc-record-id')}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    digest = _compute_digest(block)
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": source.get("warc-record-id"),
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"),
        "WARC-Truncated": (
            source.get("warc-truncated") if warc_type == "conversion" else ""
        ),
        "WARC-Block-Digest": digest,
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value]
    )
    return {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": digest,
        "content_length": len(block),
        "record": f"WARC/1.1\r\n{header}\r\n".encode() + block,
    }


def _compute_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _is_digest_mismatch(expected: str, content: bytes) -> bool:
    """Check whether a hex or Base32 digest differs from the content's. Skip unknown algorithms."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    if value == actual.hex():
        return False
    return value.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")
