"""Decode HTTP response bodies and extract visible text and links from HTML."""

import codecs
import html
import re
import zlib
from dataclasses import dataclass, field

from tallyspan.llm.warc import Headers

# Bodies that decompress beyond this size are rejected as decompression bombs.
MAX_INFLATED_BYTES = 1 << 27

# HTML elements that start a new line, and the URL attribute of each linking element.
_BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table
    td th tr ul""".split()
)
_LINK_ATTRIBUTES = {
    **dict.fromkeys(["a", "area", "base", "link"], "href"),
    **dict.fromkeys(
        ["audio", "embed", "iframe", "img", "script", "source", "video"], "src"
    ),
    "form": "action",
}

# Possessive quantifiers and terminators that accept end of input keep matching linear-time on
# malicious markup.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        (script|style|template|title)(?=[\s/>])({_ATTRIBUTES_PATTERN})>?
            ((?:[^<]++|<(?!/\1[\s/>]))*+)(?:<[^>]*+>?)?
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARSET_RE = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE_RE = re.compile(rb"\s*+([0-9a-fA-F]{1,8})(?:[; ][^\n]*+|\r?)\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


@dataclass
class Page:
    """Extracted page content. ``text`` has one line per HTML block, with whitespace collapsed."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def decode_body(headers: Headers, payload: bytes) -> str:
    """Dechunk, decompress and decode an HTTP body. Raise ``ValueError`` if it is unreadable.

    Charset precedence is: byte order mark, headers, a declaration early in the page, then UTF-8.
    """
    if "chunked" in (headers.get("Transfer-Encoding") or "").lower():
        payload = _decode_chunked(payload)
    content_encoding = (headers.get("Content-Encoding") or "identity").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        payload = _decompress(payload)
    elif content_encoding != "identity":
        raise ValueError(f"unsupported Content-Encoding {content_encoding}")
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if payload.startswith(bom)
    ]
    charset_hints = f"{headers.get('Content-Type')} {payload[:1024].decode('latin-1')}"
    for charset in bom_charsets or (
        match[1] for match in _CHARSET_RE.finditer(charset_hints)
    ):
        try:
            return payload.decode(charset, "replace")
        except (LookupError, ValueError):
            continue
    return payload.decode(errors="replace")


def parse_html(markup: str) -> Page:
    """Extract the text, title, meta elements and links from HTML, tolerating malformed markup."""
    page, lines, line = Page(), [], []
    parts = iter(_MARKUP_RE.split(markup))
    line.append(next(parts))
    for raw_tag, raw_attributes, content, closing_slash, tag, attributes, text in zip(
        *[parts] * 7
    ):
        tag = (tag or raw_tag or "").lower()
        if tag in _BLOCK_ELEMENTS:
            lines.append("".join(line))
            line = []
        line.append(text)
        if closing_slash:
            continue
        if tag == "title" and page.title is None:
            page.title = _normalize_text(content or "")
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag in _LINK_ATTRIBUTES:
            url = _parse_attributes(attributes or raw_attributes or "").get(
                _LINK_ATTRIBUTES[tag]
            )
            if url is not None:
                page.links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
    page.text = "\n".join(filter(None, map(_normalize_text, [*lines, "".join(line)])))
    return page


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _parse_attributes(markup: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate."""
    attributes = {}
    for name, *value in _ATTRIBUTE_RE.findall(markup):
        attributes.setdefault(name.lower(), html.unescape("".join(value)))
    return attributes


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the payload unchanged if it has no chunks.

    Crawlers often dechunk the body but keep the ``Transfer-Encoding`` header.
    """
    chunks, offset = [], 0
    while match := _CHUNK_SIZE_RE.match(payload, offset):
        offset = match.end() + int(match[1], 16)
        chunks.append(payload[match.end() : offset])
    return b"".join(chunks) if chunks else payload


def _decompress(payload: bytes) -> bytes:
    # Auto-detect a gzip or zlib header. Some servers send neither, so fall back to raw deflate.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            body = decompressor.decompress(payload, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if decompressor.unconsumed_tail:
            raise ValueError(f"the body inflates to over {MAX_INFLATED_BYTES} bytes")
        return body
    raise ValueError("the body is not compressed as its headers say")
