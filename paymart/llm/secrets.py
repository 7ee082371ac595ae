"""Finds credentials in texts: by their spelling, and by parsing what looks encoded.

Three kinds are found by spelling: values assigned to a password-like name,
access keys and long hexadecimal strings.  Base64 and hexadecimal runs are also
decoded, and reported only if their structure holds: a DER key whose nested
lengths all fit, an OpenSSH key with its magic words, or a signed token whose
header is JSON and names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from paymart.llm.common import slices

#: In the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "der_key", "openssh_key", "signed_token")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{10,})\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: A line break with the blanks around it, as it is or escaped as in JSON, even more than once.
_BREAK = r"(?:[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*)"
#: Base64 lines, and the further lines of the same block.
#: They may follow an escaped line break, whose letter is none of theirs.
_BASE64 = re.compile(rf"(?:(?<=\\)[nr])?([A-Za-z0-9+/]{{32,}}(?:{_BREAK}[A-Za-z0-9+/]+)*)={{0,2}}")
_BREAKS = re.compile(_BREAK)
_HEX_KEY = re.compile(r"[0-9A-Fa-f]{32,}")
_OPENSSH = b"openssh-key-v1\0"


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the DER element at a place, if its length is well formed and fits."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size > 0x80:
        width = size - 0x80
        if width > 4 or at + width > end:
            return None
        size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if size < 0x80:
            return None
    elif size == 0x80:
        return None
    return (tag, at, at + size) if at + size <= end else None


def _well_nested(data: bytes, at: int, end: int, depth: int = 0) -> list[int] | None:
    """Tags of the elements that fill data[at:end] exactly, all sequences below them being well nested too."""
    tags = []
    while at < end:
        found = _element(data, at, end)
        if not found or depth > 12:
            return None
        tag, inner, after = found
        if tag & 0x20 and _well_nested(data, inner, after, depth + 1) is None:
            return None
        tags.append(tag)
        at = after
    return tags


def der_key_length(data: bytes) -> int:
    """Bytes of the DER key that data starts with, or 0.

    A key is a sequence of at least 24 bytes that starts with a version number,
    or with another sequence, and has an integer, octet string or bit string after it.
    """
    if data[:1] != b"\x30" or not (outer := _element(data, 0, len(data))) or outer[2] < 24:
        return 0
    tags = _well_nested(data, outer[1], outer[2])
    return outer[2] if tags and len(tags) > 1 and tags[0] in (0x02, 0x30) and {0x02, 0x03, 0x04} & set(tags[1:]) else 0


def _decoded(text: str) -> bytes:
    try:
        return base64.b64decode(text[: len(text) // 4 * 4], validate=True)
    except (binascii.Error, ValueError):
        return b""


def _der_characters(head: str) -> int:
    """Base64 characters of the DER element that starts with these eight."""
    data = _decoded(head)
    if len(data) < 6:
        return 0
    width = max(0, data[1] - 0x80)
    size = int.from_bytes(data[2 : 2 + width], "big") if width else data[1]
    return -(-(2 + width + size) * 8 // 6) if width <= 4 else 0


def _encoded_keys(text: str) -> Iterator[tuple[int, int, str]]:
    for m in _BASE64.finditer(text):
        # Where each line starts and ends; other text may stand in the lines around a key.
        breaks = [b.span() for b in _BREAKS.finditer(text, *m.span(1))]
        lines = list(zip([m.start(1), *(b for _, b in breaks)], [*(a for a, _ in breaks), m.end(1)]))
        plain, at, done = "".join(text[a:b] for a, b in lines), 0, 0
        for i, (start, end) in enumerate(lines):
            if at >= done and end - start >= 32:
                need = _der_characters(plain[at : at + 8]) if text[start] == "M" else 0
                if need and at + need <= len(plain) and der_key_length(_decoded(plain[at : at + need] + "A" * (-need % 4))):
                    done, left = at + need, need
                    for a, b in lines[i:]:
                        if left <= b - a:
                            break
                        left -= b - a
                    last = a + left
                    while last < m.end() and text[last] == "=":
                        last += 1
                    yield start, last, "der_key"
                elif _decoded(plain[at : at + 20]).startswith(_OPENSSH):
                    done = len(plain)
                    yield start, m.end(), "openssh_key"
            at += end - start
    for m in _HEX_KEY.finditer(text):
        if der_key_length(bytes.fromhex(m[0][: len(m[0]) // 2 * 2])):
            yield *m.span(), "der_key"


def _signed_tokens(text: str) -> Iterator[tuple[int, int, str]]:
    for m in _TOKEN.finditer(text):
        try:
            header = json.loads(base64.urlsafe_b64decode(m[1] + "=" * (-len(m[1]) % 4)))
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            yield *m.span(), "signed_token"


def find(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then in the order of KINDS; in code points, end exclusive."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    if max(map(len, text.split()), default=0) >= 16:
        found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
        found += [*_encoded_keys(text), *_signed_tokens(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1])) if found else found


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for each row of docs; spans lists start, end and kind of every secret in its whole text.

    A null or empty text has none.  Spans of different kinds may overlap.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in slices(batches):
            found = [[dict(zip(("start", "end", "kind"), s)) for s in find(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id bigint, spans array<struct<start: bigint, end: bigint, kind: string>>"
    )
