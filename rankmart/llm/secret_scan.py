"""Secrets in texts, confirmed by the structure of what they encode.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal numbers. Beyond them, long runs of base64 or hexadecimal digits are
decoded and reported only if the bytes are a key: an ASN.1 sequence whose
nested lengths add up exactly (private PKCS and SEC keys), an OpenSSH key, or a
signed web token whose header is a JSON object that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Kind, pattern, group whose length counts, least length. In order of reports.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
KINDS = ["assign", "access", "hex", "token", "key"]

WEB_TOKEN = re.compile(r"(?<![\w-])(eyJ[\w-]+)\.([\w-]+)\.([\w-]*)(?![\w-])", re.ASCII)
# Encoded keys are often broken into lines; the first one is long.
DIGIT = "[A-Za-z0-9+/_-]"
LONG = re.compile(rf"(?<!{DIGIT}){DIGIT}{{40,}}")
LINES = re.compile(rf"{DIGIT}+(?:\r?\n{DIGIT}+)*")
FENCE = "-----"         # stands before and behind a key in PEM files

OPENSSH = b"openssh-key-v1\0"
INTEGER, OCTETS, SEQUENCE = 2, 4, 0x30
NESTED = (SEQUENCE, 0x31, 0xA0, 0xA1, 0xA3)         # ASN.1 values that hold others
TAGS = (INTEGER, 3, OCTETS, 5, 6, 12, 19, 22, 23, 24, *NESTED)  # and all values in a key

Span = tuple[str, int, int]


def _decode(text: str) -> bytes:
    """Bytes of base64 or hexadecimal digits; empty if it is neither."""
    text = re.sub(r"\s", "", text)
    try:
        if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", text):
            return bytes.fromhex(text)
        text = text.rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (ValueError, binascii.Error):
        return b""


def _length(data: bytes, at: int) -> tuple[int, int] | None:
    """Start and end of the value whose ASN.1 length stands at ``at``."""
    if at >= len(data):
        return None
    size, start = data[at], at + 1
    if size & 128:
        wide = size & 127
        if not 1 <= wide <= 4 or start + wide > len(data):
            return None
        size, start = int.from_bytes(data[start:start + wide]), start + wide
    return (start, start + size) if start + size <= len(data) else None


def _values(data: bytes, at: int, end: int, depth: int = 0) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the ASN.1 values that fill a range; None unless they do, nested ones included."""
    found = []
    while at < end:
        tag, inner = data[at], _length(data, at + 1)
        if inner is None or inner[1] > end or tag not in TAGS or depth > 20:
            return None
        if tag in NESTED and _values(data, *inner, depth + 1) is None:
            return None
        found.append((tag, data[inner[0]:inner[1]]))
        at = inner[1]
    return found


def is_key(data: bytes) -> bool:
    """Whether bytes are a private key: OpenSSH's format, or an ASN.1 sequence of whole values.

    A private key begins with its version, a small number, or is a sequence with
    the encrypted key behind it. Public keys and certificates begin otherwise.
    """
    if data.startswith(OPENSSH):
        return True
    if data[:1] != b"\x30" or (outer := _length(data, 1)) is None or outer[1] != len(data):
        return False
    values = _values(data, *outer)
    if not values or len(values) < 2:
        return False
    (tag, first), (second, _) = values[:2]
    return tag == INTEGER and len(first) == 1 and first[0] <= 3 or len(values) == 2 and (tag, second) == (SEQUENCE, OCTETS)


def _promised(head: bytes) -> int:
    """Size of an ASN.1 key by its first bytes; 0 if they start none."""
    if len(head) < 8:
        return 0
    wide = head[1] & 127 if head[1] & 128 else 0
    if head[0] != 0x30 or wide > 4 or head[1] == 128 or head[2 + wide] not in TAGS:
        return 0
    return 2 + wide + (int.from_bytes(head[2:2 + wide]) if wide else head[1])


def _openssh_size(data: bytes) -> int:
    """Size of an OpenSSH key by the lengths of its fields; all of ``data`` if it is cut off."""
    at, left = len(OPENSSH), 3
    while left and at < len(data):
        at, left = at + 4 + int.from_bytes(data[at:at + 4]), left - 1
    left, at = int.from_bytes(data[at:at + 4]) + 1, at + 4  # public keys, and the private part
    while left and at < len(data):
        at, left = at + 4 + int.from_bytes(data[at:at + 4]), left - 1
    return min(at, len(data))


def _key_end(text: str, start: int) -> int | None:
    """End of the encoded key that starts here; None if there is none.

    The key's own lengths tell where it ends, as the lines behind it may look
    like more of its digits.
    """
    is_hex = re.compile("30[0-9a-fA-F]{14}").match(text, start) is not None
    if is_hex or text[start] == "M":
        size = _promised(_decode(text[start:start + 16]))
        count = 2 * size if is_hex else -(-4 * size // 3)
        run = LINES.match(text, start, start + 3 * count)
    elif text.startswith("b3BlbnNzaC1rZXktdjEA", start):
        run = LINES.match(text, start)
        digits = re.sub(r"\s", "", run[0].partition(FENCE)[0])
        count = -(-4 * _openssh_size(_decode(digits[:-1] if len(digits) % 4 == 1 else digits)) // 3)
    else:
        return None
    left = count
    for line in re.finditer(r"[^\r\n]+", run[0] if run and count else ""):
        if len(line[0]) >= left:
            end = start + line.start() + left
            goes_on = re.compile(DIGIT).match(text, end) and not text.startswith(FENCE, end)
            if goes_on or not is_key(_decode(text[start:end])):
                return None
            return re.compile("={0,2}").match(text, end).end()
        left -= len(line[0])
    return None


def _keys(text: str) -> Iterator[Span]:
    """Encoded keys, none inside another."""
    last = 0
    for line in LONG.finditer(text):
        for at in (0, *(fence.end() for fence in re.finditer(FENCE, line[0]))):
            start = line.start() + at
            if last <= start < line.end() and (end := _key_end(text, start)):
                yield "key", start, end
                last = end


def is_token_header(text: str) -> bool:
    """Whether base64 text is the JSON header of a signed token."""
    try:
        header = json.loads(_decode(text))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[Span]:
    """Kind, start and end of each secret, by start and then in the order of ``KINDS``."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        found += [(kind, *match.span()) for match in pattern.finditer(text) if len(match[group]) >= least]
    found += [("token", *match.span()) for match in WEB_TOKEN.finditer(text) if is_token_header(match[1])]
    found += _keys(text)
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Per document the counts of the base kinds, a digest of their spans, and all spans.

    Spans count characters, the end excluded. A null text has none. Only places
    are returned, never the secrets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = find_secrets(text.as_py() or "")
                base = [span for span in spans if span[0] in ("assign", "access", "hex")]
                counts = [sum(span[0] == kind for span in base) for kind in ("assign", "access", "hex")]
                rows.append([*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)])
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        run, "doc_id BIGINT, n_assign BIGINT, n_access BIGINT, n_hex BIGINT, base_sha256 STRING, spans STRING")
