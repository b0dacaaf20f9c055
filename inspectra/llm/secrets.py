"""Secrets in texts: pattern finds, and encoded keys and tokens confirmed by their structure.

Three patterns report what looks like a secret by itself.  Runs of base64 or
hex are only candidates: each is decoded, and reported if the bytes parse as a
private key (nested DER lengths that add up, or the length-prefixed fields of
an OpenSSH key) or if the text is a signed token whose header names an
algorithm.

Null texts count as empty.  Repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from inspectra.llm.texts import map_texts

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "signed_token", "private_key")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A text without any of these, in lower case, assigns no secret.
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
MIN_VALUE = 6

#: Runs that may hold an encoded key or token; PEM bodies run over several lines, whose ends may be escaped as in JSON.
TOKEN = re.compile(r"(?<![\w.-])(eyJ[\w-]{8,})\.([\w-]{2,})\.([\w-]{16,})(?![\w-])", re.A)
PEM = re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s\\]{40,})-----END [A-Z ]{0,20}PRIVATE KEY-----", re.A)
ESCAPES = re.compile(r"\\+[nr]?|\s+")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")

SSH_MAGIC = b"openssh-key-v1\x00"


def decode(candidate: str) -> Iterator[bytes]:
    """The bytes that a run stands for as hex and as base64 of either alphabet."""
    if len(candidate) % 2 == 0 and re.fullmatch(r"[0-9a-fA-F]+", candidate):
        yield bytes.fromhex(candidate)
    body = candidate.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        yield base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        return


def der_items(data: bytes, depth: int = 0) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly, or None if the lengths don't add up."""
    at, items = 0, []
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size = int.from_bytes(data[at : at + n], "big")
            at += n
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """A sequence of a small version number and key fields: RSA, EC or PKCS #8."""
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_items(outer[0][1])
    if not inner or len(inner) < 3 or inner[0][0] != 0x02 or inner[0][1] not in (b"\x00", b"\x01"):
        return False
    tags = [tag for tag, _ in inner[1:]]
    numbers = len(tags) >= 5 and set(tags) == {0x02}  # RSA or DSA: numbers alone
    wrapped = tags[0] == 0x30 and tags[1] == 0x04 and der_items(inner[1][1]) is not None  # algorithm, then the key
    curve = tags[0] == 0x04 and len(inner[1][1]) >= 20 and tags[1] in (0xA0, 0xA1)
    return numbers or wrapped or curve


def is_ssh_key(data: bytes) -> bool:
    """The OpenSSH mark, then cipher, key derivation and its options, each behind its length."""
    if not data.startswith(SSH_MAGIC):
        return False
    at = len(SSH_MAGIC)
    for _ in range(3):
        size = int.from_bytes(data[at : at + 4], "big")
        if at + 4 + size > len(data):
            return False
        at += 4 + size
    return at + 4 <= len(data) and 1 <= int.from_bytes(data[at : at + 4], "big") <= 16


def is_token_header(part: str) -> bool:
    """A signed token's first part: a JSON object that names an algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in code points, by start and then kind."""
    found = []
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if "eyJ" in text:
        found += [(m.start(), m.end(), "signed_token") for m in TOKEN.finditer(text) if is_token_header(m[1])]
    is_key = lambda run: any(is_der_key(data) or is_ssh_key(data) for data in decode(run))
    blocks = [m.span() for m in PEM.finditer(text) if is_key(ESCAPES.sub("", m[1]))] if "PRIVATE KEY-----" in text else []
    found += [(*span, "private_key") for span in blocks]
    for m in ENCODED.finditer(text):
        if is_key(m[0]) and not any(a <= m.start() < b for a, b in blocks):
            found.append((*m.span(), "private_key"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) of every document; secrets: array of (start, end, kind), ends exclusive, in code points."""
    return map_texts(docs, lambda doc_id, text: [(doc_id, [{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(text)])],
                     "doc_id long, secrets array<struct<start: int, end: int, kind: string>>")


def redact(text: str, mark: str = "[REDACTED]") -> str:
    """The text with every secret, or run of overlapping ones, replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(text: Column, mark: str = "[REDACTED]") -> Column:
    """A text column without its secrets; null stays null."""
    return F.pandas_udf(lambda texts: texts.map(lambda t: redact(t, mark), na_action="ignore"), StringType())(text)
