r"""Secrets in text: known forms, and strings that compress badly next to their context.

Three kinds have a fixed form: ``assign`` (a value of six or more characters
given to a name like ``password`` or ``api_key``), ``access`` (access key ids:
``AKIA`` and more, 20 or more characters) and ``hex`` (24 or more lower-case hex
digits).

The fourth kind, ``novel``, needs no fixed form.  A candidate is a run of 20 or
more key characters, mixing letters and digits, in a sensitive context: one of
``SENSITIVE`` occurs in the ``CONTEXT`` characters before it.  Its novelty is
what it adds to a zstandard frame whose dictionary holds common identifiers and
the text around the candidate.  Names, paths and repeated values are cheap to
describe with that dictionary; a random key costs nearly its full entropy, which is
4 bits per character for hex digits, 5 for base32 and 6 for base64.  A candidate that
adds at least ``NOVELTY`` of its alphabet's entropy is reported.  A candidate that goes
on before or after a secret of fixed form is the whole of that key, and is reported too.

Spans are in code points, the end is exclusive, and no novel span lies within one of
another kind.  Null and empty texts have no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SENSITIVE = re.compile(r"secret|token|key|passw|pwd|credential|auth|bearer|private|login|cert",
                       re.IGNORECASE | re.ASCII)
CONTEXT = 64  # characters before a candidate that can make it sensitive
AROUND = 256  # characters on both sides that go into the dictionary
NOVELTY = 14 / 15  # 0.7 bytes per character of base64
ALPHABETS = ((re.compile(r"[0-9A-F]+=*|[0-9a-f]+=*"), 4), (re.compile(r"[A-Z2-7]+=*|[a-z2-7]+=*"), 5))
# Names that surround or resemble keys in ordinary code and prose.
IDENTIFIERS = b"""
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 access_token refresh_token
api_key apikey secret_key private_key public_key client_id client_secret password username
authorization bearer certificate credentials configuration environment production development
application/json text/html charset utf-8 https://www. http:// localhost 127.0.0.1 /usr/local/bin
import from return function class const static public private protected interface implements
request response headers content-type user-agent session_id created_at updated_at description
"""


def _novelty(text: str, start: int, end: int) -> float:
    """What text[start:end] adds to a frame primed with its surroundings, by its full entropy."""
    around = text[max(0, start - AROUND):start] + text[end:end + AROUND]
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode(errors="replace"),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)
    value = text[start:end].encode()
    bits = next((b for letters, b in ALPHABETS if letters.fullmatch(text, start, end)), 6)
    return (len(packer.compress(value)) - len(packer.compress(b""))) * 8 / bits / len(value)


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then in the order of ``KINDS``."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text)
                  if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)
                  if m.end() - m.start() >= 20]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    known = list(spans)
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if (not m[0].isalpha() and any(c.isdigit() for c in m[0])
                and any(c.isalpha() for c in m[0])
                and SENSITIVE.search(text, max(0, start - CONTEXT), start)
                and not any(a <= start and end <= b for a, b, _ in known)
                and (any(a < end and start < b for a, b, _ in known)
                     or _novelty(text, start, end) >= NOVELTY)):
            spans.append((start, end, "novel"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[SECRET]") -> str:
    """The text with every span, overlapping ones together, replaced by ``mark``."""
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"]
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            spans = find_spans(text.as_py() or "")
            written = [(kind, f"{kind}:{start}:{end}") for start, end, kind in spans]
            base = ",".join(w for kind, w in written if kind != "novel")
            rows.append((doc, *[sum(s[2] == kind for s in spans) for kind in KINDS],
                         hashlib.sha256(base.encode()).hexdigest(),
                         ",".join(w for _, w in written)))
        yield pa.record_batch([pa.array(c, pa.string() if n in names[5:] else pa.int64())
                               for n, c in zip(names, zip(*rows) if rows else [[]] * 7)], names)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: counts by kind, all ``spans`` and a digest of those with a fixed form."""
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, "
               "base_sha256 string, spans string")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by a mark; ``n_chars``, if any, follows.

    All rows and columns stay, null texts stay null.
    """
    @F.pandas_udf("string")
    def cleaned(texts):
        return texts.map(lambda t: redact(t, find_spans(t)), na_action="ignore")

    redacted = docs.withColumn("text", cleaned("text"))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
        .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
