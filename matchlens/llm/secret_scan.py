"""Secrets in texts: known key shapes and sensitive assignments.

Base patterns find assignments to a few well-known names, cloud access keys and
long hexadecimal strings. An assignment-aware lexer adds what they miss: it
reads source and configuration syntax into name-literal pairs, follows names
assigned to other names back to their literal, and scores each literal by how
sensitive the name is that it ends up in and how random the literal looks. Under
a strongly sensitive name, short literals and literals with spaces count too,
unless they are placeholders or plain prose. Private key blocks count anywhere.

NULL and empty texts have no secrets. Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "literal"]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_HINT = re.compile(r"pass|secret|token|api", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:[^-]|-(?!----))+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----")
_KEY_START = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:\s|\\[nr])*[A-Za-z0-9+/]")

# A name, quoted or not, an assignment sign, then quoted strings joined by "+" or one bare word, after an authorization scheme or not.
_STRING = r'"(?:[^"\\]|\\.)*"|\'(?:[^\'\\]|\\.)*\'|`[^`]*`'
_PAIR = re.compile(
    rf"""(?<![\w.$-])["']?([A-Za-z_$][\w.$-]{{0,99}})["']?\s*(?::=|=>|=|:)\s*(?:((?:{_STRING})(?:\s*\+\s*(?:{_STRING}))*)|((?:(?i:bearer|basic|token)\x20+)?[!#^~]*[\w$./+=@%-]+))"""
)
_PART = re.compile(_STRING)
# What else belongs to a bare value of a sensitive name; "&" and a name start the next parameter of an address.
_REST = re.compile(r"""(?:[^\s"'`,;()\[\]{}<>&]|&(?![\w.-]+=))*""")

#: How sensitive a target is, by the parts of its name: one or more of them must end so.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "accesskey": 1.0,
    "privatekey": 1.0, "credential": 0.9, "pwd": 0.9, "token": 0.9, "bearer": 0.8, "authorization": 0.8,
    "authkey": 0.8, "encryptionkey": 0.8, "signingkey": 0.8, "connectionstring": 0.7, "webhook": 0.6,
}
#: Last parts of names that hold something about a secret, not the secret.
HARMLESS_ENDS = {
    "url", "uri", "path", "file", "dir", "count", "length", "size", "limit", "header", "type", "name", "email", "endpoint",
    "expiry", "ttl", "lifetime", "field", "column", "prefix", "policy", "hint", "label", "index", "class", "id",
}
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
# An address that carries a user and a password.
_LOGIN = re.compile(r"://[^/\s:@]+:[^/\s@]+@")
# A value that code computes: a call, an element or an attribute of something.
_COMPUTED = re.compile(r"(?:[A-Za-z_]\w*\.)*[A-Za-z_]\w*[(\[]|(?:self|this)\.\w+|[A-Za-z_]\w*(?:\.[A-Za-z_]+)+(?![\w.+/=-])")
_PLACEHOLDER = re.compile(r"^(?:\$\{.*|\{\{.*|<.*>|%\w+%|%\(\w+\)s|x+|\*+|your.*|change.?me.*|example.*|none|null|true|false|todo)$", re.I)
#: Bits of a literal that count as fully random, and the least score reported.
FULL_BITS = 48
MIN_SCORE = 0.6
#: From this sensitivity on, literals of ``MIN_SHORT`` characters are enough.
STRONG = 0.7
MIN_SHORT = 4

_GAP = re.compile(r"(?:\s|\\[nrt])+")
_JOINT = re.compile(r"[-_./'’]+|[^\w\x00-\x7F]+")
_CASED = re.compile(r"[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*[A-Z]*|[A-Z]+")
_EDGE = "\"'()[]{}<>.,:;?*$%-\\"


@lru_cache(maxsize=100_000)
def sensitivity(name: str) -> float:
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    if not parts or (parts[-1] in HARMLESS_ENDS and "webhook" not in parts):
        return 0.0
    # Parts are tried alone and with those before them, as in "api_key"; the plural counts as well.
    ends = {"".join(parts[i : k + 1]).removesuffix("s") for k in range(len(parts)) for i in range(max(0, k - 1), k + 1)}
    return max((w for key, w in SENSITIVE.items() if any(e.endswith(key) or e == key.removesuffix("s") for e in ends)), default=0.0)


def randomness(literal: str) -> float:
    """Share of ``FULL_BITS`` that the characters of a literal carry, 0 for placeholders and plain words."""
    if _PLACEHOLDER.match(literal) or literal.isalpha() or " " in literal:
        return 0.0
    n = len(literal)
    bits = -sum(c * math.log2(c / n) for c in Counter(literal).values())
    return min(1.0, bits / FULL_BITS)


def is_plain(word: str) -> bool:
    """Whether a word is made of ordinary words or numbers, as in prose, names of variables and dates."""
    runs = _JOINT.split(word)
    return all(not x or x.isdigit() or (x.isalpha() and (not x.isascii() or bool(_CASED.fullmatch(x)))) for x in runs)


def is_prose(literal: str) -> bool:
    """Whether at least half of the characters are in plain words; a single word may not end in "!"."""
    words = _GAP.split(literal.strip())
    cores = [w.strip(_EDGE + "!" if len(words) > 1 else _EDGE) for w in words]
    return 2 * sum(len(w) for w in cores if not is_plain(w)) < max(1, sum(map(len, cores)))


def is_short_secret(name: str, literal: str, quoted: bool) -> bool:
    """Whether a strongly sensitive name makes a secret of a literal that is short or has spaces."""
    if sensitivity(name) < STRONG or len(literal) < MIN_SHORT or _PLACEHOLDER.match(literal):
        return False
    if literal.isdigit():
        return quoted and len(literal) >= MIN_ASSIGNED
    scheme, _, credential = literal.partition(" ")
    if scheme.lower() in ("bearer", "basic", "token") and " " not in credential.strip():
        return len(credential) >= MIN_SHORT and not _PLACEHOLDER.match(credential.strip()) and not is_prose(credential)
    return bool(_KEY_START.search(literal)) or not is_prose(literal)


def assigned_literals(text: str) -> list[tuple[str, str, int, int]]:
    """``(name, literal, start, end)`` of each assignment; an assigned name stands for the literal it holds."""
    held: dict[str, tuple[str, int, int]] = {}
    found, at = [], 0

    def read(line: str, start: int, end: int) -> None:
        for m in _PAIR.finditer(line, start, end):
            name, strings, bare = m.groups()
            if strings:
                literal = "".join(x[1:-1] for x in _PART.findall(strings))
                value = (literal, at + m.start(2) + 1, at + m.end(2) - 1)
                if ("=" in literal or ":" in literal) and not sensitivity(name):
                    # Connection strings and headers hold assignments of their own.
                    read(line, m.start(2) + 1, m.end(2) - 1)
            elif bare in held:
                value = held[bare]
            else:
                stop = _REST.match(line, m.end(3), end).end() if sensitivity(name) else m.end(3)
                value = (line[m.start(3) : stop], at + m.start(3), at + stop)
            held[name] = value
            found.append((name, *value))

    for line in text.split("\n"):
        if "=" in line or ":" in line:
            read(line, 0, len(line))
        at += len(line) + 1
    return found


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, value_start)`` of every secret, by start, then kind."""
    if not text:
        return []
    spans = []
    if _ASSIGN_HINT.search(text):
        # Values that are too short are dropped only after matching: they still use up their text.
        spans += [("assign", *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [("access", *m.span(), m.start()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span(), m.start()) for m in _HEX.finditer(text)]
    covered: dict[int, int] = {}
    for _, _, end, start in spans:
        covered[start] = max(end, covered.get(start, 0))
    literals = {
        (start, end) for name, literal, start, end in assigned_literals(text)
        if (s := sensitivity(name) or (0.9 if "@" in literal and _LOGIN.search(literal) else 0.0)) and (
            s * randomness(literal) >= MIN_SCORE
            # Short ones are listed only where the base patterns miss a part of them.
            or (covered.get(start, 0) < end and is_short_secret(name, literal, text[start - 1] in "\"'`")))
    }
    if "PRIVATE KEY" in text:
        literals |= {m.span() for m in _KEY_BLOCK.finditer(text)}
    spans += [("literal", start, end, start) for start, end in literals]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with the value of every secret replaced; names and syntax around it stay.

    Values that code computes are listed as assignments, but they are no secrets and stay too.
    """
    if not text:
        return text
    out, end = [], 0
    found = [x for x in find_secrets(text) if x[0] not in ("assign", "literal") or text[x[3] - 1] in "\"'`" or not _COMPUTED.match(text, x[3])]
    for start, stop in sorted((x[3], x[2]) for x in found):
        if start >= end:
            out += [text[end:start], mark]
        end = max(end, stop)
    return "".join(out) + text[end:] if out else text


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())])
    rows = [[dict(zip(("kind", "start", "end", "value_start"), s)) for s in find_secrets(x)] for x in texts.to_pylist()]
    return pa.array(rows, pa.list_(kind))


def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([redact(x) for x in texts.to_pylist()], pa.string())


def secret_spans(text: Column) -> Column:
    """All secrets of a text column as an array of ``(kind, start, end, value_start)``; never NULL."""
    return F.arrow_udf(_spans, "array<struct<kind:string,start:int,end:int,value_start:int>>")(text)


def without_secrets(text: Column) -> Column:
    """The text column with the values of secrets replaced by a mark; NULL stays NULL."""
    return F.arrow_udf(_redacted, "string")(text)
