"""Passwords, tokens and keys in texts, found by what they are assigned to.

Known shapes come first: a telling word with a value, access key ids, and long hexadecimal
runs. Then the text is read as source code or configuration. A lexer splits it into names,
string literals and assignment signs, which give name-literal pairs: ``name = "value"``,
``"name": "value"``, ``box["name"] = 'value'``, ``NAME=value``. Constants are propagated, so
a literal that reaches ``db_password`` through other names or as a part of a sum is found
where it stands. A literal's score is how telling its target's name is, lowered if the
literal looks like a placeholder or a plain word."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routemeter.llm.batches import small_batches

ASSIGN, ACCESS, HEX, LITERAL = KINDS = ("assign", "access", "hex", "literal")
#: How surely a name with this part holds a secret.
TELLING = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 0.9, "credential": 0.8,
    "token": 0.8, "apikey": 0.9, "accesskey": 0.9, "privatekey": 1.0, "authkey": 0.8, "connectionstring": 0.7,
}
#: Literals that stand for a value to be filled in.
PLACEHOLDER = re.compile(r"\$\{|\{\{|\{\w*\}|%\(|<\w|example|changeme|your|placeholder|dummy|x{4}|\*{3}", re.I)
LEAST_SCORE = 0.5
LEAST_LENGTH = 6
#: An unquoted run of more characters is data, not a value.
LONGEST_BARE = 4096

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"""(?P<name>[^\W\d][\w$]*(?:[.-][^\W\d][\w$]*)*)|(?P<quote>\"{3}|'{3}|["'`])|(?P<sign>:=|=>|(?<![=!<>:+*/%-])[=:](?![=:]))|(?P<mark>[\[\]+\n])""")
_REST = {q: re.compile(rf"((?:\\.|[^{q}\\{'' if q == '`' else chr(92) + 'n'}])*+){q}") for q in "\"'`"}
_BARE = re.compile(r"""[ \t]*([^\s"'`,;(){}\[\]<>]*+)""")
_STRING_PREFIX = re.compile(r"[bfru]{1,2}", re.I)

_AFTER_BARE = ("", " ", "\t", "\r", "\n", ",", ";")
#: A text without any of these holds no telling name and no telling word.
_ROOTS = ("pass", "pwd", "secret", "credential", "token", "key", "connection")
#: A sum of more literals is data, not a secret.
MOST_PARTS = 1000

Token = tuple[str, str, int, int]
Span = tuple[str, int, int, str, float]


def lexed(text: str) -> Iterator[Token]:
    """(kind, value, start, end) of names, string literals, assignment signs and the marks
    ``[``, ``]``, ``+`` and line end. A literal's place is that of its content. A quote that
    is never closed, or an apostrophe inside a word, is no literal."""
    at, open_until, name_end, name = 0, {}, -1, ""
    while found := _TOKEN.search(text, at):
        kind, value, at = found.lastgroup, found[0], found.end()
        if kind == "quote":
            inside = found.start() == name_end and not _STRING_PREFIX.fullmatch(name)
            if inside or found.start() < open_until.get(value, 0):
                continue
            end = text.find(value, at) if len(value) == 3 else rest.end(1) if (rest := _REST[value].match(text, at)) else -1
            if end >= 0:
                yield "literal", text[at:end], at, end
                at = end + len(value)
            else:
                line = text.find("\n", at) if value in ("'", '"') else -1
                open_until[value] = len(text) if line < 0 else line
            continue
        if kind == "name":
            name, name_end = value, at
        yield kind, value, found.start(), at


def _targets(before: list[Token]) -> list[str]:
    """The names that an assignment sign after these tokens gives a value to."""
    if not before:
        return []
    if before[-1][1] == "]" and len(before) > 1:
        before = before[:-1]
    names = [before[-1][1]] if before[-1][0] in ("name", "literal") else []
    if len(before) > 2 and before[-2][0] == "sign" and before[-3][0] == "name":
        names.append(before[-3][1])  # name: type = value
    return names


def _value(text: str, tokens: list[Token], i: int) -> list[Token]:
    """The literals and names whose sum follows the assignment sign ``tokens[i]``, or the
    unquoted value there."""
    end, value, j = tokens[i][3], [], i + 1
    while j < len(tokens) and tokens[j][0] in ("literal", "name"):
        if tokens[j][0] == "name" and j + 1 < len(tokens) and tokens[j + 1][0] == "literal" and tokens[j + 1][2] - tokens[j][3] in (1, 3):
            j += 1  # f"..." and the like
        value.append(tokens[j])
        if j + 1 == len(tokens) or tokens[j + 1][1] != "+":
            break
        j += 2
    if any(t[0] == "literal" for t in value):
        return value
    bare = _BARE.match(text, end, end + LONGEST_BARE)
    start, stop = bare.span(1)
    if start < stop < end + LONGEST_BARE and text[stop : stop + 1] in _AFTER_BARE and any(map(str.isdigit, bare[1])):
        return [("literal", bare[1], start, stop)]
    return value


def assignments(text: str) -> Iterator[tuple[list[str], list[Token]]]:
    """Names, and the literals and names that make up the value assigned to them."""
    tokens = list(lexed(text))
    for i, token in enumerate(tokens):
        if token[0] == "sign" and (names := _targets(tokens[max(0, i - 4) : i])) and (value := _value(text, tokens, i)):
            yield names, value


def telling(name: str) -> float:
    """How surely something of this name is a secret."""
    plain = re.sub(r"[\W_]", "", name).lower()
    return max((s for part, s in TELLING.items() if part in plain), default=0.0)


def plausible(value: str) -> float:
    """How much a value looks like a secret rather than a word or a placeholder."""
    if len(value) < LEAST_LENGTH or len(set(value)) < 4 or PLACEHOLDER.search(value) or any(c.isspace() for c in value.strip()):
        return 0.0
    return 1.0 if any(c.isdigit() for c in value) or not value.isalpha() else 0.7


def assigned_secrets(text: str) -> list[Span]:
    """Literals that reach a telling name: kind, start, end, name and score.

    A name stands for what it was given last, or, before that, for what it gets later."""
    constants: dict[str, list[Token]] = {}
    best: dict[tuple[int, int], tuple[float, str]] = {}
    open_ends = []

    def settle(names: list[str], value: list[Token]) -> None:
        parts = [p for t in value for p in (constants.get(t[1], ()) if t[0] == "name" else (t,))]
        if not parts or len(parts) > MOST_PARTS:
            return
        constants.update((n, parts) for n in names)
        sure, name = max((telling(n), n) for n in names)
        if sure and (sure := sure * plausible("".join(p[1] for p in parts))) >= LEAST_SCORE:
            for _, _, start, end in parts:
                best[start, end] = max(best.get((start, end), (0.0, "")), (sure, name))

    for names, value in assignments(text):
        if all(t[0] == "literal" or t[1] in constants for t in value):
            settle(names, value)
        else:
            open_ends.append((names, value))
    for names, value in reversed(open_ends):
        settle(names, value)
    return [(LITERAL, start, end, name, sure) for (start, end), (sure, name) in best.items() if start < end]


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text by start and kind: kind, start and end in characters, the name
    that a literal was assigned to (else empty), and a score."""
    lower = text.lower()
    found: list[Span] = [(HEX, *m.span(), "", 1.0) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(ACCESS, *m.span(), "", 1.0) for m in _ACCESS.finditer(text)]
    if any(root in lower for root in _ROOTS):
        found += [(ASSIGN, *m.span(), "", 1.0) for m in _ASSIGN.finditer(text) if len(m[1]) >= LEAST_LENGTH]
        found += assigned_secrets(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPAN = "struct<kind: string, start: long, end: long, name: string, score: double>"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: every secret's ``kind``, ``start`` and ``end`` (exclusive) in
    characters, the ``name`` a literal was assigned to, and its ``score``.

    Missing and empty texts hold none. Repeated rows are scanned each."""
    slim = docs.select("doc_id", "text")
    schema = StructType.fromDDL(f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, found array<{SPAN}>")
    kind = to_arrow_schema(schema).field("found").type

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in kind.value_type]
        for batch in small_batches(batches):
            found = [[dict(zip(names, span, strict=True)) for span in find_secrets(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "found"])

    return slim.mapInArrow(scanned, schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(docs: DataFrame) -> DataFrame:
    """Every document's number of secrets of each known shape, a digest of their places, and
    the ``spans`` of all secrets as ``kind:start:end``."""
    found = F.col("found")
    counts = [(F.size(found) - F.size(F.array_remove(found["kind"], k))).cast("long").alias(f"n_{k}") for k in (ASSIGN, ACCESS, HEX)]
    shapes = _listed(F.filter(found, lambda s: s["kind"] != LITERAL))
    return scan_secrets(docs).select("doc_id", *counts, F.sha2(shapes.cast("binary"), 256).alias("base_sha256"), _listed(found).alias("spans"))
