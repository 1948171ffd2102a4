"""Secrets in documents, also inside encoded layers.

Each text starts a worklist. A layer is scanned, and what is encoded in it (URL
escapes, backslash escapes, base64 and compressed data) is unwrapped to further
layers until no new one turns up. Bytes that are not UTF-8 stay in a layer as single
surrogates, so text beside them is scanned and compressed data is not damaged; a layer seen before is not unwrapped
again, so cycles end. Every finding is mapped back to all parts of the original
text that it comes from. Compressed data are unpacked and scanned in overlapping
windows. Inside them, further compressed data of more than OVERLAP bytes can lie
across the end of a window; what follows there is not unpacked.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.documents import map_batches, read_documents

#: Kinds of secrets, in the order in which findings that start together are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{16,}")
#: Fewest characters of an assigned value and of an access key.
ASSIGN_LENGTH, ACCESS_LENGTH = 12, 18
MASK = "[secret]"
#: Bytes of decompressed data that are scanned at once, how many of them are scanned again with the next ones, and
#: how many are unpacked in one step.
WINDOW, OVERLAP, PIECE = 1 << 23, 1 << 20, 1 << 16

_KEYWORDS = ("passw", "secret", "token", "api")
#: What may stand between an escape character and its code if the character is itself escaped, any number of
#: times over and in both ways.
_PERCENT_AGAIN = "(?:25|5[Cc](?:x5[Cc]|u005[Cc])*(?:x25|u0025))"
_BACKSLASH_AGAIN = "(?:x5[Cc]|u005[Cc]|(?:x25|u0025)(?:25)*5[Cc])"
_CODE = "(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})"
_NESTED_URL = re.compile(f"%{_PERCENT_AGAIN}+(?=[0-9A-Fa-f]{{2}})")
_NESTED_BACKSLASH = re.compile(rf"\\{_BACKSLASH_AGAIN}+(?={_CODE})")
_URL = re.compile(f"(?:%{_PERCENT_AGAIN}*[0-9A-Fa-f]{{2}})+")
_BACKSLASH = re.compile(rf"""(?:\\{_BACKSLASH_AGAIN}*{_CODE}|\\[abfnrtv"'/\\])+""")
_ESCAPE = re.compile(r"\\(?:u(....)|x(..)|(.))")
_CONTROL = dict(zip("abfnrtv", "\a\b\f\n\r\t\v"))
#: A base64 run, also over several lines, and its parts without line breaks. Short words inside a line are passed over at once.
_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20}|[A-Za-z0-9+/_-]++[ \t\r]*\n)"
    r"(?:[A-Za-z0-9+/_-](?:[ \t\r]*\n[ \t]*(?=[A-Za-z0-9+/_-]))?+){20,}+={0,2}")
_LINE = re.compile("[A-Za-z0-9+/_-]+=*")
_URL_SAFE = str.maketrans("-_", "+/")
#: How gzip and zlib data start, as bytes and in a layer.
_PACKED = re.compile(b"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]")
_PACKED_TEXT = re.compile("\x1f\udc8b\x08|x[\x01\x5e\udc9c\udcda\u0680-\u06bf]")
#: Characters that stand for one byte, as the surrogates that bytes outside UTF-8 become.
_BYTES = {i: 0xDC00 + i for i in range(0x80, 0x100)}

Span = tuple[int, int, int]
Mapping = Callable[[int, int], tuple[int, int]]


def scan(text: str) -> list[Span]:
    """(start, number of the kind, end) of the secrets that stand in a text as they are."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _replaced(text: str, pattern: re.Pattern, decode: Callable[[str], str]) -> tuple[str, Mapping] | None:
    """The text with all matches decoded, and where each part of it came from."""
    parts, pieces, at, length = [], [], 0, 0
    for match in pattern.finditer(text):
        plain, decoded = text[at:match.start()], decode(match[0])
        pieces += [(length, at, True), (length + len(plain), match.start(), False)]
        parts += [plain, decoded]
        length += len(plain) + len(decoded)
        at = match.end()
    if not parts:
        return None
    pieces += [(length, at, True), (length + len(text) - at, len(text), True)]

    begins = [piece[0] for piece in pieces]

    def origin(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(begins, start) - 1, bisect_left(begins, end) - 1
        begin = pieces[first][1] + (start - pieces[first][0]) * pieces[first][2]
        return begin, pieces[last][1] + end - pieces[last][0] if pieces[last][2] else pieces[last + 1][1]

    return "".join([*parts, text[at:]]), origin


def _text(raw: bytes | bytearray) -> str:
    return raw.decode("utf-8", "surrogateescape")


def _raw(text: str) -> bytes:
    return text.encode("utf-8", "surrogateescape")


def _unescape_url(run: str) -> str:
    """All layers of a run of escapes at once; one by one, a long run would take as many layers as it has escapes."""
    return _text(bytes.fromhex(_NESTED_URL.sub("%", run).replace("%", "")))


def _unescape_backslash(run: str) -> str:
    run = _NESTED_BACKSLASH.sub(r"\\", run)
    units = (int(a or b, 16) if a or b else ord(_CONTROL.get(c, c)) for a, b, c in _ESCAPE.findall(run))
    return b"".join(unit.to_bytes(2, "big") for unit in units).decode("utf-16-be", "replace").translate(_BYTES)


def _from_base64(text: str, run: re.Match) -> Iterator[tuple[str, Mapping]]:
    """What a base64 run holds if it starts at its first, second, third or fourth character.

    Other text can stand directly before the encoded part or between two of them. A
    finding comes from the whole lines of the run that it touches.
    """
    lines = [line.span() for line in _LINE.finditer(text, *run.span())]
    digits = "".join(text[start:end] for start, end in lines).rstrip("=").translate(_URL_SAFE)
    begins = [0]
    for start, end in lines:
        begins.append(begins[-1] + end - start)
    for skipped in range(4):
        part = digits[skipped:]
        part = part[:-1] if len(part) % 4 == 1 else part
        inner = _text(base64.b64decode(part + "=" * (-len(part) % 4)))

        def size(at: int, inner: str = inner) -> int:
            return at if inner.isascii() else len(_raw(inner[:at]))

        def origin(start: int, end: int, size: Callable[[int], int] = size, skipped: int = skipped) -> tuple[int, int]:
            first = skipped + size(start) * 4 // 3
            last = skipped + (size(end) * 4 - 1) // 3
            return lines[bisect_right(begins, first) - 1][0], lines[bisect_right(begins, last) - 1][1]

        yield inner, origin


def _unpacked(raw: bytes, at: int) -> Iterator[tuple[bytes, int]]:
    """What the gzip or zlib data at a position hold, piece by piece, each with how far the data were read by then.

    Ends where the data do or where they are damaged.
    """
    stream, piece = zlib.decompressobj(zlib.MAX_WBITS | 32), b""
    while at < len(raw) or piece:
        given = raw[at:at + PIECE]
        try:
            piece = stream.decompress(given, PIECE)
        except zlib.error:
            return
        at += len(given) - len(stream.unconsumed_tail) - len(stream.unused_data)
        yield piece, at
        if stream.eof:
            if not raw.startswith(b"\x1f\x8b\x08", at):
                return
            stream = zlib.decompressobj(zlib.MAX_WBITS | 32)


def _decompressed(text: str) -> Iterator[tuple[str, Mapping]]:
    """What gzip and zlib data anywhere in a layer hold, also if their end is missing.

    Up to WINDOW bytes come as one layer. More come as several that overlap, so that a little
    data that unpacks to very much fits in memory. A finding comes from the whole of the data.
    """
    raw = _raw(text)
    for match in _PACKED.finditer(raw):
        end = None
        for piece, at in _unpacked(raw, match.start()):
            end = at if piece else end
        if end is None:
            continue
        span = len(_text(raw[:match.start()])), min(len(_text(raw[:end])), len(text))
        window, fresh = bytearray(), 0
        for piece, _ in _unpacked(raw, match.start()):
            window += piece
            fresh += len(piece)
            if len(window) >= WINDOW:
                yield _text(window), lambda start, end, span=span: span
                del window[:-OVERLAP]
                fresh = 0
        if fresh:
            yield _text(window), lambda start, end, span=span: span


def layers(text: str) -> Iterator[tuple[str, Mapping]]:
    """What is encoded directly in a text, each with the way back to it."""
    if "%" in text and (found := _replaced(text, _URL, _unescape_url)):
        yield found
    if "\\" in text and (found := _replaced(text, _BACKSLASH, _unescape_backslash)):
        yield found
    for run in _BASE64.finditer(text):
        yield from _from_base64(text, run)
    if _PACKED_TEXT.search(text):
        yield from _decompressed(text)


def _name(layer: str) -> bytes:
    return sha256(_raw(layer)).digest()


def _walk(text: str, inside: dict[bytes, set[Span]]) -> tuple[set[Span], dict[bytes, set[Span]]]:
    """The secrets of a text and of all layers inside it, and those of each layer that holds itself.

    `inside` has what is known of such layers. Only the layers on the way to the current one are in memory.
    """
    top = _name(text)
    found, cycles = {top: set(scan(text))}, set()
    way = [(top, layers(text), None)]
    while True:
        outer, inner, origin = way[-1]
        if step := next(inner, None):
            layer, place = step
            name = _name(layer)
            if name not in found:
                found[name] = set(scan(layer))
                way.append((name, layers(layer), place))
                continue
            if any(name == other for other, _, _ in way):
                cycles.add(name)
                spans = inside.get(name, ())
            else:
                spans = found[name]
        else:
            way.pop()
            if not way:
                return found[top], {name: found[name] for name in cycles}
            outer, spans, place = way[-1][0], found[outer], origin
        for start, kind, end in spans:
            begin, stop = place(start, end)
            found[outer].add((begin, kind, stop))


def scan_layers(text: str) -> list[Span]:
    """The secrets of a text and of all layers inside it, as spans of the text."""
    inside: dict[bytes, set[Span]] = {}
    while True:
        found, cycles = _walk(text, inside)
        if all(spans == inside.get(name, set()) for name, spans in cycles.items()):
            return sorted(found)
        inside = {name: set(spans) for name, spans in cycles.items()}


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, plain and spans for every row of `docs`.

    Both are arrays of (start, kind, end) in order, in characters of the text with
    the end exclusive and the kind as a position in KINDS. plain has what stands in
    the text as it is, spans also what its layers hold. NULL and empty texts have
    none. Repeated rows stay.
    """
    found = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    names = ("start", "kind", "end")

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [value or "" for value in batch.column(1).to_pylist()]
        columns = [
            pa.array([[dict(zip(names, span)) for span in search(value)] for value in texts], found)
            for search in (scan, scan_layers)
        ]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "plain", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<start:int,kind:int,end:int>>"
    return map_batches(docs.select("doc_id", text), step, f"doc_id {kind}, plain {spans}, spans {spans}")


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with every secret in `text` replaced by MASK; all other columns stay as they are.

    Overlapping findings are masked as one.
    """
    def masked(value: str | None) -> str | None:
        out, at = [], 0
        for start, _, end in scan_layers(value) if value else ():
            if end > at:
                if start >= at:
                    out += [value[at:start], MASK]
                at = end
        return "".join([*out, value[at:]]) if out else value

    place = docs.columns.index(text)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = pa.array([masked(value) for value in batch.column(place).to_pylist()], batch.column(place).type)
        arrays = [column if i == place else batch.column(i) for i in range(batch.num_columns)]
        return pa.RecordBatch.from_arrays(arrays, schema=batch.schema)

    # Columns are told apart by their places, as names can have any characters.
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    return map_batches(plain, step, plain.schema).toDF(*docs.columns)


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each kind stand in it, and where they and the encoded ones are."""
    def count(name: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == KINDS.index(name))).cast("long").alias(f"n_{name}")

    return find_secrets(read_documents(spark, folder)).select(
        "doc_id", *map(count, KINDS),
        F.sha2(_listed("plain").cast("binary"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"))
