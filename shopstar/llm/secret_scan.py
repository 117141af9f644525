"""Secret scanning through nested encodings.

Each text is a worklist's first layer. Every layer is scanned for secrets, and
the layers hidden in it (percent-encoding, Unicode escapes, base64, compressed
data in base64) are unwrapped in turn until no new layer appears. A layer seen
before at the same place is skipped, so a text that unwraps to itself ends too.
Spans found in an inner layer are mapped back to the outer text.
"""

from __future__ import annotations

import binascii
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from shopstar.llm.storage import map_texts

#: Kinds of secrets in report order: pattern, group that holds the secret, its least length.
KINDS = {
    "assign": (
        re.compile(
            r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
#: A run may be wrapped into lines.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}")
#: Secrets and what encodes them are ASCII of at least this length.
READABLE = re.compile(rb"[\t\r\n\x20-\x7e]{16,}")
#: How gzip and zlib data begin.
COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
#: Compressed data is unfolded and scanned in blocks of so many bytes, which overlap.
BLOCK, OVERLAP = 1 << 25, 1 << 16
ENCODED = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\\r\n"
COLUMNS = "spans array<struct<kind:string,start:int,end:int,layer:string>>"


class Layer(NamedTuple):
    text: str
    path: str  #: encodings unwrapped so far, outermost first; empty for the text itself
    place: Callable[[int, int], tuple[int, int]]  #: maps a span of this layer to the outer text


def _secrets(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, least) in KINDS.items():
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                yield kind, m.start(), m.end()


def _replaced(layer: Layer, name: str, pattern: re.Pattern, decode: Callable[[str], str]) -> Iterator[Layer]:
    """The layer with every encoded run decoded in place."""
    pieces, bounds, at, out = [], [], 0, 0
    for m in pattern.finditer(layer.text):
        plain = decode(m[0])
        pieces += [layer.text[at : m.start()], plain]
        out += m.start() - at
        bounds.append((out, out + len(plain), m.start(), m.end()))
        out, at = out + len(plain), m.end()
    if not bounds:
        return

    def outer(i: int, end: bool) -> int:
        # Inside a decoded run the whole encoded run counts.
        shift = 0
        for low, high, start, stop in bounds:
            if i < low or (end and i == low):
                break
            if i < high or (end and i == high):
                return stop if end else start
            shift = stop - high
        return i + shift

    yield Layer(
        "".join(pieces) + layer.text[at:], f"{layer.path}/{name}", lambda a, b: layer.place(outer(a, False), outer(b, True))
    )


def _percent(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _escape(run: str) -> str:
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")


def _unfolded(data: memoryview) -> Iterator[tuple[bytes, int]]:
    """Small parts of the unfolded data, up to its end or first fault, with the bytes read so far."""
    unfold = zlib.decompressobj(wbits=47)  # 47: zlib or gzip, told by the header
    for at in range(0, len(data), 512):
        rest = data[at : at + 512]
        while rest and not unfold.eof:
            try:
                part = unfold.decompress(rest, 1 << 20)
            except zlib.error:
                return
            rest = unfold.unconsumed_tail
            yield part, min(at + 512, len(data)) - len(unfold.unused_data)
        if unfold.eof:
            return


def _inflated(data: memoryview, block: int) -> Iterator[tuple[bytes, int]]:
    """All of the unfolded data in overlapping blocks, with the bytes it was read from.

    An encoded run at the end of a block begins the next one, unless it fills the block.
    """
    held, used = bytearray(), 0
    whole = True
    for part, used in _unfolded(data):
        held += part
        if len(held) >= block + OVERLAP:
            whole = False
            yield bytes(held), len(data)
            run = len(held) - len(held.rstrip(ENCODED))
            del held[: -max(OVERLAP, run if run < block // 2 else 0)]
    yield bytes(held), used if whole else len(data)


def _readable(data: bytes, block: int) -> Iterator[tuple[str, bytes, int, int]]:
    """Text in ``data``, plain or compressed, among whatever else: encoding, text, start and end."""
    parts = [m.span() for m in READABLE.finditer(data)]
    if parts:
        yield "base64", data, parts[0][0], parts[-1][1]
    at = 0
    while head := COMPRESSED.search(data, at):
        at = head.start() + 1
        for plain, used in _inflated(memoryview(data)[head.start() :], block):
            if READABLE.search(plain):
                yield "compressed", plain, head.start(), head.start() + used
                at = max(at, head.start() + used)


def _lines_around(run: re.Match, low: int, high: int) -> tuple[int, int]:
    """Span of the lines of ``run`` that hold its characters ``low`` to ``high``, line breaks not counted."""
    start, end, at = run.start(), run.end(), 0
    for line in re.finditer(r"[^\r\n]+", run[0]):
        if at <= low:
            start = run.start() + line.start()
        if at < high:
            end = run.start() + line.end()
        at += len(line[0])
    return start, end


def _blobs(layer: Layer, block: int) -> Iterator[Layer]:
    """Readable text inside base64 runs, compressed or plain.

    Words and separators before the encoded data can belong to the run, so it
    is decoded from each of its first four characters.
    """
    for m in BASE64.finditer(layer.text):
        run = "".join(m[0].rstrip("=").split()).replace("-", "+").replace("_", "/")
        for skip in range(4):
            part = run[skip : len(run) - ((len(run) - skip) % 4 == 1)]
            data = binascii.a2b_base64(part + "=" * (-len(part) % 4))
            for name, plain, low, high in _readable(data, block):
                start, end = _lines_around(m, skip + low * 4 // 3, skip + high * 4 // 3)
                place = layer.place(start, end)
                yield Layer(plain.decode("utf-8", "replace"), f"{layer.path}/{name}", lambda a, b, place=place: place)


def _hidden(layer: Layer, block: int) -> Iterator[Layer]:
    yield from _blobs(layer, block)
    if "%" in layer.text:
        yield from _replaced(layer, "percent", PERCENT, _percent)
    if "\\u" in layer.text:
        yield from _replaced(layer, "escape", ESCAPE, _escape)


def scan_text(text: str, block: int = BLOCK) -> list[tuple[str, int, int, str]]:
    """All secrets as (kind, start, end, layer), ordered by start and kind.

    Starts and ends count code points of ``text``, ends exclusive. ``layer``
    is empty for secrets that stand in the text as they are. A secret that an
    inner layer shows again at the same place is reported once. Compressed data
    is scanned to its end, about ``block`` bytes at a time, so that archives
    built to fill the memory do not.
    """
    todo, seen, found = [iter([Layer(text, "", lambda a, b: (a, b))])], set(), {}
    while todo:
        layer = next(todo[-1], None)
        if layer is None:
            todo.pop()
            continue
        key = (hash(layer.text), layer.place(0, len(layer.text)))
        if key in seen:
            continue
        seen.add(key)
        for kind, start, end in _secrets(layer.text):
            at = (*layer.place(start, end), kind)
            found[at] = min(found.get(at, layer.path), layer.path, key=lambda path: path.count("/"))
        todo.append(_hidden(layer, block))
    order = list(KINDS)
    spans = sorted(found.items(), key=lambda x: (x[0][0], order.index(x[0][2]), x[0][1]))
    return [(kind, start, end, path.lstrip("/")) for (start, end, kind), path in spans]


def scan(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the secret ``spans`` of every document.

    A null or empty text has no spans; repeated rows are scanned each on their
    own, and other columns are ignored.
    """

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end", "layer"), s, strict=True)) for s in scan_text(t or "")]
                for t in batch["text"]
            ]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    return map_texts(documents, scanned, COLUMNS)
