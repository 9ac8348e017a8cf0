"""Typed message parts and a visitor that flattens them into text and placeholders."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields
from functools import singledispatchmethod
from itertools import groupby

from tenant_lake.llm.chat.template import PLACEHOLDERS, escape

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, "
    "pages: int>"
)


@dataclass(frozen=True)
class Text:
    text: str | None


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None


Part = Text | Image | Audio | Document

_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def parse_parts(rows: Iterable[Mapping | None] | None) -> list[Part]:
    """Parse structs into typed parts, skipping nulls.

    Adjacent text parts are merged so that a marker split across them is still escaped. A part of
    unknown type is treated as a document if it has a ``uri``, and as text otherwise.
    """
    parts: list[Part] = []
    for cls, group in groupby(filter(None, rows or []), _infer_part_type):
        if cls is Text:
            parts.append(Text("".join(row.get("text") or "" for row in group)))
        else:
            parts += (cls(*(row.get(f.name) for f in fields(cls))) for row in group)
    return parts


@dataclass(frozen=True)
class MediaTokenCosts:
    """Token costs of expanded media placeholders. A missing or invalid size counts as one unit."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256


@dataclass
class Flattener:
    """Visitor that collects text and attachments from markers and parts, in order.

    ``n_tokens`` counts only markers and expanded placeholders. ``texts`` are tokenized separately,
    because batching them across many conversations is much faster.
    """

    costs: MediaTokenCosts
    pieces: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    length: int = 0
    n_tokens: int = 0

    def mark(self, marker: str) -> None:
        self._append(marker, 1)

    @singledispatchmethod
    def visit(self, part: Part) -> None:
        raise TypeError(f"Not a content part: {part!r}")

    @visit.register
    def _visit_text(self, part: Text) -> None:
        self.texts.append(escape(part.text or ""))
        self._append(self.texts[-1], 0)

    @visit.register
    def _visit_image(self, part: Image) -> None:
        patch_dims = (
            _size_or_default(dim) / self.costs.patch_pixels
            for dim in (part.width, part.height)
        )
        self._attach("image", part.uri, math.prod(map(math.ceil, patch_dims)))

    @visit.register
    def _visit_audio(self, part: Audio) -> None:
        n_tokens = math.ceil(
            _size_or_default(part.seconds) * self.costs.tokens_per_second
        )
        self._attach("audio", part.uri, n_tokens)

    @visit.register
    def _visit_document(self, part: Document) -> None:
        n_tokens = math.ceil(_size_or_default(part.pages)) * self.costs.tokens_per_page
        self._attach("document", part.uri, n_tokens)

    def _attach(self, part_type: str, uri: str | None, n_tokens: int) -> None:
        self.attachments.append(
            dict(type=part_type, uri=uri, start=self.length, n_tokens=n_tokens)
        )
        self._append(PLACEHOLDERS[part_type], n_tokens)

    def _append(self, piece: str, n_tokens: int) -> None:
        self.pieces.append(piece)
        self.length += len(piece)
        self.n_tokens += n_tokens


def _infer_part_type(row: Mapping) -> type[Part]:
    return _PART_TYPES.get(row.get("type"), Document if row.get("uri") else Text)


def _size_or_default(value: float | None) -> float:
    return value if value is not None and 0 < value < 2**31 else 1
