"""Typed content parts of a chat turn, and their visitor interface."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

# Storage schema of a content part. Each `type` uses a subset of the other fields.
PART_SCHEMA = """struct<
    type string, text string, uri string, width int, height int, seconds double, pages int>"""
ATTACHMENT_TYPES = ("image", "audio", "document")


class PartVisitor(Protocol):
    def visit_text(self, part: "Text") -> None: ...

    def visit_image(self, part: "Image") -> None: ...

    def visit_audio(self, part: "Audio") -> None: ...

    def visit_document(self, part: "Document") -> None: ...


@dataclass(frozen=True)
class Text:
    text: str

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int
    height: int

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


def parse_part(raw_part: Mapping) -> Text | Image | Audio | Document:
    """Parse a `PART_SCHEMA` record. Unknown types become text; null or invalid sizes become 0."""

    def get_size(field_name: str) -> float:
        value = raw_part[field_name] or 0
        return value if 0 < value < 2**31 else 0

    match raw_part["type"]:
        case "image":
            return Image(raw_part["uri"], get_size("width"), get_size("height"))
        case "audio":
            return Audio(raw_part["uri"], get_size("seconds"))
        case "document":
            return Document(raw_part["uri"], get_size("pages"))
    return Text(raw_part["text"] or "")


@dataclass(frozen=True)
class TokenCosts:
    """Number of tokens an attachment placeholder expands to. `Transcript` applies a minimum of 1."""

    patch_pixels: int = 28
    per_audio_second: float = 25
    per_page: int = 256

    def of_image(self, image: Image) -> int:
        sides = (image.width, image.height)
        return math.prod(math.ceil(side / self.patch_pixels) for side in sides)

    def of_audio(self, audio: Audio) -> int:
        return math.ceil(audio.seconds * self.per_audio_second)

    def of_document(self, document: Document) -> int:
        return document.pages * self.per_page
