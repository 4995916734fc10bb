r"""Chat template rendering and parsing, with escaping to prevent turn marker injection.

    <s>[SYS]Be brief.[/SYS][INST]What is <image:1>?[/INST][REPLY]A cat.</s>

Any other role is rendered as `[ROLE]name[SAYS]text[/ROLE]`. A control string in message text is
escaped with a backslash after its first character, `<\/s>`, and an already escaped one gets an
extra backslash. Escaped text thus contains no control strings, and unescaping is lossless.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import count

from curbrate.llm.content_parts import (
    Audio,
    Document,
    Image,
    Text,
    TokenCosts,
    parse_part,
)

_BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_SAYS = "[SAYS]"
_ROLE_END = "[/ROLE]"
_PLACEHOLDER_PREFIXES = ("<image:", "<audio:", "<document:")
_TRAINED_ROLE = "assistant"

_ALL_MARKERS = [
    _BOS_TOKEN,
    _ROLE,
    _SAYS,
    _ROLE_END,
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
]
_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, _ALL_MARKERS))})")
_CONTROL_START = re.compile(
    "|".join(
        rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
        for control in (*_ALL_MARKERS, *_PLACEHOLDER_PREFIXES)
    )
)
_ESCAPED_START = re.compile(rf"({_CONTROL_START.pattern})\\")


def escape(text: str) -> str:
    return _CONTROL_START.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED_START.sub(r"\1", text) if "\\" in text else text


class Transcript:
    """Visitor that renders turns into one string, with a numbered placeholder per attachment.

    `loss_spans` holds the spans of assistant text, and `attachments` holds each placeholder's span,
    URI and expanded token count. Offsets are in code points. If `opens` is false, the transcript
    continues an earlier one that contains `attachment_offset` placeholders.
    """

    def __init__(
        self, costs: TokenCosts, opens: bool = True, attachment_offset: int = 0
    ):
        self.turns = 0
        self.length = 0
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []
        self._costs = costs
        self._written: list[str] = []
        self._unwritten: list[str] = []
        self._is_trained = False
        self._numbers = count(attachment_offset + 1)
        self._write(_BOS_TOKEN if opens else "")

    def text(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterable[Mapping | None]) -> None:
        prefix, suffix = _ROLE_MARKERS.get(role) or (
            f"{_ROLE}{escape(role)}{_SAYS}",
            _ROLE_END,
        )
        self._is_trained = role == _TRAINED_ROLE
        self._write(prefix)
        for raw_part in filter(None, parts):
            parse_part(raw_part).accept(self)
        self._write_text()
        self._write(suffix)
        self.turns += 1

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a control string may span them.
        self._unwritten.append(part.text)

    def visit_image(self, part: Image) -> None:
        self._attach("image", part.uri, self._costs.of_image(part))

    def visit_audio(self, part: Audio) -> None:
        self._attach("audio", part.uri, self._costs.of_audio(part))

    def visit_document(self, part: Document) -> None:
        self._attach("document", part.uri, self._costs.of_document(part))

    def _attach(self, part_type: str, uri: str | None, n_tokens: int) -> None:
        self._write_text()
        span = self._write(f"<{part_type}:{next(self._numbers)}>")
        self.attachments.append(
            {"type": part_type, "uri": uri, **span, "tokens": max(n_tokens, 1)}
        )

    def _write_text(self) -> None:
        text, self._unwritten = "".join(self._unwritten), []
        span = self._write(escape(text))
        if text and self._is_trained:
            self.loss_spans.append(span)

    def _write(self, text: str) -> dict:
        self._written.append(text)
        self.length += len(text)
        return {"start": self.length - len(text), "end": self.length}


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn, leaving placeholders in place."""
    role_by_marker = {prefix: role for role, (prefix, _) in _ROLE_MARKERS.items()}
    _, *pieces = _MARKER_PATTERN.split(formatted_text)
    for marker, text in zip(pieces[::2], pieces[1::2]):
        if marker == _ROLE:
            role_by_marker[_SAYS] = unescape(text)
        elif marker in role_by_marker:
            yield role_by_marker[marker], unescape(text)
