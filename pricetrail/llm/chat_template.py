"""A chat template that escapes control tokens to prevent injection, and parsers for its output."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substring,
    substring_index,
    transform,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening`` role ``separator`` text ``closing``.

    In roles and texts, these markers, the ``reserved`` tokens of other common templates and ``&#``
    are escaped by replacing their first character with a numeric character reference. Escaping is
    lossless.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        # Bracketed tokens cannot overlap, so none can form across a text boundary or by escaping.
        control_pattern = re.compile(r"<[^<>\[\]&]+>|\[[^<>\[\]&]+\]")
        if not all(map(control_pattern.fullmatch, self._controls)):
            raise ValueError(
                "a control string must be one name in angle or square brackets"
            )
        if len({self.opening, self.separator, self.closing}) < 3:
            raise ValueError("opening, separator and closing must differ")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    @property
    def _escapes(self) -> list[tuple[str, str]]:
        return [(raw, f"&#{ord(raw[0])};{raw[1:]}") for raw in ("&#", *self._controls)]

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        for raw, escaped in self._escapes:
            text = replace(text, lit(raw), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        for raw, escaped in reversed(self._escapes):
            text = replace(text, lit(escaped), lit(raw))
        return text

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return concat(lit(self.opening), self.escape(role), lit(self.separator))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into (role, text) turns."""

        def parse_turn(body: Column) -> Column:
            role, text = (
                substring_index(body, self.separator, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        pattern = lit(rf"(?s)\Q{self.opening}\E(.*?)\Q{self.closing}\E")
        return transform(regexp_extract_all(formatted, pattern, 1), parse_turn)

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each (start, end) span in a formatted conversation."""

        def extract_text(span: Column) -> Column:
            start, end = span["start"], span["end"]
            return self.unescape(substring(formatted, start + 1, end - start))

        return transform(spans, extract_text)
