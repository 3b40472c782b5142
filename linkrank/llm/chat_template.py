"""Column expressions for formatting and parsing conversations with a chat template."""

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    decode,
    encode,
    lit,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
)

# The decoder strips one leading BOM. Prepending this one preserves a BOM in the original text.
BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template that formats each turn as ``opening + role + separator + text + closing``.

    Control tokens in a role or text are escaped with a backslash after their first character, so
    ``</s>`` becomes ``<\/s>``. Tokens that already have backslashes there get one more, which makes
    escaping reversible. All other text is unchanged.

    Attributes:
        reserved: Additional strings that tokenizers or models would interpret as control tokens.
        trained_roles: The roles whose text is included in the training loss.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        # Allow brackets only at the ends, so control tokens cannot overlap or contain each other.
        all_bracketed = all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", token) for token in self._controls
        )
        if not all_bracketed or len({self.opening, self.separator, self.closing}) < 3:
            raise ValueError(
                "control strings must be distinct and look like <name> or [name]"
            )

    def escape(self, text: Column) -> Column:
        """Escape every control token in ``text``."""
        return regexp_replace(text, f"({self._first_characters('*')})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, rf"({self._first_characters('+')})\\", "$1")

    def header(self, role: Column) -> Column:
        """Build the header that precedes the text of a turn."""
        return concat(lit(self.opening), self.escape(role), lit(self.separator))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role, text`` structs."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(turn, self.separator, 1)
            text = substring_index(
                substring_index(turn, self.separator, -1), self.closing, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.opening)), ""), parse_turn
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text of each ``start, length`` span (zero-based, in code points).

        With UTF-8, each span would require a scan from the start of the conversation. Encoding it
        once as fixed-width UTF-32 keeps the runtime linear regardless of the number of turns.
        """

        def extract_span(utf32: Column, span: Column) -> Column:
            span_bytes = substring(utf32, 4 * span["start"] + 1, 4 * span["length"])
            return self.unescape(
                decode(concat(lit(BYTE_ORDER_MARK), span_bytes), "UTF-32")
            )

        # Wrap the encoding in an array so that it is evaluated once rather than per span.
        encoded = array(encode(formatted, "UTF-32"))
        return transform(
            encoded,
            lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
        )[0]

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def _first_characters(self, quantifier: str) -> str:
        """Build a regex for a control token's first character, followed by ``quantifier`` backslashes."""
        return "|".join(
            rf"{re.escape(token[0])}(?=\\{quantifier}+{re.escape(token[1:])})"
            for token in self._controls
        )
