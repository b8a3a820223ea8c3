"""Text and byte helpers: UTF-8 checks, white space tests and sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that does not count as content in a scan or a save request:
# tab, LF, VT, FF, CR, space, no-break space, ogham space mark, en quad to hair
# space, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space and the byte order mark.
WHITE_SPACE_CLASS = (r"\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}")


def has_content(text: Column) -> Column:
    """True when ``text`` holds a character outside the white-space set (false for null/empty)."""
    return F.coalesce(text.rlike(f"[^{WHITE_SPACE_CLASS}]"), F.lit(False))


def utf8_text(payload: Column) -> Column:
    """Decoded text when the bytes are well-formed UTF-8, else null (never throws)."""
    return F.try_validate_utf8(payload.cast("string"))


def utf8_valid(payload: Column) -> Column:
    return F.coalesce(F.is_valid_utf8(payload.cast("string")), F.lit(False))


def utf8_lossy(payload: Column) -> Column:
    """Text with each invalid byte sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(payload.cast("string"))


def utf8_length(text: Column) -> Column:
    """Size of a string in UTF-8 bytes."""
    return F.octet_length(text)
