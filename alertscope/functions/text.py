"""Text helpers shared by every extractor.

Alert mails arrive with mixed line ends and Unicode whitespace (NBSP after
labels, line separators inside subjects). The extraction rules treat
"whitespace" the way Python's ``str.isspace`` does, so the character class is
spelled out here once and reused by every pattern instead of relying on the
regex engine's own ``\\s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters (the str.isspace set): tab, LF, VT, FF, CR, the four
# information separators, space, NEL, NBSP, ogham space, the U+2000-U+200A
# spaces, line and paragraph separators, narrow NBSP, math space, ideographic
# space.  WS is the body of a regex character class.
WS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000"
)
S = f"[{WS}]"
NS = f"[^{WS}]"

# The same characters as a plain string, for btrim.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Line breaks of str.splitlines: LF, CR, VT, FF, FS, GS, RS, NEL, LS, PS.
LINE_BREAK = r"[\n\r\x0B\f\x1C\x1D\x1E\x85\u2028\u2029]"


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing whitespace (Unicode aware)."""
    return F.btrim(col, F.lit(WS_CHARS))


def normalise_line_ends(col: Column) -> Column:
    """CRLF, then any remaining bare CR, become LF."""
    return F.when(col.contains("\r"), F.regexp_replace(col, "\r\n?", "\n")).otherwise(col)


def decode_strict(content: Column) -> Column:
    """Bytes to text; null when the bytes are not valid UTF-8."""
    raw = content.cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def decode_lenient(content: Column) -> Column:
    """Bytes to text with invalid byte sequences dropped.

    ``make_valid_utf8`` substitutes U+FFFD for each invalid sequence; removing
    those gives the "ignore errors" decoding. Valid input is returned as is,
    so a genuine U+FFFD in valid text survives.
    """
    raw = content.cast("string")
    return F.when(F.is_valid_utf8(raw), raw).otherwise(
        F.regexp_replace(F.make_valid_utf8(raw), r"\x{FFFD}", "")
    )


def first_match(text: Column, pattern: str, group: int = 1, having: str = "") -> Column:
    """First (leftmost) match of ``pattern``'s group, or null when no match.

    Only usable where the group cannot legitimately be empty. ``having`` is
    plain text that every match holds: looking for it first is much faster.
    """
    found = F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))
    return F.when(text.contains(having), found) if having else found


def snippet(text: Column, max_chars: int) -> Column:
    """Trimmed text cut to ``max_chars`` with '...' appended when cut."""
    t = F.coalesce(strip_ws(text), F.lit(""))
    return F.when(F.length(t) > max_chars, F.concat(F.substring(t, 1, max_chars), F.lit("..."))).otherwise(t)
