"""Text and byte expressions: literal splitting, integer recognition, UTF-8
conversion and line-end counting.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation and work the same in batch and streaming plans.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_JAVA_REGEX_META = set("\\^$.|?*+()[]{}-&#/!<>=:\"'~`%@,;")


def regex_literal(text: str) -> str:
    """Escape ``text`` so that a Java regular expression matches it literally."""
    out = []
    for ch in text:
        if ch in _JAVA_REGEX_META or (ch.isascii() and not ch.isalnum()):
            out.append("\\" + ch)
        elif ord(ch) > 0xFFFF:
            out.append("\\x{%X}" % ord(ch))
        else:
            out.append(ch)
    return "".join(out)


def split_literal(col: Column, sep: str) -> Column:
    """Split on every occurrence of ``sep`` taken literally, keeping empty
    pieces at the start, middle and end; an empty string gives ``['']``."""
    if sep == "":
        raise ValueError("separator must not be empty")
    return F.split(col, regex_literal(sep), -1)


def _ranges(chars: list[int]) -> str:
    """Render code points as a compact Java character-class body."""
    parts = []
    start = prev = None
    for cp in chars:
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            parts.append((start, prev))
            start = prev = cp
    if start is not None:
        parts.append((start, prev))
    body = []
    for lo, hi in parts:
        body.append("\\x{%X}" % lo if lo == hi else "\\x{%X}-\\x{%X}" % (lo, hi))
    return "".join(body)


@lru_cache(maxsize=1)
def _unicode_tables() -> tuple[str, str, str, str]:
    """Unicode decimal digits and white space, built from the character
    database by rule: every code point of category Nd, mapped to its decimal
    value, and every code point that counts as white space for integer text."""
    digits = [cp for cp in range(sys.maxunicode + 1) if unicodedata.category(chr(cp)) == "Nd"]
    spaces = [cp for cp in range(sys.maxunicode + 1) if chr(cp).isspace()]
    from_chars = "".join(chr(cp) for cp in digits if not chr(cp).isascii())
    to_chars = "".join(str(unicodedata.decimal(chr(cp))) for cp in digits if not chr(cp).isascii())
    return _ranges(digits), _ranges(spaces), from_chars, to_chars


def integer_text_pattern() -> str:
    """Regex for integer text: optional surrounding white space, optional sign,
    then one or more decimal digits of any script.  Group 1 holds sign and digits."""
    digits, spaces, _, _ = _unicode_tables()
    return f"^[{spaces}]*([+-]?[{digits}]+)[{spaces}]*\\z"


_ASCII_INTEGER = "^[0-9]{1,18}\\z"


BEYOND_LONG = 10 ** 18


def integer_as_long(col: Column) -> Column:
    """Value of integer text as a ``bigint``; null when ``col`` is not integer
    text (:func:`integer_text_pattern`).

    Integer text of any length counts: a value beyond the ``bigint`` range
    reads as ``+-10**18``, which keeps it an integer and keeps it out of any
    small range.  Plain ASCII digits, the common case, are settled by a short
    pattern and a cast; the Unicode rule runs only for the rest."""
    _, _, from_chars, to_chars = _unicode_tables()
    core = F.regexp_extract(col, integer_text_pattern(), 1)
    ascii_core = F.translate(core, from_chars, to_chars)
    overflow = F.when(ascii_core.startswith("-"), F.lit(-BEYOND_LONG)).otherwise(F.lit(BEYOND_LONG))
    return (F.when(col.rlike(_ASCII_INTEGER), col.try_cast("bigint"))
            .when(core != "", F.coalesce(ascii_core.try_cast("bigint"), overflow)))


def utf8_text(content: Column, strict: bool = False) -> Column:
    """Decode bytes as UTF-8.  Invalid bytes give null, or fail the job when
    ``strict`` is set.  Empty bytes give ''."""
    as_text = content.cast("string")
    valid = F.is_valid_utf8(as_text)
    if strict:
        return F.when(content.isNull(), F.lit(None).cast("string")).when(valid, as_text).otherwise(
            F.raise_error(F.lit("payload is not valid UTF-8")).cast("string"))
    return F.when(valid, as_text)


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return F.encode(text, "UTF-8")


def count_byte(content: Column, byte_char: str) -> Column:
    """Number of occurrences of one ASCII byte in binary content, counted on the
    raw bytes, so invalid UTF-8 elsewhere does not change the result."""
    raw = content.cast("string")
    return (F.octet_length(raw) - F.octet_length(F.replace(raw, F.lit(byte_char), F.lit("")))).cast("bigint")


def count_lf(content: Column) -> Column:
    """Number of LF (0x0A) bytes in ``content``."""
    return count_byte(content, "\n")


def count_reader_lines(content: Column) -> Column:
    """Lines as a line reader sees them: pieces ended by CRLF, a lone LF or a
    lone CR (CRLF is one end), plus a non-empty unterminated last piece."""
    raw = content.cast("string")
    n_lf = count_byte(content, "\n")
    n_cr = count_byte(content, "\r")
    n_crlf = ((F.octet_length(raw) - F.octet_length(F.replace(raw, F.lit("\r\n"), F.lit("")))) / 2).cast("bigint")
    last = F.substring(content, -1, 1)
    unterminated = (F.octet_length(content) > 0) & ~last.isin(bytearray(b"\n"), bytearray(b"\r"))
    return n_lf + n_cr - n_crlf + F.when(unterminated, 1).otherwise(0).cast("bigint")


def comma_separated(line: Column, count: int) -> Column:
    """The ``count`` fields of a comma-separated line, null if it has more, fewer or broken ones.

    A field holds no double quote or is wholly enclosed in them; then commas inside
    belong to it, and a doubled quote means one."""
    pattern = "^" + ",".join([r'([^",]*+|"(?:[^"]|"")*+")'] * count) + r"\z"
    as_written = F.array(*[F.regexp_extract(line, pattern, i + 1) for i in range(count)])
    fields = F.transform(as_written, lambda field: F.when(field.startswith('"'), F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field))
    plain = F.split(line, ",", -1)
    return F.when(~line.contains('"'), F.when(F.size(plain) == count, plain)).when(line.rlike(pattern), fields)
