"""Decoding and splitting of text that may not be valid UTF-8."""

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid UTF-8 byte sequences, as defined in RFC 3629.
_VALID_BYTES = (
    r"[\x00-\x7F]+"
    r"|[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)
_SINGLE_BYTE_ENCODING = "ISO-8859-1"
_IRREGULAR_SPACING = ("  ", "\t", "\n", "\v", "\f", "\r")


def drop_invalid_utf8(raw: Column) -> Column:
    """Decode bytes or an unvalidated string as UTF-8, dropping invalid byte sequences.

    The cleanup operates on raw bytes, so any U+FFFD already in the input is preserved.
    """
    text = raw.cast("string")
    latin1_text = F.decode(raw.cast("binary"), _SINGLE_BYTE_ENCODING)
    valid_sequences = F.regexp_replace(
        latin1_text, rf"({_VALID_BYTES})|[\x80-\xFF]", "$1"
    )
    repaired = F.encode(valid_sequences, _SINGLE_BYTE_ENCODING).cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def split_lines(text: Column) -> Column:
    """Split on CRLF, LF or CR, keeping empty lines. A trailing newline adds no extra line."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*)(?:\r\n?|\n)?"), 1)


def split_words(text: Column) -> Column:
    """Split text on whitespace, returning null if there are no words.

    For performance, the regex replacement only runs on text with irregular whitespace.
    """
    has_irregular_spacing = reduce(or_, map(text.contains, _IRREGULAR_SPACING))
    single_spaced = F.when(
        has_irregular_spacing, F.regexp_replace(text, r"\s+", " ")
    ).otherwise(text)
    return F.split(empty_as_null(F.trim(single_spaced)), " ")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, following hostname comparison rules."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return ~text.rlike(r"\S")
