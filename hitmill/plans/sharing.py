"""Pseudonymized log exports for sharing with external analysts."""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.http import ANONYMOUS
from hitmill.operators import parse
from hitmill.sources.text import scan_log_lines, write_lines

log = logging.getLogger(__name__)

_PSEUDONYM_HEX_DIGITS = 32
# The inner and outer padding of HMAC, from RFC 2104.
_HMAC_PADS = (0x36, 0x5C)


@dataclass(frozen=True)
class PseudonymizedLogs:
    """Pseudonymized records, including passthrough input columns, and the export's line counts."""

    records: DataFrame
    written_lines: int
    withheld_lines: int


def pseudonymize_logs(
    lines: DataFrame, output: str, secret: bytes
) -> PseudonymizedLogs:
    """Write well-formed lines to a new directory, with hosts and usernames pseudonymized.

    Idents, query strings and trailing fields are removed, and malformed lines are dropped. The
    same secret yields the same pseudonyms, so exports can be analysed together. Neither the secret
    nor a reverse mapping is written, but Spark's query plans contain key material: protect its
    event logs as you would the secret.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    host, user = F.col("host"), F.col("auth_user")
    user_alias = F.when(user == ANONYMOUS, user).otherwise(
        hmac_pseudonym("user", user, secret)
    )
    records = parse.type_status(parse.extract_fields(lines)).select(
        *lines.drop("line").columns,
        hmac_pseudonym("host", host, secret).alias("host_alias"),
        user_alias.alias("user_alias"),
        "time",
        F.regexp_replace("request", r"\?\S*", "").alias("request"),
        "status",
        "size_text",
    )
    fields = ("host_alias", "user_alias", "time", "request", "status", "size_text")
    write_lines(
        records.select(F.format_string('%s - %s [%s] "%s" %03d %s', *fields)), output
    )

    written_count = scan_log_lines(lines.sparkSession, output).count()
    result = PseudonymizedLogs(records, written_count, lines.count() - written_count)
    log.info(
        "wrote %d lines and withheld %d", result.written_lines, result.withheld_lines
    )
    return result


def hmac_pseudonym(field: str, value: Column, secret: bytes) -> Column:
    """Return the first 32 hex digits of the HMAC-SHA256 of `<field>:<value>`."""
    block_size = hashlib.sha256().block_size
    key = (
        hashlib.sha256(secret).digest() if len(secret) > block_size else secret
    ).ljust(block_size, b"\0")
    inner_key, outer_key = (bytes(byte ^ pad for byte in key) for pad in _HMAC_PADS)
    digest = F.sha2(
        F.concat(F.lit(inner_key + f"{field}:".encode()), value.cast("binary")), 256
    )
    return F.substring(
        F.sha2(F.concat(F.lit(outer_key), F.unhex(digest)), 256),
        1,
        _PSEUDONYM_HEX_DIGITS,
    )
