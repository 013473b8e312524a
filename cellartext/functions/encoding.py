"""Repair mojibake: UTF-8 text decoded with a single-byte charset ("CuvÃ©e" for "Cuvée")."""

import re
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOWS_1252 = "windows-1252"

# The byte ranges of every well-formed multi-byte UTF-8 sequence (Unicode Standard, table 3-7).
_LEAD, _TAIL = (0xC2, 0xF4), (0x80, 0xBF)
_UTF8_SEQUENCES = (
    ((0xC2, 0xDF), _TAIL),
    ((0xE0, 0xE0), (0xA0, 0xBF), _TAIL),
    ((0xE1, 0xEC), _TAIL, _TAIL),
    ((0xED, 0xED), (0x80, 0x9F), _TAIL),
    ((0xEE, 0xEF), _TAIL, _TAIL),
    ((0xF0, 0xF0), (0x90, 0xBF), _TAIL, _TAIL),
    ((0xF1, 0xF3), _TAIL, _TAIL, _TAIL),
    ((0xF4, 0xF4), (0x80, 0x8F), _TAIL, _TAIL),
)


def build_char_to_byte_map(charset: str) -> dict[str, int]:
    """Map each non-ASCII character produced by decoding with ``charset`` to its source byte.

    A byte that is undefined in the charset is represented by the code point of the same value.
    """
    high_bytes = range(0x80, 0x100)
    return {
        bytes([byte]).decode(charset, "ignore") or chr(byte): byte
        for byte in high_bytes
    }


def build_mojibake_pattern(byte_map: Mapping[str, int]) -> str:
    """Build a regex, valid in Spark and Python, that matches exactly one mis-decoded character."""
    return "|".join(
        "".join(_character_class(byte_range, byte_map) for byte_range in sequence)
        for sequence in _UTF8_SEQUENCES
    )


def _build_repair_byte_map(charset: str) -> dict[str, int]:
    """Extend the byte map with the control characters that some decoders emit for 0x80 to 0x9F."""
    return {chr(byte): byte for byte in range(0x80, 0xA0)} | build_char_to_byte_map(
        charset
    )


def _character_class(byte_range: tuple[int, int], byte_map: Mapping[str, int]) -> str:
    low, high = byte_range
    return (
        f"[{''.join(char for char, byte in byte_map.items() if low <= byte <= high)}]"
    )


def is_ascii(text: Column | str) -> Column:
    """Check whether every character is a single byte, which cheaply rules out mojibake."""
    return F.octet_length(text) == F.length(text)


def may_be_damaged(text: Column | str, charset: str = WINDOWS_1252) -> Column:
    """Cheaply check for possible mojibake, with no false negatives and few false positives."""
    byte_map = _build_repair_byte_map(charset)
    prefix_pattern = _character_class(_LEAD, byte_map) + _character_class(
        _TAIL, byte_map
    )
    return ~is_ascii(text) & F.regexp_like(text, F.lit(prefix_pattern))


def repair_text(text: Column | str, charset: str = WINDOWS_1252) -> Column:
    """Reverse one round of mis-decoding on a whole value.

    The value changes only if all its characters map back to bytes that form valid UTF-8, so clean
    text, and text that mixes mojibake with correct non-ASCII characters, are left unchanged.
    """
    return F.coalesce(decode_mojibake(text, _build_repair_byte_map(charset)), text)


def decode_mojibake(text: Column | str, byte_map: Mapping[str, int]) -> Column:
    """Recover the UTF-8 text of a fully mis-decoded value. Return null for ASCII or other input."""
    ascii_run = r"[\x00-\x7F]*+"
    lead = _character_class(_LEAD, byte_map)
    tail = _character_class(_TAIL, byte_map)
    is_candidate = F.regexp_like(
        text, F.lit(rf"\A{ascii_run}(?:{lead}{tail}++{ascii_run})++\z")
    )
    remap = {c: chr(byte) for c, byte in byte_map.items() if ord(c) != byte}
    as_bytes = F.encode(
        F.translate(text, "".join(remap), "".join(remap.values())), "ISO-8859-1"
    )
    repaired = F.try_validate_utf8(as_bytes.cast("string"))
    return F.when(~is_ascii(text) & is_candidate, repaired)


def repair_fragments(text: Column | str, charset: str = WINDOWS_1252) -> Column:
    """Repair each mis-decoded character individually, repeating until none remain.

    Returns a struct of the final ``text`` and the number of ``passes`` that changed it. Spark's
    regex functions can neither compute a replacement nor loop, so this runs as a pandas UDF;
    pre-filter the rows with :func:`may_be_damaged`.
    """
    byte_map = _build_repair_byte_map(charset)
    pattern = re.compile(build_mojibake_pattern(byte_map))

    def decode(match: re.Match) -> str:
        return bytes(byte_map[char] for char in match[0]).decode()

    def repair(value: str | None) -> tuple[str | None, int]:
        passes = 0
        while value and (repaired := pattern.sub(decode, value)) != value:
            value, passes = repaired, passes + 1
        return value, passes

    @F.pandas_udf("text string, passes int")
    def repair_batch(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(repair, values), columns=["text", "passes"])

    # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it for a filter on its result.
    return repair_batch.asNondeterministic()(text)
