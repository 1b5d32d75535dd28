"""Convert POSIX permissions between symbolic (``rwx``) strings, octal strings and numeric modes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    get,
    isnotnull,
    lit,
    shiftright,
    split,
    substring,
    when,
)

from filefeed.functions.columns import ColumnOrName, column, regexp_full_match

_PERMISSION_SYMBOLS = "rwxrwxrwx"
_LENIENT_SYMBOLIC_PATTERN = "[rwx-]{9}"
_STRICT_SYMBOLIC_PATTERN = "(?:[r-][w-][x-]){3}"
_OCTAL_INT32_PATTERN = "0*1?[0-7]{1,10}"


def _parse_symbolic_mode(text: ColumnOrName) -> Column:
    return sum(
        when(substring(text, position + 1, 1) == symbol, 0o400 >> position).otherwise(0)
        for position, symbol in enumerate(_PERMISSION_SYMBOLS)
    )


def _parse_octal_mode(text: ColumnOrName) -> Column:
    return when(
        regexp_full_match(text, _OCTAL_INT32_PATTERN), conv(text, 8, 10).cast("int")
    )


def format_symbolic_mode(mode: ColumnOrName) -> Column:
    """Format the lowest nine bits of a numeric mode as a symbolic string such as ``rwxr-x---``."""
    triples = split(lit("--- --x -w- -wx r-- r-x rw- rwx"), " ")
    digits = (shiftright(mode, shift).bitwiseAND(7) for shift in (6, 3, 0))
    return concat(*(get(triples, digit) for digit in digits))


def rwx_to_mode(text: ColumnOrName) -> Column:
    """Parse a symbolic or octal mode, returning -1 if invalid. Misplaced symbols count as unset."""
    return coalesce(
        when(
            regexp_full_match(text, _LENIENT_SYMBOLIC_PATTERN),
            _parse_symbolic_mode(text),
        ),
        _parse_octal_mode(text),
        when(isnotnull(text), -1),
    )


def mode_to_rwx(text: ColumnOrName) -> Column:
    """Convert octal to symbolic notation. Symbolic input is unchanged; other strings become empty."""
    return coalesce(
        when(regexp_full_match(text, _LENIENT_SYMBOLIC_PATTERN), column(text)),
        format_symbolic_mode(_parse_octal_mode(text)),
        when(isnotnull(text), ""),
    )


def strict_mode(text: ColumnOrName) -> Column:
    """Parse the nine permission bits to set on a file; null unless octal or well-formed ``rwx``."""
    return coalesce(
        when(
            regexp_full_match(text, _STRICT_SYMBOLIC_PATTERN),
            _parse_symbolic_mode(text),
        ),
        _parse_octal_mode(text).bitwiseAND(0o777),
    )
