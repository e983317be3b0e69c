"""Column expressions for text handling. All run inside the JVM (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a line is stripped of during normalisation.
LINE_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# The six whitespace characters that separate tokens: space, tab, LF, vertical tab,
# form feed and CR (Java's \s without the Unicode flag).
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Line breaks: CR LF, a lone CR or a lone LF.
LINE_BREAK = "\\r\\n|\\r|\\n"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_lines(text: Column | str) -> Column:
    """Trim every line of U+0000..U+0020, drop empty lines, join the rest with one space.

    Whitespace inside a line is kept. Normalising twice gives the same text.
    """
    lines = F.split(F.coalesce(col_of(text), F.lit("")), LINE_BREAK, -1)
    trimmed = F.transform(lines, lambda line: F.trim(line, F.lit(LINE_TRIM_CHARS)))
    return F.array_join(F.filter(trimmed, lambda line: line != F.lit("")), " ")


def trim_ascii_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace (space, tab, LF, VT, FF, CR)."""
    return F.trim(col_of(text), F.lit(WHITESPACE_CHARS))


def split_whitespace_runs(text: Column | str) -> Column:
    """Maximal runs of non-whitespace characters; never yields an empty piece."""
    pieces = F.split(col_of(text), WHITESPACE_CLASS + "+", -1)
    return F.filter(pieces, lambda piece: piece != F.lit(""))


def blank_characters(text: Column | str, chars: str) -> Column:
    """Replace each character of ``chars`` by one space; the length is unchanged."""
    if not chars:
        return col_of(text)
    return F.translate(col_of(text), chars, " " * len(chars))


def seeded_fold(key: Column | str, num_folds: int, seed: int) -> Column:
    """Fold of a key: first 8 hex digits of md5('<seed>:<key>') as unsigned, modulo k.

    Depends only on the key, so it is independent of row order and partitioning, and
    every copy of one document lands in the same fold.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(value, F.lit(num_folds)).cast("int")
