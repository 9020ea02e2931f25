"""Optimization of regular expressions that the JVM evaluates over an entire corpus."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit

_CHAR_CLASS_PATTERN = re.compile(r"\\.|(\[(?:\\.|[^\]\\])+\])")
_CHAR_RANGE_PATTERN = re.compile(r"(\\x[0-9A-F]{2}|\w)-(\\x[0-9A-F]{2}|\w)|\\.")


def regex_literal(pattern: str) -> Column:
    """Return ``pattern`` as a literal column, with the Latin-1 ranges in its character classes expanded.

    Java tests the ranges of a class sequentially but stores individual characters in a lookup table, which is
    several times faster. The speedup grows with the number of threads.
    """
    return lit(
        _CHAR_CLASS_PATTERN.sub(
            lambda part: (
                _CHAR_RANGE_PATTERN.sub(_expand_char_range, part[1])
                if part[1]
                else part[0]
            ),
            pattern,
        )
    )


def _expand_char_range(part: re.Match) -> str:
    if not part[1]:
        return part[0]
    low, high = (
        int(bound[2:], 16) if len(bound) > 1 else ord(bound) for bound in part.groups()
    )
    return (
        "".join(rf"\x{code_point:02X}" for code_point in range(low, high + 1))
        if high < 256
        else part[0]
    )
