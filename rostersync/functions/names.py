"""Column expressions that turn an HR full name into account attributes.

A full name is written surname first (``Ivanov Ivan Petrovich``). All rules work
on code points, keep case and alphabet, and trim U+0020 spaces only, so tabs and
other whitespace survive trimming.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# ASCII whitespace: space, tab, LF, VT, FF, CR (Java's \s without UNICODE_CHARACTER_CLASS).
_WS = r"[ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(full_name) -> Column:
    """The full name without leading and trailing spaces."""
    return F.trim(_col(full_name))


def surname(full_name) -> Column:
    """Text of the trimmed name up to its first space; the whole name when there is none."""
    return F.substring_index(display_name(full_name), " ", 1)


def given_name(full_name) -> Column:
    """Text after the first space, trimmed; the whole name when there is no space."""
    d = display_name(full_name)
    pos = F.instr(d, " ")
    return F.when(pos == 0, d).otherwise(F.trim(d.substr(pos + 1, F.lit(2147483647))))


def login_stem(full_name) -> Column:
    """Surname followed by initials, before any collision suffix.

    Three or more words give word 1 and the first letters of words 2 and 3; two
    words give word 1 and the first and last letters of word 2 (or all of word 2
    when it is one letter); one word gives that word. Text with fewer than two
    non-whitespace characters stays as trimmed.
    """
    t = display_name(full_name)
    core = F.regexp_replace(t, f"^{_WS}+|{_WS}+$", "")
    words = F.split(core, f"{_WS}+")
    n_words = F.when(core == "", F.lit(0)).otherwise(F.size(words))
    letters = F.length(F.regexp_replace(t, _WS, ""))
    w1 = F.element_at(words, 1)
    w2 = F.element_at(words, 2)
    w3 = F.element_at(words, 3)
    two = F.when(F.length(w2) == 1, F.concat(w1, w2)).otherwise(
        F.concat(w1, F.substring(w2, 1, 1), F.substring(w2, -1, 1)))
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(letters < 2, t)
            .when(n_words >= 3, F.concat(w1, F.substring(w2, 1, 1), F.substring(w3, 1, 1)))
            .when(n_words == 2, two)
            .otherwise(w1))


def name_key(full_name) -> Column:
    """Match key of a new name against existing account names.

    The trimmed name with only its first space or ASCII digit removed, lower-cased.
    """
    return F.lower(F.regexp_replace(display_name(full_name), r"^([^ 0-9]*)[ 0-9]", "$1"))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode form NFC, for which Spark has no function of its own."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def spelling(full_name) -> Column:
    """A name for comparing how it is spelled: lower case, composed letters, single spaces and none at the ends."""
    return F.trim(F.regexp_replace(composed(F.lower(_col(full_name))), f"{_WS}+", " "))


def collision_suffix(count) -> Column:
    """'' for no clash, the count plus one for 1 to 8 clashes, '#' beyond."""
    n = _col(count)
    return (F.when(n.isNull() | (n <= 0), F.lit(""))
            .when(n <= 8, (n + 1).cast("string"))
            .otherwise(F.lit("#")))


def strip_trailing_digits(value) -> Column:
    return F.regexp_replace(_col(value), r"[0-9]+\z", "")


def trailing_ordinal(value, kind: str = "bigint") -> Column:
    """The number ending a login (``IvanovIP3`` gives 3); 1 when there is none, NULL when ``kind`` can't hold it."""
    digits = F.regexp_extract(_col(value), r"([0-9]+)\z", 1)
    return F.when(digits == "", F.lit(1).cast(kind)).otherwise(digits.try_cast(kind))


def numbered(stem, ordinal) -> Column:
    """``stem`` for ordinal 1, else ``stem`` followed by the ordinal."""
    o = _col(ordinal)
    return F.when(o == 1, _col(stem)).otherwise(F.concat(_col(stem), o.cast("string")))
