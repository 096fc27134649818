"""Column expressions over distinguished names (DNs).

A DN lists its components leaf first (``CN=Smith\\, John,OU=Staff,DC=example,DC=org``).
A comma separates components unless an odd number of backslashes precede it,
so splitting first masks every escaped pair ``\\x`` with two neutral characters
of the same length, finds separators in the mask, and cuts the original text.
Everything stays a native expression (higher-order functions, no UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters escaped with a backslash anywhere in an attribute value (RFC 4514).
RDN_SPECIALS = ',+"\\<>;='


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def escape_rdn_value(value) -> Column:
    """Escape a value for use in ``CN=<value>`` per RFC 4514.

    A backslash goes before each of ``, + " \\ < > ; =``, before a leading space
    or ``#`` and before a trailing space.
    """
    v = _col(value)
    body = F.regexp_replace(v, r'([,+"\\<>;=])', r"\\$1")
    body = F.when(v.endswith(" ") & (F.length(v) > 1),
                  F.concat(body.substr(F.lit(1), F.length(body) - 1), F.lit("\\ "))).otherwise(body)
    return F.when(v.startswith(" ") | v.startswith("#"), F.concat(F.lit("\\"), body)).otherwise(body)


def make_dn(cn_value, parent: str) -> Column:
    """``CN=<escaped value>,<parent>``; NULL when the value is NULL."""
    return F.concat(F.lit("CN="), escape_rdn_value(cn_value), F.lit("," + parent))


def separator_mask(dn) -> Column:
    """The DN with each escaped pair replaced by two underscores; same length."""
    return F.regexp_replace(_col(dn), r"(?s)\\.", "__")


def rdn(dn) -> Column:
    """The leaf component: text before the first separator, or the whole DN."""
    d = _col(dn)
    p = F.instr(separator_mask(d), ",")
    return F.when(p == 0, d).otherwise(d.substr(F.lit(1), p - 1))


def parent_dn(dn) -> Column:
    """Text after the first separator; '' for a single component."""
    d = _col(dn)
    p = F.instr(separator_mask(d), ",")
    return F.when(p == 0, F.lit("")).otherwise(d.substr(p + 1, F.lit(2147483647)))


def depth(dn) -> Column:
    """Number of components."""
    return F.size(F.split(separator_mask(dn), ",", -1)).cast("int")


def _suffixes(dn: Column, pieces: Column) -> Column:
    """Text after each comma whose pieces are given, nearest first."""
    n = F.size(pieces)
    offsets = F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda k: F.aggregate(F.slice(pieces, 1, k), F.lit(0), lambda acc, c: acc + F.length(c) + 1))
    return F.when(n > 1, F.transform(offsets, lambda o: dn.substr(o + 1, F.lit(2147483647)))).otherwise(
        F.array().cast("array<string>"))


def ancestors(dn) -> Column:
    """Proper ancestors of the DN, parent first, honouring escaped commas."""
    d = _col(dn)
    return _suffixes(d, F.split(separator_mask(d), ",", -1))


def comma_suffixes(dn) -> Column:
    """Text after every comma of the DN, escaped or not, nearest first.

    ``dn`` ends with ``',' + base`` exactly when ``base`` is one of these, which
    turns a suffix test against many bases into an equality join.
    """
    d = _col(dn)
    return _suffixes(d, F.split(d, ",", -1))


def under_key(dn) -> Column:
    """Lower-cased DN and all its comma suffixes: the keys of the bases that contain it."""
    # Put together from the last piece on, so that the DN is lower-cased and split once, not once for each suffix.
    return F.aggregate(F.reverse(F.split(F.lower(_col(dn)), ",", -1)), F.array().cast("array<string>"), lambda longer, piece: F.concat(
        F.array(F.concat_ws(",", piece, F.try_element_at(longer, F.lit(1)))), longer))


def at_or_below(dn, base: str) -> Column:
    """The DN equals ``base`` or ends with ``',' + base``, ignoring case."""
    d = F.lower(_col(dn))
    b = base.lower()
    return (d == F.lit(b)) | d.endswith("," + b)


def principal_name(login, suffix: str) -> Column:
    """``<login>@<suffix>``, the user principal name of an account."""
    return F.concat(_col(login), F.lit("@" + suffix))
