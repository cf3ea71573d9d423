"""Column expressions for the catalogue's text rules.

All of them are built from Spark's own functions, so they stay inside whole-stage
codegen and are vectorised on the JVM side; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A list of one or more ISSNs: four digits, a hyphen, three or four digits and an
# optional capital X, separated by commas with any white space round them. There is
# no check-digit test, and a lower-case x does not pass.
ISSN_LIST_PATTERN = r"^[0-9]{4}-[0-9]{3,4}X?(\s*,\s*[0-9]{4}-[0-9]{3,4}X?)*$"

# The same test as a Java expression: "$" would also accept a final line break, "\z"
# only the very end of the text.
ISSN_LIST_REGEX = ISSN_LIST_PATTERN.removesuffix("$") + r"\z"

# Texts that the profiling jobs treat as a missing value, as a data-frame reader's
# default NA handling does, besides null itself.
MISSING_TEXTS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

# Quartiles a ranking may validly give.
VALID_QUARTILES = ("Q1", "Q2", "Q3", "Q4")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white space that stripping removes: space, tab, line feed, vertical tab, form
# feed and carriage return (the characters of the regular-expression class \s).
WHITE_SPACE = " \t\n\x0b\f\r"


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too, unlike trim)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def blank_as_empty(c: str | Column) -> Column:
    """A null text counts as the empty text."""
    return F.coalesce(col_of(c), F.lit(""))


def yes_flag(c: str | Column) -> Column:
    """True exactly when the text, lower-cased, is ``yes``; never null."""
    return F.coalesce(F.lower(col_of(c)) == F.lit("yes"), F.lit(False))


def combine_ids(issn: str | Column, eissn: str | Column) -> Column:
    """Stripped print and online ISSN, the non-empty ones joined with ", ", print first."""
    parts = F.array(strip(blank_as_empty(issn)), strip(blank_as_empty(eissn)))
    return F.array_join(F.filter(parts, lambda x: x != F.lit("")), ", ")


def split_list(c: str | Column) -> Column:
    """Cut a text at every comma and strip each part; order and repeats are kept."""
    return F.transform(F.split(col_of(c), ",", -1), lambda x: strip(x))


def is_issn_list(c: str | Column) -> Column:
    """Whether the whole text is a list of ISSNs (null stays null)."""
    return col_of(c).rlike(ISSN_LIST_REGEX)


def normalize_issn_list(c: str | Column) -> Column:
    """Make the white space round each comma exactly ", "."""
    return F.regexp_replace(col_of(c), r"\s*,\s*", ", ")


def missing(c: str | Column) -> Column:
    """Null or one of the texts that stand for a missing value."""
    x = col_of(c)
    return x.isNull() | x.isin(*MISSING_TEXTS)


def lowered_terms(values: Iterable[str] | None) -> list[str]:
    """Distinct lower-cased parameter values in first-seen order, nulls dropped."""
    seen: dict[str, None] = {}
    for v in values or ():
        if v is not None:
            seen.setdefault(str(v).lower(), None)
    return list(seen)


def stripped_terms(values: Iterable[str] | None) -> list[str]:
    """Parameter terms stripped of white space and lower-cased, repeats dropped."""
    return lowered_terms(str(v).strip(WHITE_SPACE) for v in (values or ()) if v is not None)


def like_regex(pattern: str) -> str:
    """A Java regular expression matching what a LIKE pattern without escape matches.

    ``%`` stands for any run of characters and ``_`` for one; everything else is
    literal, a backslash included.
    """
    out = ["(?s)^"]
    literal: list[str] = []

    def flush() -> None:
        if literal:
            text = "".join(literal).replace("\\E", "\\E\\\\E\\Q")
            out.append("\\Q" + text + "\\E")
            literal.clear()

    for ch in pattern:
        if ch == "%":
            flush()
            out.append(".*")
        elif ch == "_":
            flush()
            out.append(".")
        else:
            literal.append(ch)
    flush()
    out.append("\\z")
    return "".join(out)


def matches_any_like(c: str | Column, patterns: Iterable[str] | None) -> Column:
    """Case-insensitive full match of any LIKE pattern; no patterns match everything."""
    pats = lowered_terms(patterns)
    if not pats:
        return F.lit(True)
    lowered = F.lower(col_of(c))
    cond = None
    for p in pats:
        term = lowered.rlike(like_regex(p))
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def contains_any(c: str | Column, terms: list[str]) -> Column:
    """Lower-cased text contains at least one of the (already lower-cased) terms."""
    if not terms:
        return F.lit(True)
    lowered = F.lower(col_of(c))
    cond = None
    for t in terms:
        term = lowered.contains(F.lit(t))
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))
