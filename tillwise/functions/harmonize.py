"""Column expressions that turn inconsistently written text into typed values.

Every function here is a native Spark expression (no Python UDF), so the
work stays inside whole-stage code generation and runs on the executors.
Failed parses give null instead of raising, whatever the ANSI setting.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def present_aliases(df: DataFrame, aliases: Sequence[str]) -> list[str]:
    """The aliases that exist in ``df``, in priority order.

    Names that differ only in letter case are one column to Spark, so an
    alias is kept once, under the spelling the schema uses.
    """
    by_lower = {c.lower(): c for c in df.columns}
    seen: set[str] = set()
    out: list[str] = []
    for alias in aliases:
        key = alias.lower()
        if key in by_lower and key not in seen:
            seen.add(key)
            out.append(by_lower[key])
    return out


def first_non_null(df: DataFrame, aliases: Sequence[str]) -> Column:
    """First non-null value among alternative column names (absent ones skipped)."""
    cols = present_aliases(df, aliases)
    if not cols:
        return F.lit(None).cast("string")
    if len(cols) == 1:
        return F.col(cols[0])
    return F.coalesce(*[F.col(c) for c in cols])


def with_missing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` with a null text column for each of ``names`` that it lacks in any letter case."""
    present = {c.lower() for c in df.columns}
    return df.withColumns({n: F.lit(None).cast("string") for n in names if n.lower() not in present})


def swap_columns(df: DataFrame, a: str, b: str, where: Column) -> DataFrame:
    """Exchange the values of columns ``a`` and ``b`` on rows where ``where`` holds."""
    return df.withColumns(
        {
            a: F.when(where, F.col(b)).otherwise(F.col(a)),
            b: F.when(where, F.col(a)).otherwise(F.col(b)),
        }
    )


def path_has_folder(path: Column, names: Iterable[str]) -> Column:
    """True when one folder of the path is exactly one of ``names``."""
    alternatives = "|".join(re.escape(n) for n in names)
    return path.rlike(f"(^|/)({alternatives})/")


def standardize(col: Column, synonyms: Mapping[str, str], fold_case: bool) -> Column:
    """Trim spaces, then map synonyms to canonical labels; other values pass through.

    With ``fold_case`` the synonyms match in any letter case (keys are given
    upper-case); otherwise they match exactly.
    """
    trimmed = F.trim(col)
    probe = F.upper(trimmed) if fold_case else trimmed
    if not synonyms:
        return trimmed
    expr = None
    for raw, canonical in synonyms.items():
        cond = probe == F.lit(raw.upper() if fold_case else raw)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return expr.otherwise(trimmed)


_PATTERN_TOKENS = {"yyyy": r"\d{4}", "MM": r"\d{2}", "dd": r"\d{2}", "HH": r"\d{2}", "mm": r"\d{2}", "ss": r"\d{2}"}


def _pattern_regex(pattern: str) -> str:
    """A full-match regex for text written exactly in ``pattern`` (every field at full width)."""
    regex, i = "^", 0
    while i < len(pattern):
        for token, group in _PATTERN_TOKENS.items():
            if pattern.startswith(token, i):
                regex += group
                i += len(token)
                break
        else:
            if pattern[i] == "'":
                end = pattern.index("'", i + 1)
                regex += re.escape(pattern[i + 1 : end])
                i = end + 1
            else:
                regex += re.escape(pattern[i])
                i += 1
    return regex + "$"


def parse_timestamp_exact(col: Column, pattern: str) -> Column:
    """Parse text written exactly in ``pattern`` as a UTC timestamp, else null.

    Every field must have its full width (``3/4/2017`` does not match
    ``MM/dd/yyyy``) and name a real date and time (``02/30/2017`` gives
    null). The text is read as UTC, so the result does not depend on the
    session time zone.
    """
    utc = F.try_to_timestamp(F.concat(col, F.lit(" +0000")), F.lit(f"{pattern} Z"))
    return F.when(col.rlike(_pattern_regex(pattern)), utc)


def to_timestamp_any(col: Column, patterns: Sequence[str]) -> Column:
    """The first pattern that parses the whole text, else null."""
    return F.coalesce(*[parse_timestamp_exact(col, p) for p in patterns])


def to_amount(col: Column) -> Column:
    """Keep only digits, '.' and '-', then read as a double (null when not a number)."""
    return amount_text(col).try_cast("double")


def amount_text(col: Column) -> Column:
    """The text with every character except digits, '.' and '-' removed."""
    return F.regexp_replace(col, r"[^0-9.\-]", "")


def to_fraction(col: Column) -> Column:
    """'20%' becomes 0.2; text without '%' is read as the number it is."""
    return F.when(
        col.contains("%"), F.regexp_replace(col, "%", "").try_cast("double") / F.lit(100.0)
    ).otherwise(col.try_cast("double"))


def replace_sentinel(col: Column, token: str, value: Column) -> Column:
    """Replace a placeholder such as '?' with ``value``."""
    return F.when(col == F.lit(token), value).otherwise(col)


def to_integer(col: Column) -> Column:
    """Numeric text truncated toward zero ('3.0' and '3.7' give 3); null when not numeric."""
    return col.try_cast("double").try_cast("int")


def to_digits(col: Column) -> Column:
    """A number written in any notation as plain digits ('6.70959E+10' gives '67095900000')."""
    # Decimals keep every digit; doubles would change codes of more than 15.
    whole = F.regexp_replace(col.try_cast("decimal(38,10)").cast("string"), r"\..*", "")
    return F.when(whole == "-0", F.lit("0")).otherwise(whole)
