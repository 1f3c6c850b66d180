"""Expressions for name formatting and case-insensitive text search."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

FULL_NAME = "concat(first_name, ' ', last_name)"

# Matches one character of a search term, optionally escaped with a backslash.
_TOKEN = re.compile(r"\\?.", re.DOTALL)


def fold_case(text_expr: str) -> str:
    """Return SQL that case-folds a string character by character.

    Plain `lower` expands a dotted capital I into two characters and lowercases sigma differently
    depending on its position in the word, which could break substring matching.
    """
    return f"replace(lower(replace({text_expr}, 'İ', 'i')), 'ς', 'σ')"


def contains_term(folded_expr: str, term: str) -> Column:
    """Test whether a SQL expression normalized with `fold_case` contains a search term.

    `%` and `_` are wildcards. A backslash escapes the next character; a trailing backslash is
    treated as a literal.
    """
    text_col = expr(folded_expr)
    pattern, literals = "", [""]
    for token in _TOKEN.findall(term.replace("İ", "i").lower().replace("ς", "σ")):
        if token in ("%", "_"):
            pattern += token
            literals.append("")
        else:
            # Spark accepts a backslash only before a wildcard or another backslash.
            pattern += "\\" + token[-1] if token[-1] in "%_\\" else token[-1]
            literals[-1] += token[-1]
    # LIKE patterns with wildcards compile to a regex, so prefilter with a cheaper substring check.
    return text_col.contains(max(literals, key=len)) & text_col.like(f"%{pattern}%")
