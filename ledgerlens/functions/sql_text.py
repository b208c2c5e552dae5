"""Reading SQL text from left to right: comments, quoted text and the rest.

A comment runs from ``--`` or ``#`` to the end of the line, or from ``/*`` to
the next ``*/``.  Quoted text runs from one of the three quotes to the next
one of its kind, with backslashes escaping the next character.  What is
not closed runs to the end of the text.  Whichever starts first wins: quotes
in comments and comment signs in quotes mean nothing.

All patterns are possessive: they never go back over text, so neither time
nor the matcher's stack grows with long comments or strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTES = "'\"`"
COMMENT = r"(?:--|#)[^\n]*+|/\*[^*]*+(?:\*(?!/)[^*]*+)*+(?:\*/|\z)"


def quoted(marks: str) -> str:
    """Pattern of text in one of the given quotes."""
    return "|".join(rf"{m}[^{m}\\]*+(?:\\[\s\S][^{m}\\]*+)*+(?:{m}|\\?\z)" for m in marks)


def outside_quotes(text: Column) -> Column:
    """The text with a space for every comment and two quotes for every quoted text."""
    # An empty group 1 marks comments; the replacement of quoted text is group 1 and thus nothing there.
    no_comments = F.regexp_replace(text, f"({quoted(QUOTES)})|{COMMENT}", "$1 ")
    return F.regexp_replace(no_comments, quoted(QUOTES), "''")


def selects_all_columns(text: Column) -> Column:
    """Whether ``SELECT *`` stands anywhere in the text, also with ALL or DISTINCT."""
    return outside_quotes(text).rlike(r"(?i)(?<![\p{L}\p{N}_])select(?:\s+(?:all|distinct))?+\s*\*")


def masked_text(text: Column) -> Column:
    """The text without what only its author should see: comments, strings and numbers.

    A comment becomes a space, a string in single or double quotes and a
    number become ``?``, and white space becomes single spaces.  Names in
    backticks stay as they are.
    """
    parts = F.regexp_extract_all(text, F.lit(rf"{quoted(QUOTES)}|{COMMENT}|[^{QUOTES}#/-]++|[\s\S]"), F.lit(0))

    def mask(part: Column) -> Column:
        first, start = F.left(part, F.lit(1)), F.left(part, F.lit(2))
        plain = F.regexp_replace(part, r"(?<![\p{L}0-9_])[0-9][\p{L}0-9_.]*+", "?")
        return (F.when(first == "`", part).when(first.isin("'", '"'), "?")
                .when((first == "#") | start.isin("--", "/*"), " ").otherwise(F.regexp_replace(plain, r"[ \t\r\n]++", " ")))

    # Spaces that now meet are joined, and dropped at both ends; text in backticks is group 1 and stays.
    return F.regexp_replace(F.array_join(F.transform(parts, mask), ""), rf"({quoted('`')})|\A ++| ++\z|( ) *+", "$1$2")


def filtered_columns(text: Column) -> Column:
    """Distinct columns, in lower case, that WHERE conditions compare with a value, a list or a function's result."""
    wheres = F.regexp_extract_all(
        F.lower(masked_text(text)), F.lit(r"(?s)\bwhere\b(.*?)(?=\b(?:where|group by|order by|having|qualify|limit|union|when)\b|\z)"), F.lit(1))
    compared = r"(?U)([\p{L}_]\w*+)`? ?(?:(?:[<>!]?=|<>|[<>]|\blike\b|\bbetween\b) ?(?:[-+] ?)?(?:\?|\w++ ?\()|(?:not )?in ?\()"
    return F.array_distinct(F.regexp_extract_all(F.array_join(wheres, ";"), F.lit(compared), F.lit(1)))
