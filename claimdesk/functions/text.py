"""Text comparison that ignores case and accents, and search patterns.

Equality and grouping use Spark's ``UNICODE_CI_AI`` collation, so they follow
the Unicode collation algorithm at primary strength.  Searches need wildcards,
which a collation does not allow (``LIKE`` rejects it), so they run on a folded
form of term and text: lower case, without accents and strokes, and with
letters such as ß spelled out.  Both stay inside the JVM; no Python runs per
row.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CI_AI = "UNICODE_CI_AI"


def ci_ai(col: Column | str) -> Column:
    """The column under the case- and accent-insensitive collation."""
    return F.collate(F.col(col) if isinstance(col, str) else col, CI_AI)


# Letters that search treats as two or three; the collation does the same.
SPELLED_OUT = {"ß": "ss", "æ": "ae", "œ": "oe", "ĳ": "ij", "ﬀ": "ff", "ﬁ": "fi", "ﬂ": "fl", "ﬃ": "ffi", "ﬄ": "ffl", "ﬆ": "st"}


def _plain_letter(letter: str) -> str:
    """The letter without its marks; strokes are told by the letter's name, as they have no decomposition."""
    if letter == "ð":
        return "d"
    base, *marks = unicodedata.normalize("NFD", letter)
    if not all(map(unicodedata.combining, marks)):
        return letter
    stroked = re.fullmatch(r"LATIN SMALL LETTER ([DHLO]) WITH STROKE", unicodedata.name(base, ""))
    return stroked[1].lower() if stroked else base


def _letter_table() -> tuple[str, str]:
    """Lower-case letters of the Latin and Greek blocks that have marks, and the same letters without."""
    blocks = [*range(0x00C0, 0x0250), *range(0x0370, 0x0400), *range(0x1E00, 0x2000)]
    letters = [c for c in map(chr, blocks) if c.isalpha() and c == c.lower() and _plain_letter(c) != c]
    return "".join(letters), "".join(map(_plain_letter, letters))


_MARKED, _PLAIN = _letter_table()


def fold(col: Column | str, spell_out: bool = True) -> Column:
    """Lower case without accents, be they part of a letter or characters of their own.

    Letters that stand for several are spelled out, unless each is to stay one character.
    """
    c = F.col(col) if isinstance(col, str) else col
    plain = F.regexp_replace(F.translate(F.lower(c), _MARKED, _PLAIN), r"\p{M}", "")
    if not spell_out:
        return plain
    spelled = plain
    for letter, letters in SPELLED_OUT.items():
        spelled = F.replace(spelled, F.lit(letter), F.lit(letters))
    return F.when(plain.rlike(f"[{''.join(SPELLED_OUT)}]"), spelled).otherwise(plain)


def normalize_space(col: Column | str) -> Column:
    """Trim all white space at both ends and collapse inner runs to one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(strip(c), r"\s+", " ")


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, new lines too)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


@dataclass(frozen=True)
class SearchTerm:
    """A parsed search term.

    ``%`` matches any run of characters and ``_`` any one character.  A
    backslash before ``%``, ``_`` or another backslash makes that character
    literal; a backslash before any other character is dropped; a trailing
    backslash is literal.
    """

    tokens: tuple[tuple[str, str], ...]  # ("lit", text) | ("any", "") | ("one", "")

    @classmethod
    def parse(cls, term: str) -> "SearchTerm":
        tokens: list[tuple[str, str]] = []
        i = 0
        while i < len(term):
            c = term[i]
            if c == "\\" and i + 1 < len(term):
                tokens.append(("lit", term[i + 1]))
                i += 2
                continue
            if c == "%":
                tokens.append(("any", ""))
            elif c == "_":
                tokens.append(("one", ""))
            else:
                tokens.append(("lit", c))
            i += 1
        merged: list[tuple[str, str]] = []
        for kind, text in tokens:
            if kind == "lit" and merged and merged[-1][0] == "lit":
                merged[-1] = ("lit", merged[-1][1] + text)
            else:
                merged.append((kind, text))
        return cls(tuple(merged))

    @property
    def counts_characters(self) -> bool:
        return any(kind == "one" for kind, _ in self.tokens)

    def like_pattern(self, spell_out: bool = True) -> Column:
        """A LIKE pattern over text folded the same way that finds the term anywhere."""
        parts: list[Column] = [F.lit("%")]
        for kind, text in self.tokens:
            if kind == "any":
                parts.append(F.lit("%"))
            elif kind == "one":
                parts.append(F.lit("_"))
            else:
                parts.append(F.regexp_replace(fold(F.lit(text), spell_out), r"([%_\\])", r"\\$1"))
        parts.append(F.lit("%"))
        return F.concat(*parts)


def term_given(term: str | None) -> bool:
    return term is not None and term != ""


def contains_term(col: Column | str, term: str) -> Column:
    """True where the column contains the term ignoring case and accents.

    NULL columns give false, so a row with every searched column NULL never
    matches.
    """
    parsed = SearchTerm.parse(term)
    hit = F.like(fold(col), parsed.like_pattern())
    if parsed.counts_characters:
        # One character may also be a letter that folding would spell out.
        hit = hit | F.like(fold(col, spell_out=False), parsed.like_pattern(spell_out=False))
    return F.coalesce(hit, F.lit(False))


def search_filter(columns: list[str], term: str | None) -> Column:
    """OR of ``contains_term`` over the columns; true when no term is given."""
    if not term_given(term):
        return F.lit(True)
    cond = F.lit(False)
    for name in columns:
        cond = cond | contains_term(name, term)
    return cond


def facet_given(value: str | None) -> bool:
    """A facet filter applies unless it is missing, empty or ``all``."""
    return value is not None and value != "" and value != "all"
