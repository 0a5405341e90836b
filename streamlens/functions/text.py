"""Tokenizers as column expressions.

Four tokenizers give different answers on the same line, so each is its own function:

* ``nonword_tokens``: lower-case, then cut at runs of characters other than ASCII letters,
  digits and underscore, with Java ``String.split`` rules (a leading separator yields a
  leading empty token, trailing empty pieces are dropped, an empty line yields one empty
  token and a line made only of separators yields none).
* ``word_tokens``: maximal runs of Unicode letters, Unicode numbers and underscore.
* ``whitespace_tokens``: maximal runs of characters that are not white space.
* ``space_tokens``: cut at every single U+0020, keeping empty pieces.

All return ``array<string>`` and are evaluated inside the JVM, so they stay in whole-stage
code generation; a null input gives a null array, which ``explode`` turns into no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of the nonword tokenizer: anything but ASCII letters, digits and underscore.
NONWORD_SEPARATOR = r"[^A-Za-z0-9_]+"
# A whole line made of separators only.
ONLY_SEPARATORS = r"\A[^A-Za-z0-9_]+\z"
# A word: Unicode letters (L), Unicode numbers (N) and underscore.
WORD = r"[\p{L}\p{N}_]+"
# A run of non-white-space characters; white space is Java's ASCII \s, the Unicode
# separators (Z), and the control characters U+001C..U+001F and U+0085.
NON_WHITESPACE = r"[^\s\p{Z}\x{1C}-\x{1F}\x{85}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonword_tokens(text: Column | str) -> Column:
    """Lower-cased tokens split at ``[^A-Za-z0-9_]+``, following Java split semantics."""
    lowered = F.lower(_col(text))
    parts = F.split(lowered, NONWORD_SEPARATOR, -1)
    without_tail = F.when(
        F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)
    return (
        F.when(lowered == F.lit(""), F.array(F.lit("")))
        .when(lowered.rlike(ONLY_SEPARATORS), F.array().cast("array<string>"))
        .otherwise(without_tail)
    )


def word_tokens(text: Column | str, lower: bool = False) -> Column:
    """Maximal runs of Unicode letters, numbers and underscore; optionally lower-cased first."""
    c = _col(text)
    if lower:
        c = F.lower(c)
    return F.regexp_extract_all(c, F.lit(WORD), 0)


def whitespace_tokens(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters, case and punctuation kept."""
    return F.regexp_extract_all(_col(text), F.lit(NON_WHITESPACE), 0)


def space_tokens(text: Column | str) -> Column:
    """Pieces between single spaces; k spaces give k + 1 pieces, empty ones included."""
    return F.split(_col(text), " ", -1)


TOKENIZERS = {
    "nonword": nonword_tokens,
    "words": word_tokens,
    "whitespace": whitespace_tokens,
    "space": space_tokens,
}


def tokens(text: Column | str, mode: str) -> Column:
    """Dispatch to one of the tokenizers by name: nonword, words, whitespace or space."""
    try:
        return TOKENIZERS[mode](text)
    except KeyError:
        raise ValueError(f"unknown tokenizer mode {mode!r}; use one of {sorted(TOKENIZERS)}")
