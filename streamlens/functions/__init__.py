"""Column expressions shared by the operators: tokenizers, strict parsers, codecs, time."""

from streamlens.functions.text import (
    nonword_tokens,
    space_tokens,
    whitespace_tokens,
    word_tokens,
)
from streamlens.functions.parsing import strict_long, json_type
from streamlens.functions.time import duration_micros, tumbling_start

__all__ = [
    "nonword_tokens",
    "space_tokens",
    "whitespace_tokens",
    "word_tokens",
    "strict_long",
    "json_type",
    "duration_micros",
    "tumbling_start",
]
