"""Properties checked against brute-force Python versions on generated inputs."""

from __future__ import annotations

import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamlens.functions.text import nonword_tokens, space_tokens, whitespace_tokens, word_tokens
from streamlens.operators.keywords import record_keyword_counts
from streamlens.operators.scan import blocked_scan

# Letters, digits, punctuation, white space of several kinds, accents (precomposed and
# combining), Cyrillic, CJK and an emoji: the kinds of characters the text tables hold.
ALPHABET = list("aeZh_9 .,!'\"-|\t") + [
    "\u00a0", "\u3000", "\u2009", "\x0b", "\x1c", "\x85", "\u00e9", "\u0301", "\u0436", "\u6f22",
    "\U0001f395", "\u0130", "\u212a", "\uff11",
]
lines = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=12), min_size=1, max_size=40)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def java_split_nonword(line: str) -> list[str]:
    """Java's String.split on runs of non-word characters, after lower-casing."""
    low = line.lower()
    if low == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def unicode_words(line: str) -> list[str]:
    out, cur = [], ""
    for ch in line:
        if ch == "_" or unicodedata.category(ch)[0] in "LN":
            cur += ch
        elif cur:
            out.append(cur)
            cur = ""
    return out + ([cur] if cur else [])


def _apply(spark, fn, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("t"))).collect()]


@SETTINGS
@given(lines)
def test_tokenizers_match_python(spark, texts):
    assert _apply(spark, nonword_tokens, texts) == [java_split_nonword(t) for t in texts]
    assert _apply(spark, word_tokens, texts) == [unicode_words(t) for t in texts]
    assert _apply(spark, whitespace_tokens, texts) == [t.split() for t in texts]
    assert _apply(spark, space_tokens, texts) == [t.split(" ") for t in texts]


@SETTINGS
@given(lines)
def test_keyword_counts_equal_token_counts(spark, texts):
    texts = [t.replace("a", "harry", 1) for t in texts]
    df = spark.createDataFrame(
        [(0, i, None, t) for i, t in enumerate(texts)], "partition int, offset long, ts timestamp, value string"
    ).withColumn("ts", F.current_timestamp())
    got = sorted((r.offset, r.n_keyword, r.n_other) for r in record_keyword_counts(df).collect())
    want = []
    for i, t in enumerate(texts):
        toks = java_split_nonword(t)
        hits = sum("harry" in x for x in toks)
        want.append((i, hits, len(toks) - hits))
    assert got == want


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=60),
    st.integers(1, 7),
)
def test_blocked_scan_equals_a_running_scan(spark, rows, block):
    data = [(k, i, v, i // block) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, o long, v long, b long")
    for how in ("last", "max", "sum"):
        for include in (True, False):
            got = {(r.k, r.o): r.out for r in blocked_scan(df, ["k"], "b", ["o"], "v", "out", how, include).collect()}
            for k, o, _, _ in data:
                seen = [v for kk, oo, v, _ in data if kk == k and (oo <= o if include else oo < o) and v is not None]
                if how == "last":
                    want = seen[-1] if seen else None
                elif how == "max":
                    want = max(seen) if seen else None
                else:
                    want = sum(seen)
                assert got[(k, o)] == want, (how, include, k, o)
