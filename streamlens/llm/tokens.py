"""Byte-level BPE: texts to token ids with character offsets, and back to bytes.

Texts are cut at every space before a non-space.  A pre-token of the split pattern never
crosses such a place, so each distinct chunk is tokenized once per task and its ids reused.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import read_table, text_slices

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CHUNK = re.compile(r"(?= \S)")
#: Distinct chunks, and characters in them, that a task remembers before it starts anew: about 150 MB.
REMEMBERED_CHUNKS, REMEMBERED_CHARS = 600_000, 12_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in set(printable))
    names = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [names[b] for b in range(256)]


def _merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts that merge into ``token`` when only lower-ranked merges came before."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            raise ValueError(f"no merge leads to token {token!r}")
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def tokenizer_from_ranks(path: str, pattern: str = SPLIT_PATTERN) -> str:
    """A tokenizer definition (JSON) equivalent to a file of base64 tokens and ranks."""
    from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    names = byte_characters()
    named = {token: "".join(names[b] for b in token) for token in ranks}
    merges = [tuple(named[p] for p in _merge_of(t, ranks)) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
    # A pre-token that is itself in the vocabulary takes its own id, whatever the merges say.
    tokenizer = Tokenizer(models.BPE({named[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def tokenizer_from_json(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of each token id; an added token's text stands for itself."""
    of_character = {c: b for b, c in enumerate(byte_characters())}
    parsed = json.loads(definition)
    added = {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
    vocabulary = parsed["model"]["vocab"]
    table = [b""] * (max([*vocabulary.values(), *added]) + 1)
    for name, i in vocabulary.items():
        table[i] = added[i] if i in added else bytes(of_character[c] for c in name)
    return table


class ChunkEncoder:
    """Token ids of texts; special tokens' strings inside a text are ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        if len(self.known) > REMEMBERED_CHUNKS or self.chars > REMEMBERED_CHARS:
            self.known, self.chars = {}, 0
        cut = [CHUNK.split(text) if text else [] for text in texts]
        new = list({chunk for chunks in cut for chunk in chunks if chunk not in self.known})
        if new:
            self.known.update(zip(new, self.packed_ids(new)))
            self.chars += sum(map(len, new))
        for chunks in cut:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), "<u4")


    def packed_ids(self, chunks: list[str]) -> Iterator[bytes]:
        encoding = self.tokenizer.encode_batch([chunks], is_pretokenized=True, add_special_tokens=False)[0]
        ids = np.array(encoding.ids, "<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunks)))).tolist()
        return (ids[a:b] for a, b in zip([0, *ends], ends))


class RankEncoder(ChunkEncoder):
    """The same ids in about half the time, for vocabularies whose ids follow the order of merges."""

    def __init__(self, definition: str):
        import tiktoken

        added = {t["content"].encode() for t in json.loads(definition)["added_tokens"]}
        ranks = {token: i for i, token in enumerate(token_bytes(definition)) if token and token not in added}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def packed_ids(self, chunks: list[str]) -> Iterator[bytes]:
        return (array("I", ids).tobytes() for ids in map(self.encoding.encode_ordinary, chunks))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.array([], np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.int32)))


def token_starts(text: str | None, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The character at which each token starts; ``sizes`` holds the bytes of every token id."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    lengths = sizes[ids]
    return character[np.cumsum(lengths) - lengths]


def joined_bytes(ids: np.ndarray, table: list[bytes]) -> bytes:
    return b"".join(map(table.__getitem__, ids.tolist()))


def encode(documents: DataFrame, definition: str, offsets: bool = True) -> DataFrame:
    """``doc_id, ids, starts``: token ids and the character at which each token starts.

    A token that starts inside a character has that character's place.  A null text is
    empty and has no tokens; ``starts`` is null when ``offsets`` is off.
    """
    sizes = np.array([len(t) for t in token_bytes(definition)], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(definition)
        for batch in text_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            ids = list(encoder.encode(texts))
            starts = _lists([token_starts(text, own, sizes) for text, own in zip(texts, ids)]) if offsets else pa.nulls(len(ids), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(ids), starts], ["doc_id", "ids", "starts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, starts array<int>")


def decode(tokens: DataFrame, definition: str) -> DataFrame:
    """The columns of ``tokens`` and ``data``: the bytes that the ids stand for.

    Joining bytes before any decoding to text keeps characters whole whose bytes are spread
    over several tokens.  Null ids give no bytes.
    """
    table = token_bytes(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [joined_bytes(row.values.to_numpy(), table) if row.is_valid else b"" for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])

    return tokens.mapInArrow(run, T.StructType([*tokens.schema.fields, T.StructField("data", T.BinaryType())]))


def token_digests(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, starts_sha256``: each text encoded and decoded again.

    The ids are digested as decimals joined by commas, and the starts as 32-bit integers.  Ids
    and bytes don't leave the task, which holds those of one text at a time.  Null and empty
    texts have no tokens; an empty table gives an empty result.
    """
    table = token_bytes(definition)
    sizes = np.array([len(t) for t in table], np.int64)
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "starts_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(definition)
        for batch in text_slices(batches, "text", 1 << 20):
            texts = batch.column("text").to_pylist()
            rows = []
            for text, ids in zip(texts, encoder.encode(texts)):
                parts = ",".join(map(str, ids.tolist())).encode(), joined_bytes(ids, table), token_starts(text, ids, sizes).astype("<i4").tobytes()
                rows.append((len(ids), *(sha256(part).hexdigest() for part in parts)))
            counts, *digests = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), *map(pa.array, digests)], columns)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, starts_sha256 string"
    )


def document_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids, decoded bytes and character offsets, to compare tokenizer runs."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    definition = tokenizer_from_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    return token_digests(read_table(spark, tables_dir, "documents"), definition)
