"""Byte-pair encoding and decoding of text columns with a published vocabulary.

Each short word keeps the symbols between its part boundaries and the merge rank
of every adjacent pair side by side.  The least rank is found by a scan, its
boundary deleted and the two neighbouring ranks refreshed, until no pair can
merge.  Words of equal length do this together as the rows of a matrix, and
every distinct word of an Arrow batch is encoded once.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.words import text_groups
from meridian.session import read_table

NEVER = np.iinfo(np.int32).max
SHORT_WORD = 512  # bytes; longer words merge through a heap, whose time stays near-linear
TEXT_TOKENS = 1 << 20

# what the vocabulary's pre-tokenizer keeps: contractions, letter runs, single digits, other runs
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}"
                        r"|[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\p{L}\p{N}]+")


@dataclass(frozen=True)
class Vocabulary:
    """Merge ranks and symbols in arrays that travel to the executors (a few MB)."""

    tokens: list[str]
    inner: np.ndarray  # symbol of a byte inside a word
    final: np.ndarray  # and of a word's last byte
    pairs: np.ndarray  # left * size + right of every merge, sorted
    ranks: np.ndarray  # their ranks
    merged: np.ndarray  # symbol made by the merge of each rank
    special: dict[str, int]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) * len(self.tokens) + right
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_characters() -> list[str]:
    """The printable stand-in of every byte: itself where printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` file with a byte-level BPE model that marks word ends, such as ``word_bpe_49k.json``."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (1 + max([*vocab.values(), *special.values()]))
    for token, number in [*vocab.items(), *special.items()]:
        tokens[number] = token
    characters = _byte_characters()
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    pairs = np.array([vocab[a] * len(tokens) + vocab[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(pairs)
    return Vocabulary(
        tokens=tokens, special=special,
        inner=np.array([vocab[c] for c in characters], dtype=np.int32),
        final=np.array([vocab[c + end] for c in characters], dtype=np.int32),
        pairs=pairs[order], ranks=order.astype(np.int32),
        merged=np.array([vocab[a + b] for a, b in merges], dtype=np.int32))


def _merge_short(words: np.ndarray, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Encode words of one length, a row of bytes each; yields row numbers and their symbols as they finish."""
    symbols = vocabulary.inner[words]
    symbols[:, -1] = vocabulary.final[words[:, -1]]
    ranks = vocabulary.rank(symbols[:, :-1], symbols[:, 1:])
    rows = np.arange(len(words))
    while len(rows):
        if not ranks.shape[1]:
            yield rows, symbols
            return
        at = ranks.argmin(axis=1)
        least = ranks[np.arange(len(rows)), at]
        done = least == NEVER
        if done.any():
            yield rows[done], symbols[done]
            rows, symbols, ranks, at, least = (x[~done] for x in (rows, symbols, ranks, at, least))
            if not len(rows):
                return
        own = np.arange(len(rows))
        symbols[own, at] = vocabulary.merged[least]
        width = symbols.shape[1] - 1
        symbols = symbols[np.arange(width + 1) != at[:, None] + 1].reshape(len(rows), width)
        ranks = ranks[np.arange(width) != at[:, None]].reshape(len(rows), width - 1)
        before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 1)
        ranks[before, at[before] - 1] = vocabulary.rank(symbols[before, at[before] - 1], symbols[before, at[before]])
        ranks[after, at[after]] = vocabulary.rank(symbols[after, at[after]], symbols[after, at[after] + 1])


def _merge_long(word: bytes, vocabulary: Vocabulary) -> np.ndarray:
    """Encode one long word: boundaries in a linked list, candidate merges in a heap."""
    data = np.frombuffer(word, np.uint8)
    start = vocabulary.inner[data]
    start[-1] = vocabulary.final[data[-1]]
    symbols, n = start.tolist(), len(start)
    following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
    ranks = dict(zip(vocabulary.pairs.tolist(), vocabulary.ranks.tolist()))
    size = len(vocabulary.tokens)
    first = vocabulary.rank(start[:-1], start[1:])
    heap = [(int(first[i]), int(i), symbols[i], symbols[i + 1]) for i in np.flatnonzero(first != NEVER)]
    heapq.heapify(heap)
    while heap:
        rank, left, a, b = heapq.heappop(heap)
        right = following[left]
        if right >= n or symbols[left] != a or symbols[right] != b:
            continue  # one of the two has merged otherwise
        symbols[left], symbols[right] = int(vocabulary.merged[rank]), -1
        following[left] = following[right]
        if following[right] < n:
            previous[following[right]] = left
        for x, y in ((previous[left], left), (left, following[left])):
            if x >= 0 and y < n and (r := ranks.get(symbols[x] * size + symbols[y])) is not None:
                heapq.heappush(heap, (r, x, symbols[x], symbols[y]))
    return np.array([s for s in symbols if s >= 0], dtype=np.int32)


def _lowered(word: str) -> str:
    if not word.isascii():
        # capital sigma has one lower form here, wherever it stands
        word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
    return word.lower()


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all words in order, and where each word's symbols start (one more entry at the end)."""
    by_length: dict[int, tuple[list[int], list[bytes]]] = {}
    fixed: list[tuple[int, int]] = []
    special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
    first_piece, n = np.empty(len(words) + 1, np.int64), 0
    for i, word in enumerate(words):
        first_piece[i] = n
        if word.isalpha():
            pieces = (_lowered(word),)
            if not pieces[0].isalpha():  # a lower form can hold a combining mark
                pieces = _PIECES.findall(pieces[0])
        elif "<|" in word:
            pieces = []
            for part in special.split(word):
                if part in vocabulary.special:
                    fixed.append((n + len(pieces), vocabulary.special[part]))
                    pieces.append("")
                else:
                    pieces += _PIECES.findall(_lowered(part))
        else:
            pieces = _PIECES.findall(_lowered(word))
        for piece in pieces:
            if piece:
                data = piece.encode()
                numbers, texts = by_length.setdefault(len(data), ([], []))
                numbers.append(n)
                texts.append(data)
            n += 1
    first_piece[-1] = n

    found: list[tuple[np.ndarray, np.ndarray]] = []
    if fixed:
        found.append((np.array([f[0] for f in fixed]), np.array([[f[1]] for f in fixed], dtype=np.int32)))
    for length, (numbers, texts) in by_length.items():
        numbers = np.array(numbers)
        if length > SHORT_WORD:
            found += [(numbers[i:i + 1], _merge_long(text, vocabulary)[None, :]) for i, text in enumerate(texts)]
            continue
        data = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, length)
        step = max(1, (1 << 16) // length)
        for at in range(0, len(data), step):
            found += [(numbers[at + rows], symbols) for rows, symbols in _merge_short(data[at:at + step], vocabulary)]
    counts = np.zeros(n + 1, np.int64)
    for numbers, symbols in found:
        counts[numbers + 1] = symbols.shape[1]
    starts = np.cumsum(counts)
    out = np.empty(starts[-1], np.int32)
    for numbers, symbols in found:
        out[starts[numbers][:, None] + np.arange(symbols.shape[1])] = symbols
    return out, starts[first_piece]


def encode_column(column: pa.Array, vocabulary: Vocabulary) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Token ids of whole texts, in runs of texts: the first text's position, the ids of the run, and where
    each of its texts starts (one more entry at the end).  Nulls are empty."""
    split = pc.ascii_split_whitespace(pc.fill_null(column, "").cast(pa.large_string()))
    words = split.flatten().dictionary_encode()
    borders = split.offsets.to_numpy()
    borders = borders - borders[0]
    symbols, starts = encode_words(words.dictionary.to_pylist(), vocabulary)
    sizes, numbers = np.diff(starts), words.indices.to_numpy()
    for first, last in text_groups(borders, TEXT_TOKENS):
        own = numbers[borders[first]:borders[last]]
        ends = np.concatenate([[0], np.cumsum(sizes[own])])
        ids = symbols[np.repeat(starts[own] - ends[:-1], sizes[own]) + np.arange(ends[-1])]
        yield first, ids, ends[borders[first:last + 1] - borders[first]]


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The tokens of ``ids`` joined by spaces, as for a vocabulary without a decoder of its own."""
    return " ".join(map(vocabulary.tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` and the text ``decoded`` from them, for every row.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, the form training files store.
    Null and empty texts give no ids and an empty text; an id may be null or repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, borders in encode_column(batch.column(1), vocabulary):
                texts = [decode(ids[a:b], vocabulary) for a, b in zip(borders[:-1], borders[1:])]
                stored = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [
                    None, pa.py_buffer((borders * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:first + len(texts)], stored,
                                                  pa.array(texts, pa.string())], names=["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, ids binary, decoded string")
            .withColumnRenamed("id", id_col))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them.

    ``vocabulary_path`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"),
                               load_vocabulary(vocabulary_path or default_vocabulary()))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
