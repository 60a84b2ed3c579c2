"""BPE encoding and decoding over bytes, with a pair occurrence index.

Each task takes its texts a slice at a time and encodes the distinct space-delimited
pieces that are new in a slice. Their bytes form one array of symbols. An index maps the
rank of every mergeable pair to all positions where the pair occurs; active
ranks are applied in ascending order, each at all its positions at once, and
only the neighbours of merged symbols enter the index anew. A trained
vocabulary creates a token before any pair that uses it, so a merge never
activates a smaller rank, and the order is that of merging word by word.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.llm.common import read_table

SPLIT = regex.compile(r"""'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# No token reaches across the start of one of these pieces.
PIECES = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
IRREGULAR_SPACE = re.compile(r" (?:\s|\Z)")
SLICE_CHARS = 4_000_000
KEPT_IDS = 2_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, to that byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A BPE vocabulary over bytes, from the JSON text of a tokenizer file.

    ``word_end`` is what the vocabulary appends to the last token of a word;
    vocabularies that keep spaces in their tokens have none.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        self.word_end = spec["model"].get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.token_bytes = {}
        for token, i in ids.items():
            ends = self.word_end and token.endswith(self.word_end)
            inner = token.removesuffix(self.word_end) if ends else token
            self.token_bytes[i] = bytes(letters[c] for c in inner) + b" " * bool(ends)
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        in_order = sorted(letters, key=letters.get)
        self.byte_id = np.array([ids[c] for c in in_order], np.int64)
        self.last_byte_id = np.array([ids[c + self.word_end] for c in in_order], np.int64)
        self.size = max(self.token_bytes) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.left = np.array([ids[a] for a, _ in pairs], np.int64)
        self.right = np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = self.left * self.size + self.right
        self.rank_of_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of_key]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 where the vocabulary does not merge it."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of_key[at], -1)


def by_rank(ranks: np.ndarray, positions: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The distinct positions of each mergeable rank, ascending."""
    known = ranks >= 0
    packed = np.sort((ranks[known] << 40) | positions[known])
    if not len(packed):
        return
    packed = packed[np.append(True, packed[1:] != packed[:-1])]
    found, positions = packed >> 40, packed & ((1 << 40) - 1)
    cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
    for rank, start, end in zip(found[cuts[:-1]].tolist(), cuts, cuts[1:]):
        yield rank, positions[start:end]


def merge_words(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words laid end to end, and the index of each word's first token.

    ``data`` holds the words' bytes, ``starts`` where each (non-empty) word begins.
    """
    n = len(data)
    symbol = np.append(vocabulary.byte_id[data], -1)
    last = np.append(starts[1:], n) - 1
    symbol[last] = vocabulary.last_byte_id[data[last]]
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[n] = after[last] = before[starts] = n
    here = np.flatnonzero(after[:n] != n)
    index = {rank: [at] for rank, at in by_rank(vocabulary.ranks(symbol[here], symbol[here + 1]), here)}
    active = list(index)
    heapq.heapify(active)
    while active:
        rank = heapq.heappop(active)
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        lists = index.pop(rank)
        first = lists[0]
        if len(lists) > 1:
            first = np.sort(np.concatenate(lists))
            first = first[np.append(True, first[1:] != first[:-1])]
        first = first[(symbol[first] == left) & (symbol[after[first]] == right)]
        if left == right and len(first) > 1:  # of a run of one symbol, every other pair from its start
            run_start = np.append(True, after[first[:-1]] != first[1:])
            at = np.arange(len(first))
            first = first[(at - np.maximum.accumulate(np.where(run_start, at, 0))) % 2 == 0]
        if not len(first):
            continue
        second = after[first]
        third = after[second]
        symbol[first], symbol[second] = vocabulary.merged[rank], -1
        after[first] = third
        before[third] = first
        changed = np.concatenate([before[first], first])
        changed = changed[changed != n]
        changed = changed[after[changed] != n]
        for new_rank, positions in by_rank(vocabulary.ranks(symbol[changed], symbol[after[changed]]), changed):
            if new_rank not in index:
                index[new_rank] = []
                heapq.heappush(active, new_rank)
            index[new_rank].append(positions)
    kept = symbol[:n] >= 0
    return symbol[:n][kept], np.append(0, np.cumsum(kept))[starts]


def take_runs(values: np.ndarray, begin: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The runs ``values[begin[c]:begin[c + 1]]`` of all ``codes``, laid end to end."""
    n = begin[codes + 1] - begin[codes]
    return values[np.repeat(begin[codes] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


class PieceCodes(dict):
    """Numbers for distinct pieces; every piece is stored with its leading ``prefix``."""

    def __init__(self, pieces: list[str], prefix: str = ""):
        super().__init__()
        self.pieces, self.prefix = pieces, prefix

    def __missing__(self, piece: str) -> int:
        code = self[piece] = len(self.pieces)
        self.pieces.append(self.prefix + piece)
        return code


class Encoder:
    """Encodes slices of texts; the ids of distinct pieces are kept for the next slices, up to ``KEPT_IDS``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.pieces: list[str] = []
        self.plain, self.spaced = PieceCodes(self.pieces), PieceCodes(self.pieces, " ")
        self.ids, self.begin = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.ids) > KEPT_IDS:
            self.forget()
        coded = [np.array(self.codes(text, self.plain, self.spaced), np.int64) for text in texts]
        ids, begin = self.encode_pieces(self.pieces[len(self.begin) - 1 :])
        self.begin = np.append(self.begin, len(self.ids) + begin[1:])
        self.ids = np.append(self.ids, ids.astype("<u4"))
        return [take_runs(self.ids, self.begin, codes) for codes in coded]

    def codes(self, text: str, plain: PieceCodes, spaced: PieceCodes) -> list[int]:
        split = self.vocabulary.special_split
        if split and split.search(text):
            # A special token stands between the pieces of the texts around it.
            parts = split.split(text)
            return [c for i, p in enumerate(parts) for c in ([plain[p]] if i % 2 else self.codes(p, plain, spaced))]
        if IRREGULAR_SPACE.search(text):
            return [plain[p] for p in PIECES.findall(text)]
        head, *rest = text.split(" ")
        return [plain[head], *map(spaced.__getitem__, rest)]

    def words(self, piece: str) -> list[str]:
        """The words of a piece, across whose bounds nothing merges."""
        if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
            return [piece]
        return SPLIT.findall(piece)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces laid end to end, and where each piece's ids begin (and the end)."""
        special = self.vocabulary.special
        words: list[str] = []
        n_words = []
        specials = []
        for piece in pieces:
            if piece in special:
                specials.append((len(words), special[piece]))
                found = ["x"]  # one symbol that is replaced below
            else:
                found = self.words(piece)
            words += found
            n_words.append(len(found))
        if not words:
            return np.zeros(0, np.int64), np.zeros(len(pieces) + 1, np.int64)
        encoded = [w.encode() for w in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        starts = np.cumsum(sizes) - sizes
        ids, token_at = merge_words(self.vocabulary, np.frombuffer(b"".join(encoded), np.uint8), starts)
        for word, token in specials:
            ids[token_at[word]] = token
        token_at = np.append(token_at, len(ids))
        return ids, token_at[np.append(0, np.cumsum(n_words))]


class WordEncoder(Encoder):
    """For vocabularies of lower-case words that drop white space."""

    def codes(self, text: str, plain: PieceCodes, spaced: PieceCodes) -> list[int]:
        split = self.vocabulary.special_split
        if split and split.search(text):
            return super().codes(text, plain, spaced)
        return [plain[p] for p in text.replace("\n", " ").split(" ")]

    def words(self, piece: str) -> list[str]:
        if not piece.isascii():
            piece = unicodedata.normalize("NFC", piece)
        # Letter by letter: a capital sigma that ends a word is no exception here.
        piece = piece.lower() if "Σ" not in piece else "".join(c.lower() for c in piece)
        return [piece] if piece.isalpha() else WORDS.findall(piece)


def slices(texts: pd.Series, limit: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive rows of about ``limit`` characters; a longer text is a slice of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of the ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""
    return b"".join(map(vocabulary.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_texts(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Ids of every whole text: the id column, ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers. With
    ``round_trip`` the ids are decoded again, as ``decoded_text``. A null text
    counts as empty and has no tokens; special tokens written in a text become
    their own ids. Repeated rows are encoded alike. Other columns are not read.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(tokenizer_json)
        encoder = Encoder(vocabulary)
        for batch in batches:
            for part in slices(batch["_text"]):
                ids = encoder.encode(batch["_text"].iloc[part].tolist())
                out = {
                    "_id": batch["_id"].iloc[part].to_numpy(),
                    "n_tokens": [len(x) for x in ids],
                    "token_ids": [x.tobytes() for x in ids],
                }
                if round_trip:
                    out["decoded_text"] = [decode(vocabulary, x) for x in ids]
                yield pd.DataFrame(out)

    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = T.StructType([rows.schema["_id"]]).add("n_tokens", "long").add("token_ids", "binary")
    if round_trip:
        schema.add("decoded_text", "string")
    return rows.mapInPandas(encode, schema).withColumnRenamed("_id", id_col)


def decode_ids(encoded: DataFrame, tokenizer_json: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with the column ``decoded_text``; null ids give null."""

    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(tokenizer_json)
        for batch in batches:
            texts = [None if ids is None else decode(vocabulary, np.frombuffer(ids, "<u4")) for ids in batch]
            yield pd.Series(texts, dtype=object)

    return encoded.withColumn("decoded_text", F.pandas_udf(decoded, "string")(F.col(ids_col)))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    tokenizer = read_tokenizer("byte_bpe_50k.json")
    return encode_texts(read_table(spark, tables_dir, "documents"), tokenizer, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"),
    )
