"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a word exactly one token can be the last of its encoding. It
is the longest vocabulary token ending there that is compatible with the last
token of the prefix before it. An automaton over the vocabulary lists the tokens
that end at each byte; following the stored tokens backwards gives the ids. The
work grows with the word's length, also for very long words.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words and token pairs remembered per worker; both start anew beyond these sizes.
MAX_WORDS = 400_000
MAX_PAIRS = 1_000_000
# Longer words are not worth remembering.
_MAX_WORD = 64

# How byte-level BPE splits a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes with the vocabulary of a byte-level BPE ``tokenizer.json``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        byte_of = _byte_characters()
        self.bytes_of = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items() if all(c in byte_of for c in t)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        # A merge's rank tells when it happens; single bytes are there from the start.
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token = vocab[left + right]
            self.merged[vocab[left], vocab[right]] = rank
            if token not in self.parts:
                self.parts[token], self.rank[token] = (vocab[left], vocab[right]), rank
        for text, token in vocab.items():
            if token in self.parts or len(self.bytes_of.get(token, b"")) == 1:
                word = self.bytes_of[token].decode("latin-1")
                self.automaton.add_word(word, (len(word), token))
        self.automaton.make_automaton()
        self.split = regex.compile(_SPLIT)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives back just these two.

        Undoes merges next to the border, latest first; a merge across the border
        that comes before the one undone would have happened instead.
        """
        limit = len(self.merged)
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < limit:
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = a, self.parts[left][1]
            else:  # of equal merges the left one happens first
                limit, right = b + 1, self.parts[right][0]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one word of the split."""
        text = word.encode("utf-8", "surrogatepass").decode("latin-1")
        last: list[tuple[int, int]] = [(0, -1)] * (len(text) + 1)
        done = 0  # prefixes up to here have their last token
        pairs = self.pairs
        for end, (length, token) in self.automaton.iter(text):
            end += 1
            if end == done:
                continue
            before = last[end - length][1]
            if before >= 0:
                fits = pairs.get((before, token))
                if fits is None:
                    if len(pairs) >= MAX_PAIRS:
                        pairs.clear()
                    fits = pairs[before, token] = self._compatible(before, token)
                if not fits:
                    continue
            elif end != length:
                continue
            last[end], done = (length, token), end
        ids, at = [], len(text)
        while at:
            length, token = last[at]
            ids.append(token)
            at -= length
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; special tokens in it become their own id."""
        ids: list[int] = []
        words = self.words
        for part in self.marks.split(text) if self.marks and self.marks.search(text) else (text,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in self.split.findall(part):
                found = words.get(word)
                if found is None:
                    found = self.encode_word(word)
                    if len(word) <= _MAX_WORD:
                        if len(words) >= MAX_WORDS:
                            words.clear()
                        words[word] = found
                ids.extend(found)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def _read_definition(docs: DataFrame, path: str) -> str:
    """The tokenizer file's text, from any file system Spark reads or this machine."""
    return docs.sparkSession.read.text(path, wholetext=True).first()[0]


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encodes and decodes every whole text.

    Returns one row per input row: id, n_tokens, ids_sha256 (decimal ids joined by
    commas), decoded_sha256 (the decoded text in UTF-8) and, unless ``with_ids`` is
    off, token_ids. Null texts are empty and have no tokens. Other columns are ignored.
    """
    session = docs.sparkSession
    # Each Python worker keeps the codec it built in its copy of this dict, for later tasks.
    shared = session.sparkContext.broadcast({"definition": _read_definition(docs, tokenizer_path)})
    types = {"id": None, "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()} | ({"token_ids": pa.list_(pa.int32())} if with_ids else {})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        for batch in batches:
            if "codec" not in kept:
                kept["codec"] = BytePairCodec(kept["definition"])
            codec = kept["codec"]
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for value in part.column(1):
                    ids = codec.encode(value.as_py() or "")
                    joined, back = ",".join(map(str, ids)), codec.decode(ids)
                    rows.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(back.encode()).hexdigest(), ids)[: len(types) - 1])
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), list(types.values())[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=list(types))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", token_ids array<int>" if with_ids else "")
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)
