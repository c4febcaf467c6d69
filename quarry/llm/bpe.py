"""Byte-pair encoding of whole texts, and back.

Texts share most of their words, and words share most of their beginnings.  Each task therefore
encodes every distinct word of a batch once, in one walk over the trie of these words, and puts
the texts together from the results with columnar operations."""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_FILE = "word_bpe_49k.json"
#: Bytes of text, or tokens, that are worked on at a time.
PART = 1 << 22
#: Encoded pieces of text, and pairs of tokens, that a task remembers.
KNOWN = 1 << 19
#: Marks that often end a word.
MARKS = ",.;:!?"


def trie(words: Iterable[str]) -> Iterator[tuple[str, int]]:
    """The trie of the distinct words as a list in depth-first order.

    Each word comes with the number of nodes, counted from the root, that it shares with the word
    before it.  This takes no more memory than the words."""
    before = ""
    for word in sorted(set(words)):
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        yield word, shared
        before = word


class Vocabulary:
    """The merges of a tokenizer file, and the encoding of words by them."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        model, added = content["model"], content["added_tokens"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        changes, splits = content["normalizer"].get("normalizers", []), content["pre_tokenizer"].get("pretokenizers", [])
        if (not self.end or content["decoder"] or any(a[k] for a in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
                or [c["type"] for c in changes] != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in splits] != ["Split", "ByteLevel"]):
            raise ValueError("only vocabularies of lower-case words with word ends, plain added tokens and no decoder are supported")
        self.find_words = regex.compile(splits[0]["pattern"]["Regex"]).findall
        self.rank = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        #: For every merged token, when it was made and from what; single letters were there before all merges.
        self.made = {left + right: (rank, left, right) for (left, right), rank in self.rank.items()}
        self.longest = max(map(len, self.ids))
        self.apart: dict[tuple[str, str], bool] = {}
        self.added = {a["content"]: a["id"] for a in added}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")").split if added else None
        rules = Tokenizer.from_str(definition)
        self.normalize, self.split_words = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges leave these two tokens side by side.

        Undoes the merges inside both tokens, latest first.  Every pair of letters or tokens that once
        met at the border would have been joined if its own merge came before the next one on either
        side; of equal merges, the leftmost comes first."""
        if (left, right) in self.apart:
            return self.apart[left, right]
        a, b, a_leaves, b_leaves = left, right, np.inf, np.inf
        letter = (-1, "", "")
        while True:
            joined = self.rank.get((a, b), np.inf)
            if joined < a_leaves and joined <= b_leaves and joined < np.inf:
                result = False
                break
            a_made, b_made = self.made.get(a, letter), self.made.get(b, letter)
            if a_made[0] == b_made[0] == -1:
                result = True
                break
            if a_made[0] > b_made[0]:
                a_leaves, a = a_made[0], a_made[2]
            else:
                b_leaves, b = b_made[0], b_made[1]
        self.apart[left, right] = result
        return result

    def last_token(self, text: str, last: list[str | None], end: str = "") -> str:
        """The last token of ``text``.  ``last`` holds those of its beginnings, as far as they were needed yet.

        Exactly one token that ends the text stays apart from what its beginning ends with."""
        for start in range(max(0, len(text) - self.longest), len(text)):
            token = text[start:] + end
            if token in self.ids:
                if start and last[start] is None:
                    last[start] = self.last_token(text[:start], last)
                if start == 0 or self.stay_apart(last[start], token):
                    return token
        raise ValueError(f"the vocabulary has no token for the end of {text!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The ids of every word, from one depth-first walk over the trie of all words.

        A node's state is the last token of its path.  It follows from the states above it, so a
        beginning that many words share is encoded once."""
        encoded = {}
        last: list[str | None] = [None]
        for word, shared in trie(words):
            del last[shared + 1:]
            last += [None] * (len(word) - shared)
            token = self.last_token(word, last, self.end)
            ids, rest = [self.ids[token]], len(word) - len(token) + len(self.end)
            while rest:
                ids.append(self.ids[last[rest]])
                rest -= len(last[rest])
            encoded[word] = ids[::-1]
        return encoded

    def words_of(self, text: str) -> list[str]:
        """The words of a text, split by the file's own rules.  Printable ASCII needs only two of them."""
        if text.isascii() and text.isprintable() and " " not in text:
            return self.find_words(text.lower())
        return [word for word, _ in self.split_words(self.normalize(text))]

    def encode_chunks(self, chunks: Iterable[str]) -> dict[str, list[int]]:
        """The ids of texts in which words, signs and added tokens may touch."""
        parts = {chunk: self.split_added(chunk) if self.split_added else [chunk] for chunk in chunks}
        words = {text: self.words_of(text) for text in {part for found in parts.values() for part in found} if text not in self.added}
        codes = self.encode_words({word for found in words.values() for word in found})
        ids = {text: [i for word in found for i in codes[word]] for text, found in words.items()}
        ids |= {token: [i] for token, i in self.added.items()}
        return {chunk: ids[found[0]] if len(found) == 1 else [i for part in found for i in ids[part]] for chunk, found in parts.items()}


def definition(path: str | None) -> str:
    """A tokenizer file's content; the default is the word vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE), encoding="utf-8") as file:
        return file.read()


def lists(values: pa.Array, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values)


def parts(sizes: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive rows whose sizes add up to about ``limit``; a larger row stands alone."""
    part = np.cumsum(sizes.to_numpy()) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    return ((a, b - a) for a, b in zip(cuts, cuts[1:]))


def without_marks(chunk: str) -> tuple[str, str]:
    """A chunk of text as a word and the marks after it, where the word rules part them anyway.

    Most words then look the same wherever they stand in a sentence."""
    word = chunk.rstrip(MARKS)
    return (word, chunk[len(word):]) if word and word[-1].isalnum() else (chunk, "")


def encoded(text: Column, path: str | None = None) -> Column:
    """The token ids of a text column, as the tokenizers library gives them without special tokens added.

    Strings of special tokens inside a text become their ids, as there.  Null and empty texts have no
    ids.  Whole texts of any length are encoded.  The memory of a task is bounded by
    ``PART``, ``KNOWN`` and its longest text."""
    content = definition(path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, known = Vocabulary(content), {"": []}
        gc.disable()  # the remembered words hold no cycles, and looking for some takes a tenth of the time
        try:
            for batch in batches:
                for part in parts(pc.fill_null(pc.binary_length(batch), 0), PART):
                    chunks = pc.ascii_split_whitespace(pc.fill_null(batch.slice(*part), ""))
                    pieces = chunks.flatten().dictionary_encode()
                    pairs = [without_marks(chunk) for chunk in pieces.dictionary.to_pylist()]
                    used = set(chain.from_iterable(pairs))
                    if len(known) > KNOWN:  # keep what this part uses, which holds the common words
                        known = {name: known[name] for name in used if name in known}
                    if len(vocabulary.apart) > KNOWN:
                        vocabulary.apart.clear()
                    known |= vocabulary.encode_chunks(name for name in used if name not in known)
                    ids = [known[word] + known[marks] if marks else known[word] for word, marks in pairs]
                    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                    codes = lists(pa.array(np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))), np.cumsum(sizes))
                    ends = np.concatenate([[0], np.cumsum(sizes[pieces.indices.to_numpy()])])[np.cumsum(chunks.value_lengths().to_numpy())]
                    yield lists(codes.take(pieces.indices).flatten(), ends)
        finally:
            gc.enable()

    return encode(text)


def decoded(ids: Column, path: str | None = None) -> Column:
    """The text of a column of token ids: the tokens with a space between, word ends included.

    This is how the tokenizers library decodes with a file that names no decoder.  Ids that the
    vocabulary lacks are left out, null gives the empty text."""
    content = json.loads(definition(path))
    tokens = {**content["model"]["vocab"], **{a["content"]: a["id"] for a in content["added_tokens"]}}
    by_id = sorted(tokens, key=tokens.get)
    if [tokens[t] for t in by_id] != list(range(len(by_id))) or any("\n" in t for t in by_id):
        raise ValueError("only vocabularies with ids from 0 without gaps are supported")

    # One constant text, which Spark splits once while planning.
    table = F.split(F.lit("\n".join(by_id)), "\n")
    return F.coalesce(F.array_join(F.transform(ids, lambda i: F.get(table, i)), " "), F.lit(""))
