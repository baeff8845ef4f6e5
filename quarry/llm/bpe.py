"""Byte-pair encoding and decoding of whole texts, many words at a time.

The words of a batch that a task has not met before are encoded together: their symbols lie in
one flat array, and each round finds the ranks of all neighbouring pairs by binary search,
picks every word's lowest one and merges it. Texts are then put together from their words.

The vocabulary is a file in the JSON format of the ``tokenizers`` library, for a model whose
words end in a suffix. Each task reads the copy that Spark ships to it.
"""

from __future__ import annotations

import json
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task forgets the words it has met beyond so many, to bound its memory.
KNOWN_WORDS = 500_000
_SPACES = regex.compile(r"\s+")
_NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself where
    it is printable Latin-1, else the next unused one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """Merge rules, pieces and split pattern of one vocabulary file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        suffix, ids = model["end_of_word_suffix"], model["vocab"]
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        by_id = {i: piece for piece, i in chain(ids.items(), self.special.items())}
        self.pieces = pa.array([by_id.get(i) for i in range(max(by_id) + 1)])
        letters = _byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.final = np.array([ids[c + suffix] for c in letters], np.int64)

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        if len(np.unique(merged)) != len(merged):
            raise ValueError("two merges make the same piece, so equal pairs can't be merged at once")
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, merged

    def _pair_ranks(self, symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol; none where it isn't in one word or no rule."""
        ranks = np.full(len(symbols), _NO_RANK)
        keys = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (words[1:] == words[:-1])
        ranks[:-1][known] = self.ranks[at[known]]
        return ranks

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in a row, and how many each word has. No word is empty."""
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols, of_word = self.inner[data], np.repeat(np.arange(len(words)), lengths)
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[data[last]]
        done_symbols, done_words = [], []
        while len(symbols):
            ranks = self._pair_ranks(symbols, of_word)
            starts = np.flatnonzero(np.concatenate(([True], of_word[1:] != of_word[:-1])))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, starts)
            active = np.repeat(lowest != _NO_RANK, sizes)
            done_symbols.append(symbols[~active])
            done_words.append(of_word[~active])
            merge = active & (ranks == np.repeat(lowest, sizes))
            # In a run of equal symbols every pair matches; the first, third, ... are merged.
            at = np.flatnonzero(merge)
            if len(at):
                run = np.flatnonzero(np.concatenate(([True], np.diff(at) > 1)))
                offset = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
                at = at[offset % 2 == 0]
                symbols[at] = self.merged[ranks[at]]
                active[at + 1] = False
            symbols, of_word = symbols[active], of_word[active]
        symbols, of_word = np.concatenate(done_symbols), np.concatenate(done_words)
        return symbols[np.argsort(of_word, kind="stable")], np.bincount(of_word, minlength=len(words))

    def words(self, text: str) -> list[str]:
        """The words of a text in normal form; special pieces stand as they are."""
        if "<" not in text or not self.special_pattern.search(text):
            return self._plain_words(text)
        found, end = [], 0
        for match in self.special_pattern.finditer(text):
            found += self._plain_words(text[end: match.start()])
            found.append(match[0])
            end = match.end()
        return found + self._plain_words(text[end:])

    def _plain_words(self, text: str) -> list[str]:
        text = _SPACES.sub(" ", unicodedata.normalize("NFC", text))
        # Letters are lower-cased one by one, so a final sigma gets no form of its own.
        return self.pattern.findall(text.replace("Σ", "σ").lower())


class _KnownWords:
    """Encoded words that a task has met: the ids of word ``i`` are ``flat[starts[i]:][:sizes[i]]``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        special = self.vocabulary.special
        self.index = {word: i for i, word in enumerate(special)}
        self.flat = np.array([*special.values()], np.int32)
        self.sizes = np.ones(len(special), np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text ends."""
        split = [self.vocabulary.words(text) for text in texts]
        if len(self.index) > KNOWN_WORDS:
            self.forget()
        new = [*{word for words in split for word in words if word not in self.index}]
        if new:
            ids, sizes = self.vocabulary.encode_words([word.encode("utf-8", "replace") for word in new])
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.flat = np.concatenate((self.flat, ids.astype(np.int32)))
            self.sizes = np.concatenate((self.sizes, sizes))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter(map(self.index.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        starts, sizes = (np.cumsum(self.sizes) - self.sizes)[words], self.sizes[words]
        ends = np.cumsum(sizes)
        place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
        text_ends = np.concatenate(([0], ends))[np.cumsum(counts)]
        return self.flat[np.repeat(starts, sizes) + place], text_ends


def _definition(path: str) -> str:
    """The vocabulary file, read where the job is started; it is of fixed size."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary_path: str, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of the whole ``text`` in column ``out``.

    A null text counts as empty and has no ids. A special piece that stands in a text gets its own
    id. Characters newer than this Python's Unicode tables may be split differently from other
    tools. Other columns and repeated rows pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_definition(vocabulary_path))
    state = {}

    def of_texts(texts: pa.Array) -> pa.Array:
        if "known" not in state:
            state["known"] = _KnownWords(Vocabulary(shared.value))
        parts, ends, done = [], [0], 0
        # A few hundred texts at a time keep the arrays small.
        for first in range(0, len(texts), 256):
            ids, text_ends = state["known"].encode(pc.fill_null(texts.slice(first, 256), "").to_pylist())
            parts.append(ids)
            ends += (text_ends + done).tolist()
            done += len(ids)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts or [np.zeros(0, np.int32)])))
    # Spark repeats a deterministic function for every later use of its column; this one is dear.
    once = F.arrow_udf(of_texts, "array<int>").asNondeterministic()
    return docs.withColumn(out, once(F.col(text)))


def decode(encoded: DataFrame, vocabulary_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the pieces of ``ids``, joined by a space, in column ``out``.

    The vocabulary names no decoder, so word ends and byte letters stand as they are in the
    pieces. No ids, or null, give an empty text; unknown ids are left out.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(_definition(vocabulary_path))
    state = {}

    def of_ids(rows: pa.Array) -> pa.Array:
        if "pieces" not in state:
            state["pieces"] = Vocabulary(shared.value).pieces
        parts = []
        for first in range(0, len(rows), 256):
            some = rows.slice(first, 256)
            sizes = pc.fill_null(pc.list_value_length(some), 0).to_numpy(zero_copy_only=False)
            flat = some.flatten().to_numpy(zero_copy_only=False)
            known = (flat >= 0) & (flat < len(state["pieces"]))
            ends = np.concatenate(([0], np.cumsum(sizes)))
            ends = np.concatenate(([0], np.cumsum(known)))[ends]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), state["pieces"].take(pa.array(flat[known])))
            parts.append(pc.binary_join(lists, " "))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())
    return encoded.withColumn(out, F.arrow_udf(of_ids, "string")(F.col(ids)))
