"""BPE encoding and decoding with lower-cased words.

A word starts as one symbol per byte.  The adjacent pair of lowest rank, the
leftmost of equals, is merged until no pair has a rank.  A segment tree over
the pairs keeps the next merge at its root, so each merge costs only the paths
of the pairs that it changes.  Trees of many words are worked on together.
"""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.llm.piece_ids import PieceIds
from tabsight.llm.texts import SLICE_BYTES, span_hashes

# The word pattern of the tokenizer files that this module reads: short endings,
# runs of letters, single digits, runs of other characters.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENDINGS = ("'s", "'t", "'m", "'d", "'re", "'ve", "'ll")

# Combining marks of different classes, which normalization puts in order.
MARKS = "\u0334\u0316\u0301\u0345"

OTHER, LETTER, DIGIT, SPACE, UNKNOWN = range(5)

REMEMBERED = 1_000_000
NO_PAIR = np.iinfo(np.int64).max
LONG_WORD = 64                  # bytes; longer words are merged one by one
TREE_LEAVES = 1 << 19           # leaves of all trees worked on at once


def _character_kinds() -> np.ndarray:
    """The kind of every code point.  UNKNOWN are those that Python's Unicode
    tables lack and marks that the tokenizers library sorts differently."""
    from tokenizers.normalizers import NFC
    kinds, nfc = {"L": LETTER, "N": DIGIT}, NFC()
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        character = chr(code)
        category = unicodedata.category(character)
        table[code] = UNKNOWN if category == "Cn" else kinds.get(category[0], OTHER)
        if unicodedata.combining(character) and any(
                nfc.normalize_str(text) != unicodedata.normalize("NFC", text)
                for mark in MARKS for text in (f"x{mark}{character}", f"x{character}{mark}")):
            table[code] = UNKNOWN
    table[[c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]] = SPACE
    return table


class MergeRules:
    """The merges of a vocabulary, looked up by pairs of symbols."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = len(vocabulary)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.rank_of = dict(zip(keys.tolist(), range(len(keys))))

    def rank(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Rank of each pair, or NO_PAIR; a symbol below 0 pairs with nothing."""
        keys = one.astype(np.int64) * self.size + other
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (one >= 0) & (other >= 0), self.ranks[at], NO_PAIR)

    def merge_words(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the words in the rows of ``symbols``, a matrix padded with -1
        to a power of two.  Symbols merged into the one before become -1."""
        words, n = symbols.shape
        levels = n.bit_length() - 1
        tree = np.full((words, 2 * n), NO_PAIR, np.int64)
        ranks = self.rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, n:-1] = np.where(ranks < NO_PAIR, ranks * n + np.arange(n - 1), NO_PAIR)
        for level in reversed(range(levels)):
            below = tree[:, 2 << level:4 << level]
            tree[:, 1 << level:2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
        # One more place on either side stands for the word's bounds.
        after = np.tile(np.arange(1, n + 3, dtype=np.int32), (words, 1))
        before = np.tile(np.arange(-1, n + 1, dtype=np.int32), (words, 1))
        after[:, -2:], before[:, 0] = n + 1, 0
        out = np.full((words, n + 2), -1, np.int32)
        out[:, 1:-1] = symbols
        live = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(live):
            rank, place = np.divmod(tree[live, 1], n)
            place += 1
            gone = after[live, place]
            following, previous = after[live, gone], before[live, place]
            out[live, place], out[live, gone] = self.merged[rank], -1
            after[live, place], before[live, following] = following, place
            changed = np.concatenate([gone, place, previous])
            row = np.tile(live, 3)
            keys = np.full(len(changed), NO_PAIR)
            m = len(live)
            for at, one, other in ((m, place, following), (2 * m, previous, place)):
                ranks = self.rank(out[live, one], out[live, other])
                keys[at:at + m] = np.where(ranks < NO_PAIR, ranks * n + one - 1, NO_PAIR)
            inside = changed > 0
            row, node = row[inside], n + changed[inside] - 1
            tree[row, node] = keys[inside]
            for _ in range(levels):
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            live = live[tree[live, 1] < NO_PAIR]
        return out[:, 1:-1]

    def merge_long_word(self, symbols: list[int]) -> list[int]:
        """The same for one word of any length, without arrays."""
        n = 1 << len(symbols).bit_length()
        size, rank_of, merged = self.size, self.rank_of, self.merged
        none = (len(rank_of), 0)
        out = [*symbols, *[-1] * (n + 1 - len(symbols))]
        after, before = list(range(1, n + 2)), list(range(-1, n))

        def key(place: int) -> tuple[int, int]:
            other = out[after[place]]
            rank = rank_of.get(out[place] * size + other) if other >= 0 else None
            return none if rank is None else (rank, place)

        tree = [none] * n + [key(i) for i in range(len(symbols))] + [none] * (n - len(symbols))
        for node in reversed(range(1, n)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != none:
            rank, place = tree[1]
            gone = after[place]
            out[place], out[gone] = int(merged[rank]), -1
            after[place] = after[gone]
            before[after[place]] = place
            for changed in (gone, place, before[place]):
                if changed < 0:
                    continue
                node = n + changed
                tree[node] = none if changed == gone else key(changed)
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [s for s in out if s >= 0]


class WordTokenizer:
    """Encodes and decodes as the tokenizer file at ``path`` says.  Only files
    with the pattern ``WORDS``, lower case, word ends and no decoder are read."""

    def __init__(self, path: str):
        from tokenizers import Regex, Tokenizer, pre_tokenizers
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model, added = rules["model"], rules["added_tokens"]
        split = rules["pre_tokenizer"]["pretokenizers"][0]
        if (split["pattern"] != {"Regex": WORDS} or rules["decoder"] or not model["end_of_word_suffix"]
                or any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError(f"{path} has other rules than this encoder's")
        vocabulary = model["vocab"]
        self.added = {t["content"]: t["id"] for t in added}
        self.special = re.compile("(" + "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))) + ")" if self.added else r"(\Z.)")
        tokens = sorted((vocabulary | self.added).items(), key=lambda t: t[1])
        self.tokens = pa.array([t for t, _ in tokens], pa.string())
        self.merges = MergeRules(vocabulary, model["merges"])
        # The vocabulary writes bytes as printable characters: its own ones as
        # they are, all others from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        letters = [chr(b if b in printable else next(others)) for b in range(256)]
        self.inner = np.array([vocabulary[c] for c in letters], np.int32)
        self.final = np.array([vocabulary[c + model["end_of_word_suffix"]] for c in letters], np.int32)
        self.known = PieceIds(REMEMBERED)
        # For texts with characters that Python and the library know differently:
        # new ones, and marks that the library doesn't sort.
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.splitter = pre_tokenizers.Split(Regex(WORDS), "removed", invert=True)
        self.kinds = _character_kinds()

    def _learn(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at ``starts``."""
        found: list[np.ndarray | None] = [None] * len(starts)
        width = 1 << np.maximum(np.ceil(np.log2(lengths)).astype(int), 1)
        for n in np.unique(width[lengths <= LONG_WORD]):
            same = np.flatnonzero((width == n) & (lengths <= LONG_WORD))
            for part in np.array_split(same, -(-len(same) * n // TREE_LEAVES)):
                place, size = np.arange(n), lengths[part, None]
                letters = data[np.minimum(starts[part, None] + place, len(data) - 1)]
                symbols = np.where(place < size - 1, self.inner[letters],
                                   np.where(place < size, self.final[letters], -1))
                merged = self.merges.merge_words(symbols)
                for i, ids in zip(part, np.split(merged[merged >= 0],
                                                 np.cumsum((merged >= 0).sum(axis=1))[:-1])):
                    found[i] = ids
        for i in np.flatnonzero(lengths > LONG_WORD):
            letters = data[starts[i]:starts[i] + lengths[i]]
            found[i] = np.array(self.merges.merge_long_word(
                [*self.inner[letters[:-1]].tolist(), int(self.final[letters[-1]])]), np.int32)
        return np.fromiter(map(len, found), np.int32, len(found)), np.concatenate(found)

    def _words(self, parts: list[str], whole: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The words of all parts: their bytes, starts, lengths and parts, and
        which parts have unknown characters.  A part marked ``whole`` is one word."""
        # In lower case a capital sigma is the same at the end of a word.
        text = "\n".join([
            p if alone else unicodedata.normalize("NFC", p.replace("\n", " ")).replace("Σ", "σ").lower()
            for p, alone in zip(parts, whole)])
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kind = np.append(self.kinds[codes], SPACE)
        breaks = np.flatnonzero(codes == 10)
        unknown = np.zeros(len(parts), bool)
        unknown[np.searchsorted(breaks, np.flatnonzero(kind == UNKNOWN))] = True
        begins = (kind != SPACE) & ((kind == DIGIT) | (kind != np.append(SPACE, kind[:-1])))
        quotes = np.flatnonzero(begins[:-1] & (codes == 39))
        for ending in ENDINGS:
            at = quotes[quotes + len(ending) <= len(codes)]
            for i, letter in enumerate(ending):
                at = at[codes[at + i] == ord(letter)]
            begins[at + 1] = False
            begins[at + len(ending)] = kind[at + len(ending)] != SPACE
        bounds = np.concatenate([[-1], breaks, [len(codes)]])
        for i in np.flatnonzero(whole):
            begins[bounds[i] + 1:bounds[i + 1]] = False
            begins[bounds[i] + 1] = True
        stops = np.flatnonzero(begins | (kind == SPACE))
        first = begins[stops]
        starts, ends = stops[first], stops[np.flatnonzero(first) + 1]
        part = np.searchsorted(breaks, starts)
        data = np.frombuffer(text.encode(), np.uint8)
        if len(data) > len(codes):
            byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            starts, ends = byte[starts], byte[ends]
        return data, starts, ends - starts, part, unknown & ~whole

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the number of ids before each text."""
        split = [self.special.split(t) for t in texts]
        sizes = [len(s) for s in split]
        parts, owner = list(chain.from_iterable(split)), np.repeat(np.arange(len(texts)), sizes)
        # Every second part of a text is a special token.
        special = (np.arange(len(parts)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) % 2 == 1
        whole = special
        data, starts, lengths, part, unknown = self._words(parts, whole)
        if unknown.any():
            split = [[w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(p))]
                     if new else [p] for p, new in zip(parts, unknown)]
            sizes = [len(s) for s in split]
            parts, owner = list(chain.from_iterable(split)), np.repeat(owner, sizes)
            whole, special = np.repeat(whole | unknown, sizes), np.repeat(special, sizes)
            data, starts, lengths, part, _ = self._words(parts, whole)
        hashes = span_hashes(data, starts, lengths)
        named = special[part]
        hashes[named] ^= np.uint64(1)       # not the same as the word spelt alike

        def learn(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            counts, ids = self._learn(data, starts[places], lengths[places])
            if named[places].any():
                found = np.split(ids, np.cumsum(counts)[:-1])
                for i in np.flatnonzero(named[places]):
                    found[i] = np.array([self.added[parts[part[places[i]]]]], np.int32)
                return np.fromiter(map(len, found), np.int32, len(found)), np.concatenate(found)
            return counts, ids

        counts, ids = self.known.look_up(hashes, learn)
        before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return ids, before[np.searchsorted(owner[part], np.arange(len(texts) + 1))]

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The tokens of each row joined by spaces, special ones included."""
        return pc.binary_join(pa.ListArray.from_arrays(
            tokens.offsets, self.tokens.take(tokens.values)), " ")


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file, kept between tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def encode_text(text: str | Column, path: str) -> Column:
    """Token ids of whole texts, without added start or end.  NULL and texts
    of white space have none.  ``path`` is a file that every worker can read."""
    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def encode(texts: pa.Array) -> pa.Array:
        code, ids, counts = word_tokenizer(path), [], [np.zeros(1, np.int64)]
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(texts):
            limit = (ends[first - 1] if first else 0) + SLICE_BYTES
            last = max(int(np.searchsorted(ends, limit, "right")), first + 1)
            found, before = code.encode(texts[first:last].to_pylist())
            ids.append(found)
            counts.append(counts[-1][-1] + before[1:])
            first = last
        return pa.ListArray.from_arrays(pa.array(np.concatenate(counts).astype(np.int32)),
                                        pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    # Otherwise Spark may encode once for each use of the column.
    return encode.asNondeterministic()(text)


def decode_tokens(tokens: str | Column, path: str) -> Column:
    """The text that token ids stand for; NULL stays NULL."""
    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return word_tokenizer(path).decode(ids)

    return decode(tokens)
