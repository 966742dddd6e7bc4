"""How two tokenizers cut the same words.

Both tokenizers start anew at a space that follows no white space, so a text falls into words that are encoded and aligned once
and then looked up.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np

from rivulet.llm.transducer import byte_alphabet

JOINED_SPACES = re.compile(r"(?:^|\s) ")
WORD_END = re.compile(r"(?<=\S) ")
SETTLED = re.compile("[\0-\u04ff]*")  # characters that all Unicode releases hold to be of the same kind
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # the split of byte-level BPE into words


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of both tokenizer files: a byte-level BPE file for A, a sentencepiece model for B."""

    a: str
    b: bytes


def read_pair(a: str, b: str) -> TokenizerPair:
    with open(a, encoding="utf-8") as f, open(b, "rb") as g:
        return TokenizerPair(f.read(), g.read())


def words_of(text: str) -> list[str]:
    """The words of a text, each without the space before it."""
    return WORD_END.split(text) if JOINED_SPACES.search(text) else text.split(" ")


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions starts[i], starts[i] + 1, ... of ``counts[i]`` neighbours each, one after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


class Numbered(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class AlignedWords:
    """Every word seen, with its numbers of tokens and groups and its links.

    A group is the shortest run of bytes at whose ends tokens of both A and B end; each A token of a group is linked with each B
    token. ``pairs`` holds the linked id pairs of all words as A id << 32 | B id and ``times`` how often each is linked; a word's
    own begin at ``first`` and are ``n_pairs`` many. A word whose tokens do not give back its bytes is not ``whole``.
    """

    NUMBERS = ("whole", "n_a", "n_b", "n_groups", "n_links", "n_pairs")

    def __init__(self, pair: TokenizerPair, most_characters: int = 12_000_000):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(pair.a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pair.b)
        as_byte = byte_alphabet()
        special = {t["content"] for t in json.loads(pair.a)["added_tokens"]}
        vocabulary = sorted(self.a.get_vocab().items(), key=lambda t: t[1])
        self.a_bytes = [t.encode() if t in special else bytes(as_byte[c] for c in t) for t, _ in vocabulary]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        self.last_space = self.b.encode("a ")[len(self.b.encode("a")) :]  # B has no token for an empty text by itself
        self.most_characters = most_characters
        ranks = {t: i for i, t in enumerate(self.a_bytes) if t.decode(errors="replace") not in special}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in json.loads(pair.a)["model"]["merges"]]
        in_order = [self.a.token_to_id(x + y) for x, y in merges] == list(range(256, 256 + len(merges)))
        self.fast_a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if in_order else None
        written_a, written_b = (list(map(str, range(len(side)))) for side in (self.a_bytes, self.b_bytes))
        self.written = [x + end for side, ends in ((written_a, ",|"), (written_b, ",;")) for end in ends for x in side] + written_b
        self._clear()

    def _clear(self) -> None:
        self.numbers = Numbered()
        self.groups: list[str] = []
        self.characters = 0
        self.pairs = self.times = np.empty(0, np.int64)
        self.first = np.empty(0, np.int64)
        for name in self.NUMBERS:
            setattr(self, name, np.empty(0, np.int64))

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word numbers of all texts in a row, where each text begins, and whether both tokenizers give back the whole text. The
        numbers hold until the next call."""
        if self.characters > self.most_characters:
            self._clear()
        words, known = [words_of(t) for t in texts], len(self.numbers)
        flat = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64)
        lengths = np.fromiter(map(len, words), np.int64)
        if len(self.numbers) > known:
            self._learn(list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1])
        starts = np.cumsum(lengths) - lengths
        return flat, starts, np.minimum.reduceat(self.whole[flat], starts).astype(bool) & np.fromiter(map(bool, texts), bool)

    def _learn(self, words: list[str]) -> None:
        self.characters += sum(map(len, words)) + 16 * len(words)
        texts = [" " + w for w in words]
        a = self._encode_a(texts)
        b = [ids or self.last_space for ids in self.b.encode(words, num_threads=1)]
        whole = np.array([self._joined(self.a_bytes, x) == self._joined(self.b_bytes, y) == t.encode() for t, x, y in zip(texts, a, b)])
        a, b = ([ids if w else [] for ids, w in zip(side, whole)] for side in (a, b))
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(words)) for side in (a, b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        ends_a = np.cumsum(self.a_lengths[ids_a])
        ends_b = np.cumsum(self.b_lengths[ids_b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        word = np.repeat(np.arange(len(words)), n_a)[np.searchsorted(ends_a, common)]
        in_a, in_b = np.bincount(group_a, minlength=len(common)), np.bincount(group_b, minlength=len(common))
        # A group of many tokens repeats few ids, so distinct ids are paired and their numbers multiplied.
        of_a, times_a = np.unique(group_a << 32 | ids_a, return_counts=True)
        of_b, times_b = np.unique(group_b << 32 | ids_b, return_counts=True)
        kinds_b = np.bincount(of_b >> 32, minlength=len(common))
        partners = kinds_b[of_a >> 32]
        left = np.repeat(np.arange(len(of_a)), partners)
        right = spread((np.cumsum(kinds_b) - kinds_b)[of_a >> 32], partners)
        n_pairs = np.bincount(word[of_a[left] >> 32], minlength=len(words))
        self.first = np.append(self.first, len(self.pairs) + np.cumsum(n_pairs) - n_pairs)
        self.pairs = np.append(self.pairs, (of_a[left] & 0xFFFFFFFF) << 32 | of_b[right] & 0xFFFFFFFF)
        self.times = np.append(self.times, times_a[left] * times_b[right])
        n_groups = np.bincount(word, minlength=len(words))
        n_links = np.bincount(word, in_a * in_b, minlength=len(words)).astype(np.int64)
        for name, more in zip(self.NUMBERS, (whole, n_a, n_b, n_groups, n_links, n_pairs)):
            setattr(self, name, np.append(getattr(self, name), more))
        self.groups += self._written(ids_a, ids_b, in_a, in_b, group_a, group_b, n_a + n_b)

    def _encode_a(self, texts: list[str]) -> list[list[int]]:
        """Encodes by the faster of two libraries where both are sure to agree."""
        fast = [self.fast_a is not None and SETTLED.fullmatch(t) is not None for t in texts]
        others = iter(self.a.encode_batch_fast([t for t, f in zip(texts, fast) if not f], add_special_tokens=False))
        return [self.fast_a.encode_ordinary(t) if f else next(others).ids for t, f in zip(texts, fast)]

    @staticmethod
    def _joined(pieces: list[bytes], ids: list[int]) -> bytes:
        return b"".join(map(pieces.__getitem__, ids))

    def _written(self, ids_a, ids_b, in_a, in_b, group_a, group_b, n_tokens) -> list[str]:
        """The groups of each word as ``a1,a2|b1;a3|b2``: every id is written with the mark that follows it."""
        before = np.cumsum(in_a + in_b) - in_a - in_b
        before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        place_a = before[group_a] + np.arange(len(ids_a)) - before_a[group_a]
        place_b = before[group_b] + in_a[group_b] + np.arange(len(ids_b)) - before_b[group_b]
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        codes = np.empty(len(ids_a) + len(ids_b), np.int64)
        codes[place_a] = ids_a + len(self.a_bytes) * last_a
        codes[place_b] = ids_b + 2 * len(self.a_bytes) + len(self.b_bytes) * last_b
        ends = np.cumsum(n_tokens)
        codes[ends[n_tokens > 0] - 1] += len(self.b_bytes)
        marked = list(map(self.written.__getitem__, codes.tolist()))
        return ["".join(marked[i:j]) for i, j in zip((ends - n_tokens).tolist(), ends.tolist())]
