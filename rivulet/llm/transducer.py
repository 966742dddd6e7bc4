"""Byte-pair tokenizers as finite-state transducers that count tokens.

The split of a text into words and the merges within a word are both local, so a deterministic machine can read a text byte
by byte and tell after every byte by how much the number of tokens changed. Its states are compiled from the tokenizer's
file when a text first needs them and kept in one flat table, so that thousands of pieces of text run in step.
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np

LETTER, NUMBER, OTHER, BLANK, SPACE, EDGE = range(6)
UNKNOWN, START = 0, 1
CODE_POINTS = 0x110000
CUT = re.compile(r"(?<=\w) ")  # between these two characters every text can be cut into parts that count alone


@dataclass(frozen=True)
class TokenizerTables:
    """What counting needs of a tokenizer file; of fixed size, so it can be sent to every worker."""

    merges: tuple[tuple[bytes, bytes], ...]
    special: tuple[str, ...]
    kinds: bytes  # one of the five character kinds for each code point


def read_tokenizer(path: str) -> TokenizerTables:
    """Reads a byte-level BPE tokenizer file. The kinds of characters are asked from the tokenizer itself, because Unicode
    tables differ between releases."""
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        content = f.read()
    spec = json.loads(content)
    pre = spec["pre_tokenizer"]
    if spec["model"]["type"] != "BPE" or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or spec["normalizer"]:
        raise ValueError("only byte-level BPE tokenizers without normalisation can be compiled")
    as_byte = byte_alphabet()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    merges = tuple((bytes(as_byte[c] for c in a), bytes(as_byte[c] for c in b)) for a, b in pairs)
    special = tuple(t["content"] for t in spec["added_tokens"])
    return TokenizerTables(merges, special, character_kinds(Tokenizer.from_str(content).pre_tokenizer))


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: itself where printable, else the next
    free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def character_kinds(pre_tokenizer) -> bytes:
    """Tells letters, numbers, other characters and white space apart by what the tokenizer joins them with. Ranges that Python's
    own Unicode tables hold to be alike are asked as a whole, and in halves where the tokenizer sees it otherwise."""
    kinds = np.full(CODE_POINTS, OTHER, np.uint8)
    alike = groupby((c for c in range(CODE_POINTS) if not 0xD800 <= c < 0xE000), lambda c: unicodedata.category(chr(c))[0])
    ranges = [list(points) for _, points in alike]
    while ranges:
        points = ranges.pop()
        text = "".join(map(chr, points))
        kind = next((k for k, c in ((OTHER, "!"), (LETTER, "a"), (NUMBER, "1")) if len(pre_tokenizer.pre_tokenize_str(c + text)) == 1), None)
        if kind is None and len(points) > 1:
            ranges += [points[: len(points) // 2], points[len(points) // 2 :]]
        else:
            kinds[points] = BLANK if kind is None else kind
    kinds[ord(" ")] = SPACE
    return kinds.tobytes()


class TokenTransducer:
    """Counts the tokens of texts, equal to the tokenizer's own count.

    ``table[state, byte]`` holds the next state and the change in the number of tokens. After ``most_states`` states the
    table is emptied and compiled anew as needed, which bounds its memory at 1 KB a state.
    """

    def __init__(self, tables: TokenizerTables, most_states: int = 1 << 18, piece: int = 64, run: int = 1 << 21):
        self.tables, self.most_states, self.piece, self.run = tables, most_states, piece, run
        self.rank = {pair: i for i, pair in enumerate(tables.merges)}
        self.vocabulary = {bytes([b]) for b in range(256)} | {a + b for a, b in tables.merges}
        self.beginnings = {t[:i] for t in self.vocabulary for i in range(1, len(t))}
        self.kinds = np.frombuffer(tables.kinds, np.uint8)
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self._clear()

    def _clear(self) -> None:
        # Rows take memory only once they are written, so the table need not grow by copies. 0 marks what is not compiled yet.
        self.table = np.zeros((2 * self.most_states, 256), np.int32)
        self.states = [None, ((b"", b"", 0),)]
        self.numbers = {self.states[START]: START}
        self.table[UNKNOWN] = 128

    @cached_property
    def _special(self) -> re.Pattern | None:
        return re.compile("|".join(map(re.escape, self.tables.special))) if self.tables.special else None

    # -- compiling ---------------------------------------------------------------------------------------------------

    def _merged(self, word: bytes) -> list[bytes]:
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranks = [self.rank.get(p, len(self.rank)) for p in zip(parts, parts[1:])]
            least = min(ranks)
            if least == len(self.rank):
                break
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, left: bytes, token: bytes) -> bool:
        """Whether ``token`` can stand right after ``left`` (nothing at the start of a word). Merges leave a row of tokens as it
        is exactly if they leave each neighbouring pair as it is."""
        known = self.pairs.get((left, token))
        if known is None:
            if len(self.pairs) > 1 << 20:
                self.pairs.clear()
            known = self.pairs[left, token] = self._merged(left + token) == ([left, token] if left else [token])
        return known

    def _compile(self, state: int, byte: int) -> int:
        """A state lists the ends of the text read that can still grow into a token, longest first, each with the token before it
        and the number of tokens up to there, counted from the present number."""
        grown, last = [], None
        for end, left, count in self.states[state]:
            end += bytes([byte])
            if last is None and end in self.vocabulary and self._follows(left, end):
                last = end, count + 1
            if end in self.beginnings:
                grown.append((end, left, count))
        token, change = last
        key = (*((end, left, count - change) for end, left, count in grown), (b"", token, 0))
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
            if number == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[state, byte] = code = number << 8 | change + 128
        return code

    # -- running -----------------------------------------------------------------------------------------------------

    def _step(self, states: np.ndarray, read: np.ndarray) -> np.ndarray:
        codes = self.table[states, read]
        while not codes.all():
            for pair in np.unique(states[codes == 0].astype(np.int64) << 8 | read[codes == 0]).tolist():
                self._compile(pair >> 8, pair & 255)
            codes = self.table[states, read]
        return codes

    def _word_starts(self, points: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Marks the characters that begin a word; ``edges`` holds where the joined texts begin."""
        kind = self.kinds[points]
        before, after = np.full(len(kind), EDGE, np.uint8), np.full(len(kind), EDGE, np.uint8)
        before[1:], after[:-1] = kind[:-1], kind[1:]
        before[edges] = EDGE
        after[edges[1:] - 1] = EDGE
        blank, after_blank = (kind == BLANK) | (kind == SPACE), (before == BLANK) | (before == SPACE)
        starts = np.where(blank, ~after_blank | (after < BLANK), (before != SPACE) & (before != kind))
        quotes = np.flatnonzero((points == ord("'")) & starts)
        if len(quotes):
            end = np.append(edges[1:], len(points))[np.searchsorted(edges, quotes, "right") - 1]
            padded = np.append(points, [0, 0])
            one, two = np.where(quotes + 1 < end, padded[quotes + 1], 0), np.where(quotes + 2 < end, padded[quotes + 2], 0)
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
            starts[quotes[short | long] + 1] = False
            starts[quotes[long] + 2] = False
            next_word = np.concatenate([quotes[short] + 2, quotes[long] + 3])
            starts[next_word[next_word < len(points)]] = True
        return starts

    def _changes(self, read: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The change in the number of tokens at each byte.

        The bytes are cut into pieces of equal length, which run in step. What a piece does after its first start of a word does
        not depend on the pieces before it; this part of its state map is found first. Then the entry states pass from piece to
        piece: nearly all are known at once, and the beginnings of these pieces run in step as well. Only pieces within one very
        long word wait for their turn.
        """
        n = -(-len(read) // self.piece)
        data, begins = np.zeros(n * self.piece, np.uint8), np.zeros(n * self.piece, bool)
        data[: len(read)], begins[: len(read)] = read, starts
        begins[len(read) :] = True
        data, begins = np.ascontiguousarray(data.reshape(n, -1).T), np.ascontiguousarray(begins.reshape(n, -1).T)
        changes, ends = np.empty((self.piece, n), np.int8), np.full(n, UNKNOWN)
        for k in range(self.piece):
            ends[begins[k]] = START
            codes = self._step(ends, data[k])
            ends, changes[k] = codes >> 8, (codes & 255) - 128
        heads = np.where(begins.any(0), begins.argmax(0), self.piece)
        waiting = np.flatnonzero(heads)
        known = ends[waiting - 1] != UNKNOWN
        order = waiting[known][np.argsort(-heads[waiting[known]], kind="stable")]
        states = ends[order - 1]
        for k in range(heads[order[0]] if len(order) else 0):
            live = np.searchsorted(-heads[order], -k)
            codes = self._step(states[:live], data[k, order[:live]])
            states[:live], changes[k, order[:live]] = codes >> 8, (codes & 255) - 128
        whole = heads[order] == self.piece
        ends[order[whole]] = states[whole]
        for p in waiting[~known].tolist():
            state = int(ends[p - 1])
            for k in range(heads[p]):
                code = int(self.table[state, data[k, p]])
                code = code or self._compile(state, int(data[k, p]))
                state, changes[k, p] = code >> 8, (code & 255) - 128
            if heads[p] == self.piece:
                ends[p] = state
        return changes.T.reshape(-1)[: len(read)]

    def _parts(self, texts: list[str]):
        """Texts between special tokens, in parts of about the length of a run, each with the number of its text."""
        for i, text in enumerate(texts):
            for part in self._special.split(text) if self._special else [text]:
                at = 0
                while len(part) - at > self.run and (cut := CUT.search(part, at + self.run)):
                    yield i, part[at : cut.start()]
                    at = cut.start()
                if part:
                    yield i, part[at:]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text. Special tokens written out in a text count as one token each."""
        totals = np.array([len(self._special.findall(t)) if self._special else 0 for t in texts], np.int64)
        owners, parts, size = [], [], 0
        for i, part in self._parts(texts):
            owners.append(i)
            parts.append(part)
            size += len(part)
            if size > self.run:
                np.add.at(totals, owners, self._count_parts(parts))
                owners, parts, size = [], [], 0
        if parts:
            np.add.at(totals, owners, self._count_parts(parts))
        return totals

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        if len(self.states) > self.most_states:
            self._clear()
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        edges = np.cumsum([0, *map(len, parts[:-1])])
        widths = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        offsets = np.cumsum(widths) - widths
        read = np.frombuffer(joined.encode(), np.uint8)
        starts = np.zeros(len(read), bool)
        starts[offsets[self._word_starts(points, edges)]] = True
        return np.add.reduceat(self._changes(read, starts), offsets[edges], dtype=np.int64)
