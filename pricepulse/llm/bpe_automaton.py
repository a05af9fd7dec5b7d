"""Byte-level BPE as a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that BPE gives. It starts
with one state on which every byte loops. Each merge of u and v into w then adds
a gadget: wherever u and v could follow each other, an arc w now takes their
place, and the state behind u loses its arc v. Arcs that behave alike share a
column of the transition table, and states are copied only when a gadget parts
them, so that the table stays at a few thousand rows and columns.

A string has exactly one accepted sequence. To find it, a trie lists the tokens
that start at each byte of a word, and the table says which of them may follow
the tokens before. All new words of a batch go through the table together.
Decoding writes out the bytes that the arcs stand for.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pricepulse.llm.chunked_bpe import BLANK_RUN, WordCache, byte_symbols
from pricepulse.llm.fingerprints import ragged, slices


#: How byte-level BPE files part a text before merging.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Here all Unicode versions agree what is a letter; words with later characters are left to the library's own pattern.
SETTLED = re.compile("[\\x00-\u052f]*")
#: The kind of each settled character; the last entry stands for all others. An apostrophe may open a contraction.
UNSETTLED, LETTER, NUMBER, MARK, WHITE = range(5)
_KIND_OF = [(r"'", UNSETTLED), (r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", WHITE), (r"(?s:.)", MARK)]
KINDS = np.array([next(k for p, k in _KIND_OF if regex.match(p, chr(c))) for c in range(0x530)] + [UNSETTLED], np.uint8)
#: Bytes of words that go through the table together.
RUN_BYTES = 2**16


class Gadgets:
    """The transition table while merges are built in."""

    def __init__(self):
        self.allowed = np.zeros((256, 32), np.uint8)  # one bit per state and column
        self.allowed[0, 0] = 2
        self.state_uses, self.column_uses = [1], [1, 0]  # the start holds state 0; nothing ever follows by column 0
        self.state: dict[int, int] = {}
        self.column: dict[int, int] = {}

    def add_byte(self, token: int) -> None:
        self._enter(token, 0, 1)

    def _enter(self, token: int, state: int, column: int) -> None:
        self.state[token], self.column[token] = state, column
        self.state_uses[state] += 1
        self.column_uses[column] += 1

    def _own_state(self, token: int) -> int:
        old = self.state[token]
        if self.state_uses[old] == 1:
            return old
        new = len(self.state_uses)
        if new == len(self.allowed):
            self.allowed = np.concatenate([self.allowed, np.zeros_like(self.allowed)])
        self.allowed[new] = self.allowed[old]
        self.state_uses[old] -= 1
        self.state_uses.append(1)
        self.state[token] = new
        return new

    def _own_column(self, token: int) -> int:
        old = self.column[token]
        if self.column_uses[old] == 1:
            return old
        new = len(self.column_uses)
        if new == 8 * self.allowed.shape[1]:
            self.allowed = np.concatenate([self.allowed, np.zeros_like(self.allowed)], axis=1)
        states = len(self.state_uses)
        self.allowed[:states, new >> 3] |= (self.allowed[:states, old >> 3] >> (old & 7) & 1) << (new & 7)
        self.column_uses[old] -= 1
        self.column_uses.append(1)
        self.column[token] = new
        return new

    def merge(self, left: int, right: int, joined: int) -> None:
        if not self.allowed[self.state[left], self.column[right] >> 3] >> (self.column[right] & 7) & 1:
            self._enter(joined, 0, 0)  # earlier merges always part the two, so the token never occurs
            return
        behind = self.state[right]
        self.state_uses[behind] += 1  # keeps the state whole while the arc is taken out
        state, column = self._own_state(left), self._own_column(right)
        self.allowed[state, column >> 3] &= 255 - (1 << (column & 7))
        self._enter(joined, behind, self.column[left])
        self.state_uses[behind] -= 1


@dataclass(frozen=True, eq=False)
class Automaton:
    """Tables by token id, by state and column, and by trie node; the start is state 0 and node 0.

    Nodes are numbered by depth, so ``trie_top`` lists what follows the first two bytes of a token, -1 for nothing.
    """

    label: np.ndarray
    label_start: np.ndarray
    label_size: np.ndarray
    state: np.ndarray
    column: np.ndarray
    allowed: np.ndarray
    trie_top: np.ndarray
    trie_key: np.ndarray
    trie_node: np.ndarray
    node_token: np.ndarray

    def words(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row and how many each has; ``data`` holds the words' bytes, none of them empty.

        Words go through in runs of about ``RUN_BYTES``, whose arrays stay in a processor's cache.
        """
        ends = np.cumsum(sizes)
        ids, counts, first = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], 0
        while first < len(sizes):
            start = ends[first] - sizes[first]
            last = max(int(np.searchsorted(ends, start + RUN_BYTES, "right")), first + 1)
            found = self._run(data[start : ends[last - 1]], sizes[first:last])
            ids.append(found[0])
            counts.append(found[1])
            first = last
        return np.concatenate(ids), np.concatenate(counts)

    def _run(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum(sizes)
        start = np.repeat(ends - sizes, sizes)
        end = np.repeat(ends, sizes)
        at, node, found, tokens = np.arange(len(data)), np.zeros(len(data), np.int64), [], []
        for depth in range(len(data)):
            key = node * 256 + data[at + depth]
            if depth < 2:
                node = self.trie_top[key]
                on = np.flatnonzero(node >= 0)
                at, node = at[on], node[on]
            else:
                place = np.minimum(np.searchsorted(self.trie_key, key), len(self.trie_key) - 1)
                on = np.flatnonzero(self.trie_key[place] == key)
                at, node = at[on], self.trie_node[place[on]]
            token = self.node_token[node]
            ends_here = np.flatnonzero(token >= 0)
            found.append(at[ends_here])
            tokens.append(token[ends_here])
            more = np.flatnonzero(at + depth + 1 < end[at])
            at, node = at[more], node[more]
            if not len(at):
                break
        at, token = np.concatenate([at, *found]), np.concatenate([node, *tokens])
        offset = at - start[at]
        order = np.argsort(offset.astype(np.min_scalar_type(int(sizes.max(initial=0)))), kind="stable")  # short integers sort fastest
        at, token, offset = at[order], token[order], offset[order]
        last, column, state = at + self.label_size[token] - 1, self.column[token], self.state[token]
        levels = np.searchsorted(offset, np.arange(int(offset[-1]) + 2 if len(offset) else 1))
        state_at, token_at = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        for level, (a, b) in enumerate(zip(levels[:-1].tolist(), levels[1:].tolist())):
            before = state_at[at[a:b] - 1] if level else 0
            fits = np.flatnonzero(self.allowed[before, column[a:b] >> 3] >> (column[a:b] & 7) & 1) + a
            state_at[last[fits]], token_at[last[fits]] = state[fits], token[fits]
        used, back = np.zeros(len(data), bool), ends - 1
        while len(back):
            used[back] = True
            first = start[back]
            back = back - self.label_size[token_at[back]]
            back = back[back >= first]
        return token_at[used].astype(np.uint32), np.add.reduceat(used, ends - sizes, dtype=np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes of the text that the ids stand for; what is no UTF-8 becomes U+FFFD."""
        data = self.label[ragged(self.label_start[ids], self.label_size[ids])].tobytes()
        return data.decode("utf-8", "replace").encode()


def compile_automaton(tokenizer_json: str) -> Automaton:
    """Build the automaton of a byte-level BPE tokenizer file."""
    content = json.loads(tokenizer_json)
    vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
    byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
    gadgets = Gadgets()
    for symbol in byte_of:
        gadgets.add_byte(vocabulary[symbol])
    for merge in merges:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        joined = vocabulary[left + right]
        if joined in gadgets.state:
            raise ValueError(f"two merges make the token {left + right!r}")
        gadgets.merge(vocabulary[left], vocabulary[right], joined)

    extra = {t["content"]: t["id"] for t in content["added_tokens"]}
    labels = [b""] * (max([*vocabulary.values(), *extra.values()]) + 1)
    for text, token in vocabulary.items():
        labels[token] = bytes(byte_of[c] for c in text)
    for text, token in extra.items():
        labels[token] = text.encode()
    place = {b"": 0}
    for start in sorted({labels[token][:k] for token in gadgets.state for k in range(1, len(labels[token]) + 1)}, key=len):
        place[start] = len(place)
    nodes = {place[start[:-1]] * 256 + start[-1]: node for start, node in place.items() if start}
    token_of = {place[labels[token]]: token for token in gadgets.state}
    keys = np.array(sorted(nodes), np.int64)
    size = np.array([len(label) for label in labels])
    states, columns = len(gadgets.state_uses), -(-len(gadgets.column_uses) // 8)

    def by_token(values: dict[int, int]) -> np.ndarray:
        return np.array([values.get(i, 0) for i in range(len(labels))])

    return Automaton(
        label=np.frombuffer(b"".join(labels), np.uint8),
        label_start=np.cumsum(size) - size,
        label_size=size,
        state=by_token(gadgets.state),
        column=by_token(gadgets.column),
        allowed=np.ascontiguousarray(gadgets.allowed[:states, :columns]),
        trie_top=np.array([nodes.get(k, -1) for k in range(257 * 256)]),
        trie_key=keys,
        trie_node=np.array([nodes[k] for k in keys.tolist()]),
        node_token=np.array([token_of.get(i, -1) for i in range(len(nodes) + 1)]),
    )


class AutomatonEncoder(WordCache):
    """Splits texts as the tokenizer file says and sends new words through the automaton."""

    def __init__(self, automaton: Automaton, tokenizer_json: str):
        super().__init__()
        content = json.loads(tokenizer_json)
        if content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a plain byte-level BPE tokenizer")
        self.extra = {t["content"]: t["id"] for t in content["added_tokens"]}
        content["model"] |= {"vocab": {}, "merges": []}
        self.split = Tokenizer.from_str(json.dumps(content | {"added_tokens": []})).pre_tokenizer.pre_tokenize_str
        self.automaton = automaton
        names = "|".join(map(re.escape, sorted(self.extra, key=len, reverse=True)))
        self.names = re.compile(f"({names})") if names else None
        if names:  # a blank before an added token ends a text for the pattern
            self.whole = f"{BLANK_RUN}|{names}"

    def _pieces(self, text: str) -> list[str]:
        parts = self.names.split(text) if self.names else [text]
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else self._parted(part))]

    def _parted(self, text: str) -> list[str]:
        return PATTERN.findall(text) if SETTLED.fullmatch(text) else [text[a:b] for _, (a, b) in self.split(text)]

    def _ids(self, pieces: list[str], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, each distinct one encoded once, and how many there are up to each end."""
        place = {piece: i for i, piece in enumerate(dict.fromkeys(p for p in pieces if p not in self.extra))}
        text = "".join(place)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        edges = np.cumsum(np.fromiter(map(len, place), np.int64, len(place)))
        bytes_before = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
        ids, lengths = self.automaton.words(np.frombuffer(text.encode(), np.uint8), np.diff(bytes_before[edges], prepend=0))
        for name, token in self.extra.items():
            place[name] = len(lengths)
            ids, lengths = np.append(ids, np.uint32(token)), np.append(lengths, 1)
        places = np.fromiter(map(place.__getitem__, pieces), np.int64, len(pieces))
        flat = ids[ragged((np.cumsum(lengths) - lengths)[places], lengths[places])]
        return flat, np.diff(np.concatenate([[0], np.cumsum(lengths[places])])[ends], prepend=0)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces, ends = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            pieces += self._pieces(text)
            ends[i] = len(pieces)
        return self._ids(pieces, ends)

    def _new_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places of the words in another order, all their ids in that order, and how many each word has.

        Most words fall into pieces where the kind of character changes, which is found for all of them at once.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        kind = KINDS[np.minimum(points, len(KINDS) - 1)]
        opens = np.zeros(len(points) + 1, bool)
        opens[np.cumsum(sizes)] = opens[0] = True
        white = kind == WHITE
        # White space before more of it, or at the end of a word, belongs to pieces that the pattern has to find.
        hard = (kind == UNSETTLED) | (white & (opens[1:] | np.append(white[1:], True)))
        simple = sizes > 0
        simple[np.repeat(np.arange(len(words)), sizes)[hard]] = False

        inside = np.repeat(simple, sizes)
        points, kind, opens = points[inside], kind[inside], opens[:-1][inside]
        cut = opens.copy()
        cut[1:] |= (kind[1:] != kind[:-1]) & ~(opens[:-1] & (points[:-1] == ord(" ")))
        pieces = np.flatnonzero(cut)
        closed = list(compress(words, simple))
        flat, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if closed:
            widths = np.add.reduceat(1 + (points > 0x7F) + (points > 0x7FF), pieces)
            flat, lengths = self.automaton.words(np.frombuffer("".join(closed).encode(), np.uint8), widths)
            counts = np.add.reduceat(lengths, np.flatnonzero(opens[pieces]))
        other = list(compress(words, ~simple))
        rest, lengths = self._encode(other)
        order = np.concatenate([np.flatnonzero(simple), np.flatnonzero(~simple)])
        return order, np.concatenate([flat, rest]), np.concatenate([counts, lengths])


@lru_cache(maxsize=1)
def shared_encoder(automaton: Automaton, tokenizer_json: str) -> AutomatonEncoder:
    """One encoder for all tasks of a worker, which keeps the words that come back."""
    return AutomatonEncoder(automaton, tokenizer_json)


def encode_and_decode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``n_tokens``, ``ids``, ``decoded``) of every row: its token ids and the text that they give back.

    ``ids`` are little-endian unsigned 32-bit integers; ``decoded`` is UTF-8.
    Added tokens of the file are recognised in texts, and no others are put in.
    Null and empty texts have no ids. Rows without an id and repeated rows are
    encoded like others. An empty table gives an empty result; other columns are
    ignored. The automaton's size depends on the vocabulary only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compile_automaton(tokenizer_json))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value, tokenizer_json)
        for batch in batches:
            for rows in slices(batch.column(1)):
                ids, counts = encoder.encode(batch.column(1)[rows])
                parts = np.split(ids, np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[rows],
                        pa.array(counts),
                        pa.array([part.astype("<u4").tobytes() for part in parts], pa.binary()),
                        pa.array([shared.value.decode(part) for part in parts], pa.binary()),
                    ],
                    [id_col, "n_tokens", "ids", "decoded"],
                )

    schema = f"`{id_col}` {dict(docs.dtypes)[id_col]}, n_tokens long, ids binary, decoded binary"
    return docs.select(id_col, text_col).mapInArrow(run, schema)
