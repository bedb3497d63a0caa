"""SentencePiece encoding and decoding by suffix-array matching.

Texts are taken in batches. The distinct words of a batch are written one after the other and their
suffixes sorted. In this order all places where a piece of the vocabulary occurs are neighbours, so
two binary searches per piece find them all. Each place is an edge of a graph over the positions of
the text. Sorted by position, edges are relaxed from left to right: of the pieces that end at a
position exactly one can follow the piece before it, because byte-pair merging would join or split
any other pair. Characters outside the vocabulary are written as bytes.

The ids equal those of the SentencePiece library for byte-pair models without normalisation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from .common import slices

SPACE = "▁"
_UNITS = re.compile(r" +[^ \n]*|\n|[^ \n]+")
# What a Python worker holds at once: bytes of text, words to encode and characters of words remembered.
_BATCH_BYTES, _WORDS_AT_ONCE, _KNOWN_CHARS = 1 << 21, 100_000, 1 << 22
_NEVER = np.iinfo(np.int64).max
_TIME = 1 << 31


class Vocabulary:
    """Pieces of a byte-pair model with all that matching needs. ``joins`` holds, for each two pieces
    that merge, their ids as one number, and ``join_ranks`` how early they do. ``edge[s][i]`` has for
    each piece the i-th symbol at its left (s = 0) or right end while it is put together, last first,
    and ``until[s][i]`` when another merge ends it. A merge happens when the latest of the merges
    that it waits for is due, and of those due together the lowest rank is first: a time is the
    latest rank so far times ``_TIME``, plus its own."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.size = size
        self.known: dict[str, bytes] = {}
        self.known_chars = 0
        self.byte_ids = np.zeros(256, np.int32)
        self.plain: list[bytes] = [b""] * size
        pieces: dict[str, int] = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.plain[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[piece] = i
                self.plain[i] = piece.replace(SPACE, " ").encode()
        scores = sorted({model.get_score(i) for i in pieces.values()}, reverse=True)
        order = {score: rank for rank, score in enumerate(scores)}
        rank = {i: order[model.get_score(i)] for i in pieces.values()}
        joins = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if left is not None and right is not None:
                    joins[left * (size + 1) + right] = rank[i]
        self.space = pieces[SPACE]
        self._space_runs = {len(p): i for p, i in pieces.items() if p == SPACE * len(p)}
        self.joins = np.array(sorted(joins), np.int64)
        self.join_ranks = np.array([joins[k] for k in self.joins.tolist()], np.int32)
        ends = {i: self._ends(piece, pieces, rank) for piece, i in pieces.items()}
        self.edge, self.until = [], []
        for side in (0, 1):
            depth = max(len(e[side]) for e in ends.values() if e)
            edge = np.full((depth, size + 1), -1, np.int32)
            until = np.full((depth + 1, size + 1), -1, np.int64)
            until[0] = _NEVER
            edge[0] = np.arange(size + 1)
            for i, both in ends.items():
                for level, (symbol, stop) in enumerate(both[side] if both else []):
                    edge[level, i], until[level, i] = symbol, stop
            self.edge.append(edge)
            self.until.append(until)
        # Pieces that merging never builds can't be part of a result.
        usable = [(p.replace(SPACE, " "), i) for p, i in pieces.items() if ends[i]]
        chars = sorted({ord(c) for p, _ in usable for c in p})
        self.other = len(chars) + 1
        self.code = np.full(0x110000, self.other, np.int32)
        self.code[chars] = np.arange(1, self.other)
        self.longest = max(len(p) for p, _ in usable)
        self.ids = np.array([i for _, i in usable], np.int32)
        self.lengths = np.array([len(p) for p, _ in usable], np.int32)
        self.codes = np.full((len(usable), self.longest), -1, np.int32)
        for row, (piece, _) in enumerate(usable):
            self.codes[row, :len(piece)] = self.code[[ord(c) for c in piece]]

    @staticmethod
    def _ends(piece: str, pieces: dict[str, int], rank: dict[int, int]):
        """Symbols at both ends of a piece while it is merged from characters, last first, each with
        the time of the merge that ended it; None if merging gives something else."""
        parts = list(piece)
        history = ([(pieces.get(parts[0], -1), _NEVER)], [(pieces.get(parts[-1], -1), _NEVER)])
        latest = 0
        while len(parts) > 1:
            found = [(rank[pieces[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in pieces]
            if not found:
                return None
            best, at = min(found)
            latest = max(latest, best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            for side, touched in ((0, at == 0), (1, at == len(parts) - 1)):
                if touched:
                    history[side][-1] = (history[side][-1][0], latest * _TIME + best)
                    history[side].append((pieces[parts[at]], _NEVER))
        return history[0][::-1], history[1][::-1]

    def spaces(self, number: int) -> list[int]:
        """Ids of a run of spaces. Their merges all rank alike, so the run is put together from the
        left, each piece as long as the vocabulary has them."""
        ids = []
        while number:
            length = max(n for n in self._space_runs if n <= number)
            ids.append(self._space_runs[length])
            number -= length
        return ids

    def follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps these pairs of pieces apart: no symbol at the end of the left one
        joins one at the start of the right one before either has grown. Of equal merges the one
        further left comes first."""
        apart = np.ones(len(left), bool)
        rows = np.arange(len(left))
        for i, last in enumerate(self.edge[1]):
            rows = rows[last[left[rows]] >= 0]
            some = rows
            for j, first in enumerate(self.edge[0]):
                some = some[(first[right[some]] >= 0) & apart[some]]
                if not len(some):
                    break
                key = last[left[some]].astype(np.int64) * (self.size + 1) + first[right[some]]
                at = np.minimum(np.searchsorted(self.joins, key), len(self.joins) - 1)
                hit = self.joins[at] == key
                pairs, rank = some[hit], self.join_ranks[at[hit]].astype(np.int64)
                a, b = left[pairs], right[pairs]
                due = np.maximum(np.maximum(self.until[1][i + 1, a], self.until[0][j + 1, b])
                                 // _TIME, rank) * _TIME + rank
                apart[pairs] = ~((due < self.until[1][i, a]) & (due <= self.until[0][j, b]))
        return apart


def _suffixes(codes: np.ndarray, longest: int) -> np.ndarray:
    """Positions of ``codes`` in the order of the text that follows, up to ``longest`` characters."""
    bits = int(codes.max(initial=1)).bit_length()
    rank, width = codes.astype(np.int64), 1
    while width < longest and 2 * width * bits < 63:  # short runs fit one number as they are
        after = np.zeros_like(rank)
        after[:-width] = rank[width:]
        rank, width = (rank << (width * bits)) | after, 2 * width
    _, rank = np.unique(rank, return_inverse=True)
    while width < longest:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        _, rank = np.unique(rank * (int(rank.max()) + 2) + after, return_inverse=True)
        width *= 2
    return np.argsort(rank, kind="stable")


def _search(codes: np.ndarray, suffixes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """For each row of ``pieces`` the number of suffixes that are smaller."""
    low, high = np.zeros(len(pieces), np.int64), np.full(len(pieces), len(suffixes), np.int64)
    padded = np.concatenate([codes, np.zeros(pieces.shape[1], codes.dtype)])
    rows, span = np.arange(len(pieces)), np.arange(pieces.shape[1])
    while (low < high).any():
        middle = (low + high) // 2
        text = padded[suffixes[np.minimum(middle, len(suffixes) - 1)][:, None] + span]
        first = np.argmax(text != pieces, axis=1)
        less = (text[rows, first] < pieces[rows, first]) & (low < high)
        low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
    return low


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words one after the other, and the number of ids of each word."""
    lengths = np.array([len(w) for w in words], np.int64)
    text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.cumsum(lengths + 1) - lengths - 1
    codes = vocabulary.code[text]
    codes[begins + lengths] = 0
    suffixes = _suffixes(codes, vocabulary.longest)
    top = np.where(vocabulary.codes < 0, vocabulary.other + 1, vocabulary.codes)
    first = _search(codes, suffixes, vocabulary.codes)
    number = _search(codes, suffixes, top) - first
    offsets = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    start = suffixes[np.repeat(first, number) + offsets]
    piece, length = np.repeat(vocabulary.ids, number), np.repeat(vocabulary.lengths, number)
    # A character that is no piece itself is an edge of its own, numbered after all pieces.
    covered = np.zeros(len(codes), bool)
    covered[start[length == 1]] = True
    covered[begins + lengths] = True
    alone = np.flatnonzero(~covered)
    start = np.concatenate([start, alone])
    piece = np.concatenate([piece, np.full(len(alone), vocabulary.size, np.int32)])
    length = np.concatenate([length, np.ones(len(alone), np.int32)])
    word_begin = np.repeat(begins, lengths + 1)
    end = start + length
    reach = end - word_begin[start]
    order = np.argsort(reach.astype(np.int16) if lengths.max(initial=0) < 2**15 else reach,
                       kind="stable")
    start, piece, end, length = start[order], piece[order], end[order], length[order]
    last = np.full(len(codes) + 1, -1, np.int32)
    last_length = np.zeros(len(codes) + 1, np.int32)
    stops = np.cumsum(np.bincount(reach, minlength=2))
    for low, high in zip(stops[:-1], stops[1:]):
        before = last[start[low:high]]
        opening = start[low:high] == word_begin[start[low:high]]
        fits = opening.copy()
        inner = np.flatnonzero(~opening)
        fits[inner] = vocabulary.follows(before[inner], piece[low:high][inner])
        last[end[low:high][fits]] = piece[low:high][fits]
        last_length[end[low:high][fits]] = length[low:high][fits]
    # Back from the end of each word, all words at once.
    marked = np.zeros(len(codes) + 1, bool)
    place = (begins + lengths)[lengths > 0]
    while len(place):
        marked[place] = True
        assert last_length[place].all(), "no piece ends here"
        place = place - last_length[place]
        place = place[place > word_begin[place]]
    place = np.flatnonzero(marked)
    ids, word = last[place], np.searchsorted(begins, place - 1, side="right") - 1
    strange = np.flatnonzero(ids == vocabulary.size)
    if len(strange):
        spelled = [chr(text[p - 1]).encode("utf-8", "replace") for p in place[strange]]
        times = np.ones(len(ids), np.int64)
        times[strange] = [len(s) for s in spelled]
        ids, word = np.repeat(ids, times), np.repeat(word, times)
        ids[ids == vocabulary.size] = vocabulary.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    return ids, np.bincount(word, minlength=len(words))


def _learn(units: list[str], vocabulary: Vocabulary) -> None:
    """Remember the ids of ``units``, words with the spaces before them, as bytes."""
    # Spaces before the one in front of a word are a run of their own, joined last.
    words = [u if u[:2] != "  " else " " + u.lstrip(" ") for u in units]
    ids, sizes = encode_words(words, vocabulary)
    ends, every = 4 * np.cumsum(sizes), ids.astype(np.int32).tobytes()
    for unit, word, begin, end in zip(units, words, (ends - 4 * sizes).tolist(), ends.tolist()):
        own = every[begin:end]
        if len(unit) != len(word):
            more, space = len(unit) - len(word), np.int32(vocabulary.space).tobytes()
            if own.startswith(space):
                own, more = own[4:], more + 1
            own = np.array(vocabulary.spaces(more), np.int32).tobytes() + own
        vocabulary.known[unit] = own
    vocabulary.known_chars += sum(map(len, units))


def encode(texts: list[str | None], vocabulary: Vocabulary) -> list[np.ndarray]:
    """Ids of each text; null and empty texts have none. Words are encoded once while they are remembered."""
    if vocabulary.known_chars > _KNOWN_CHARS:
        vocabulary.known, vocabulary.known_chars = {}, 0
    found = [_UNITS.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
    new = list(set(chain.from_iterable(found)).difference(vocabulary.known))
    for i in range(0, len(new), _WORDS_AT_ONCE):
        _learn(new[i:i + _WORDS_AT_ONCE], vocabulary)
    return [np.frombuffer(b"".join(map(vocabulary.known.__getitem__, units)), np.int32) for units in found]


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a list of ids. The space put before a text is taken off; bytes that are no UTF-8
    become U+FFFD."""
    text = b"".join(map(vocabulary.plain.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") else text


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, _BATCH_BYTES):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        ids = encode(texts, vocabulary)
        exact = [decode(i, vocabulary) == t for i, t in zip(ids, texts)]
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())),
             pa.array([len(i) for i in ids], pa.int64()), pa.array(exact, pa.bool_())],
            ["doc_id", "ids", "n_ids", "exact"])


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, ids, n_ids and exact (whether the ids decode to
    the same text; a text that holds U+2581, the mark for a space, does not). Null texts are encoded
    and compared as empty ones."""
    model = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encoded(batches, model.value), f"doc_id {kind}, ids array<int>, n_ids long, exact boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """For each row of ``encoded`` (doc_id, ids): doc_id and the text that its ids stand for. Null ids
    give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = model.value
        for batch in batches:
            texts = [decode(np.array(ids or [], np.int64), vocabulary)
                     for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())],
                                  ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")
