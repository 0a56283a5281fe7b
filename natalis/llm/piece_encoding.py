"""SentencePiece byte-pair encoding of whole texts, many words at a time.

A BPE model joins, in every word, the adjacent pair of symbols whose joined piece has the
best rank, the leftmost first, until no pair joins. Here all distinct words of a batch are
encoded together: their symbols lie in one flat array, each round finds the best pair of
every word with a segmented minimum, joins those pairs at once and closes the gaps, and
the work ends when no word has a pair left.

A round may join every occurrence of a word's best pair when no piece that the joined
symbol could join next has a better rank; otherwise only the leftmost is joined. Both give
the order of the sequential algorithm. A long word joins pairs in many places a round: one
that no better pair comes near, within the length of the longest piece, cannot be affected
by any join that precedes it. No piece spans the start of a word (a run of word
marks and what follows it), so words are independent and each distinct one is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from natalis.llm.text_batches import text_runs

MARK = "▁"
END_ID_NAME = "</s>"
# Encoded words that a Python worker remembers.
REMEMBERED_WORDS = 250_000
# Characters whose words are listed at once.
RUN_CHARACTERS = 1_000_000
# Symbols that are merged together: few enough for the processor's cache.
MERGED_SYMBOLS = 200_000
# Words of more characters join pairs in many places a round.
LONG_WORD = 200
_NEVER = np.iinfo(np.int32).max


class PieceEncoder:
    """Encodes words with the pieces of a SentencePiece BPE model (given as bytes)."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        special = {i for i in range(size) if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i)}
        pieces = {lib.id_to_piece(i): i for i in range(size) if i not in special}
        inner = [p for p in pieces if MARK in p.lstrip(MARK)]
        if inner:
            raise ValueError(f"pieces that span words are not supported: {inner[:3]}")
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = lib.piece_to_id(END_ID_NAME)
        # Symbols: the pieces, then single characters that only occur within pieces.
        self.symbols = dict(pieces)
        for piece in pieces:
            for ch in piece:
                self.symbols.setdefault(ch, size + len(self.symbols))
        # The symbol of each character, by code point.
        self.characters = -1 - np.arange(0x110000, dtype=np.int32)
        for ch, i in self.symbols.items():
            if len(ch) == 1:
                self.characters[ord(ch)] = i
        self.width = max(self.symbols.values()) + 2
        self.names = {i: s for s, i in self.symbols.items()}
        rank = {p: r for r, p in enumerate(sorted(pieces, key=lambda p: (-lib.get_score(pieces[p]), pieces[p])))}
        pairs, unsafe = {}, set()
        for piece, joined in pieces.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in self.symbols and right in self.symbols:
                    pairs[self.symbols[left] * self.width + self.symbols[right]] = (rank[piece], joined)
                    unsafe.update(pieces[p] for p in (left, right) if p in pieces and rank[p] > rank[piece])
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.pairs.tolist()], dtype=np.int32)
        self.joined = np.zeros(len(rank), dtype=np.int64)
        self.safe = np.ones(len(rank), dtype=bool)
        for piece, r in rank.items():
            self.joined[r] = pieces[piece]
            self.safe[r] = pieces[piece] not in unsafe
        self.piece_count = size
        self.longest = max(map(len, pieces), default=1)

    def _ranks_at(self, at: np.ndarray, symbol: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each position, or _NEVER."""
        after = np.minimum(at + 1, len(symbol) - 1)
        left, right = symbol[at], symbol[after]
        keys = left * self.width + right
        found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        joins = (after > at) & (word[at] == word[after]) & (left >= 0) & (right >= 0) & (self.pairs[found] == keys)
        return np.where(joins, self.ranks[found], np.int32(_NEVER))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Piece ids of each word as 32-bit integers; characters outside the model become
        their bytes."""
        if long := [i for i, w in enumerate(words) if len(w) > LONG_WORD]:
            found = iter(self.encode_words([w for w in words if len(w) <= LONG_WORD]))
            apart = {i: self._encode_block([words[i]]) for i in long}
            return [apart[i][0] if i in apart else next(found) for i in range(len(words))]
        out: list[bytes] = []
        at = 0
        while at < len(words):
            end, size = at, 0
            while end < len(words) and (end == at or size + len(words[end]) <= MERGED_SYMBOLS):
                size += len(words[end])
                end += 1
            out += self._encode_block(words[at:end])
            at = end
        return out

    def _best_of_words(self, rank: np.ndarray, word: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Where to join the best pair of every word."""
        hits = np.flatnonzero(rank == best)
        # Overlapping occurrences are joined from the left: every second one of a run.
        fresh = np.concatenate(([True], np.diff(hits) > 1))
        run = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
        leftmost = np.concatenate(([True], word[hits[1:]] != word[hits[:-1]]))
        return hits[self.safe[rank[hits]] | leftmost]

    def _best_nearby(self, rank: np.ndarray) -> np.ndarray:
        """Where to join pairs of one word that are the best within the longest piece's reach."""
        before, after, reach = rank.copy(), rank.copy(), 1
        while reach <= self.longest:
            before[reach:] = np.minimum(before[reach:], before[:-reach])
            after[:-reach] = np.minimum(after[:-reach], after[reach:])
            reach *= 2
        good = (rank <= before) & (rank <= after) & (rank != _NEVER)
        # A run of overlapping pairs is joined from its start, so it waits until that is free.
        places = np.arange(len(rank))
        start = np.maximum.accumulate(np.where(np.concatenate(([True], rank[1:] != rank[:-1])), places, 0))
        hits = np.flatnonzero(good & good[start] & ((places - start) % 2 == 0))
        first = np.where(hits > 0, before[hits - 1], _NEVER) > rank[hits]
        return hits[self.safe[rank[hits]] | first]

    def _encode_block(self, words: list[str]) -> list[bytes]:
        # A character that no piece holds gets a negative symbol, which joins nothing.
        symbol = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)].astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = self._ranks_at(np.arange(len(symbol)), symbol, word)
        while len(symbol):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            # Words without a pair are finished and leave the arrays.
            open_word = best != _NEVER
            if not open_word.all():
                keep = np.repeat(open_word, lengths)
                done.append((word[~keep], symbol[~keep]))
                symbol, word, rank = symbol[keep], word[keep], rank[keep]
                best, lengths = best[open_word], lengths[open_word]
                if not len(symbol):
                    break
            hits = self._best_nearby(rank) if len(symbol) > LONG_WORD and len(words) == 1 else self._best_of_words(rank, word, np.repeat(best, lengths))
            symbol[hits] = self.joined[rank[hits]]
            keep = np.ones(len(symbol), dtype=bool)
            keep[hits + 1] = False
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            # Only the pairs on either side of a joined symbol have changed.
            hits -= np.arange(len(hits))
            changed = np.concatenate((hits, hits[hits > 0] - 1))
            rank[changed] = self._ranks_at(changed, symbol, word)
        word, symbol = (np.concatenate(side) for side in zip(*done)) if done else (np.zeros(0, np.int64),) * 2
        order = np.argsort(word, kind="stable")
        word, symbol = word[order], symbol[order]
        if len(odd := np.flatnonzero((symbol < 0) | (symbol >= self.piece_count))):
            spelled = {i: [self.bytes[b] for b in self._text_of(int(symbol[i])).encode("utf-8")] for i in odd.tolist()}
            counts = np.ones(len(symbol), dtype=np.int64)
            counts[odd] = [len(spelled[i]) for i in odd.tolist()]
            places = np.cumsum(counts) - counts
            word, symbol = np.repeat(word, counts), np.repeat(symbol, counts)
            for i, ids in spelled.items():
                symbol[places[i]: places[i] + len(ids)] = ids
        bounds = np.searchsorted(word, np.arange(len(words) + 1))
        ids, bounds = symbol.astype(np.int32).tobytes(), (4 * bounds).tolist()
        return [ids[s:e] for s, e in zip(bounds[:-1], bounds[1:])]

    def _text_of(self, symbol: int) -> str:
        return chr(-1 - symbol) if symbol < 0 else self.names[symbol]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> tuple[PieceEncoder, dict[str, bytes]]:
    """The encoder and the words it has encoded so far, kept while a worker lives."""
    return PieceEncoder(model), {}


_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def encode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the pieces of ``text`` and an end id, and ``decoded``, the
    text that the ids stand for.

    ``model`` is the path of a SentencePiece BPE model that the driver can read; its
    content is sent to the tasks. A null text counts as empty: its only id is the end.
    Repeated rows get equal results, and an empty table an empty one. Columns called
    ``ids`` or ``decoded`` are replaced.
    """
    with open(os.fspath(model), "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = docs.drop("ids", "decoded")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, known = _encoder(content.value)
        end = np.int32(encoder.end).tobytes()
        for batch in batches:
            at = 0
            # Each run is passed on at once, so a batch's ids are never held together.
            for run in text_runs(batch[text].fillna("").tolist(), RUN_CHARACTERS):
                split = [_WORD.findall(t) for t in encoder.library.normalize(run)]
                new = list({w for words in split for w in words if w not in known})
                known.update(zip(new, encoder.encode_words(new)))
                ids = [np.frombuffer(b"".join([*map(known.__getitem__, words), end]), dtype=np.int32) for words in split]
                # Frequent words come early; once the store is full, later ones are not kept.
                if len(known) > REMEMBERED_WORDS:
                    for word in new:
                        del known[word]
                rows = batch.iloc[at: at + len(run)]
                at += len(run)
                yield rows.assign(ids=ids, decoded=[encoder.library.decode(i.tolist()) for i in ids])

    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return kept.mapInPandas(encode, schema)
