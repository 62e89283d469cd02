"""Encoding text into SentencePiece ids by merges, with keyed merge-dropout, and decoding it.

A text is cut into units that no piece of the vocabulary crosses: a word with the spaces before
it, or a line break.  Candidate merges of a unit are taken from an agenda, best score first and
leftmost among equals.  With dropout, each candidate taken is skipped with the dropout rate as
its chance, drawn anew for every unit of every text from a hash of the seed, the text and the
unit's place.  Another seed gives other pieces for the same text, and all of them decode to it
exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import mix, run_hashes, text_chunks

SPACE, BREAK = 0x20, 0x0A
#: Units up to this many characters are merged together in one matrix, longer ones singly.  They
#: take at most 3 * (22 - 1) candidates, so that 64 bits can tell which of these are skipped.
MATRIX_WIDTH = 22
#: Ways to cut a unit that a task keeps, and their pieces.
CACHED_UNITS, CACHED_PIECES = 1 << 18, 1 << 21
#: Bytes of text encoded together.
ENCODED_BYTES = 1 << 20
_NEVER = np.int32(2 ** 31 - 1)


class PieceVocabulary:
    """The pieces of a SentencePiece model of merge type with byte fallback, as lookup tables.

    Spaces stand for the model's own mark of them; the mark itself, if a text has it, is spelt
    in bytes, so that it can't be taken for a space.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        texts = {i: names[i].replace("▁", " ") for i in plain}
        ids = {t: i for i, t in texts.items()}
        if any(" " in t.lstrip(" ") or "\n" in t for t in ids):
            raise ValueError("a piece of this model reaches over a space or a line break")
        self.byte_ids = np.zeros(256, np.int32)
        spelt = [b""] * size
        for i in range(size):
            if model.is_byte(i):
                self.byte_ids[int(names[i][3:5], 16)] = i
                spelt[i] = bytes([int(names[i][3:5], 16)])
            elif i in texts:
                spelt[i] = texts[i].encode()
        self.spelling = np.frombuffer(b"".join(spelt), np.uint8)
        self.lengths = np.array([len(b) for b in spelt], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.char_ids = np.full(0x110000, -1, np.int32)
        for t, i in ids.items():
            if len(t) == 1:
                self.char_ids[ord(t)] = i
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.ranks = np.full(size, _NEVER)
        self.ranks[order] = np.arange(len(order))
        merges = {(ids[t[:k]] << 32) | ids[t[k:]]: i for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids}
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int32)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbouring pieces form, -1 for none."""
        key = (left.astype(np.int64) << 32) | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], np.int32(-1))


class PieceEncoder:
    """Encodes and decodes texts; ``dropout`` is the share of candidate merges skipped."""

    def __init__(self, vocabulary: PieceVocabulary, dropout: float = 0.0, seed: int = 0):
        self.vocabulary, self.seed, self.dropout = vocabulary, seed, dropout
        self._forget()

    def _forget(self) -> None:
        self.slots, self.flat = {}, np.zeros(0, np.int32)
        self.sizes, self.turns = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _passed(self, draws: np.ndarray) -> np.ndarray:
        """How many candidates are taken before the next one is skipped, for each random draw."""
        if not self.dropout:
            return np.full(len(draws), _NEVER, np.int64)
        with np.errstate(divide="ignore"):
            passed = np.log1p((draws >> np.uint64(11)) * -2.0 ** -53) / np.log1p(-self.dropout)
        return np.minimum(passed, _NEVER).astype(np.int64)

    def _ranked(self, left, right):
        """Merged piece and agenda rank for neighbouring pieces."""
        made = self.vocabulary.merge_of(left, right)
        return made, np.where(made >= 0, self.vocabulary.ranks[made], _NEVER)

    def _merge_matrix(self, units: list[str], skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces (-1 outside the vocabulary, -2 for none), their places, and candidates taken.

        All units are merged side by side, one merge of each unit at a time.  Bit ``t`` of a
        unit's ``skips`` says whether the candidate that it takes in turn ``t`` is skipped.
        """
        n, width = np.array([len(u) for u in units]), max(map(len, units))
        chars = np.array(units, f"U{width}").view(np.uint32).reshape(len(units), width)
        ids = np.full((len(units), width + 1), -2, np.int32)
        ids[:, :width] = np.where(np.arange(width) < n[:, None], self.vocabulary.char_ids[chars], -2)
        start = np.tile(np.arange(width + 1, dtype=np.int32), (len(units), 1))
        done, places = np.full((len(units), width), -2, np.int32), np.zeros((len(units), width), np.int32)
        made, rank = self._ranked(ids[:, :-1], ids[:, 1:])
        rows, turn, turns = np.arange(len(units)), np.zeros(len(units), np.uint64), np.zeros(len(units), np.int64)
        while True:
            best = rank.argmin(axis=1)
            going = rank[np.arange(len(rows)), best] != _NEVER
            held = np.flatnonzero(going & (skips >> turn & np.uint64(1) > 0))
            while len(held):
                rank[held, best[held]] = _NEVER
                turn[held] += np.uint64(1)
                best[held] = rank[held].argmin(axis=1)
                going[held] = rank[held, best[held]] != _NEVER
                held = held[going[held] & (skips[held] >> turn[held] & np.uint64(1) > 0)]
            if not going.all():
                over = rows[~going]
                done[over, : ids.shape[1] - 1], places[over, : ids.shape[1] - 1] = ids[~going, :-1], start[~going, :-1]
                turns[over] = turn[~going]
                rows, best, ids, start, made, rank, skips, turn = (x[going] for x in (rows, best, ids, start, made, rank, skips, turn))
            if not len(rows):
                return done, places, turns
            turn += np.uint64(1)
            at = np.arange(len(rows))
            ids[at, best] = made[at, best]
            keep = np.ones(ids.shape, bool)
            keep[at, best + 1] = False
            ids, start = ids[keep].reshape(len(rows), -1), start[keep].reshape(len(rows), -1)
            keep = keep[:, :-1]
            keep[at, best] = False  # of the merged pair's own place and the next, one goes
            keep[at, np.minimum(best + 1, keep.shape[1] - 1)] = True
            made, rank = made[keep].reshape(len(rows), -1), rank[keep].reshape(len(rows), -1)
            for near in (best - 1, best):
                ok = np.flatnonzero((near >= 0) & (near < made.shape[1]))
                j = near[ok]
                made[ok, j], rank[ok, j] = self._ranked(ids[ok, j], ids[ok, j + 1])

    def _merge_long(self, unit: str, draw: np.uint64) -> np.ndarray:
        """The pieces of one long unit, with a heap as agenda and candidates skipped by ``draw``."""
        ids = self.vocabulary.char_ids[np.frombuffer(unit.encode("utf-32-le"), np.uint32)].astype(np.int64)
        n = len(ids)
        after, before, agenda = list(range(1, n + 1)), list(range(-1, n - 1)), []
        passed = self._passed(mix(draw + np.arange(3 * n if self.dropout else 1, dtype=np.uint64)))
        skips, turn = set((np.cumsum(passed + 1) - 1).tolist()), -1

        def offer(lefts: np.ndarray, rights: np.ndarray) -> None:
            made, rank = self._ranked(ids[lefts], ids[rights])
            for k in np.flatnonzero(rank != _NEVER):
                heapq.heappush(agenda, (int(rank[k]), int(lefts[k]), int(rights[k]), int(made[k]), int(ids[lefts[k]]), int(ids[rights[k]])))

        offer(np.arange(n - 1), np.arange(1, n))
        while agenda:
            _, i, j, made, left, right = heapq.heappop(agenda)
            if ids[i] != left or ids[j] != right or after[i] != j:
                continue
            turn += 1
            if turn in skips:
                continue
            ids[i], ids[j], after[i] = made, -2, after[j]
            if after[i] < n:
                before[after[i]] = i
                offer(np.array([i]), np.array([after[i]]))
            if before[i] >= 0:
                offer(np.array([before[i]]), np.array([i]))
        live = ids != -2
        found = ids[live].astype(np.int32)
        return found if (found >= 0).all() else self._spelt(found, np.flatnonzero(live), unit)

    def _spelt(self, found: np.ndarray, start: np.ndarray, unit: str) -> np.ndarray:
        """``found`` with the characters outside the vocabulary spelt in bytes."""
        parts = [[p] if p >= 0 else self.vocabulary.byte_ids[list(unit[s].encode())] for p, s in zip(found, start)]
        return np.concatenate(parts).astype(np.int32)

    def _learn(self, keys: np.ndarray, units: list[str], skips: np.ndarray, draws: np.ndarray) -> None:
        """Adds ways to cut units that the cache lacks."""
        sizes = np.array([len(u) for u in units])
        order, flat, counts, turns = [], [], [], []
        for low, high in ((0, 6), (6, 9), (9, 12), (12, 16), (16, MATRIX_WIDTH)):
            group = np.flatnonzero((sizes > low) & (sizes <= high))
            if len(group):
                found, places, taken = self._merge_matrix([units[i] for i in group], skips[group])
                whole = ~(found == -1).any(axis=1)
                live = found[whole]
                order.append(group[whole])
                flat.append(live[live != -2])
                counts.append((live != -2).sum(axis=1))
                turns.append(taken[whole])
                for i in np.flatnonzero(~whole):
                    live = found[i] != -2
                    order.append(group[i: i + 1])
                    flat.append(self._spelt(found[i][live], places[i][live], units[group[i]]))
                    counts.append(np.array([len(flat[-1])]))
                    turns.append(taken[i: i + 1])
        for i in np.flatnonzero(sizes > MATRIX_WIDTH):
            order.append(np.array([i]))
            flat.append(self._merge_long(units[i], draws[i]))
            counts.append(np.array([len(flat[-1])]))
            turns.append(np.zeros(1, np.int64))
        self.slots.update(zip(keys[np.concatenate(order)].tolist(), range(len(self.slots), len(self.slots) + len(keys))))
        self.flat = np.concatenate([self.flat, *flat])
        self.sizes, self.turns = np.concatenate([self.sizes, *counts]), np.concatenate([self.turns, *turns])

    def _slots_of(self, keys: np.ndarray, padded: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  skips: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Where the cache holds each unit ``padded[start:end]``, cut with the given skips."""
        codes, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        slots = np.array([self.slots.get(c, -1) for c in codes.tolist()])
        new = np.flatnonzero(slots < 0)
        if len(new):
            at, whole = first[new], memoryview(padded)
            units = [str(whole[a:b], "utf-8") for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            self._learn(codes[new], units, skips[at], draws[at])
            slots[new] = [self.slots[c] for c in codes[new].tolist()]
        return slots[inverse]

    def encode(self, texts: pa.Array, owners: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """The ids of each text; none for NULL and empty texts.

        Equal texts are cut differently under dropout if their ``owners``, 64-bit numbers, differ.
        """
        for row, data, bounds in text_chunks(texts, ENCODED_BYTES):
            sizes = np.diff(bounds)
            lead = (sizes > 0).astype(np.int64)  # every text starts with a space of its own
            cuts = np.append(0, np.cumsum(sizes + lead))
            padded = np.full(cuts[-1], SPACE, np.uint8)
            padded[np.arange(len(data)) + np.repeat(np.cumsum(lead), sizes)] = data
            if not len(padded):
                yield from (np.zeros(0, np.int32) for _ in sizes)
                continue
            space, line = padded == SPACE, padded == BREAK
            opens = line.copy()
            opens[1:] |= line[:-1] | (space[1:] & ~space[:-1])
            opens[cuts[:-1][lead > 0]] = True
            starts = np.flatnonzero(opens)
            ends = np.append(starts[1:], len(padded))
            per_text = np.searchsorted(starts, cuts)
            hashes = run_hashes(padded, np.append(starts, cuts[:-1]), np.append(ends, cuts[1:]), fold=False)
            units, own = hashes[: len(starts)], hashes[len(starts):]
            if owners is not None:
                own = mix(own ^ mix(owners[row: row + len(own)].view(np.uint64)))
            place = np.arange(len(starts)) - np.repeat(per_text[:-1], np.diff(per_text))
            draws = mix(np.repeat(mix(own + np.uint64(self.seed % 2 ** 64)), np.diff(per_text)) + place.astype(np.uint64))
            if len(self.slots) > CACHED_UNITS or len(self.flat) > CACHED_PIECES:
                self._forget()
            keys, skips = units, np.zeros(len(units), np.uint64)
            if self.dropout:  # a long unit is hardly ever cut the same way twice
                chars = np.append(0, np.cumsum(padded & 0xC0 != 0x80))
                keys = np.where(chars[ends] - chars[starts] > MATRIX_WIDTH, mix(units ^ draws), units)
            slots = self._slots_of(keys, padded, starts, ends, skips, draws)
            turn = self._passed(mix(draws))
            left, nth = np.flatnonzero(turn < self.turns[slots]), 0
            while len(left):
                skips[left] |= np.uint64(1) << turn[left].astype(np.uint64)
                slots[left] = self._slots_of(mix(units[left] ^ mix(skips[left])), padded, starts[left], ends[left], skips[left], draws[left])
                nth += 1
                turn[left] += 1 + self._passed(mix(draws[left] + np.uint64(nth)))
                left = left[turn[left] < self.turns[slots[left]]]
            lengths = self.sizes[slots]
            ids = self.flat[ranges((np.cumsum(self.sizes) - self.sizes)[slots], lengths)]
            totals = np.append(0, np.cumsum(lengths))[per_text]
            for a, b in zip(totals[:-1], totals[1:]):
                yield ids[a:b]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        table = self.vocabulary
        spelt = table.spelling[ranges(table.offsets[ids], table.lengths[ids])]
        return spelt[1:].tobytes().decode("utf-8", "replace")


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``start .. start + length - 1`` for each pair."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def encode_pieces(spark: SparkSession, text: Column, model_file: str, dropout: float = 0.1, seed: int = 0,
                  owner: Column | None = None) -> Column:
    """``struct(ids, lossless)`` for each text.

    ``lossless`` says whether the ids were decoded to the very text again.  NULL and empty texts
    have no ids.  Copies of a text are cut differently under dropout if ``owner``, such as the
    id of their document, differs.  The vocabulary's tables, about 6 MB, are broadcast.
    """
    vocabulary = spark.sparkContext.broadcast(PieceVocabulary(model_file))

    def encoded(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(vocabulary.value, dropout, seed)
        for texts, owners in batches:
            ids, same = [], []
            for found, text in zip(encoder.encode(texts, owners.to_numpy(zero_copy_only=False)), texts):
                ids.append(found)
                same.append(encoder.decode(found) == (text.as_py() or ""))
            sizes = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
            lists = pa.ListArray.from_arrays(sizes, pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
            yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["ids", "lossless"])

    encoded.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(encoded, "struct<ids:array<int>,lossless:boolean>")(text, F.xxhash64(F.lit(0) if owner is None else owner))
