"""Compress a block of token ids with an adaptive context-mixing range coder.

A block is split into lanes that advance in lockstep, one id per step, so each step is a few
vectorized operations. Each lane has its own coder. All lanes share one model, which is reset for
every block and uses only integer arithmetic, so blocks decode identically on any machine.

Block layout, little-endian: the CRC-32 of the remaining bytes; the header; a zlib-compressed bitmap
of the distinct ids; and the coders' 32-bit digits, in the order the decoder reads them.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

ID_BITS = 21

# Magic bytes, number of ids, CRC-32 of the ids, and bitmap size in bytes.
_HEADER = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_FORMAT = b"TMR1"

_IDS_PER_LANE = 512
_DIGIT_BITS = 32
_MIN_WIDTH = 1 << 30
_WEIGHT_BITS = 8
_PAIR_CONTEXTS = 1 << 18
_PAIR_MULTIPLIER = 40_503
_CONFIDENCE_LEVELS = 4
# The next confidence level after a miss and after a hit, for each level. A NumPy array would reach
# tasks with an unpickled dtype, which makes ``np.maximum.at`` many times slower.
_CONFIDENCE_TRANSITIONS = (0, 1, 0, 2, 1, 3, 2, 3)


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity or format check."""


def compress(ids: np.ndarray) -> bytes:
    """Compress ids below ``2 ** ID_BITS`` into an independently decodable block."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << ID_BITS:
        raise ValueError(f"token ids must lie between 0 and 2 ** {ID_BITS}")
    is_present = np.zeros(int(ids.max(initial=0)) + 1, bool)
    is_present[ids] = True
    bitmap = zlib.compress(np.packbits(is_present).tobytes())
    checksum = zlib.crc32(ids.astype("<u4"))
    body = struct.pack(_HEADER, _FORMAT, len(ids), checksum, len(bitmap)) + bitmap
    if len(ids):
        symbols = (np.cumsum(is_present) - 1).astype(
            np.min_scalar_type(len(is_present))
        )[ids]
        body += _encode(symbols, int(is_present.sum())).astype("<u4").tobytes()
    return zlib.crc32(body).to_bytes(4, "little") + body


def decompress(block: bytes) -> np.ndarray:
    """Return a block's ids as little-endian uint32, verifying the block and id checksums."""
    body = block[4:]
    if len(body) < _HEADER_BYTES or int.from_bytes(block[:4], "little") != zlib.crc32(
        body
    ):
        raise CorruptBlockError("a token block does not match its checksum")
    magic, count, checksum, bitmap_bytes = struct.unpack_from(_HEADER, body)
    if magic != _FORMAT:
        raise CorruptBlockError(f"unknown token block format {magic!r}")
    bitmap = zlib.decompress(body[_HEADER_BYTES : _HEADER_BYTES + bitmap_bytes])
    alphabet = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))).astype(
        "<u4"
    )
    digits = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + bitmap_bytes).astype(
        np.int64
    )
    ids = alphabet[_decode(digits, count, len(alphabet))] if count else alphabet
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("a token block decodes to other ids than were written")
    return ids


class _SuccessorPredictor:
    """Predicts the symbol that usually follows each context, with a confidence level (``trust``).

    Each entry packs the step, confidence and symbol. If lanes share a context, the maximum is kept.
    """

    def __init__(self, num_contexts: int):
        self._entries = np.zeros(num_contexts, np.int64)

    def predict(self, contexts: np.ndarray) -> None:
        entries = self._entries.take(contexts)
        self._contexts = contexts
        self.symbols = entries & ((1 << ID_BITS) - 1)
        self.trust = (entries >> ID_BITS) & (_CONFIDENCE_LEVELS - 1)

    def learn(self, symbols: np.ndarray, step: int) -> np.ndarray:
        """Update confidence, replace zero-confidence predictions, and return the hit mask."""
        hits = symbols == self.symbols
        high_bits = (
            np.array(_CONFIDENCE_TRANSITIONS) + step * _CONFIDENCE_LEVELS
        ) << ID_BITS
        predictions = self.symbols + (symbols - self.symbols) * (self.trust == 0)
        np.maximum.at(
            self._entries,
            self._contexts,
            high_bits.take(2 * self.trust + hits) | predictions,
        )
        return hits


class _MixtureModel:
    """A weighted sum of symbol frequencies (order 0) and predicted successors (orders 1 and 2).

    Weights track each order's hit rate per mixing context: the confidence of the two predictions
    and whether they agree. Weights and frequencies are refreshed at increasing intervals.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._slot_bits = min(ID_BITS + 1, alphabet_size.bit_length() + 5)
        self.total_bits = self._slot_bits + _WEIGHT_BITS
        self._order1 = _SuccessorPredictor(alphabet_size)
        self._order2 = _SuccessorPredictor(_PAIR_CONTEXTS)
        self._last = self._before_last = np.zeros(num_lanes, np.int64)
        self._counts = np.ones(alphabet_size, np.int64)
        self._credits = np.tile(
            np.array([8, 1, 1], np.int64), (2 * _CONFIDENCE_LEVELS**2, 1)
        )
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._step = 0
        self._refresh()

    def predict(self) -> None:
        """Compute the next-symbol distribution for each lane."""
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict(
            (self._before_last * _PAIR_MULTIPLIER + self._last) & (_PAIR_CONTEXTS - 1)
        )
        agree = order1.symbols == order2.symbols
        self._situations = (
            order1.trust * _CONFIDENCE_LEVELS + order2.trust
        ) * 2 + agree
        self._scale, self._mass1, self._mass2 = self._weights.take(
            self._situations, axis=1
        )

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval within ``2 ** total_bits``."""
        start = self._starts.take(symbols) * self._scale
        size = self._sizes.take(symbols) * self._scale
        for predictor, mass in (
            (self._order1, self._mass1),
            (self._order2, self._mass2),
        ):
            start += mass * (predictor.symbols < symbols)
            size += mass * (predictor.symbols == symbols)
        return start, size

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Invert :meth:`interval`: subtract both predictions' masses, then do an order-0 lookup."""
        if self._slot_owners is None:
            alphabet = np.arange(
                len(self._sizes), dtype=np.min_scalar_type(len(self._sizes))
            )
            self._slot_owners = np.repeat(alphabet, self._sizes)
        pred1 = self._order1.symbols
        pred2 = self._order2.symbols
        offset1 = (
            points
            - self._starts.take(pred1) * self._scale
            - self._mass2 * (pred2 < pred1)
        )
        offset2 = (
            points
            - self._starts.take(pred2) * self._scale
            - self._mass1 * (pred1 <= pred2)
        )
        points = points - np.minimum(np.maximum(offset1, 0), self._mass1)
        points -= np.minimum(np.maximum(offset2, 0), self._mass2)
        return self._slot_owners.take(points // self._scale).astype(np.int64)

    def learn(self, symbols: np.ndarray) -> None:
        """Update the model with the observed symbols."""
        self._step += 1
        hits1 = self._order1.learn(symbols, self._step).view(np.int8)
        hits2 = self._order2.learn(symbols, self._step).view(np.int8)
        self._pending.append(
            (symbols, self._situations * 3 + np.maximum(hits1, 2 * hits2))
        )
        self._before_last, self._last = self._last, symbols
        if len(self._pending) >= min(self._step / 3, 32):
            self._refresh()

    def _refresh(self) -> None:
        if self._pending:
            symbols, hit_indices = map(np.concatenate, zip(*self._pending))
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._credits += np.bincount(
                hit_indices, minlength=self._credits.size
            ).reshape(-1, 3)
            self._pending.clear()
        self._sizes = _quantize_counts(self._counts, 1 << self._slot_bits)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._slot_owners = None
        scale, weight1, weight2 = _quantize_counts(self._credits, 1 << _WEIGHT_BITS).T
        self._weights = np.array(
            [scale, weight1 << self._slot_bits, weight2 << self._slot_bits]
        )


def _quantize_counts(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale counts along the last axis to positive integers that sum to at most ``total``."""
    return 1 + counts * (total - counts.shape[-1]) // counts.sum(-1, keepdims=True)


def _lanes_and_steps(count: int) -> tuple[int, int]:
    num_lanes = -(-count // _IDS_PER_LANE)
    return num_lanes, -(-count // num_lanes)


def _encode(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Range-encode each lane, emitting its lower bound digit by digit, then propagate carries."""
    num_lanes, num_steps = _lanes_and_steps(len(symbols))
    grid = (
        np.pad(symbols, (0, num_lanes * num_steps - len(symbols)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    model = _MixtureModel(alphabet_size, num_lanes)
    digits, carry_targets = np.empty((2, num_lanes * (num_steps + 1)), np.int64)
    positions = np.arange(num_lanes)
    cursor = num_lanes
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, 1 << _DIGIT_BITS, np.int64)
    for row in grid:
        current = row.astype(np.int64)
        model.predict()
        start, size = model.interval(current)
        unit = width >> model.total_bits
        low += unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _MIN_WIDTH)
        carry_targets[cursor : cursor + len(renorm_lanes)] = flush_positions = (
            positions[renorm_lanes]
        )
        digits[flush_positions] = low[renorm_lanes]
        positions[renorm_lanes] = np.arange(cursor, cursor + len(renorm_lanes))
        cursor += len(renorm_lanes)
        low[renorm_lanes] = 0
        width[renorm_lanes] <<= _DIGIT_BITS
        model.learn(current)
    digits[positions] = low
    digits = digits[:cursor]
    while len(overflow_positions := np.flatnonzero(digits >> _DIGIT_BITS)):
        carries = digits[overflow_positions] >> _DIGIT_BITS
        digits[overflow_positions] &= (1 << _DIGIT_BITS) - 1
        digits[carry_targets[overflow_positions]] += carries
    return digits


def _decode(digits: np.ndarray, count: int, alphabet_size: int) -> np.ndarray:
    """Decode by mirroring the encoder; ``code`` is each lane's offset from its lower bound."""
    num_lanes, num_steps = _lanes_and_steps(count)
    grid = np.empty((num_steps, num_lanes), np.min_scalar_type(alphabet_size))
    model = _MixtureModel(alphabet_size, num_lanes)
    code = digits[:num_lanes].copy()
    cursor = num_lanes
    width = np.full(num_lanes, 1 << _DIGIT_BITS, np.int64)
    for row in grid:
        model.predict()
        unit = width >> model.total_bits
        row[:] = current = model.symbols_at(code // unit)
        start, size = model.interval(current)
        code -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _MIN_WIDTH)
        code[renorm_lanes] = (code[renorm_lanes] << _DIGIT_BITS) | digits[
            cursor : cursor + len(renorm_lanes)
        ]
        cursor += len(renorm_lanes)
        width[renorm_lanes] <<= _DIGIT_BITS
        model.learn(current)
    return grid.T.ravel()[:count]
