"""A static range asymmetric numeral system (rANS) coder with interleaved lanes.

Token ``i`` of a block belongs to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes share
one stream of 32-bit words, so each vectorized NumPy step codes one token per lane (Duda 2013; Giesen 2014).
"""

import zlib
from functools import cached_property

import numpy as np

from apronworks.llm.arrays import lengths_to_offsets
from apronworks.llm.tokens import ID_TYPE

# Frequencies sum to 2 ** PRECISION. Between steps a state lies in [2 ** 31, 2 ** 63).
PRECISION = 20
_STATE_LOWER_BOUND = 1 << 31

# A lane costs eight bytes per checkpoint, so a short block gets fewer lanes.
_MIN_STEPS = 64


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale token counts to sum to ``2 ** PRECISION``, giving every observed token at least 1."""
    observed = (counts > 0).astype(np.int64)
    remaining_slots = (1 << PRECISION) - observed.sum()
    if remaining_slots < 0:
        raise ValueError(
            f"a frequency table holds at most {1 << PRECISION} different tokens"
        )
    cdf = np.cumsum(counts) / max(counts.sum(), 1)
    return observed + np.diff(
        np.rint(cdf * remaining_slots).astype(np.int64), prepend=0
    )


class FrequencyTable:
    """The rANS model shared by all blocks of a dataset. ``frequencies`` is indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self.widths = frequencies.astype(np.uint64)
        self.floors = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)

    @cached_property
    def token_of_slot(self) -> np.ndarray:
        tokens = np.arange(len(self.widths), dtype=np.min_scalar_type(len(self.widths)))
        return np.repeat(tokens, self.widths.astype(np.int64))

    def encode(
        self, ids: np.ndarray, lanes: int, checkpoint_steps: int
    ) -> tuple[bytes, list[dict]]:
        """Encode a block and return its payload and checkpoints, one every ``checkpoint_steps`` tokens per lane.

        A checkpoint holds everything :meth:`decode` needs for the segment up to the next one: its
        ``first`` token index and ``n_tokens``, its ``offset`` and ``n_bytes`` in the payload, the lane
        ``states`` and the ``crc32`` of its ids.
        """
        lanes = min(lanes, 1 + len(ids) // _MIN_STEPS)
        states = np.full(lanes, _STATE_LOWER_BOUND, "<u8")
        payloads, checkpoints = [], []
        for start in reversed(range(0, len(ids), lanes * checkpoint_steps)):
            segment = ids[start : start + lanes * checkpoint_steps].astype(ID_TYPE)
            payloads.insert(0, self._push(segment, states))
            metadata = {
                "first": start,
                "n_tokens": len(segment),
                "n_bytes": len(payloads[0]),
            }
            checkpoints.insert(
                0, metadata | {"states": states.tobytes(), "crc32": zlib.crc32(segment)}
            )
        offsets = lengths_to_offsets([len(payload) for payload in payloads]).tolist()
        return b"".join(payloads), [
            checkpoint | {"offset": offset}
            for checkpoint, offset in zip(checkpoints, offsets)
        ]

    def _push(self, ids: np.ndarray, states: np.ndarray) -> bytes:
        """Encode ids in reverse order, updating ``states`` in place, and return the renormalization words."""
        freqs = self.widths[ids]
        cum_freqs = self.floors[ids]
        if not freqs.all():
            raise ValueError("a token is missing from the frequency table")
        words = []
        for start in reversed(range(0, len(ids), len(states))):
            freq = freqs[start : start + len(states)]
            state = states[: len(freq)]
            overflow_lanes = (state >> (63 - PRECISION) >= freq).nonzero()[0]
            overflow_states = state[overflow_lanes]
            words.append(overflow_states)
            state[overflow_lanes] = overflow_states >> 32
            state += (
                state // freq * ((1 << PRECISION) - freq)
                + cum_freqs[start : start + len(states)]
            )
        return np.concatenate(words[::-1]).astype("<u4").tobytes()

    def decode(
        self, payload: bytes, states: bytes, n_tokens: int, crc32: int
    ) -> np.ndarray:
        """Decode one segment's slice of the payload to token ids. Raise ``ValueError`` if it is corrupt."""
        words = np.frombuffer(payload, "<u4")
        lane_states = np.frombuffer(states, "<u8").copy()
        ids, words_read = np.zeros(n_tokens, ID_TYPE), 0
        for start in range(0, n_tokens, len(lane_states)):
            state = lane_states[: n_tokens - start]
            slot = state & ((1 << PRECISION) - 1)
            token = self.token_of_slot.take(slot.view(np.int64)).astype(np.int64)
            ids[start : start + len(state)] = token
            state[:] = (
                self.widths.take(token) * (state >> PRECISION)
                + slot
                - self.floors.take(token)
            )
            underflow_lanes = (state < _STATE_LOWER_BOUND).nonzero()[0]
            words_read += len(underflow_lanes)
            if words_read > len(words):
                break
            state[underflow_lanes] = (
                state[underflow_lanes] << 32
                | words[words_read - len(underflow_lanes) : words_read]
            )
        if words_read != len(words) or zlib.crc32(ids) != crc32:
            raise ValueError(
                "a block of tokens is damaged: it does not match its checksum"
            )
        return ids
