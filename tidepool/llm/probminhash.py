"""ProbMinHash signatures of weighted shingles.

A text is a set of shingles, runs of a few words, each weighted by how often it occurs. Every
shingle sends out arrivals of a Poisson process at the rate of its weight; each arrival falls into
a random slot of the signature, and a slot keeps the shingle that arrived first. Two signatures
agree in a slot with a chance equal to the probability Jaccard similarity of the texts. A shingle
stops as soon as its next arrival is later than everything that the slots hold, which most do after
the first, so the cost hardly depends on the number of slots.
"""

from __future__ import annotations

import numpy as np

from tidepool.llm.words import Block, Sequence, mix

SHINGLE_WORDS = 5


def shingles(block: Block, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, weight) of the distinct shingles of every text, sorted; a shorter text is one shingle."""
    sequence = Sequence(block.hashes)
    starts, texts = block.text_of(size)
    lengths = np.diff(block.bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    hashes = np.concatenate([sequence.hashes(starts, starts + size), sequence.hashes(block.bounds[short], block.bounds[short + 1])])
    texts = np.concatenate([texts, short]).astype(np.uint64)
    bits = np.uint64(max(1, len(lengths).bit_length()))
    keys = np.sort(texts << (np.uint64(64) - bits) | hashes >> bits)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    weights = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    # The lowest bits that every block keeps make equal shingles equal everywhere.
    return (keys >> (np.uint64(64) - bits)).astype(np.int64), keys << bits >> np.uint64(20), weights


def signatures(texts: np.ndarray, elements: np.ndarray, weights: np.ndarray, count: int, slots: int) -> np.ndarray:
    """One row of slots per text, 0 to count - 1; a text without shingles has a row of zeros."""
    first = np.full(count * slots, np.inf)
    holder = np.zeros(count * slots, np.uint64)
    time = np.zeros(len(elements))
    turn = 0
    while len(elements):
        turn += 1
        draw = mix(elements + np.uint64((turn * 0x9E3779B97F4A7C15) % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / weights
        slot = texts * slots + (mix(draw) % np.uint64(slots)).astype(np.int64)
        sooner = np.flatnonzero(time < first[slot])
        sooner = sooner[np.argsort(-time[sooner], kind="stable")]  # the earliest is written last
        first[slot[sooner]] = time[sooner]
        holder[slot[sooner]] = elements[sooner]
        going = time < first.reshape(count, slots).max(axis=1)[texts]
        texts, elements, weights, time = texts[going], elements[going], weights[going], time[going]
    return holder.reshape(count, slots)
