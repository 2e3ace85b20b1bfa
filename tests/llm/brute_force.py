"""Brute-force reference implementations of the corpus operators."""

import re
import struct
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from apronworks.llm.tokens import resolve_tokenizer_path


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_stats(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(text: str | None, tokenizer_name: str) -> list[int]:
    """Tokenize the full text in one call and append the end-of-text token id."""
    return [
        *_load_tokenizer(tokenizer_name)
        .encode(text or "", add_special_tokens=False)
        .ids,
        0,
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def repeated_spans(texts: list[str | None], width: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte ranges covered by ``width``-byte windows that repeat in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[pos : pos + width]
        for data in encoded
        for pos in range(len(data) - width + 1)
    )
    spans_per_text = []
    for data in encoded:
        spans = []
        for pos in range(len(data) - width + 1):
            if counts[data[pos : pos + width]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                spans.append((start, pos + width))
        spans_per_text.append(spans)
    return spans_per_text


def long_repeated_spans(
    texts: list[str | None], width: int, min_words: int
) -> list[list[tuple[int, int]]]:
    """Return the repeated spans with at least ``min_words`` words or ``width`` bytes.

    Matching uses the shortest window that can hold ``min_words`` words, capped at ``width``.
    """
    return [
        [
            (a, b)
            for a, b in spans
            if b - a >= width or len(text.encode()[a:b].split()) >= min_words
        ]
        for text, spans in zip(
            texts, repeated_spans(texts, min(width, len(" ".join("a" * min_words))))
        )
    ]


def without_spans(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    """Return the byte segments that remain after removing the spans."""
    data = (text or "").encode()
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return [data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicate_components(
    texts: dict[int, str | None], percent: int
) -> dict[int, int]:
    """Cluster documents using the exact Jaccard similarity of every pair that shares a shingle."""
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        overlap_counts.update(dict.fromkeys(combinations(doc_ids, 2), count))
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)
    ]
    return components(texts, edges)


def capped_targets(sizes: dict, weights: dict, scale: float, cap: float) -> dict:
    """Allocate targets by weight, capping sources and redistributing the remainder until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget = scale * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: cap * sizes[source]
            for source in uncapped
            if targets[source] > cap * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def allocate_seats(votes: dict, n_seats: int) -> list:
    """Return the winner of each seat in order, using the Webster (Sainte-Lague) highest averages method."""
    seat_counts, winners = Counter(), []
    for _ in range(n_seats):
        winners.append(
            min(
                sorted(votes),
                key=lambda party: (2 * seat_counts[party] + 1) / votes[party],
            )
        )
        seat_counts[winners[-1]] += 1
    return winners


def packed_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths after pairing large pieces and packing the rest with best-fit decreasing."""
    sorted_lengths = sorted(lengths, reverse=True)
    large_lengths = [length for length in sorted_lengths if 3 * length > capacity]
    loads = []
    small_lengths = sorted_lengths[len(large_lengths) :]
    while large_lengths:
        loads.append(large_lengths.pop(0))
        candidates = [
            length for length in large_lengths if loads[-1] + length <= capacity
        ]
        if candidates:
            large_lengths.remove(candidates[0])
            loads[-1] += candidates[0]
    for length in small_lengths:
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)
