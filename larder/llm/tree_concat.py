"""Exact divide-and-conquer BPE encoding of long texts, which may be split at any character.

Only tokens near a split can be wrong. A window around the split is re-encoded, doubling in size until its outer tokens
match the existing tokens of each half. A token sequence is the BPE encoding of its text if and only if every adjacent
pair is (Berglund and van der Merwe 2023), so the window and both halves can then be spliced at those tokens.
"""

import unicodedata
from itertools import accumulate, groupby, islice
from typing import NamedTuple

from larder.llm.vocabulary import ID_TYPE, Vocabulary

INITIAL_RADIUS = 32
MIN_MATCHING_TOKENS = 2
_CHARS_PER_CALL = 2**22


class EncodedText(NamedTuple):
    """A text and its token ids when encoded in isolation."""

    text: str
    ids: bytes


def encode_by_halves(
    texts: list[str], vocabulary: Vocabulary, leaf_chars: int
) -> list[bytes]:
    """Recursively halve each text into chunks of at most `leaf_chars`, encode them independently, and concatenate."""
    trees = [_leaves(text, leaf_chars) for text in texts]
    leaves = [leaf for tree in trees for leaf in tree]
    batches = groupby(
        zip(leaves, accumulate(map(len, leaves))),
        key=lambda pair: pair[1] // _CHARS_PER_CALL,
    )
    ids = (
        leaf_ids
        for _, batch in batches
        for leaf_ids in vocabulary.encode([leaf for leaf, _ in batch])
    )
    return concatenate(
        [[EncodedText(leaf, next(ids)) for leaf in tree] for tree in trees], vocabulary
    )


def concatenate(texts: list[list[EncodedText]], vocabulary: Vocabulary) -> list[bytes]:
    """Merge each text's consecutive chunks and return its token ids. Merges are batched per tree level."""
    while pairs := [
        pair for chunks in texts for pair in zip(chunks[::2], chunks[1::2])
    ]:
        joined = iter(_join_all(pairs, vocabulary))
        texts = [
            [*islice(joined, len(chunks) // 2), *chunks[len(chunks) // 2 * 2 :]]
            for chunks in texts
        ]
    return [chunks[0].ids for chunks in texts]


def _leaves(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    return _leaves(text[: len(text) // 2], leaf_chars) + _leaves(
        text[len(text) // 2 :], leaf_chars
    )


def _join_all(
    pairs: list[tuple[EncodedText, EncodedText]], vocabulary: Vocabulary
) -> list[EncodedText]:
    joined: list[EncodedText | None] = [None] * len(pairs)
    radius = max(INITIAL_RADIUS, 2 * vocabulary.longest_added_token)
    while pending := [i for i, result in enumerate(joined) if result is None]:
        sides = [
            (pairs[i][0].text[-radius:], pairs[i][1].text[:radius]) for i in pending
        ]
        ids = iter(
            vocabulary.encode(
                [text for tail, head in sides for text in (tail, head, tail + head)]
            )
        )
        for i, (tail, head) in zip(pending, sides):
            joined[i] = _splice(
                *pairs[i],
                EncodedText(tail, next(ids)),
                EncodedText(head, next(ids)),
                next(ids),
            )
        radius *= 2
    return joined


def _splice(
    left: EncodedText,
    right: EncodedText,
    tail: EncodedText,
    head: EncodedText,
    window_ids: bytes,
) -> EncodedText | None:
    """Splice the two halves together, or return None if the window (`tail` + `head`) is too small."""
    left_ids, right_ids, tail_ids, head_ids, window = (
        memoryview(ids).cast("I")
        for ids in (left.ids, right.ids, tail.ids, head.ids, window_ids)
    )
    n_prefix = _common_prefix_length(window, tail_ids)
    n_suffix = _common_prefix_length(window[n_prefix:][::-1], head_ids[::-1])
    if len(tail.text) < len(left.text) and not _tokens_match(
        tail.text, tail_ids[::-1], left_ids[::-1], n_prefix
    ):
        return None
    if len(head.text) < len(right.text) and not _tokens_match(
        head.text, head_ids, right_ids, n_suffix
    ):
        return None
    prefix = left.ids[: ID_TYPE.itemsize * (len(left_ids) - len(tail_ids) + n_prefix)]
    suffix = right.ids[ID_TYPE.itemsize * (len(head_ids) - n_suffix) :]
    return EncodedText(
        left.text + right.text,
        prefix + window[n_prefix : len(window) - n_suffix].tobytes() + suffix,
    )


def _tokens_match(
    side_text: str, side_ids: memoryview, half_ids: memoryview, n_unchanged: int
) -> bool:
    """Check that a window side and its half agree, from the split outward, beyond the tokens changed by the merge.

    A side containing only combining marks is inconclusive, because normalisation can reorder a run of any length.
    """
    has_base_char = any(unicodedata.category(char)[0] != "M" for char in side_text)
    return (
        has_base_char
        and _common_prefix_length(side_ids, half_ids)
        >= len(side_ids) - n_unchanged + MIN_MATCHING_TOKENS
    )


def _common_prefix_length(left: memoryview, right: memoryview) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
