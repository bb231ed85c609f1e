"""Vectorised BPE merges for batches of short words, several times faster than encoding them individually."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from larder.llm.arrays import lengths_to_offsets, pack_binary_array, unpack_binary_array

MAX_WORD_BYTES = 40

# The supported normalizer and pre-tokenizer config: lowercase the text, split it into contractions, runs of letters,
# single digits and runs of other symbols, and drop whitespace.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Below the Hangul Jamo block, only combining marks compose with the preceding character.
_SIMPLE_CHARS = 0x1100
_CONTEXTUAL, _LETTER, _SIGN, _DIGIT = range(4)
_POSITION_BITS = 7


class WordMerger:
    """Encodes short words whose characters can be normalised and classified independently of context."""

    def __init__(self, definition: dict, tokenizer: Tokenizer):
        model = definition["model"]
        vocab = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merged = np.array(
            [*(vocab[left + right] for left, right in merges), 0], np.int32
        )
        self._ranks = _PairRanks(
            *np.array([[vocab[left], vocab[right]] for left, right in merges]).T
        )
        self._inner, self._final = (
            np.array([vocab[char + suffix] for char in _byte_alphabet()], np.int32)
            for suffix in ("", model["end_of_word_suffix"])
        )
        reserved = {"'", *(token["content"][0] for token in definition["added_tokens"])}
        char_table = [
            _classify_char(chr(code), tokenizer, reserved)
            for code in range(_SIMPLE_CHARS)
        ]
        self._kinds, self._lowered = np.array(
            [*char_table, (_CONTEXTUAL, 0)], np.uint16
        ).T.copy()

    @staticmethod
    def understands(definition: dict) -> bool:
        model = definition["model"]
        suffix = definition["model"].get("end_of_word_suffix")
        return (
            definition["normalizer"]
            == {"type": "Sequence", "normalizers": _NORMALIZERS}
            and definition["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
            and not any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            and all(
                suffix and char in model["vocab"] and char + suffix in model["vocab"]
                for char in _byte_alphabet()
            )
            and not any(token["normalized"] for token in definition["added_tokens"])
            and all(
                token["content"].split() == [token["content"]]
                for token in definition["added_tokens"]
            )
        )

    def encode(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's packed 32-bit token ids, and a mask of the words skipped as too long or complex."""
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            unpack_binary_array(words)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        kinds = self._kinds.take(code_points, mode="clip")
        is_skipped = pc.binary_length(words).to_numpy() > MAX_WORD_BYTES
        is_skipped[
            np.searchsorted(
                lengths_to_offsets(lengths),
                np.flatnonzero(kinds == _CONTEXTUAL),
                "right",
            )
            - 1
        ] = True
        char_mask = np.repeat(~is_skipped, lengths)
        kinds = kinds[char_mask]
        lowercased = self._lowered.take(code_points[char_mask])
        word_offsets = lengths_to_offsets(lengths * ~is_skipped)

        is_boundary = np.ones(len(kinds) + 1, bool)
        is_boundary[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
        is_boundary[word_offsets] = True
        data = np.frombuffer(
            lowercased.tobytes().decode("utf-16-le").encode() + b" ", np.uint8
        )
        pretokens = pack_binary_array(
            data, np.flatnonzero(data & 0xC0 != 0x80)[is_boundary]
        ).dictionary_encode()
        ids, offsets = unpack_binary_array(
            self._merge(*unpack_binary_array(pretokens.dictionary)).take(
                pretokens.indices
            )
        )
        return (
            pack_binary_array(
                ids, offsets[lengths_to_offsets(is_boundary)[word_offsets]]
            ),
            is_skipped,
        )

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply BPE merges to all pre-tokens, longest first.

        Pre-tokens of equal length form the columns of one matrix. Each step applies every column's lowest-ranked
        merge, then batches the results with the pre-tokens that are one symbol shorter.
        """
        tokens = self._inner.take(data)
        tokens[offsets[1:] - 1] = self._final.take(data[offsets[1:] - 1])
        initial_ranks = self._ranks.of(tokens[:-1], tokens[1:])
        lengths = np.diff(offsets)
        is_output = np.zeros(len(data), bool)
        max_len = lengths.max(initial=1)
        starts = offsets[:0]
        symbols = np.empty((max_len, 0), np.int32)
        ranks = np.empty((max_len - 1, 0), np.int32)
        for length in range(max_len, 0, -1):
            positions = np.arange(length, dtype=np.int32)[:, None]
            new_starts = offsets[:-1][lengths == length]
            starts = np.append(starts, new_starts)
            symbols = np.hstack([symbols, tokens.take(new_starts + positions)])
            ranks = np.hstack([ranks, initial_ranks.take(new_starts + positions[:-1])])
            best = (ranks << _POSITION_BITS | positions[:-1]).min(
                axis=0, initial=self._ranks.absent << _POSITION_BITS
            )
            is_done = best >> _POSITION_BITS == self._ranks.absent

            done = np.flatnonzero(is_done)
            active = np.flatnonzero(~is_done)
            tokens[starts[done] + positions], is_output[starts[done] + positions] = (
                symbols.take(done, axis=1),
                True,
            )
            starts = starts[active]
            symbols = symbols.take(active, axis=1)
            ranks = ranks.take(active, axis=1)
            symbols, ranks = self._merge_once(
                symbols, ranks, *np.divmod(best[active], 1 << _POSITION_BITS)
            )
        return pack_binary_array(
            tokens[is_output], lengths_to_offsets(is_output)[offsets]
        )

    def _merge_once(
        self,
        symbols: np.ndarray,
        ranks: np.ndarray,
        rank: np.ndarray,
        position: np.ndarray,
    ) -> tuple:
        """Merge each column's pair at `position` and update the ranks of the two adjacent pairs."""
        is_before = np.arange(len(ranks), dtype=np.int32)[:, None] < position
        symbols = symbols[1:] + (symbols[:-1] - symbols[1:]) * is_before
        ranks = ranks[1:] + (ranks[:-1] - ranks[1:]) * is_before[:-1]
        width = len(position)
        flat_indices = position.astype(np.intp) * width + np.arange(width)
        symbols.put(flat_indices, self._merged.take(rank))
        changed = np.concatenate(
            [flat_indices[position > 0] - width, flat_indices[position < len(ranks)]]
        )
        ranks.put(
            changed,
            self._ranks.of(symbols.take(changed), symbols.take(changed + width)),
        )
        return symbols, ranks


class _PairRanks:
    """A linear-probing hash table from token pair to merge rank. Pairs with no merge map to `absent`."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.absent = len(left)
        self._bits = len(left).bit_length() + 3
        keys, slots = self._locate(left, right)
        self._keys, self._slots = np.append(keys, -1), np.full(
            2**self._bits + len(left), self.absent, np.int32
        )
        for rank, slot in reversed(list(enumerate(slots.tolist()))):
            while self._slots[slot] != self.absent:
                slot += 1
            self._slots[slot] = rank

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._probe(*self._locate(left, right))

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 31 | right
        return keys, (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - self._bits
        ).view(np.int64)

    def _probe(self, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        ranks = self._slots.take(slots)
        collisions = np.flatnonzero(
            (self._keys.take(ranks) != keys) & (ranks != self.absent)
        )
        if len(collisions):
            ranks[collisions] = self._probe(keys[collisions], slots[collisions] + 1)
        return ranks


def _classify_char(
    char: str, tokenizer: Tokenizer, reserved: set[str]
) -> tuple[int, int]:
    """Return a character's class and normalised code point, as determined by the tokenizer."""
    normalized = tokenizer.normalizer.normalize_str(char)
    if len(normalized) != 1 or any(
        c in reserved or unicodedata.category(c)[0] in "CMZ" for c in (char, normalized)
    ):
        return _CONTEXTUAL, 0
    is_letter, is_symbol = (
        len(tokenizer.pre_tokenizer.pre_tokenize_str(prefix + normalized)) == 1
        for prefix in "a!"
    )
    return _LETTER if is_letter else _SIGN if is_symbol else _DIGIT, ord(normalized)


def _byte_alphabet() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to consecutive code points from 256."""
    unused_codes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(unused_codes))
        for byte in range(256)
    ]
