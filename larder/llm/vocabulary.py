"""A BPE vocabulary in the format of the `tokenizers` library, applied to Arrow arrays inside a task."""

import json
import os
from array import array
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from larder.llm.arrays import lengths_to_offsets, pack_binary_array, unpack_binary_array
from larder.llm.word_merges import WordMerger

ID_TYPE = np.dtype("<u4")
_TEXTS_PER_CALL = 2048


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Vocabulary:
    """Encodes short texts and decodes token ids. Each row of ids is packed as little-endian uint32 bytes."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.longest_added_token = max(
            (len(token.content) for token in added_tokens), default=0
        )
        config = json.loads(definition)
        self._merger = (
            WordMerger(config, self._tokenizer)
            if WordMerger.understands(config)
            else None
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return each text's token ids. If the vocabulary drops whitespace, each distinct word is encoded only once."""
        if self._merger is None:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        word_dict = words.flatten().dictionary_encode()
        fast_ids, is_skipped = self._merger.encode(word_dict.dictionary)
        fallback_ids = pa.array(
            self._encode_each(word_dict.dictionary.filter(is_skipped).to_pylist()),
            pa.binary(),
        )
        ids, offsets = unpack_binary_array(
            pc.replace_with_mask(fast_ids, pa.array(is_skipped), fallback_ids).take(
                word_dict.indices
            )
        )
        return (
            pack_binary_array(
                ids, offsets[lengths_to_offsets(pc.list_value_length(words).to_numpy())]
            )
            .to_numpy(False)
            .tolist()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to text, including special tokens."""
        values, offsets = unpack_binary_array(ids, ID_TYPE)
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(values)), " "
            )
        rows = [row.tolist() for row in np.split(values, offsets[1:])[:-1]]
        return pa.array(
            self._tokenizer.decode_batch(rows, skip_special_tokens=False), pa.string()
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        batches = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        return [
            array("I", enc.ids).tobytes()
            for batch in batches
            for enc in encode(batch, add_special_tokens=False)
        ]


@lru_cache(maxsize=1)
def load_vocabulary(definition: str) -> Vocabulary:
    """Return the vocabulary for this definition, cached per process so that it is reused across tasks."""
    return Vocabulary(definition)
