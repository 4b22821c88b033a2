"""Tokenize texts and split the token IDs into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from genemelt.llm.batches import split_text_batches
from genemelt.llm.columns import encode_utf8
from genemelt.llm.words import Words

ID_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.uint32())
_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 128
# Latin, Greek or Cyrillic letters with optional trailing ASCII punctuation. U+0130 is excluded
# because its lowercase form ends in a combining dot, which counts as punctuation.
_PLAIN_WORD_PATTERN = (
    r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ωЀ-ҁ]+)(?P<rest>[[:punct:]]*)$"
)
_PROBE_TEXT = "It's  A Test,\n\t12 \x0b\x0cWORDS?!\r\x01 é of'  the end."


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of up to ``max_length`` IDs.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (packed little-endian uint32). A null or empty text yields one piece containing only ``eos_id``.
    Duplicate rows yield duplicate pieces. ``tokenizer_file`` is read only on the client.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    piece_schema = pa.schema(
        {
            "piece": pa.int32(),
            "start": pa.int64(),
            "length": pa.int64(),
            "ids": pa.binary(),
        }
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            row_offset = 0
            for texts in split_text_batches(batch["text"]):
                row_indices, pieces = [], []
                for row_idx, text_ids in enumerate(encoder.encode(texts), row_offset):
                    ids = np.append(text_ids, eos_id).astype(ID_TYPE)
                    for piece_idx, start in enumerate(range(0, len(ids), max_length)):
                        piece = ids[start : start + max_length]
                        row_indices.append(row_idx)
                        pieces.append((piece_idx, start, len(piece), piece.tobytes()))
                row_offset += len(texts)
                piece_batch = pa.record_batch(list(zip(*pieces)), schema=piece_schema)
                yield piece_batch.add_column(
                    0, "doc_id", batch["doc_id"].take(row_indices)
                )

    texts = docs.select("doc_id", encode_utf8(F.make_valid_utf8("text")).alias("text"))
    schema = docs.select("doc_id").schema
    for field in from_arrow_schema(piece_schema):
        schema = schema.add(field)
    return texts.mapInArrow(tokenize_partition, schema)


class WordCache:
    """Cache of ``encode`` results per distinct word. When full, only the older half is retained."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.cast(pa.large_string()).dictionary_encode()
        num_retained = (
            len(self._words)
            if len(self._words) <= _CACHED_WORDS
            else _CACHED_WORDS // 2
        )
        dict_indices = (
            pc.index_in(self._words[:num_retained], dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        slots = np.full(len(dict_encoded.dictionary), -1)
        slots[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
        cache_misses = dict_encoded.dictionary.filter(slots < 0)
        slots[slots < 0] = num_retained + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words[:num_retained], cache_misses])
        self._ids = pa.concat_arrays(
            [self._ids[:num_retained], self._encode(cache_misses)]
        )
        return self._ids.take(slots[dict_encoded.indices.to_numpy()])


class Encoder:
    """A ``tokenizers`` wrapper that encodes each distinct word once if the output is identical.

    This requires a tokenizer that lowercases, drops whitespace, splits letters from punctuation and
    adds an end-of-word suffix, which is checked with a probe text. Others encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words, self._stems = WordCache(self._encode_words), WordCache(
            self._encode_stems
        )
        self.by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            probe = pa.array([_PROBE_TEXT.encode()])
            self.by_word = self._word_by_word(probe) == self._one_by_one(probe)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each UTF-8 text, without adding special tokens."""
        ids = self._word_by_word(texts) if self.by_word else self._one_by_one(texts)
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts, lower=False)
        ids = self._words.ids_of(words.vocabulary).take(words.ids)
        return pa.ListArray.from_arrays(ids.offsets.take(words.bounds), ids.values)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words using cached stems, since many differ only in case or punctuation."""
        parts = pc.extract_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.ascii_lower(pc.struct_field(parts, "stem").fill_null(""))
        remainders = pc.coalesce(
            pc.struct_field(parts, "rest"), words
        ).dictionary_encode()
        encoded_parts = [
            self._stems.ids_of(stems),
            self._one_by_one(remainders.dictionary).take(remainders.indices),
        ]
        interleaved = pa.concat_arrays(encoded_parts).take(
            np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        )
        return pa.ListArray.from_arrays(interleaved.offsets[::2], interleaved.values)

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode stems in space-joined batches for speed, then split at the end-of-word tokens."""
        lines = map(
            " ".join, batched(stems.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        )
        ids = self._one_by_one(pa.array(lines, pa.string())).values
        word_offsets = np.append(0, np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1)
        cumulative_word_counts = np.append(
            0, np.cumsum(pc.binary_length(stems).to_numpy() > 0)
        )
        if cumulative_word_counts[-1] != len(word_offsets) - 1:
            return self._one_by_one(stems)
        return pa.ListArray.from_arrays(word_offsets[cumulative_word_counts], ids)

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        strings = texts.cast(pa.large_string()).to_pylist()
        return pa.array((encode([text])[0].ids for text in strings), _ID_LIST_TYPE)
