"""Token counting with a batch-encoding Arrow UDF that returns only lengths.

Texts are split at boundaries that no token crosses, and the pieces are encoded in batches of similar byte size, so
a long text uses no more memory than many short ones. Pieces repeat so often in natural text that encoding each
only once per task is several times faster than encoding whole texts, and gives the same counts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import islice, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from placetag.llm.batches import balanced_slices, flatten_bytes
from placetag.llm.documents import read_documents, text_or_empty

BATCH_BYTES = 1 << 20
CONTEXT_TOKENS = 2048

# Per-task token count cache limits: number of entries and characters per piece. Uncached pieces are re-encoded.
_REMEMBERED_PIECES = 400_000
_REMEMBERED_LENGTH = 32

# Matches a vocabulary entry that spans a word boundary. Vocabularies encode a space in one of these three ways.
_CROSSES_WORDS = re.compile("[!-~][ Ġ▁]")

# The same check for a break (a tab or line ending), in either literal or byte-level form.
_CROSSES_BREAKS = re.compile("[!-~][\t\n\rĉĊč]")

# Paired up to test how a tokenizer handles spaces: letters, digits, marks, contractions and other whitespace.
_PROBE_WORDS = (
    "The",
    "cat",
    "12345",
    "...",
    "it's",
    "'s",
    "é",
    "́x",
    "ΟΔΟΣ",
    "漢字",
    "a\nb",
    "\xa0x",
    "x \t y",
)
_PROBE_BREAKS = ("\t", "\n", "\r\n", "\n\n", "\n ")

TokenLengthsFn = Callable[[list[str]], list[int]]


def _load_json(model: bytes) -> tuple[TokenLengthsFn, list[str], list[str]]:
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        lambda texts: [
            *map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ],
        list(tokenizer.get_vocab()),
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
    )


def _load_sentencepiece(model: bytes) -> tuple[TokenLengthsFn, list[str], list[str]]:
    processor = SentencePieceProcessor(model_proto=model)
    vocabulary = processor.id_to_piece(list(range(len(processor))))
    return (
        lambda texts: [*map(len, processor.encode(texts, num_threads=1))],
        vocabulary,
        [],
    )


# Tokenizer loaders by file extension. Each returns the length function, the vocabulary and the special tokens.
_LOADERS = {".json": _load_json, ".model": _load_sentencepiece}


def find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, at_breaks: bool
) -> np.ndarray:
    """Return the positions of single spaces between two words of the same text in a concatenated UTF-8 buffer.

    If ``at_breaks`` is set, also include tabs and line endings that follow a word. Positions after U+3000 or after
    a character with lead byte C2, E1 or E2 are excluded, since those ranges cover all other whitespace.
    """
    inner = data[1:-1]
    is_separator = (inner == 0x20) & (data[2:] > 0x20)
    if at_breaks:
        is_separator |= (inner == 0x09) | (inner == 0x0A) | (inner == 0x0D)
    candidates = np.flatnonzero(is_separator & (data[:-2] > 0x20)) + 1
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    after_wide_space = (prev3 == 0xE3) & (prev2 == 0x80) & (prev1 == 0x80)
    after_word = (prev2 != 0xC2) & (prev3 != 0xE1) & (prev3 != 0xE2) & ~after_wide_space
    return candidates[
        after_word & ~is_boundary[candidates] & ~is_boundary[candidates + 1]
    ]


class TokenCounter:
    """Counts tokens in Arrow string arrays with a single tokenizer.

    Texts are split only if no vocabulary entry spans a word boundary and splitting preserves the token counts of
    the probe texts. This is checked for spaces, and then for tabs and line endings, the only split points in lists,
    tables and Chinese or Japanese prose. Other tokenizers encode whole texts, still in batches balanced by byte size.
    """

    def __init__(self, model: bytes, suffix: str, batch_bytes: int = BATCH_BYTES):
        self._lengths, vocabulary, special_tokens = _LOADERS[suffix](model)
        self._batch_bytes = batch_bytes
        break_options = (
            (False,) if any(map(_CROSSES_BREAKS.search, vocabulary)) else (True, False)
        )
        self.cuts_texts = not any(map(_CROSSES_WORDS.search, vocabulary)) and any(
            self._passes_probe(special_tokens, at_breaks) for at_breaks in break_options
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. ``texts`` must not contain nulls."""
        counts = np.zeros(len(texts), np.int64)
        for chunk in balanced_slices(flatten_bytes(texts)[1], self._batch_bytes):
            counts[chunk] = (
                self._count_cut(texts[chunk])
                if self.cuts_texts
                else self._lengths(texts[chunk].to_pylist())
            )
        return counts

    def _passes_probe(self, special_tokens: list[str], at_breaks: bool) -> bool:
        """Check that splitting preserves counts, and set whether to strip leading spaces (some tokenizers re-add them)."""
        phrases = [
            *product(_PROBE_WORDS, repeat=2),
            *(("It", token, "12345", "x") for token in special_tokens),
        ]
        probes = [
            sep.join(phrase)
            for sep in (" ", *(_PROBE_BREAKS if at_breaks else ()))
            for phrase in phrases
        ]
        for skip_chars in (1, 0):
            self._at_breaks, self._skipped, self._known = at_breaks, skip_chars, {}
            if self._count_cut(pa.array(probes)).tolist() == self._lengths(probes):
                return True
        return False

    def _count_cut(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(texts)
        split_points = find_safe_split_points(data, offsets, self._at_breaks)
        splits_before = np.searchsorted(split_points, offsets)
        bounds = np.insert(split_points, splits_before, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        first_indices = splits_before[:-1] + np.arange(len(texts))
        is_continuation = np.ones(len(pieces), bool)
        is_continuation[first_indices] = False

        lengths = np.zeros(len(pieces), np.int64)
        lengths[first_indices] = self._lengths(pieces.take(first_indices).to_pylist())
        for chunk in balanced_slices(bounds, self._batch_bytes):
            lengths[chunk][is_continuation[chunk]] = self._count_pieces(
                pieces[chunk].filter(is_continuation[chunk])
            )
        return np.add.reduceat(lengths, first_indices)

    def _count_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Return the token counts of pieces that start with a space, tab or line ending."""
        encoded = pieces.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        lengths = np.array([self._known.get(piece, -1) for piece in distinct], np.int64)
        is_uncached = lengths < 0
        lengths[is_uncached] = new_lengths = self._lengths(
            [piece[self._skipped :] for piece in distinct[is_uncached]]
        )
        cacheable = (
            entry
            for entry in zip(distinct[is_uncached], new_lengths)
            if len(entry[0]) <= _REMEMBERED_LENGTH
        )
        self._known.update(islice(cacheable, _REMEMBERED_PIECES - len(self._known)))
        return lengths[encoded.indices.to_numpy()]


def with_token_counts(
    documents: DataFrame, tokenizer_file: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text``, using a ``.json`` or SentencePiece ``.model`` tokenizer.

    No special tokens are added, and nothing is truncated or padded. Null and empty texts have zero tokens. Rows
    are counted independently, without a shuffle, and keep their other columns. A span with no safe split point is
    encoded in one piece. The tokenizer file only needs to exist on the driver.
    """
    suffix = Path(tokenizer_file).suffix
    if suffix not in _LOADERS:
        raise ValueError(
            f"A tokenizer file ends in {' or '.join(_LOADERS)}, unlike {tokenizer_file}"
        )
    model = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Each task has one core, so the tokenizer's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counter = TokenCounter(model.value, suffix, batch_bytes)
        return (pa.array(counter.count(texts)) for texts in batches)

    return documents.withColumn(
        "n_tokens", token_count(make_valid_utf8(text_or_empty()))
    )


def count_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Every document's size in bytes and in tokens of word_bpe_49k.json, and whether it overflows the context.

    The tokenizer lies in ``tokenizer_folder``, by default the one that the variable TOKENIZER_DIR names.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return with_token_counts(read_documents(spark, sf_dir), tokenizer_file).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
