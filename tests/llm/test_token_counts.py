import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from placetag.llm.batches import balanced_slices, lengths_to_offsets
from placetag.llm.token_counts import TokenCounter, count_tokens, with_token_counts
from tests.helpers import collect_row_counts
from tests.llm.corpus import generate_text

FRAGMENTS = (
    *" " * 8,
    *"\n\t\r\x0b\x1c\x00\x85\xa0   　▁́.,'-1Σßİ漢😀",
    *(
        "the",
        "Word",
        "'s",
        "'ll",
        "été",
        "слово",
        "です。",
        "2024",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "</s>",
    ),
)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_text_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_file(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_whole_text_counts(name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(5000)
    ] + [generate_text(1, 20_000), ""]
    counter = TokenCounter(
        Path(tokenizer_file(name)).read_bytes(), Path(name).suffix, batch_bytes=5000
    )
    assert counter.cuts_texts
    assert counter.count(pa.array(texts)).tolist() == [
        *map(whole_text_counter(name), texts)
    ]
    assert counter.count(pa.array(["", ""])).tolist() == [0, 0]


def test_multiword_tokens_disable_text_splitting():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.add_tokens(["New York"])
    counter = TokenCounter(tokenizer.to_str().encode(), ".json")
    assert not counter.cuts_texts
    assert counter.count(pa.array(["New York", ""])).tolist() == [1, 0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_long_texts_without_spaces_are_tokenized_in_short_chunks(name):
    texts = [
        "\n\n".join(f"これは{i}番目の段落です。" for i in range(3000)),
        "\r\n".join(
            f"{i}\t{word}" for i, word in enumerate(generate_text(1, 3000).split())
        ),
    ]
    counter = TokenCounter(Path(tokenizer_file(name)).read_bytes(), ".json")
    original_lengths, chunks = counter._lengths, []
    counter._lengths = lambda batch: chunks.extend(batch) or original_lengths(batch)
    assert counter.count(pa.array(texts)).tolist() == [
        *map(whole_text_counter(name), texts)
    ]
    assert max(map(len, chunks)) < 20


def test_multiline_tokens_restrict_splitting_to_spaces():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.add_tokens([";\n"])
    counter = TokenCounter(tokenizer.to_str().encode(), ".json")
    text = "a = 1;\nb = 2;\nc"
    assert counter.cuts_texts
    assert counter.count(pa.array([text])).tolist() == [len(tokenizer.encode(text))]


def test_batch_slices_are_balanced_by_bytes():
    lengths = np.array([0, 0, 900, *[10] * 300, 0])
    slices = list(balanced_slices(lengths_to_offsets(lengths), 1000))
    assert [
        index for batch in slices for index in range(batch.start, batch.stop)
    ] == list(range(len(lengths)))
    assert all(960 <= lengths[batch].sum() <= 1000 for batch in slices)


def test_query_matches_reference_tokenizer(spark, small_tables, study_documents):
    count = whole_text_counter("word_bpe_49k.json")
    expected = [
        (row.doc_id, len(row.text.encode()), n := count(row.text), n > 2048)
        for row in study_documents
    ]
    assert collect_row_counts(count_tokens(spark, small_tables)) == Counter(expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_edge_case_rows(odd, name):
    count = whole_text_counter(name)
    result = with_token_counts(odd, tokenizer_file(name))
    assert result.columns == odd.columns
    assert collect_row_counts(result.select("doc_id", "n_tokens")) == Counter(
        (row[0], count(row.text)) for row in odd.collect()
    )


def test_empty_table_and_unsupported_tokenizer_format(empty):
    assert with_token_counts(empty, tokenizer_file("word_bpe_49k.json")).collect() == []
    with pytest.raises(ValueError, match="ends in"):
        with_token_counts(empty, "vocabulary.txt")
