"""Encoding and decoding against the tokenizers library, on made-up texts."""

from __future__ import annotations

import os
import random

import pytest

ODD = ["", " \n ", "a <|endoftext|> b<|endoftext|>\nc", "<|startoftext|>", "<|ENDOFTEXT|>", "x" * 30_000, "ab" * 3000,
       "It's 'sad' we'll'd ''s ’s don't'm", "DON'T", "ΑΣ ΣΑΣ. İstanbul", "éa ́b\ń", "a\x1cb\x00c", "'",
       "日本 語 1234 ½", "a\xa0b　c", "ᲊx ࢙\U0001e945"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    pick = random.Random(3)
    letters = [*map(chr, range(0x20, 0x250)), *"'''' \nstremdlv", "<|endoftext|>", "́", "̧", "中", "👍"]
    return ODD + ["".join(pick.choices(letters, k=pick.randint(1, 60))) for _ in range(3000)]


def test_ids_and_text_are_the_librarys(spark, path, texts):
    from tokenizers import Tokenizer
    from tabsight.llm.pair_merging import decode_tokens, encode_text
    library = Tokenizer.from_file(path)
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "id long, text string").repartition(3)
    for row in (rows.withColumn("ids", encode_text("text", path))
                .withColumn("decoded", decode_tokens("ids", path)).collect()):
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False)), row.text
    assert rows.limit(0).select(encode_text("text", path)).isEmpty()


def test_long_words_merge_like_short_ones(path):
    from tabsight.llm.pair_merging import word_tokenizer
    import numpy as np
    merges, pick = word_tokenizer(path).merges, random.Random(4)
    for n in [2, 3, 15, 16, 17, 60]:
        word = [pick.randrange(66, 90) for _ in range(n)]
        row = np.array([word + [-1] * ((1 << (n - 1).bit_length()) - n)], np.int32)
        together = merges.merge_words(row)
        assert together[together >= 0].tolist() == merges.merge_long_word(word)


def test_forgetting_words_changes_nothing(path, texts):
    from tabsight.llm.pair_merging import WordTokenizer
    one, other = WordTokenizer(path), WordTokenizer(path)
    other.known.limit = 10
    for part in (texts[:500], texts[300:900]):
        assert all((a == b).all() for a, b in zip(one.encode(part), other.encode(part)))
