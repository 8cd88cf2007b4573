"""Encoding word by word against encoding whole texts."""

import json

import pyarrow as pa
import pytest

from edlake.llm import queries
from edlake.llm.token_files import WordEncoder

# Made up to hold what could part words in the wrong place.
ODD = ["", "  ", None, "a<|endoftext|>, B", "<|ENDOFTEXT|>. x", "A<|endoftext|>B>,", "it's, 'S 's' don''t", "…, é, É. é, İ.", "x_1_, 42!! 4.2.",
       "ǅ, ß! ΣΑΣ. x² ½,", "日本語。 a,b,c,", "a b, c d.", "\x00a \x1f, \x85 b.", "a<b>, c>.", "word " * 3000 + "word."]


def definition() -> str:
    with open(queries.tokenizer_file(), encoding="utf-8") as f:
        return f.read()


def test_words_give_the_ids_of_whole_texts():
    encoder = WordEncoder(definition())
    for _ in range(2):  # the second time from memory
        for at, to, ids, bounds in encoder.encode(pa.array(ODD), 1):
            for i in range(at, to):
                whole = encoder.tokenizer.encode(ODD[i] or "", add_special_tokens=False).ids
                assert ids[bounds[i - at]:bounds[i - at + 1]].tolist() == [*whole, 1], ODD[i]


def test_vocabulary_that_minds_case_is_refused():
    other = json.loads(definition())
    other["normalizer"] = None
    with pytest.raises(ValueError, match="case"):
        WordEncoder(json.dumps(other))
