"""Byte-pair encoding against the tokenizers library, and exact round trips."""

import os
import random

import pytest
from tokenizers import Tokenizer

from immostar.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Texts made up for the test: runs, odd spaces, marks that are one token, several scripts.
ODD = [
    "", " ", "\n\n  x", "a  b\t c \r\n", "  lead", "trail   ", "aaaaaaaaaaaaa", "!!!!????...---", "it's we'll I'd 've", "x\x1cy \x1c\x1d z",
    "a b  c　d​e\x85f", "<|endoftext|>", "one <|endoftext|>two<|endoftext|><|endoftext|> ", "日本語テキスト 한국어 العربية", "🙂🙂👩‍👩‍👧 ñandú", "12345 67890.5e10", "½ 3² ⅷx Ⅷ٣ ²",
    "word " * 500, "z" * 3000, " " * 700 + "x", "\u0000\u0001­",
]


def texts() -> list[str]:
    rng = random.Random(5)
    alphabet = "aaeinorst   thhe\n\t.,'!&é ß1207² <|>"
    return ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(1500)]


def test_ids_equal_the_library():
    library, codec = Tokenizer.from_file(PATH), bpe.codec(PATH)
    for text in texts():
        ids = memoryview(codec.encode(text)).cast("i").tolist() if text else []
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_encode_and_decode_whole_tables(spark):
    rows = [(i, t, i) for i, t in enumerate(ODD)] + [(None, None, 1), (3, "a", 2), (3, "a", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    decoded = bpe.decode(bpe.encode(docs, PATH), PATH)
    assert sorted((str(r.doc_id), r.text) for r in decoded.collect()) == sorted((str(i), t or "") for i, t, _ in rows)
    assert bpe.encode(docs.limit(0), PATH).count() == 0


@pytest.mark.parametrize("text", [None, ""])
def test_digests_of_nothing(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = bpe.digests(bpe.decode(bpe.encode(docs, PATH), PATH)).first()
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert row == (1, [], 0, empty, empty)
