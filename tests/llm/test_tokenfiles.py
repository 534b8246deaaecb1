"""Token files: exact round trips, single documents, damage and odd rows. All texts are made up for the test."""

import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from immostar.llm import tokenfiles as T

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def small_frames(monkeypatch):
    monkeypatch.setattr(T, "FRAME_BYTES", 64)


def write(path, documents):
    writer = T.Writer(path)
    for doc_id, ids in documents:
        writer.add(doc_id, np.array(ids, "<u4").tobytes())
    writer.close()
    return path


def test_file_round_trip_and_access(tmp_path, small_frames):
    documents = [(i, range(i * 7, i * 7 + i % 23)) for i in range(200)] + [(None, [5]), (9_000_000_000, range(1000))]
    reader = T.Reader(write(f"{tmp_path}/a", documents))
    assert [(i, np.frombuffer(ids, "<u4").tolist()) for i, _, ids in reader.read()] == [(i, list(ids)) for i, ids in documents]
    assert len(reader.frames) > 50

    opened = []
    frame, reader.frame = reader.frame, lambda n: opened.append(n) or frame(n)
    assert [i for i, _, _ in reader.read([3, 150, 151])] == [3, 150, 151]
    assert len(set(opened)) == len(opened) <= 3

    with open(f"{tmp_path}/a", "rb") as file:
        plain = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert plain == b"".join(np.array(ids, "<u4").tobytes() for _, ids in documents)


def test_damage_is_found(tmp_path, small_frames):
    path = write(f"{tmp_path}/a", [(i, range(30)) for i in range(5)])
    data = bytearray(open(path, "rb").read())
    reader = T.Reader(path)
    data[int(reader.starts[2]) + 20] ^= 1
    open(path, "wb").write(data)
    assert len(T.Reader(path).frame(1)) == 120
    with pytest.raises((T.TokenFileError, zstandard.ZstdError)):
        T.Reader(path).frame(2)


def test_corpus_round_trip(spark, tmp_path):
    rows = [(i, f"Text {i} " * (i % 9)) for i in range(300, 0, -1)] + [(400, None), (401, ""), (7, "same id"), (None, "no id"), (402, " " * 700_000 + "x"), (403, "a <|endoftext|> b")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    manifest = T.write_corpus(docs, f"{tmp_path}/files", PATH, end=2)
    found = sorted((tuple(r) for r in T.digests(T.read_corpus(manifest)).collect()), key=lambda r: r[1])

    library, start, expected = Tokenizer.from_file(PATH), 0, []
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        # The library fails on so long a run of spaces, so only its place is checked.
        if i == 402:
            n, checksum = next((r[2], r[3]) for r in found if r[0] == 402)
            expected.append((402, start, n, checksum))
        else:
            ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
            n = len(ids)
            expected.append((i, start, n, zlib.crc32(ids.tobytes())))
        start += n
    assert found == expected

    some = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in T.find_documents(manifest, [5, 400, 999]).collect()}
    assert some == {5: [*library.encode(rows[295][1], add_special_tokens=False).ids, 2], 400: [2]}


def test_repeated_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(T, "KEPT_PARTS", 20)
    library, encoder, seen = Tokenizer.from_file(PATH), T.Encoder(PATH), []
    texts = ["a b", "", " ", "  a  b ", " a\n b\n\n c \t d", "x<|endoftext|> y <|endoftext|>", "it's 12 34\u00a0 e\u3000f \u2028g", "\x1c \x1cq \x85 r", "I'll we 'll  'll", "\ud7ff \U0001f600 \u0301 \u180e z"]
    for _ in range(3):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]

    learn, encoder._learn = encoder._learn, lambda parts: seen.extend(parts) or learn(parts)
    encoder.known.clear()
    assert len(list(encoder(["to be or not to be " * 500 + "."] * 2))[0]) == 4 * 3001
    assert sorted(seen) == [".", "be", "not", "or", "to"]


def test_empty_table(spark, tmp_path):
    manifest = T.write_corpus(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", PATH, end=2)
    assert manifest.count() == 0 and T.read_corpus(manifest).count() == 0
