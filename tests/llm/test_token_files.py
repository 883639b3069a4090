"""Token files against the tokenizer's own ids; the texts are made up for the tests."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from metrolens.llm import range_coder, token_files


def test_range_coder_round_trip():
    pick = np.random.default_rng(3)
    tables = [np.zeros((2, 700), int), np.full((1, 5), 40_000), pick.integers(0, 50_000, (7, 1024)),
              pick.zipf(1.3, (40, 1024)) % 3000, np.tile([5, 9, 5, 7], (3, 200)), np.zeros((0, 8), int)]
    for ids in tables:
        counts = np.bincount(ids.ravel(), minlength=1)
        codes = range_coder.encode(ids, counts)
        assert (range_coder.decode(codes, counts, ids.shape[1]) == ids).all()
    # A block that repeats itself takes less room than one of random ids.
    assert len(range_coder.encode(tables[4], np.bincount(tables[4].ravel()))[0]) < 200


def test_a_block_is_coded_on_its_own():
    ids = np.random.default_rng(4).integers(0, 900, (6, 1024))
    counts = np.bincount(ids.ravel())
    codes = range_coder.encode(ids, counts)
    assert (range_coder.decode(codes[3:4], counts) == ids[3]).all()


@pytest.mark.parametrize("by_word", [True, False])
def test_files_hold_the_tokenizers_ids(spark, tmp_path, monkeypatch, by_word):
    monkeypatch.setattr(token_files, "FRAME_IDS", 3000)  # so that documents cross frames
    content = token_files.tokenizer_file("word_bpe_49k.json")
    texts = [(9, "It's  a Ünḯcode test,\n\tisn't it? 1234"), (2, None), (5, ""), (3, " \n "), (7, "x" * 500),
             (4, "one two <|endoftext|> three " * 2000), (11, "low\u0085high \x01 \x1c end"), (8, "the end " * 40), (8, "the end " * 40)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, part string, ids int").repartition(4)
    token_files.write_token_files(docs, str(tmp_path / "ids"), content, 1, by_word)
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_str(content), 0
    assert len(got) == len(texts)
    for row, (doc_id, text) in zip(got, sorted(texts, key=lambda x: x[0]), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_a_known_word_is_not_tokenized_again(monkeypatch):
    encoder = token_files._Encoder(token_files.tokenizer_file("word_bpe_49k.json"))
    given, encode = [], encoder.encode
    monkeypatch.setattr(encoder, "encode", lambda entries, at_once: given.append(entries) or encode(entries, at_once))
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 4)
    for text in ["one two one", "two three four one", "five two", "five  four", ""]:
        ids, lengths = token_files.encode_texts(pa.array([text, ""], pa.large_string()), encoder, 1, True)
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == [*want, 1, 1] and lengths.tolist() == [len(want) + 1, 1]
    assert given == [["one", "two", ""], ["three", "four"], ["five"], ["five"], []]  # no more words are kept after the fifth


def test_ids_are_read_without_a_shuffle(spark, tmp_path):
    docs = spark.createDataFrame([(k, "some words to store") for k in range(50)], "doc_id long, text string").repartition(4)
    token_files.write_token_files(docs, str(tmp_path / "ids"), token_files.tokenizer_file("word_bpe_49k.json"), 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the sizes were not known to be small
    try:
        plan = token_files.read_token_files(spark, str(tmp_path / "ids"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_damage_is_noticed(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words to store")], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), token_files.tokenizer_file("word_bpe_49k.json"), 1)
    frame = spark.read.parquet(str(tmp_path / "ids")).first().asDict()
    assert zlib.crc32(token_files._decoded(frame)) in frame["checks"]
    code = bytearray(frame["blocks"][0])
    code[1] ^= 8
    with pytest.raises(ValueError, match="part 0, frame 0, block 0"):
        token_files._decoded(frame | {"blocks": [bytes(code)]})


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), token_files.tokenizer_file("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
