"""Token counts and token files against the tokenizers library itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopsight.llm import token_files
from shopsight.llm.scratch import fresh_folder
from shopsight.llm.token_counts import section_token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", "\n", "one line", "It's here.\n\nThey'll  go\n", "tab\t\tend  ", "<|endoftext|> x", "é日本 😀\r\nß", "one line", "a" * 5000 + "\n" + "b c " * 4000]


@pytest.fixture()
def docs(spark):
    rows = [(i, x, "n") for i, x in enumerate(TEXTS)] + [(None, "no key", "n"), (3, "same key", "n")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def expected_ids(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids


def test_encoder_gives_the_library_ids_for_random_text():
    from shopsight.llm.byte_pairs import BytePairEncoder
    import pyarrow as pa

    rng = random.Random(5)
    signs = ["'", "'s", "ll", "re", " ", "  ", "\n", "\t", "a", "é", "1", "٣", "!", "..", "　", "日本", "😀", "'ve", "\u0085", "_", "’"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    ids, counts = BytePairEncoder(PATH).encode(pa.array(texts))
    library = Tokenizer.from_file(PATH)
    found = np.split(ids, np.cumsum(counts)[:-1])
    assert [x.tolist() for x in found] == [library.encode(x, add_special_tokens=False).ids for x in texts]


@pytest.mark.parametrize("rule", ["first", "last", "share"])
def test_sections_add_up_to_the_whole_text(docs, rule):
    rows = section_token_counts(docs.filter("doc_id is null or text != 'same key' or text is null"), PATH, rule=rule).collect()
    for number, text in enumerate(TEXTS):
        mine = sorted((r for r in rows if r.doc_id == number), key=lambda r: r.section)
        data = (text or "").encode()
        assert [r.start_byte for r in mine][1:] == [r.end_byte for r in mine][:-1]
        assert (mine[0].start_byte, mine[-1].end_byte) == (0, len(data))
        assert b"".join(data[r.start_byte:r.end_byte] for r in mine) == data
        assert sum(r.n_tokens for r in mine) == pytest.approx(len(expected_ids(text)))
    assert sum(r.n_tokens for r in rows if r.doc_id is None) == len(expected_ids("no key"))


def test_crossing_token_follows_the_rule(spark):
    one = spark.createDataFrame([(1, "a\n\nb")], "doc_id long, text string")  # "\n" + "\n" are two tokens here
    assert [r.n_tokens for r in section_token_counts(one, PATH).orderBy("section").collect()] == [2.0, 1.0, 1.0]
    other = spark.createDataFrame([(1, "a!!!b")], "doc_id long, text string")  # "!!!" is one token
    got = {rule: [r.n_tokens for r in section_token_counts(other, PATH, separator="!", rule=rule).orderBy("section").collect()]
           for rule in ("first", "last", "share")}
    assert got["first"] == [2.0, 0.0, 0.0, 1.0]
    assert got["last"] == [1.0, 0.0, 1.0, 1.0]
    assert got["share"] == pytest.approx([4 / 3, 1 / 3, 1 / 3, 1.0])


def test_block_round_trip_from_every_checkpoint():
    ids = np.random.default_rng(1).geometric(0.01, 200_000).astype(np.uint32)
    coder = token_files.FrequencyTable.of(np.bincount(ids)).coder()
    payload, states, positions = token_files.encode_block(ids, coder)
    assert len(payload) < 1.3 * len(ids)
    step = token_files.CHECKPOINT_STEPS * token_files.LANES
    for number in range(len(states)):
        assert np.array_equal(token_files.decode_block(payload, states, positions, len(ids), coder, number), ids[number * step:])


def test_files_give_back_every_document(spark, docs):
    path = fresh_folder(spark, "test-tokens")
    token_files.write_token_files(docs, PATH, path)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*range(len(TEXTS)), 3, None], key=lambda x: -1 if x is None else x)
    position = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        texts = ["no key"] if row.doc_id is None else [TEXTS[row.doc_id], "same key"] if row.doc_id == 3 else [TEXTS[row.doc_id]]
        assert ids in [expected_ids(x) + [0] for x in texts]
        assert row.start == position
        position += len(ids)


def test_files_of_an_empty_table(spark, docs):
    path = fresh_folder(spark, "test-tokens")
    token_files.write_token_files(docs.filter(F.lit(False)), PATH, path)
    assert token_files.read_token_files(spark, path).collect() == []
    assert section_token_counts(docs.filter(F.lit(False)), PATH).collect() == []


