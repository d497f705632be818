"""Token files against the tokenizers library, on small texts made up for the test."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadscope.llm import pieces, token_files
from leadscope.sources.tables import fresh_path

SCHEMA = "doc_id bigint, text string, ids int, start int"


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def written(spark, definition, rows):
    path = fresh_path(spark, "test-token-files")
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], SCHEMA)
    token_files.write_token_files(docs.repartition(3), path, definition)
    return path


def test_round_trip(spark, definition):
    pick = random.Random(4)
    odd = ["".join(pick.choices("ab  \n\t　'sé漢1.!_😀", k=pick.randint(0, 60))) for _ in range(80)]
    rows = [(900 - i, t) for i, t in enumerate(odd)] + [(5, None), (6, ""), (7, "<|endoftext|> #"), (3, "x" * 3000), (2, " ".join(odd) * 60)]
    got = token_files.read_token_files(spark, written(spark, definition, rows)).orderBy("doc_id").collect()
    encoder = Tokenizer.from_str(definition)
    encoder.encode_special_tokens = True
    start = 0
    for (doc_id, text), r in zip(sorted(rows), got, strict=True):
        want = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc_id, start, len(want))
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        start += len(want)


def test_repeated_and_missing_ids(spark, definition):
    rows = [(None, "no id"), (1, "same"), (1, "same"), (1, "other text")]
    got = token_files.read_token_files(spark, written(spark, definition, rows)).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, 1, 1, 1]
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1].tolist()]


def test_empty_table(spark, definition):
    assert token_files.read_token_files(spark, written(spark, definition, [])).count() == 0


def test_damage_is_found(spark, definition):
    path = written(spark, definition, [(1, "some words that are long enough to be coded")])
    blocks = spark.read.parquet(f"{path}/blocks").collect()
    damaged = blocks[0].asDict()
    damaged["states"] = np.frombuffer(damaged["states"], np.int64)[::-1].tobytes()
    table = token_files.coding_table(spark, path)
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_blocks([damaged], table)


def test_blocks_of_many_sizes():
    pick = np.random.default_rng(1)
    sizes = [1, 63, 64, 65, token_files.STEPS * token_files.LANES, token_files.STEPS * token_files.LANES + 1, 70_000]
    blocks = [np.minimum(pick.geometric(0.01, n), 5000).astype(np.uint32) for n in sizes]
    ids, counts = np.unique(np.concatenate(blocks), return_counts=True)
    table = token_files.CodingTable.of(ids.tolist(), counts.tolist())
    coded = [c | {"n_tokens": n} for c, n in zip(token_files.encode_blocks(blocks, table), sizes, strict=True)]
    for block, back in zip(blocks, token_files.decode_blocks(coded, table), strict=True):
        assert block.tolist() == back.tolist()


def test_no_column_is_lost_to_a_name(spark, definition):
    got = token_files.read_token_files(spark, written(spark, definition, [(1, "a b")]))
    assert got.columns == ["doc_id", "start", "n_tokens", "ids"]
    assert got.where(F.col("n_tokens") != F.octet_length("ids") / 4).count() == 0


def test_each_distinct_piece_is_coded_once():
    pick = random.Random(5)
    texts = ["".join(pick.choices("ab  \n\t　'sé漢1.!_😀\x1c", k=pick.randint(0, 40))) for _ in range(600)]
    numbers, asked = {}, []

    def number(pre_tokens):
        asked.extend(pre_tokens)
        return [np.array(numbers.setdefault(p, len(numbers)), "<u4").tobytes() for p in pre_tokens]

    encoder = pieces.PieceEncoder(number)
    got = [found for at in range(0, 600, 50) for found in encoder.encode(pa.array([*texts[at : at + 50], None]))]
    assert len(asked) == len(set(asked))
    names = list(numbers)
    spelled = [[names[i] for i in np.frombuffer(found, "<u4")] for found in got]
    want = [pieces.find_pre_tokens(text) for text in texts]
    assert [s for i, s in enumerate(spelled) if i % 51 != 50] == want
    assert not any(spelled[50::51])


def test_only_unusual_pieces_need_the_split_pattern(monkeypatch):
    split, texts = [], ["One two,three 4x.\nNew line; end", " It's café  now", "a\n\nb c　 d", "", "tab\tx \ny "]
    want = [pieces.find_pre_tokens(text) for text in texts]
    monkeypatch.setattr(pieces, "find_pre_tokens", lambda piece: split.append(piece) or pieces.regex.findall(pieces.PATTERN, piece))
    names = []

    def number(pre_tokens):
        names.extend(pre_tokens)
        return [np.array(names.index(p), "<u4").tobytes() for p in pre_tokens]

    got = pieces.PieceEncoder(number).encode(pa.array(texts))
    assert [[names[i] for i in np.frombuffer(found, "<u4")] for found in got] == want
    assert sorted(split) == sorted([" It's", " café", "  now", "a\n\nb", " c　 d", " \ny"])
