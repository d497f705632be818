"""Each operator against a brute-force version, on small rows made up for the test."""

import base64
import json
import math
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from leadscope.llm import (
    byte_bpe,
    compression_rules,
    decontamination,
    html_extraction,
    line_dedup,
    near_dedup,
    quality_classifier,
    substring_dedup,
    tool_calls,
)
from leadscope.llm.labelled_pages import labelled_pages
from leadscope.llm.pieces import PATTERN

SCHEMA = "doc_id bigint, text string, key_a string, `label` int, hits int, `row` int"
LETTERS = "abcdefghij"


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(LETTERS, k=pick.randint(2, 7))) for _ in range(n)]


def table(spark, texts: list[tuple[int | None, str | None]]):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def documents():
    """Copies, near copies, shared passages, repeated and empty rows, nulls and one long text."""
    base, passage = prose(1, 300), prose(2, 70)
    near = base[:]
    near[40], near[200] = "changed", "too"
    rows = [(10, " ".join(base)), (11, " ".join(base)), (12, " ".join(near)), (12, " ".join(near))]
    rows += [(20 + i, " ".join(prose(20 + i, 60) + passage + prose(90 + i, 80))) for i in range(6)]
    rows += [(40, None), (41, ""), (42, " \n\t"), (43, "one"), (44, "one"), (None, " ".join(base)), (45, "É é İ ß x 漢字")]
    return rows + [(50, " ".join(prose(50, 30_000)))]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def test_repeated_spans(spark, documents):
    words = {i: (t or "").encode().split() for i, t in documents if i is not None}
    got = by_id(substring_dedup.remove_repeated_spans(table(spark, documents)))
    seen = set()
    for i in sorted(words):
        windows = [tuple(words[i][a : a + 50]) for a in range(len(words[i]) - 49)]
        gone = {a + k for a, w in enumerate(windows) if w in seen for k in range(50)}
        kept = b" ".join(w for a, w in enumerate(words[i]) if a not in gone).decode()
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (len(words[i]), len(gone), kept)
        seen.update(windows)
    assert got[11]["kept_text"] == "" and got[10]["n_removed"] == 0


def shingles(text, size):
    words = (text or "").encode().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[a : a + size]) for a in range(len(words) - size + 1)}


def test_near_duplicates(spark, documents):
    sets = {i: shingles(t, 2) for i, t in documents if i is not None}
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    first[a] = min(first[a], first[b])
    rows = near_dedup.near_duplicates(table(spark, documents), size=2).collect()
    assert len(rows) == len(documents)
    for r in rows:
        if r["doc_id"] is None:
            assert r["kept"] and r["component_id"] is None or r["component_id"] == 10
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), first[r["doc_id"]])


def test_stray_joins_through_a_member_that_is_not_central(spark):
    """A chain in which only neighbours are similar forms one group."""
    base = prose(5, 400)
    chain = [(i, " ".join(base[i * 25 : i * 25 + 240])) for i in range(7)]
    got = by_id(near_dedup.near_duplicates(table(spark, chain), size=2))
    assert {r["component_id"] for r in got.values()} == {0}


def test_near_duplicates_tell_rows_with_one_id_apart(spark):
    one, other = " ".join(prose(1, 90)), " ".join(prose(2, 90))
    docs = table(spark, [(1, one), (2, one), (2, other), (3, other), (4, "same row"), (4, "same row")])
    kept = sorted((r["doc_id"], r["text"]) for r in near_dedup.keep_one_of_each(docs).collect())
    assert kept == sorted([(1, one), (2, other), (4, "same row")])


def test_short_benchmark_items_are_cut_out(spark):
    long = prose(5, 12)
    benchmark = spark.createDataFrame([("a", "ONE"), ("b", "two, three"), ("c", " ".join(long))], "item_id string, text string")
    texts = ["Keep one: Two  (three) É four two.", "one", " ".join(["x", *long, "one"]), "clean", None]
    got = by_id(decontamination.remove_contaminated(table(spark, list(enumerate(texts))), benchmark))
    assert {i: r["text"] for i, r in got.items()} == {0: "Keep) É four two", 3: "clean", 4: None}


def test_end_of_text_is_judged_as_a_chunk():
    text = bytes(range(250)) * 32
    assert [len(c) for c in compression_rules.chunks_of(text)] == [4_096, 4_096] and compression_rules.chunks_of(text)[1] == text[-4_096:]
    assert len(compression_rules.chunks_of(text[:4_096])) == 1 and compression_rules.chunks_of(text[:4_095]) == []


def test_benchmark_windows(spark, documents):
    items = [("a", " ".join(prose(2, 70)[5:30])), ("b", "ONE"), ("c", None), ("d", "..."), ("e", "漢字"), ("a", "never seen")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = by_id(decontamination.contamination(table(spark, documents), benchmark))
    assert got[20]["n_hit"] == 25 and got[20]["items"] == ["a"]
    assert got[43]["n_hit"] == 1 and got[43]["items"] == ["b"] and got[45]["items"] == ["e"]
    assert [got[i]["n_words"] for i in (10, 40, 41, 42)] == [300, 0, 0, 0] and got[10]["n_hit"] == 0
    assert decontamination.contamination(table(spark, documents), benchmark).count() == len(documents)
    clean = decontamination.remove_contaminated(table(spark, documents), benchmark)
    assert clean.columns == table(spark, documents).columns and clean.count() == len(documents) - 8
    assert by_id(clean)[45]["text"] == "É é İ ß\xa0x"
    assert decontamination.contamination(table(spark, documents), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_passages(spark):
    lines = lambda seed, n: [" ".join(prose(seed * 100 + i, 8)) for i in range(n)]
    shared = lines(9, 40)
    docs = [(i, "\n".join(lines(10 + i, 6 + i) + shared + lines(30 + i, 5))) for i in range(4)] + [(7, None), (8, "")]
    got = by_id(line_dedup.drop_repeated_chunks(table(spark, docs)))
    assert got[0]["text"] == docs[0][1] and got[7]["text"] is None and got[8]["text"] == ""
    for i in (1, 2, 3):
        left = got[i]["text"].split("\n")
        assert set(lines(10 + i, 6 + i) + lines(30 + i, 5)) <= set(left)
        assert not set(left) & set(shared)


def test_short_repeated_passages_go_completely(spark):
    lines = lambda seed, n: [" ".join(prose(seed * 100 + i, 8)) for i in range(n)]
    passages = {n: lines(n, n) for n in (2, 3, 4, 5)}
    docs = [(n, "\n".join(lines(10 + n, 3) + passages[n] + lines(20 + n, 3))) for n in passages]
    own = {10 + n: (lines(30 + n, 2), lines(40 + n, 1)) for n in passages}
    docs += [(10 + n, "\n".join(own[10 + n][0] + passages[n] + own[10 + n][1])) for n in passages]
    docs += [(30, "\n\n".join(["own", *passages[3], passages[5][2], "end"])), (31, docs[0][1])]
    got = by_id(line_dedup.drop_repeated_chunks(table(spark, docs)))
    assert all(got[n]["text"] == text for n, text in docs[:4])
    assert all(got[i]["text"] == "\n".join(before + after) for i, (before, after) in own.items())
    assert got[30]["text"] == "\n".join(["own", "", "", passages[5][2], "", "end"]) and got[31]["text"] == ""


def test_chunks_equal_a_count_of_line_pairs(spark):
    """Random texts of few lines, so that passages overlap, nest and repeat within a text; blank lines lie between."""
    pick = random.Random(8)
    words = [f"line {c}" for c in LETTERS]
    passages = [[pick.choice(words) for _ in range(pick.randint(2, 200))] for _ in range(6)]
    docs = []
    for i in range(60):
        lines = [f"own {i}"]
        for _ in range(3):
            passage = pick.choice(passages)
            start = pick.randrange(len(passage))
            lines += passage[start : start + pick.randint(1, 90)] + [pick.choice(["", f"own {i} {len(lines)}"])]
        docs.append((i, "\n".join(lines)))
    seen, want = set(), {}
    for i, text in docs:
        lines = text.split("\n")
        filled = [n for n, line in enumerate(lines) if line.strip()]
        gone = set()
        for a, b in zip(filled, filled[1:]):
            if (lines[a], lines[b]) in seen:
                gone |= set(range(a, b + 1))
            seen.add((lines[a], lines[b]))
        want[i] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    got = by_id(line_dedup.drop_repeated_chunks(table(spark, docs)))
    assert {i: r["text"] for i, r in got.items()} == want


def test_exact_copies_leave_no_rows(spark):
    texts = ["\n".join(" ".join(prose(100 * seed + i, 12)) for i in range(n)) for seed, n in ((1, 1), (2, 2), (3, 9))]
    docs = table(spark, [(10 * i + copy, text) for i, text in enumerate(texts) for copy in range(5)] + [(90, None), (91, "")])
    for stage in (corpus_pipeline.line_dedup_stage, corpus_pipeline.near_duplicates):
        docs = stage(spark, docs, "")
    assert {i: r["text"] for i, r in by_id(docs).items()} == {0: texts[0], 10: texts[1], 20: texts[2], 90: None, 91: ""}


def test_tokens_equal_the_public_encoder(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = [(60, "a" * 3_000), (61, "it's  we'll\n\n x  12³ <|endoftext|> 🙂🙃"), (62, "=" * 500 + "\t")]
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(table(spark, documents + odd), path), path)
    for r in coded.collect():
        assert r["tokens"] == encoder.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "")


def test_only_long_pre_tokens_merge_one_by_one(monkeypatch):
    coder = byte_bpe.ByteBPE(byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    pick = random.Random(4)
    words = [*{"".join(pick.choices("abcdeinstr\u00e9\u6f22=-", k=pick.randint(1, 20))) for _ in range(3_000)}, "ab" * 40]
    want, alone, merge = coder.merge([w.encode() for w in words]), [], coder.merge
    monkeypatch.setattr(coder, "merge", lambda pieces: alone.extend(pieces) or merge(pieces))
    assert coder.encode_pre_tokens(words) == want
    assert alone == [b"ab" * 40]


def test_compression_bands(spark, documents):
    noise = base64.b64encode(random.Random(1).randbytes(9_000)).decode()
    rows = [*documents, (70, "spam and eggs " * 500), (71, " ".join(noise[i : i + 9] for i in range(0, len(noise), 9)))]
    got = by_id(compression_rules.assess_documents(table(spark, rows)))
    assert got[10]["kept"] and got[20]["kept"] and not got[70]["kept"] and got[70]["base_failed"]
    assert got[70]["n_repeat_words"] == 1500 and got[40]["n_words"] == 0 and got[45]["word_chars"] == len(re.sub(r"[\x20\x09-\x0D]", "", dict(documents)[45]))
    kept = compression_rules.keep_compressible(table(spark, rows))
    assert kept.columns == table(spark, rows).columns and {r["doc_id"] for r in kept.collect()} >= {10, 11, 12, 20}


def test_quality_is_learned(spark):
    rows = [(i, " ".join(prose(i, 80)) if i % 2 else " ".join(w + "$$" for w in prose(i, 80))) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5, None)], "doc_id bigint, label int")
    got = by_id(quality_classifier.score_quality(table(spark, [*rows, (900, None), (901, "")]), labels))
    assert sum((got[i]["score"] >= 0.5) == (i % 2 == 1) for i in range(200, 300)) >= 98
    assert 0 <= got[900]["score"] == got[901]["score"] <= 1


def test_article_text(spark):
    field = html_extraction.trained_field()
    right = total = 0
    for html, main in labelled_pages(60, seed=77):
        blocks = html_extraction.leaf_blocks(html)
        for block, chosen in zip(blocks, field.article_blocks(blocks), strict=True):
            total, right = total + 1, right + ((block.text in main) == chosen)
    assert right > 0.98 * total
    page = "<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>First  <b>bo</b>ld.<p>Second one.<script>x='</p>'</script></article>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id bigint, url string, html string")
    assert [r["text"] for r in html_extraction.extract_pages(pages).orderBy("page_id").collect()] == ["A & B First bold. Second one.", "", ""]


def test_tool_calls_are_linked_and_ordered(spark):
    """The calls, results and tools are made up for this test."""
    calls = [
        (1, 1, "a", "add", '{"y":2,"x":1}', []), (1, 3, "b", "add", '{"x":"1"}', ["a"]), (1, 5, "c", "none", "{}", ["b", "gone"]),
        (1, 7, "d", "add", "{", ["e"]), (1, 9, "e", "add", '{"x":1}', ["d"]), (1, 9, None, "add", "{}", []),
    ]
    results = [(1, 2, "a", "3"), (1, 2, "a", "4"), (1, 1, "b", "?"), (2, 1, "z", "lost")]
    tools = [("add", '{"type":"object","required":["x"],"properties":{"x":{"type":"integer"}}}')]
    got = tool_calls.format_tool_calls(
        spark.createDataFrame(calls, "conv_id int, turn int, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id int, turn int, call_id string, content string"),
        spark.createDataFrame(tools, "name string, schema string"),
    )
    got = {r["call_id"]: r for r in got.orderBy(F.desc("turn")).collect()}
    assert [got[c]["level"] for c in "abcde"] == [0, 1, 2, None, None]
    assert got["a"]["message"] == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert got["a"]["problems"] == ["repeated result"]
    assert got["b"]["problems"] == ["arguments.x: not integer", "result before call"]
    assert "unknown tool" in got["c"]["problems"] and "needs form a cycle" in got["d"]["problems"] and got["z"]["problems"] == ["no call"]


def test_faulty_schemas_and_texts_are_reported(spark):
    """The calls and schemas are made up for this test."""
    cases = {
        "a": ("{}", "not JSON", ["schema: not a JSON object"]), "b": ("{}", "[1]", ["schema: not a JSON object"]),
        "c": ('{"x":"\\ud800"}', "{}", ["arguments: not JSON"]), "d": ('{"x":1}', '{"properties":{"x":3}}', ["schema: malformed"]),
        "e": ('{"x":"\\ud83d\\ude00"}', "{}", []), "f": ("[" * 5000, "{}", ["arguments: not JSON"]),
    }
    calls = spark.createDataFrame([(1, 1, c, c, text) for c, (text, _, _) in cases.items()], "conv_id int, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 2, c, "done") for c in cases], "conv_id int, turn int, call_id string, content string")
    tools = spark.createDataFrame([(c, schema) for c, (_, schema, _) in cases.items()], "name string, schema string")
    got = tool_calls.format_tool_calls(calls.selectExpr("*", "cast(array() as array<string>) needs"), results, tools).collect()
    assert {r["call_id"]: r["problems"] for r in got} == {c: problems for c, (_, _, problems) in cases.items()}


def test_no_tool_message_is_lost(spark):
    """The calls and results are made up for this test."""
    calls = [(1, 1, "a", "x1"), (1, 1, "a", "x1"), (1, 1, "a", "x2"), (1, 4, "a", "x3"), (1, 5, None, "x4"), (None, 5, "a", "x5"), (1, None, "a", "x6")]
    results = [(1, 2, "a", "y1"), (1, 3, "a", "y2"), (1, None, "a", "y3"), (1, 3, None, "y4"), (2, 3, "a", "y5"), (2, 4, "a", "y6")]
    got = tool_calls.format_tool_calls(
        spark.createDataFrame(calls, "conv_id int, turn int, call_id string, name string").selectExpr("*", "'{}' arguments", "array('b') needs"),
        spark.createDataFrame(results, "conv_id int, turn int, call_id string, content string"),
        spark.createDataFrame([(f"x{i}", "{}") for i in range(1, 7)], "name string, schema string"),
    ).collect()
    found = {(m["name"], m["result"]): r for r in got for m in [json.loads(r["message"])]}
    repeated, alone = ["repeated call", "repeated result"], ["no call", "repeated result"]
    expected = {("x1", "y1"): repeated, ("x2", None): repeated, ("x3", None): repeated, (None, "y2"): repeated}
    expected |= {("x4", None): ["no identifier"], ("x5", None): ["no identifier"], ("x6", None): ["no turn"]}
    expected |= {(None, "y3"): ["no turn"], (None, "y4"): ["no identifier"], (None, "y5"): alone, (None, "y6"): alone}
    assert {key: r["problems"] for key, r in found.items()} == expected and len(got) == len(expected)
    assert [found[key]["level"] for key in [("x1", "y1"), ("x2", None), ("x4", None), (None, "y5")]] == [0, 0, None, None]


def test_sign_up_boxes_are_no_article_text(spark):
    """The pages are made up for this test."""
    page = (
        "<html><body><nav><ul><li><a href=x>Home</a></li></ul></nav><main><h1>Some long title here</h1>"
        "<p>A first paragraph with quite a few words in it.</p><{0} class='{1}'><p>Sign up for our weekly letter.</p><input>"
        "<button>Join</button></{0}><p>And a second one, again with many words to read.</p></main></body></html>"
    )
    rows = [(i, "u", page.format(*kind)) for i, kind in enumerate([("div", "newsletter"), ("section", "signup"), ("form", "login")])]
    got = html_extraction.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    want = "Some long title here A first paragraph with quite a few words in it. And a second one, again with many words to read."
    assert {r["text"] for r in got} == {want}
