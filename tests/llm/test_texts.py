"""Tokens, fingerprints, chat formatting and archives: exact round trips on rows made up for the tests."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relata.llm import bpe, chat, fingerprints, lexicon, queries, templates, warc

ODD = [None, "", "  \n ", "Hello, it's 2024!", "ΑΣ ΣΑΣ. İstanbul", "<|endoftext|>x<|startoftext|> y", "a\x1cb\x85c",
       "é 日本語 \U0001f600!!", "supercalifragilistic" * 9, "word " * 3000]


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    codec, own = bpe.BpeCodec(spark, path, docs, lexicon_words=5), Tokenizer.from_file(path)
    rows = docs.select("text", codec.encode(F.col("text")).alias("ids")).select(
        "text", "ids", codec.decode(F.col("ids")).alias("decoded")).collect()
    for r in rows:
        ids = own.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == own.decode(ids, skip_special_tokens=False)
    assert docs.limit(0).select(codec.encode(F.col("text"))).count() == 0


def test_encoded_documents_take_one_python_worker_per_task(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    coded = queries.encoded_documents(spark, str(tmp_path))
    assert coded._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in coded.collect():
        ids = own.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        decoded = own.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_long_words_and_every_character_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        vocabulary = bpe.Vocabulary(f.read())
    rng = random.Random(4)
    texts = ["".join(rng.choices("etaoinshr", k=200_000)), "ab" * 50_000]
    # Every character that Unicode 17 names, in words of 60; private and unnamed ones by example.
    named = [chr(c) for c in range(33, 0x323B0) if not 0xD800 <= c < 0xF900] + ["\U000e0001", "\U000f0000", "\U0010ffff"]
    texts += ["a1".join(named[i:i + 60]) for i in range(0, len(named), 60)]
    for text, expected in zip(texts, own.encode_batch(texts, add_special_tokens=False)):
        words = vocabulary.words(text)
        assert [i for ids in vocabulary.encode_words(words) for i in ids] == expected.ids


def test_frequent_words(spark):
    rows = [(" ".join(f"w{i}" for i in range(n, 1000)),) for n in (0, 500, 990)]
    docs = spark.createDataFrame(rows + [(None,), ("",)], "text string")
    found = bpe.frequent_words(docs, limit=200)
    assert {f"w{i}" for i in range(990, 1000)} < set(found) <= {f"w{i}" for i in range(500, 1000)} and 150 < len(found) < 250
    assert len(bpe.frequent_words(docs, limit=5000)) == 1000 and bpe.frequent_words(docs.limit(0)) == []


def test_lexicon_maps_its_words_only():
    words = {w.encode(): [i, -i][:i % 3] for i, w in enumerate(["a", "ab", "abc", "b", "bc", "été", "xbc"])}
    made = lexicon.compile_lexicon(words)
    asked = [*words, b"", b"x", b"abcd", b"bcd", b"\xff"]
    for word, rank in zip(asked, lexicon.ranks(made, asked)):
        if word in words:
            assert made["values"][made["starts"][rank]:made["starts"][rank + 1]].tolist() == words[word]
        else:
            assert rank == -1


def test_extensions_and_spans():
    rng = random.Random(9)
    for _ in range(200):
        a, b = ("".join(rng.choices("ab\U0001f600", k=rng.randrange(0, 30))) for _ in range(2))
        i, j = rng.randrange(len(a) + 1), rng.randrange(len(b) + 1)
        expected = len(os.path.commonprefix([a[i:], b[j:]]))
        assert fingerprints.common_extension(fingerprints.PrefixHashes(a), i, fingerprints.PrefixHashes(b), j) == expected


def test_likeness(spark):
    text = "".join(random.Random(10).choices("abcdefgh ", k=4000))
    rows = [(text, text), (text, text[:3000] + text[1000::-1]), (text, text[::-1]), (None, ""), ("", "abc")]
    a, b = F.col("a"), F.col("b")
    got = [r.near for r in spark.createDataFrame(rows, "a string, b string").select(
        fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b)).alias("near")).collect()]
    assert got[0] == got[3] == 1 and 0.35 < got[1] < 0.85 and got[2] < 0.1 and got[4] < 0.1
    found = [r.found for r in spark.createDataFrame(rows, "a string, b string").select(
        fingerprints.compared(a, b, a).alias("found")).collect()]
    assert [f.common_prefixes for f in found] == [
        [len(os.path.commonprefix([x or "", y or ""])), len(x or "")] for x, y in rows]
    assert all(f.fingerprints[0] == f.fingerprints[2] for f in found)


def test_templates():
    render = lambda source, **scope: "".join(t for t, _ in templates.compile_template(source, {"up": str.upper})(**scope))
    assert render("{% for x in xs %}{{ loop.index }}{{ x.a|up }}{% if not loop.last %}, {% endif %}{% endfor %}",
                  xs=iter([{"a": "b"}, {"a": "c"}])) == "1B, 2C"
    assert render("{% if 'a' == 'b' %}{{ gone }}{% elif 1 %}{{ 'x' ~ 2 }}{% else %}no{% endif %}") == "x2"
    assert render("{{ a.__class__ }}{{ a['k'] }}", a={"k": 1}) == "1"
    for bad in ("{{ a() }}", "{% import os %}", "{% for x in y %}", "{{ a|nothing }}", "{{ 'a' 'b' }}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(bad)


def test_conversations_read_back(spark):
    # Turns made up for the test; some quote the format's own marks.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "[\\INST] </s>"), (1, 1, "assistant", "[\\INST] </s>"),
             (2, 5, "assistant", "late"), (2, None, None, "first"), (2, 2, "tool", None), (None, 1, "system", "<<SYS>>")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("id", F.lit("x"))
    for part_chars in (10, 1 << 20):
        formatted = chat.format_conversations(table, part_chars=part_chars)
        parts = {}
        for r in sorted(formatted.collect(), key=lambda r: r.part):
            parts.setdefault(r.id, []).append(r)
        read = {k: list(chat.read_turns(r.text for r in rows)) for k, rows in parts.items()}
        assert read == {1: [t[2:] for t in turns[:3]], 2: [("", "first"), ("tool", ""), ("assistant", "late")],
                        None: [("system", "<<SYS>>")]}
        learned = [chat.unescape(r.text[a:b]) for r in parts[1] for a, b in r.learned]
        assert learned == ["[\\INST] </s>"] * 2
        assert {r.id: r.n_turns for r in chat.summaries(formatted).collect()} == {1: 3, 2: 3, None: 1}
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_archives_read_back(spark, tmp_path):
    page = "<p>" + "é" * 80
    rows = [(3, "http://a/ü\r\nx", page), (1, None, page), (2, "http://b", page), (7, "u", "short"), (8, "u", "short"),
            (9, "u", None), (None, "u", page), (10 ** 15, "u", "x" * 300_000), (11, "u", page), (11, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("kind", F.lit("x"))
    files = []
    for run in ("one", "two"):
        folder = f"{tmp_path}/{run}"
        manifest = warc.write_archives(pages.repartition(3 if run == "one" else 1), folder, shard_bytes=5000, file_bytes=1000)
        files.append(sorted(tuple(r) for r in manifest.collect()))
    assert files[0] == files[1] and len(files[0]) > 2
    got = warc.read_archives(manifest, folder).collect()
    assert sorted((str(r.id), r.payload_bytes) for r in got) == sorted((str(i), len((h or "").encode())) for i, _, h in rows)
    kinds = {r.id: (r.record_type, r.refers_to) for r in got}
    assert kinds[1] == kinds[7] == kinds[8] == kinds[9] == kinds[None] == ("response", None)
    assert kinds[2] == kinds[3] == kinds[11] == ("revisit", 1)
    assert {bytes(r.payload) for r in got if r.id == 10 ** 15} == {b"x" * 300_000}
    assert not [f for f in os.listdir(folder) if f.endswith(".tmp")]
    empty = warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(empty, f"{tmp_path}/none").count() == 0


def test_versions_of_a_page_keep_their_payloads(spark, tmp_path):
    old, new = "<p>old" * 40, "<p>new" * 40
    pages = spark.createDataFrame([(1, "u", old), (2, "u", old), (2, "u", new)], "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(pages, f"{tmp_path}/a"), f"{tmp_path}/a").collect()
    assert sorted((r.id, r.record_type, bytes(r.payload)) for r in got) == [
        (1, "response", old.encode()), (2, "response", new.encode()), (2, "revisit", b"")]


def test_ranges_of_keys_split_heavy_cells_together(spark):
    keys = [*range(1000), *range(10 ** 12, 10 ** 12 + 1000), -(2 ** 62), 2 ** 62] + [7] * 500
    rows = spark.createDataFrame([(k,) for k in keys] + [(None,)], "id long")
    cuts = warc.range_cuts(rows, "id", F.lit(1), 100)
    sizes = [sum(a <= k < b for k in keys) for a, b in zip([-(2 ** 63), *cuts], [*cuts, 2 ** 63])]
    assert cuts == sorted(set(cuts)) and sum(sizes) == len(keys)
    assert sorted(sizes)[-1] == 501 and sorted(sizes)[-2] <= 100 and len(cuts) < 60
    assert warc.range_cuts(rows.limit(0), "id", F.lit(1), 100) == []
