"""The ready-made runs over a folder of tables, and the whole pipeline, against plain versions."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from dealscope.llm import queries
from tests.llm import brute
from tests.llm.test_documents import made_up_documents

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def save(spark, folder, **tables):
    """Write each (rows, schema) as a table of the folder."""
    for name, (found, schema) in tables.items():
        spark.createDataFrame(found, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def documents(texts):
    return [(n, text, "en", None, None if text is None else len(text)) for n, text in texts], DOCUMENTS


@pytest.fixture(scope="module")
def docs():
    return made_up_documents()


@pytest.fixture(scope="module")
def items(docs):
    long = docs[10][1].split()
    return [("b2", " ".join(long[50:300])), ("b10", docs[9][1]), ("b1", " ".join(long[55:90])), (None, "x"), ("b3", None)]


@pytest.fixture(scope="module")
def folder(spark, docs, items, tmp_path_factory):
    return save(spark, tmp_path_factory.mktemp("tables"), documents=documents(docs), benchmark=(items, "item_id string, text string"),
                labels=([(n, n % 2, 0) for n, _ in docs] + [(None, None, None)], "doc_id long, quality int, toxic int"))


def rows(df, *columns):
    return {x[0]: tuple(x[1:]) for x in df.select(*columns).collect()}


def test_near_duplicates_and_repeats(spark, folder, docs):
    got = rows(queries.near_duplicate_documents(spark, folder), "doc_id", "n_shingles", "component_id")
    assert got == {n: x[:2] for n, x in brute.jaccard(docs).items()}
    got = rows(queries.documents_without_repeats(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256")
    assert got == {n: (all_, gone, hashlib.sha256(kept.encode()).hexdigest()) for n, (all_, gone, kept) in brute.repeats(docs).items()}


def test_contamination(spark, folder, docs, items):
    got = rows(queries.benchmark_contamination(spark, folder),
               "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    expected = brute.contamination(docs, [x for x in items if x[0]])
    assert got == {n: (all_, hit, len(own), hashlib.sha256(",".join(own).encode()).hexdigest(), hit > 0 and 20 * hit >= all_)
                   for n, (all_, hit, own) in expected.items()}
    assert {x[4] for x in got.values()} == {True, False}


def test_quality_marks(spark, folder, docs):
    got = queries.document_quality(spark, folder).collect()
    assert sorted(x.doc_id for x in got) == [n for n, _ in docs]
    for x in got:
        assert x.held_out == (zlib.crc32(str(x.doc_id).encode()) % 4 == 2)
        assert 0 <= x.score <= 1 and x.predicted == int(x.score >= 0.7)


def test_sequences_and_shards(spark, folder, docs):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = {n: [*model.encode(text or "", add_special_tokens=False).ids, 1] for n, text in docs}
    pieces = queries.training_sequences(spark, folder).collect()
    for x in pieces:
        assert x.ids_crc32 == zlib.crc32(np.array(ids[x.doc_id][x.start:x.start + x.length], "<u4").tobytes())
        assert x.doc_tokens == len(ids[x.doc_id])
    assert sum(x.length for x in pieces) == sum(map(len, ids.values()))
    shards = rows(queries.document_shards(spark, folder), "doc_id", "size", "text_crc32", "law", "grown_shard")
    assert shards == {n: (len(raw) + 1, zlib.crc32(raw), "bytes", None) for n, raw in ((n, (t or "").encode()) for n, t in docs)}


def test_rules_on_crawled_pages(spark, sf0001):
    def judged(url):
        rest = (url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:end].lower(), rest[end:].partition("#")[0].partition("?")[0]
        fits = [(len(rule), rule, verdict) for verdict, rule in queries.URL_RULES
                if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")

    pages = spark.read.parquet(f"{sf0001}/pages.parquet").collect()
    got = rows(queries.url_verdicts(spark, sf0001), "page_id", "host", "path", "rule", "verdict")
    assert got == {x.page_id: judged(x.url) for x in pages}


def pipeline_rows():
    """Made-up documents: 150 good ones, 150 of junk, and three that a stage must find."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8)))
    good = [" ".join(word() for _ in range(150)) + "." for _ in range(150)]
    junk = [" | ".join(word().upper() + "!!" for _ in range(90)) for _ in range(150)]
    leaked = " ".join(good[1].split()[40:100])  # the second document gives a benchmark item away
    found = [*good, *junk, good[0] + " tail", good[2][:-1] + " anna.berg@mail.example.com today.", None]
    return [*enumerate(found)], leaked


def test_the_pipeline_keeps_good_documents_whole(spark, tmp_path):
    from tokenizers import Tokenizer

    docs, leaked = pipeline_rows()
    folder = save(spark, tmp_path, documents=documents(docs), benchmark=([("b", leaked)], "item_id string, text string"),
                  labels=([(n, int(n < 150), 0) for n in range(300)], "doc_id long, quality int, toxic int"))
    model = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = {}
    for x in sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda x: x.start):
        texts.setdefault(x.doc_id, []).extend(np.frombuffer(x.ids, "<u4").tolist())
    got = {n: model.decode(ids[:-1], skip_special_tokens=False) for n, ids in texts.items()}
    # Copies of the first and third document go, as does the one with the benchmark item; all others stay unchanged.
    assert {n: got[n] for n in got if n < 300} == {n: text for n, text in docs[:150] if n != 1}
    assert set(got) <= {*range(150), 302}


def test_each_stage_on_its_own(spark, tmp_path):
    good, distinct, clean, private = (stage for _, stage in corpus_pipeline.STAGES[:4])
    mail = "write to anna.berg@mail.example.com"  # made up for this test
    item = " ".join(f"w{n}" for n in range(20))
    folder = save(spark, tmp_path, benchmark=([("b", item)], "item_id string, text string"),
                  labels=([(1, 1, 0)], "doc_id long, quality int, toxic int"))
    docs = spark.createDataFrame(*documents([(1, mail), (1, mail), (2, mail.upper()), (3, item), (4, None), (5, ""), (None, mail)]))
    ids = lambda df: sorted((x.doc_id for x in df.collect()), key=str)
    assert ids(good(spark, docs, folder)) == [1, 1, 2, 3, 4, 5, None]  # labels of one kind teach nothing
    assert ids(distinct(spark, docs, folder)) == [1, 3, 4, 5, None]
    assert ids(clean(spark, docs, folder)) == [1, 1, 2, 4, 5, None]
    got = private(spark, docs, folder).collect()
    assert len({x.text for x in got if x.doc_id in (1, None)}) == 1 and not any("anna" in (x.text or "").lower() for x in got)
    assert all(x.n_chars == (None if x.text is None else len(x.text)) for x in got)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        if stage is not corpus_pipeline.training_sequences:
            assert stage(spark, docs, folder).columns == docs.columns
