"""Text operators against plain single-machine versions, on made-up documents with odd rows."""

import os
import random

import numpy as np
import pytest

from dealscope.llm.byte_shards import byte_shards
from dealscope.llm.jaccard_join import near_duplicates
from dealscope.llm.passage_quality import fit, fit_quality, held_out, passages, quality_score
from dealscope.llm.repeated_passages import without_repeats
from dealscope.llm.retrieval_packing import packed_sequences
from dealscope.llm.suffix_matches import BenchmarkBlock, _match, benchmark_matches
from dealscope.llm.surrogates import find, surrogate, with_surrogates
from dealscope.llm.token_counts import WordTrie, piece_scores, token_counts
from tests.llm import brute

SCHEMA = "doc_id long, text string, bucket int, score double"  # the last two clash with internal names


def made_up_documents():
    draw = random.Random(3)
    word = lambda: draw.choice("abcdefgh") + draw.choice("xyz") + draw.choice("klm") + draw.choice(["", ".", "é", "Q"])
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(120), text(45)
    docs = [base, base.upper(), base + " tail", None, "", "  \n", "one two", "ONE  two", "x", passage, text(3000)]
    for _ in range(12):  # near copies with a few words changed each
        words = base.split(" ")
        for at in draw.sample(range(120), draw.randint(1, 5)):
            words[at] = word()
        docs.append(" ".join(words))
    docs += [f"{text(20)} {passage}\t{text(15)}" for _ in range(4)] + [f"{passage} {passage}"] + [text(60) for _ in range(20)]
    return list(enumerate(docs))


@pytest.fixture(scope="module")
def docs():
    return made_up_documents()


@pytest.fixture(scope="module")
def table(spark, docs):
    return spark.createDataFrame([(*x, 1, 0.5) for x in docs], SCHEMA).repartition(3)


def rows(df):
    return {x[0]: tuple(x[1:]) for x in df.collect()}


def test_near_duplicates_match_brute_force(table, docs):
    assert rows(near_duplicates(table)) == brute.jaccard(docs)


def test_near_duplicates_in_small_blocks(table, docs):
    assert rows(near_duplicates(table, block_documents=3)) == brute.jaccard(docs)


def test_repeated_passages_match_brute_force(table, docs):
    assert rows(without_repeats(table)) == brute.repeats(docs)


@pytest.mark.parametrize("block_bytes", [10, 8_000_000])
def test_benchmark_matches_brute_force(spark, table, docs, block_bytes):
    texts = dict(docs)
    items = [(1, " ".join(texts[10].split()[50:70])), (20, texts[9]), (3, "one two"), (4, None), (5, ""),
             (6, " ".join(texts[10].split()[55:80]))]
    found = benchmark_matches(table, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    got = rows(found.select("row.doc_id", "n_words", "n_hit", "item_ids"))
    assert got == brute.contamination(docs, items)
    longest = rows(found.select("row.doc_id", "longest", "longest_at"))
    assert longest[10] == (25, 55) and longest[3] == (0, None)


def test_shards_are_contiguous_and_balanced(table, docs):
    got = sorted(byte_shards(table, 4).collect())
    assert [x.doc_id for x in got] == [x[0] for x in docs]
    assert [x.size for x in got] == [len((x[1] or "").encode()) + 1 for x in docs]
    assert [x.shard for x in got] == sorted(x.shard for x in got)
    for shard in range(4):
        own = [x for x in got if x.shard == shard]
        assert [x.slot for x in own] == list(range(len(own)))
        assert abs(sum(x.size for x in own) - sum(x.size for x in got) / 4) <= max(x.size for x in got)


def test_an_empty_text_after_a_long_one_stays_in_the_last_shard(spark):
    table = spark.createDataFrame([(1, 17_000_000), (2, 0)], "doc_id long, n int").selectExpr("doc_id", "repeat('x', n) as text")
    assert [(x.doc_id, x.shard) for x in sorted(byte_shards(table, 8).collect())] == [(1, 0), (2, 7)]


def test_sequences_hold_every_token_once(table, docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    docs = [*docs, (len(docs), "one<|endoftext|> two <|endoftext|>")]  # a text that spells a reserved token
    table = table.union(table.sparkSession.createDataFrame([(*docs[-1], 1, 0.5)], SCHEMA))
    got = packed_sequences(table, f"{folder}/byte_bpe_50k.tiktoken", window=256, shard_documents=10).collect()
    for doc, text in docs:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((x for x in got if x.doc_id == doc), key=lambda x: x.start)
        assert [i for x in own for i in np.frombuffer(x.ids, "<u4").tolist()] == ids
        assert {x.doc_tokens for x in own} == {len(ids)}
    sequences = {}
    for x in sorted(got, key=lambda x: x.offset):
        assert x.offset == sequences.get(x.sequence_id, 0)
        sequences[x.sequence_id] = x.offset + x.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())


def topics_by_sequence(spark, partitions, **options):
    """The topics in each sequence of 36 made-up documents: twelve on each of three topics, in turns."""
    draw = random.Random(1)
    texts = [" ".join(draw.choice(("abcdefgh", "ijklmnop", "qrstuvwx")[n % 3]) for _ in range(15)) for n in range(36)]
    table = spark.createDataFrame(spark.sparkContext.parallelize([*enumerate(texts)], partitions), "doc_id long, text string")
    found = {}
    for x in packed_sequences(table, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", window=64, **options).collect():
        found.setdefault(x.sequence_id, set()).add(x.doc_id % 3)
    return list(found.values())


def test_tokens_of_many_documents_make_neighbours(spark):
    topics = topics_by_sequence(spark, 1)
    assert len(topics) == 9 and all(len(x) == 1 for x in topics)


def test_neighbours_are_found_wherever_they_are_stored(spark):
    # Every partition starts with documents on all three topics; shards hold twelve documents, so one topic each.
    topics = topics_by_sequence(spark, 6, shard_documents=12)
    assert sum(len(x) == 1 for x in topics) >= 8


def test_rare_tokens_are_told_by_all_documents(spark):
    # Made up: the seed shares one word with each of the next two; the first of these words is common elsewhere.
    seed, common, rare = "c " * 13 + "a b", "d " * 14 + "a", "e " * 14 + "b"
    in_one_task = lambda found: spark.createDataFrame(spark.sparkContext.parallelize(found, 1), "doc_id long, text string")
    here = in_one_task([(0, seed), (1, common), (2, rare), (3, "f " * 14 + "f")])
    there = in_one_task([(n, "g " * 14 + "a") for n in range(4, 24)])
    got = packed_sequences(here.union(there), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", window=32).collect()
    together = {x.sequence_id for x in got if x.doc_id == 0}
    assert {x.doc_id for x in got if x.sequence_id in together} == {0, 2}


def test_token_counts_match_plain_segmentation(table, docs):
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    scores = piece_scores(model)
    unknown = WordTrie(scores).unknown

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            width = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + width * unknown, -(best[end - 1][1] + width))]
            ways += [(best[s][0] + scores[word[s:end]], -(best[s][1] + 1)) for s in range(end) if word[s:end] in scores]
            best.append((max(ways)[0], -max(ways)[1]))
        return best[-1][1]

    expected = {doc: (len((text or "").split()), sum(plain("▁" + w) for w in (text or "").split())) for doc, text in docs}
    assert rows(token_counts(table, model)) == expected


def test_surrogates_keep_type_distinctness_and_references(spark):
    # Personal data made up for this test.
    text = ("Frau Anna Berg, anna.berg@mail.example.com, +1 (212) 555-0100, 10.1.2.3, 4111111111111111. Berg agreed; "
            "версия 2.5, 2024-01-15, 1234567. Mr. Tom Lee: ANNA.BERG@mail.example.com")
    assert [x[2].split()[0] for x in find(text)] == ["name", "name", "email", "phone", "ip", "card", "name", "name", "name", "email"]
    table = spark.createDataFrame([(1, text, 0), (2, text, 0), (3, None, 0), (4, "", 0), (5, "plain", 0)], "doc_id int, text string, clean int")
    got = rows(with_surrogates(table, "key").select("row.doc_id", "clean", "n_replaced"))
    assert got[1] == got[2] and got[3] == (None, 0) and got[4] == ("", 0) and got[5] == ("plain", 0)
    for value in ("Anna", "Berg", "anna.berg", "212", "10.1.2.3", "4111111111111111", "Tom", "Lee"):
        assert value not in got[1][0]
    for value in ("Frau ", "версия 2.5, 2024-01-15, 1234567. Mr. ", ".com, +1 ("):
        assert value in got[1][0]


def found_names(text):
    return [text[a:b] for a, b, kind, _ in find(text) if kind.startswith("name")]


def test_only_names_are_taken_for_names():
    # Sentences made up for this test.
    assert found_names("Mr Lee visited Paris. Paris is large.") == ["Lee"]
    assert found_names("Mrs Jones said The end. The dog ran. JONES left.") == ["Jones", "JONES"]
    assert found_names("John Smith lives here, and Smith's dog too. Here John F. Kennedy spoke.") == [
        "John", "Smith", "Smith", "John", "Kennedy"]
    assert found_names("Mr Brown and Mrs van der Berg wore brown shoes. Brown is a colour.") == ["Brown", "Berg"]
    assert found_names("Dr. Anna-Maria O'Neil met Анна Попова") == ["Anna-Maria", "O'Neil", "Анна", "Попова"]
    assert found_names("Thomas said so. Paul The same, and the rest. Of Of, Sir, Miss") == []


def test_a_name_has_one_surrogate_everywhere(spark):
    # Names made up for this test.
    texts = ["Frau Anna Berg", "Frau Anna", "Anna Berg", "Mr Berg", "Herr Peter Berg"]
    got = rows(with_surrogates(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string"), "key").select("row.doc_id", "clean"))
    _, anna, berg = got[0][0].split()
    assert [got[n][0] for n in (1, 2, 3)] == [f"Frau {anna}", f"{anna} {berg}", f"Mr {berg}"]
    assert anna.endswith("a") and got[4][0].split()[1].endswith("o") and got[4][0].endswith(berg)


def test_numbers_side_by_side_are_told_apart():
    # Numbers made up for this test.
    text = "2353820953013749 4550997810720808; +1 555 010 1234 10.1.2.3 7 and 10 20 30 40 50 60 70"
    assert [(text[a:b], kind) for a, b, kind, _ in find(text)] == [
        ("2353820953013749", "card"), ("4550997810720808", "card"), ("+1 555 010 1234", "phone 1"), ("10.1.2.3", "ip")]
    assert [text[a:b] for text in ("2024 4111 1111 1111 1111", "+4 9 1 5 1 2 3 4 5 6 7 8") for a, b, *_ in find(text)] == [
        "4111 1111 1111 1111", "+4 9 1 5 1 2 3 4 5 6 7 8"]


def test_numbers_in_brackets_are_found():
    # Numbers made up for this test.
    values = {"4111111111111111": "card", "10.1.2.3": "ip", "123-45-6789": "tax", "212-555-0100": "phone"}
    for value, kind in values.items():
        for text in (f"({value})", f"see ({value}) 5 times", f"7 ({value}), then", f"(as {value}) 5", f"{value}(5)"):
            assert [(text[a:b], k, v) for a, b, k, v in find(text)] == [(value, *find(value)[0][2:])] and find(value)[0][2] == kind
    assert [x[:3] for x in find("((212) 555-0100)")] == [(1, 15, "phone")]


def test_colliding_surrogates_are_drawn_again(spark):
    # 3,000 made-up addresses with few possible surrogates of their form.
    values = [f"{a}{b}@x{c}.org" for a in "abcdefghij" for b in "klmnopqrst" for c in range(30)]
    table = spark.createDataFrame([(n, v) for n, v in enumerate(values)], "doc_id int, text string")
    new = [x.clean for x in with_surrogates(table, "key").collect()]
    first = {surrogate(b"k", "email", v, 0) for v in values}
    assert len(first) < len(values) == len(set(new)) and not set(new) & set(values)


def test_quality_is_learned_from_labels(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8)))
    good = [" ".join(word() for _ in range(120)) + "." for _ in range(240)]
    bad = [" | ".join(word().upper() + "!!" for _ in range(80)) for _ in range(240)]
    texts = [x for pair in zip(good, bad) for x in pair]
    docs = spark.createDataFrame([*enumerate(texts), (9_000, None), (9_001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(len(texts))] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = rows(docs.select("doc_id", quality_score(fit_quality(docs, labels), docs["text"])))
    unseen = {x.doc_id for x in docs.where(held_out(docs["doc_id"])).collect()} & set(range(len(texts)))
    assert len(unseen) > 80 and np.mean([(got[n][0] >= 0.7) == (n % 2 == 0) for n in unseen]) > 0.97
    assert got[9_000] == got[9_001] and 0 <= got[9_000][0] <= 1
    assert fit_quality(docs, labels.where("quality = 1")) is None


def test_empty_tables(spark, table):
    none, items = table.limit(0), spark.createDataFrame([(1, "a b")], "item_id int, text string")
    folder = os.environ["TOKENIZER_DIR"]
    for df in (near_duplicates(none), without_repeats(none), benchmark_matches(none, items), byte_shards(none),
               packed_sequences(none, f"{folder}/byte_bpe_50k.tiktoken"), token_counts(none, f"{folder}/piece_bpe_32k.model"),
               with_surrogates(none, "key")):
        assert df.count() == 0
    assert benchmark_matches(table, items.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{n}" for n in range(50))
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (7, text)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(table).where("doc_id is not null").select("doc_id", "component_id").collect())) == [(1, 1), (1, 1), (7, 1)]
    assert {x.n_removed for x in without_repeats(table).collect()} == {50}
    assert byte_shards(table).count() == 4


def peak_megabytes(run):
    """What a call returns, and how much memory it took at most."""
    import tracemalloc

    tracemalloc.start()
    try:
        return run(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_a_very_long_text_is_scored_in_pieces():
    model = fit([b"good words here. " * 40, b"BAD | !! " * 80] * 8, np.array([1, 0] * 8, np.float32), rounds=3)
    text = b"".join(b"good words %d here. " % n if n % 7 else b"BAD | !! " for n in range(80_000))
    whole = model.forward(*passages([text], model.passage_bytes))["score"]
    got, memory = peak_megabytes(lambda: model.scores([b"good", text, b"", text[:900]]))
    assert np.allclose(got[1], whole, atol=1e-5) and len(got) == 4 and memory < 100
    assert np.allclose(got[[0, 2, 3]], model.scores([b"good", b"", text[:900]]))


def test_a_very_long_word_is_counted_in_bounded_memory():
    scores = {"ab": -1.0, "a": -2.0, "b": -2.5, "abab": -1.5, "\u2581": -3.0}
    small, large = WordTrie(scores, deepest=5), WordTrie(scores, deepest=10_000)
    for word in ("ab" * 700, "aab" * 500 + "x", "b", "ab" * 700):
        assert small[word] == large[word]
    count, memory = peak_megabytes(lambda: WordTrie(scores)["ab" * 100_000])
    assert count == 50_001 and memory < 10


def test_words_share_the_work_on_their_common_beginning():
    followed = []

    class Watched(WordTrie):
        def _follow(self, path, text):
            followed.append(text)
            super()._follow(path, text)

    scores = {"\u2581": -3.0, "\u2581st": -2.0, "sto": -2.5, "one": -2.0, "o": -4.0, "re": -1.0, "s": -3.0}
    trie = Watched(scores)
    trie.add({"stones", "store", "stone", "é"})
    assert followed == ["\u2581stone", "s", "re", "é"]
    trie.add({"store", "sto"})
    assert followed[4:] == ["\u2581sto"]
    assert dict(trie) == {word: WordTrie(scores)[word] for word in ("stone", "stones", "store", "sto", "é")}


def test_a_heading_of_very_many_items():
    heading = " ".join(f"w{n}" for n in range(13))
    block = BenchmarkBlock([(str(n), f"{heading} item{n}") for n in range(2_000)], 13)
    documents = [f"{heading} item{n}".encode().split() for n in range(1_000)]
    found, memory = peak_megabytes(lambda: _match(documents, block, 13))
    assert [(len(x[1]), x[2], x[3]) for x in found] == [(2_000, 14, 0)] * 1_000 and memory < 200
