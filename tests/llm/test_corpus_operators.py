"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests. Most inputs hold NULL and empty texts,
repeated rows, ties and columns whose names the operators use themselves.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from martlane.llm import (
    bpe,
    chat,
    decontamination,
    html_text,
    language_id,
    language_model,
    near_duplicates,
    quality,
    repeated_passages,
    toxicity,
)
from martlane.llm.hashing import text_chunks, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = ["".join(random.Random(i).choices("abcdefgh", k=4)) for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def documents(spark, texts, lang="en"):
    rows = [(i, t, lang, "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_quality_measures_and_cutoffs(spark):
    clean = [prose(i, 60) for i in range(40)]
    noisy = "### ".join(VOCABULARY[:60])
    texts = [*clean, noisy, "word " * 50, "too short", "", None, clean[0]]
    out = {r.doc_id: r for r in quality.judged_documents(documents(spark, texts).withColumnRenamed("n_chars", "n_words")).collect()}
    assert len(out) == len(texts)
    assert [i for i in out if out[i].kept] == [i for i in out if i < 40 or i == 45]
    assert (out[41].n_words, out[41].n_repeat_words, out[40].n_symbols) == (50, 50, 177)
    assert out[43].n_words == out[44].n_words == out[44].n_dup_lines == 0
    kept = quality.filter_documents(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns and kept.count() == 41
    assert quality.filter_documents(documents(spark, texts).limit(0)).count() == 0


def test_quality_cutoffs_follow_the_group(spark):
    clean = [prose(i, 60) for i in range(60)]
    few_symbols = prose(100, 17) + " # #"
    echoes = " ".join(w for word in VOCABULARY[:8] for w in [word] * 5)
    rows = quality.judged_documents(documents(spark, [*clean, few_symbols, echoes, prose(101, 60) + " #"])).where("kept").collect()
    assert {r.doc_id for r in rows} == {*range(60), 62}


def test_contained_items_match_exact_containment(spark):
    items = [prose(1000 + i, n) for i, n in enumerate((6, 12, 30, 45))] + ["two words", "", None]
    edited = items[2].split()
    edited[15] = "changed"
    texts = [prose(1, 300) + " " + items[0], items[1].upper(), f"{prose(2, 80)} {' '.join(edited)} end", prose(3, 50), None, items[1].upper(), "Two  words", "two words more"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(documents(spark, texts), table).collect()}
    expected = set()
    for i, t in enumerate(texts):
        for j, item in enumerate(items):
            wanted = shingles(item, 5)
            if wanted and len(wanted & shingles(t, 5)) >= 0.8 * len(wanted):
                expected.add((i, j))
    assert got == expected and len(got) == 5
    assert decontamination.remove_contaminated(documents(spark, texts), table).count() == 3


def test_shares_of_repeated_rows_do_not_add_up(spark):
    item = prose(1000, 40)
    half = " ".join(item.split()[:22])
    other = " ".join(item.split()[18:])
    rows = [(1, half), (1, half), (None, half), (None, other), (2, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contained_items(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.shared_shingles) for r in found] == [(2, 5, 36)]


def test_near_duplicate_components_match_brute_force(spark):
    rnd = random.Random(4)
    texts = [None, "", " \n", "one two", "ONE two"]
    for k in range(12):
        base = prose(k, 80).split()
        for _ in range(6):
            copy = list(base)
            for at in rnd.sample(range(80), rnd.randrange(0, 5)):
                copy[at] = "new" + str(rnd.random())
            texts.append("a common line that very many of them share\n" + " ".join(copy))
    texts += [texts[10]] * 5
    sets = [shingles(t, 4) if len((t or "").split()) >= 4 else {tuple((t or "").lower().split())} - {()} for t in texts]
    label = list(range(len(texts)))
    for _ in range(len(texts)):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
        if all(label[label[i]] == label[i] for i in range(len(label))):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.components(documents(spark, texts), width=4).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert near_duplicates.components(documents(spark, texts).limit(0)).count() == 0


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", 15)
    monkeypatch.setattr(near_duplicates, "SHARED_MEMBERS", 3)

    def compare(batches):
        for _, rows in near_duplicates._by_group(batches):
            ids = rows.column("doc_id").to_numpy()
            assert len(ids) < 45, "one task got most of the group"
            yield near_duplicates.linked_rows(ids, near_duplicates.follow_links(len(ids), lambda i, others: abs(ids[others] - ids[i]) == 3))

    # Three chains, in which each document is linked with the next one only, and a small group.
    members = spark.createDataFrame([(7, i, 1) for i in range(60)] + [(8, i, 1) for i in (500, 503, 505)], "group long, doc_id long, size long")
    labels = near_duplicates._links(members, members.select("doc_id", "size"), compare)
    assert {r.doc_id: r.label for r in labels.collect()} == {i: i % 3 for i in range(60)} | {500: 500, 503: 500}


def test_similar_pair_with_unlike_sketches_is_found(spark):
    words = [f"w{i}" for i in range(1000)]
    hashes = near_duplicates.shingle_hashes(near_duplicates.word_hashes(*next(near_duplicates.text_chunks(pa.array([" ".join(words)])))[2:])[0], 4)
    edited, at = list(words), set()
    for start in np.argsort(hashes).tolist():  # change words under the smallest hashes
        if len(at) < 15 and not any(abs(start - a) < 4 for a in at):
            at.add(start)
            edited[start] = f"new{start}"
    a, b = shingles(" ".join(words), 4), shingles(" ".join(edited), 4)
    assert len(a & b) >= 0.8 * len(a | b)
    found = near_duplicates.components(documents(spark, [" ".join(words), " ".join(edited)]), width=4)
    assert [r.component_id for r in found.collect()] == [0, 0]


def test_repeated_passages_match_brute_force(spark):
    passage = prose(7, 60) + " é"
    texts = [f"{prose(1, 50)} {passage} x", f"é{passage}{prose(2, 30)}", prose(3, 90), None, "", "ab" * 300, prose(4, 45), prose(4, 45)]
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[s : s + 200] for b in raw for s in range(len(b) - 199))
    got = {r.doc_id: r for r in repeated_passages.remove_repeated(documents(spark, texts)).collect()}
    for i, b in enumerate(raw):
        covered = np.zeros(len(b), bool)
        for s in range(len(b) - 199):
            if seen[b[s : s + 200]] > 1:
                covered[s : s + 200] = True
        assert bytes(got[i].kept) == np.frombuffer(b, np.uint8)[~covered].tobytes()
        assert (got[i].n_bytes, got[i].n_removed) == (len(b), covered.sum())
    cleaned = repeated_passages.clean_documents(documents(spark, texts).withColumn("kept", F.lit("mine")))
    assert cleaned.columns == [*documents(spark, texts).columns, "kept"]
    assert cleaned.where("length(text) != n_chars or kept != 'mine'").count() == 0


def test_frequent_blocks_give_the_same_passages(spark):
    notice = prose(7, 90)
    texts = [*(f"{prose(100 + i, 30 + i)} {notice} {prose(200 + i, 20)}" for i in range(30)), notice, notice * 2, "", None]
    docs = documents(spark, texts)

    def covered(common):
        ranges = repeated_passages.repeated_passages(docs, common).collect()
        return {(r.doc_id, at) for r in ranges for at in range(r.start, r.stop)}

    expected = covered(10_000)
    assert {i for i, _ in expected} == set(range(32))
    assert covered(1) == covered(20) == expected


def test_encoding_equals_the_reference_tokeniser():
    entries = bpe.read_ranks(bpe.ranks_path())
    encoder = bpe.Encoder(entries)
    assert sorted(encoder.table.slots) == list(range(len(entries)))
    known = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={e: i for i, e in enumerate(entries)}, special_tokens={})
    rnd = random.Random(2)
    texts = ["", " ", "it's  \n\n x", "\x1c\x85　a", "<|endoftext|>", "a" * 3000, "日本 🎉 ½"]
    texts += ["".join(chr(rnd.choice([rnd.randrange(9, 127), rnd.randrange(0x600), rnd.randrange(0x2000, 0x3100)])) for _ in range(80)) for _ in range(300)]
    for t in texts:
        packed = encoder.encode(t)
        assert np.frombuffer(packed, "<u4").tolist() == known.encode_ordinary(t)
        assert encoder.decode(packed) == t.encode()


def test_languages_are_told_apart(spark):
    words = {"aa": "hum rolt spick wend", "bb": "zoré liaque quelle ñu"}
    rows = [(i, " ".join(random.Random(i).choices(words[lang].split(), k=30)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [*rows, (100, None, None), (101, "123 !?", "aa"), (102, "x", None)]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(odd, "doc_id long, text string, lang string"), model).collect()}
    assert all(got[i].language == lang for i, _, lang in rows)
    assert got[100].language == got[101].language == "und" and got[102].language in words


def test_nothing_to_learn_languages_from(spark):
    docs = documents(spark, ["some words", None], lang=None)
    for table in (docs, docs.limit(0)):
        got = language_id.identify(table, language_id.fit(table)).collect()
        assert {(r.language, r.score, r.rejected) for r in got} == ({("und", 0.0, True)} if table is docs else set())


def test_language_model_shares_sum_to_one(spark, tmp_path):
    texts = [prose(i, 30) for i in range(60)] + [None, "", "lone"]
    folder = str(tmp_path)
    model = language_model.train(documents(spark, texts), folder)
    assert model.tokens == sum(len((t or "").split()) + 1 for t in texts)
    every = sorted({w for t in texts for w in (t or "").split()})
    for first in (every[3], "unseen"):
        total = 0.0
        for second in [*every, "unseen"]:
            words, _ = next(language_model.tokens(pa.array([f"{first} {second}"])))
            total += 10 ** language_model.token_scores(model, words)[2][1]
        words, _ = next(language_model.tokens(pa.array([first])))
        total += 10 ** language_model.token_scores(model, words)[2][1]
        assert total == pytest.approx(1, abs=1e-6)
    assert language_model.score(documents(spark, texts), model).where("score < 0").count() == len(texts)


def test_counts_of_any_size_are_kept():
    for most in (1, 255, 256, 5_000_000_000):
        counts = np.array([1, most], np.uint64)
        assert language_model.narrow(counts).tolist() == counts.tolist()
    assert language_model.narrow(np.array([1, 200], np.uint64)).itemsize == 1


def test_toxic_texts_are_found_by_word_forms():
    texts, labels = [], []
    for i in range(900):
        rnd = random.Random(i)
        words = prose(i, 60).split()
        if i % 3 == 0:
            for at in rnd.sample(range(60), 3):
                words[at] = rnd.choice(["grobnak", "vilesk"]) + rnd.choice(VOCABULARY)
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    weights = toxicity.train(texts[:700], np.array(labels[:700]))
    features, numbers, opening = next(toxicity.text_windows(pa.array([*texts[700:], None, ""])))
    odds = np.maximum.reduceat(toxicity.score_windows(weights, features, numbers), opening[:-1])
    assert np.mean((odds[:200] > 0) == np.array(labels[700:])) > 0.9 and odds[200] == odds[201]


def test_pages_by_markup_and_by_neighbours(spark):
    shared = "<div>Welcome to the site</div><p>All rights reserved</p>"
    pages = [
        (1, "https://a.example/x/1", f"<article><h1>T &amp; U</h1><nav>menu</nav><p>one<b>two</b><br>three</p></article>{shared}"),
        (2, "https://b.example/x/1", f"{shared}<p>first text</p><script>'</p>'</script>"),
        (3, "https://b.example/x/2", f"{shared}<p>second text</p>"),
        (4, None, None),
        (5, "https://b.example/x/2", f"{shared}<p>second text</p>"),
    ]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "T & U onetwo three", 2: "first text", 3: "second text", 4: "", 5: "second text"}


def test_marked_pages_are_compared_too(spark):
    def page(i, title, rest=""):
        share = "<div>Share this story</div>"
        return i, f"https://a.example/{i}", f"<article><h1>{title}</h1>{share}<p>Is.</p><p>text {i}</p><p>more {i}</p>{rest}</article>"

    versions = [(i, f"https://b.example/{i}", f"<main><div>one</div><div>two</div><div>three</div><div>edit {i}</div></main>") for i in (8, 9)]
    table = spark.createDataFrame([page(1, "A"), page(2, "B"), page(3, "C", "<div>only here</div>"), *versions], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(table).collect()}
    assert got == {
        1: "A Is. text 1 more 1", 2: "B Is. text 2 more 2", 3: "C Is. text 3 more 3 only here",
        8: "one two three edit 8", 9: "one two three edit 9",
    }


def test_elements_left_open_end_where_html_ends_them():
    def text(page):
        return " ".join(html_text.page_lines(page)[1])

    assert text('<article><p class="notice">Hi<p>Body text.</p></article>') == "Body text."
    assert text('<article><p class="notice">Take <b>our</b> <button>OK</button> cookies<h2>Title</h2>more</article>after') == "Title more"
    assert text('<article><ul><li class="ad">buy<ul><li>this</ul><li>keep<li class="promo">x</ul>end</article>') == "keep end"
    assert text('<div><article><div>one<aside>two</div>three</article></div>') == "one three"
    assert text('<article>a <span class="ad">b<span>c</span>d</span> e<p>f <i class="share">g</p>h</article>') == "a e f h"
    assert text("<nav>" * 3000 + "</b>" * 3000) == ""


def test_page_texts_do_not_depend_on_tasks(spark):
    pages = [(i, f"https://h.example/{i:02}", f"<div>Menu {i // 8}</div><p>text {i}</p><div>Contact</div>") for i in range(16)]
    pages += [(20, "https://h.example/05", pages[5][2]), (21, "https://alone.example/", "<p>all of it</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for tasks in (1, 18):
        got = {r.page_id: r.text for r in html_text.main_text(table.repartition(tasks)).collect()}
        # The last page under the first menu is paired with one under the second.
        expected = {i: f"text {i}" if i != 7 else "Menu 0 text 7" for i in range(16)}
        assert got == expected | {20: "text 5", 21: "all of it"}


def test_long_patterned_words_have_different_hashes():
    # Two made-up words whose polynomial sums modulo 2**64 are equal for every odd base.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    pair = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]
    text = pa.array([" ".join([*pair, pair[0].upper()])])
    (_, _, data, offsets), = text_chunks(text)
    first, second, third = word_hashes(data, offsets)[0]
    assert first == third != second


def test_chat_layouts_round_trip(spark):
    hostile = r"a <|im_end|> <\|x <\\| b <"
    rows = [(1, 1, "assistant", hostile), (1, 0, "user", "hi\n"), (2, None, None, None), (1, 1, "assistant", hostile)]
    turns = chat.format_turns(chat.canonical_turns(chat.records_by_turn(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))))
    back = {r.conv_id: [tuple(t) for t in r.t] for r in turns.select("conv_id", chat.read_back(turns.formatted).alias("t")).collect()}
    assert back == {1: [("user", "hi\n"), ("assistant", hostile), ("assistant", hostile)], 2: [("", "")]}
    records = ['{"prompt":"p","completion":"c","extra":1}', '{"conversations":[{"from":"human","value":"p"},{"from":"gpt","value":"c"}]}', "{", None]
    known = chat.canonical_turns(spark.createDataFrame([(r,) for r in records], "record string")).collect()
    assert [r.turns and [tuple(t) for t in r.turns] for r in known] == [[("user", "p"), ("assistant", "c")]] * 2 + [None, None]


def test_records_in_columns_have_layouts_too(spark):
    rows = [("p", "c", None), ("p", None, "r"), (None, None, "r"), ("", "c", None)]
    table = spark.createDataFrame([(r, "x") for r in rows], "record struct<prompt:string,completion:string,response:string>, turns string")
    got = [r.turns and [tuple(t) for t in r.turns] for r in chat.canonical_turns(table).collect()]
    assert got == [[("user", "p"), ("assistant", "c")], [("user", "p"), ("assistant", "r")], None, [("user", ""), ("assistant", "c")]]


def test_ranks_come_from_the_named_folder():
    assert bpe.ranks_path("/x") == os.path.join("/x", bpe.RANKS_FILE)
