"""Classifiers by held-out accuracy, tokens against public tokenizers, pseudonyms by their promises."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import queries
from tarmac.llm.bpe import LATIN, LATIN_WORD, WORD, Encoder, decode_ids, encode_texts
from tarmac.llm.pseudonyms import check_digit, permute, pseudonym, pseudonymise
from tarmac.llm.quality import quality_score, train_quality
from tarmac.llm.token_counts import count_tokens, token_counts
from tarmac.llm.token_files import expand, expansion_lengths, re_pair, read_span, read_token_files, write_token_files
from tarmac.llm.url_filter import filter_urls
from tests.llm.test_copies_and_passages import ODD_TEXTS

TEXTS = [*ODD_TEXTS, "x<|endoftext|>\n\ny  <|endoftext|>  z", "don't I'LL we'll \x1c!\x1c a\xa0\xa0b 中文字 ①②½ é́ 🎉🎉　　x", "\t\n word\r\n\r\n", "'s 's'''s"]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary()


@pytest.fixture(scope="module")
def public():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def rows(spark, texts=TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))


def test_ids_and_texts_are_those_of_the_public_tokenizer(spark, vocabulary, public):
    got = {r.doc_id: (r.ids, r.text) for r in decode_ids(encode_texts(rows(spark), vocabulary), vocabulary).collect()}
    for i, text in enumerate(TEXTS):
        ids = public.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, public.decode(ids, skip_special_tokens=False))
    assert queries.vocabulary().tokens[0] == b"!"
    broken = spark.createDataFrame([(1, [15474]), (2, None)], "doc_id long, ids array<int>")
    assert [r.text for r in decode_ids(broken, vocabulary).collect()] == [public.decode([15474], skip_special_tokens=False), ""]


def test_both_split_patterns_agree_on_latin_characters():
    latin = [chr(c) for c in range(0x250) if LATIN.fullmatch(chr(c))]
    pick = random.Random(6)
    for _ in range(3000):
        text = "".join(pick.choice(pick.choice([latin, " \n's_1a"])) for _ in range(30))
        assert LATIN_WORD.findall(text) == WORD.findall(text)


def test_token_files_round_trip(spark, tmp_path, vocabulary, public):
    texts = [*TEXTS, "the same words again " * 500, " " * 2_000_000]
    write_token_files(rows(spark, texts), vocabulary, f"file://{tmp_path}/ids")
    start = 0
    got = read_token_files(spark, f"file://{tmp_path}/ids").orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == list(range(len(texts)))
    for r, text in zip(got, texts):
        ids = np.array([*(public.encode(text or "", add_special_tokens=False).ids if len(text or "") < 10**6 else own_ids(vocabulary, text)), 0], "<u4")
        assert (r.start, zlib.crc32(r.ids)) == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)


def own_ids(vocabulary, text):
    return np.frombuffer(Encoder(vocabulary).encode(text), np.int32)


@pytest.mark.parametrize("ids", [[], [1], [1, 1, 1, 1, 1], [1, 2] * 50 + [1, 1, 2, 2] * 30, list(np.random.default_rng(1).integers(0, 9, 5000))])
def test_pair_grammar_expands_to_what_it_replaced(ids):
    ids = np.array(ids, np.int64)
    grammar, symbols = re_pair(ids, 10, least=4)
    assert (expand(symbols, grammar, 10) == ids).all() and len(symbols) <= len(ids)
    lengths = expansion_lengths(grammar, 10)
    for begin, end in ((0, len(ids)), (len(ids) // 3, len(ids) // 2)):
        assert (read_span(symbols, grammar, lengths, 10, begin, end) == ids[begin:end]).all()


@pytest.mark.parametrize("text", [np.arange(1000), np.zeros(1000, int)])
def test_pair_grammar_leaves_no_frequent_pair(text):
    """Two hundred copies of one text, and one symbol over and over."""
    ids = np.tile(text, 200)
    grammar, symbols = re_pair(ids, 1000)
    pairs, counts = np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)
    assert counts.max() < 64 and (expand(symbols, grammar, 1000) == ids).all()


def test_token_counts_match_a_public_unigram_tokenizer(spark):
    pieces = {"▁": -3.0, "▁the": -2.0, "a": -3.1, "b": -3.3, "ab": -4.2, "aba": -6.05, "the": -4.7, "t": -5.2, "h": -5.9, "e": -5.03, "▁ab": -6.7, "中": -6.0}
    model = tokenizers.Tokenizer(tokenizers.models.Unigram([("?", -60.0), *pieces.items()], 0, False))
    pick = random.Random(4)
    words = {"▁" + "".join(pick.choice(["a", "b", "the", "中", "e"]) for _ in range(pick.randrange(1, 12))) for _ in range(300)}
    assert dict(count_tokens(words, pieces)) == {w: len(model.encode(w).ids) for w in words}
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts(spark.createDataFrame([(1, "the ab\nthe"), (2, None), (3, "")], "doc_id long, text string"), pieces).collect()}
    assert got == {1: (3, 1 + 1 + 1), 2: (0, 0), 3: (0, 0)}


def test_quality_on_held_out_documents(spark, sf):
    scores = queries.document_quality(spark, sf).join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id").where("held_out")
    right = scores.select(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.93


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "a b c"), (2, "x" * 100_000)], "doc_id long, text string")
    model = train_quality(docs, spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(quality_score(model)).collect()] == [0.5] * 4
    assert docs.limit(0).select(quality_score(model)).count() == 0


def test_url_rules_and_parts(spark):
    urls = {
        "https://WWW.Example.COM/de/a?b=1#c": ("www.example.com", "/de/a", "example.com/de/", "block"), "http://example.net/en/x": ("example.net", "/en/x", "example.net/en/", "allow"),
        "http://a.example.net/fr/": ("a.example.net", "/fr/", "net/", "block"), "http://x.org/fr/1": ("x.org", "/fr/1", "org/fr/", "allow"), "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "https://x.net": ("x.net", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None), "http://a.b?u=http://c.net/": ("a.b", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    got = {r.page_id: tuple(r)[1:] for r in filter_urls(pages, queries.URL_RULES).collect()}
    for i, wanted in enumerate(urls.values()):
        assert got[i][:3] == wanted[:3] and got[i][3] in ([wanted[3]] if wanted[3] else ["allow", "block"])
    assert {r.verdict for r in filter_urls(pages, {}).collect()} == {"allow"}
    assert filter_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_url_trees_on_hosts_held_out(spark):
    """Made-up hosts: those with many digits lead to poor pages, under every top-level domain."""
    pick = random.Random(5)
    name = lambda bad: "".join(pick.choice("0123456789" if bad else "abcdefgh") for _ in range(12))
    pages = [(i, f"http://{name(i % 2)}.example.{'com' if i % 3 else 'org'}/{name(i % 2)}", i % 2) for i in range(600)]
    pages += [(600, pages[1][1], 1), (601, "http://" + "1" * 50_000 + ".com/", 1), (602, None, 1)]
    table = spark.createDataFrame(pages, "page_id long, url string, blocked int")
    examples = table.where("page_id < 400").unionByName(table.where("page_id in (1, 602)"))
    got = filter_urls(table, {"org/": "allow"}, examples).where("page_id >= 400 and rule is null").collect()
    assert sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in got) > 0.95 * len(got)
    for only in (0, 1):
        alike = filter_urls(table, {}, examples.where(F.col("blocked") == only))
        assert {r.verdict for r in alike.collect()} == {"block" if only else "allow"}


def test_page_urls_get_both_verdicts_under_one_domain(spark, data_dir):
    found = queries.page_url_verdicts(spark, f"{data_dir}/sf0.1").where("rule is null and host like '%.com'")
    assert {r.verdict for r in found.select("verdict").distinct().collect()} == {"allow", "block"}


def test_mail_names_keep_links_and_never_meet(spark):
    """The names are made up for this test."""
    names = ["Anna.Lee", "anna.lee", "jos\u00e9", "jos\u0103", "jose", "\u0438\u0432\u0430\u043d", "\u00c9va1"]
    new = [pseudonym("email", name, b"k" * 32) for name in names]
    assert new[0] == new[1] and len(set(new[1:])) == len(new) - 1
    assert all(a.lower() != b and len(a) == len(b) for a, b in zip(names, new))
    short = [pseudonym("email", a + b, b"k" * 32) for a in "\u00e9\u00e8a" for b in "\u0438\u0439z"]
    assert len(set(short)) == 9


def test_without_a_key_pseudonyms_differ_between_runs(spark, sf, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    runs = [{r.doc_id: r.text for r in queries.document_pseudonyms(spark, sf).where("size(replaced) > 0").collect()} for _ in range(2)]
    assert runs[0].keys() == runs[1].keys() and runs[0] != runs[1]


def test_permutation_is_one_to_one():
    for size in (1, 2, 37, 1000):
        assert sorted(permute(i, size, b"key", "any") for i in range(size)) == list(range(size))


def test_pseudonyms_keep_form_and_links(spark):
    """The numbers, names and addresses below are made up for this test."""
    texts = ["card 4337166598464399, again 4337-1665-9846-4399.", "not a card 4337166598464398", "call +1 (988) 555-2485 on 2024-02-29 or 31.12.1999, not 2023-02-29", "mail dik.41@mail7.example.com from 39.197.112.39 not 399.1.1.1", None, "", "078-05-1120 000-12-3456"]
    got = [r for r in pseudonymise(rows(spark, texts), "k").orderBy("doc_id").collect()]
    first, second = [x.strip(",.") for x in got[0].text.split() if x[0] == "4"]
    assert first == second.replace("-", "") != "4337166598464399" and int(first[-1]) == check_digit(first[:-1])
    assert got[1].text == texts[1] and got[4].text is None and got[5].text == ""
    assert [r.replaced for r in got[:4]] == [{"card": 2}, {}, {"phone": 1, "date": 2}, {"email": 1, "ip": 1}]
    assert got[3].text.endswith("not 399.1.1.1") and "@mail7.example.com" in got[3].text and got[6].text.endswith(" 000-12-3456")
    assert len({pseudonym("date", f"2024-01-{d:02}", b"k") for d in range(1, 32)}) == 31


def test_values_next_to_other_numbers_are_replaced(spark):
    """The numbers and addresses below are made up for this test."""
    phone, card, ip = "+1 (826) 555-4081", "4337 1665 9846 4399", "190.137.223.12"
    texts = [phone, card, ip, f"{phone} {ip}", f"{card} 12", f"{phone} 12", f"7 {card} 123", f"+49 30 901820 {ip}", f"12 34 56 {card}", f"{phone} {card}"]
    got = [r for r in pseudonymise(rows(spark, texts), "k").orderBy("doc_id").collect()]
    new_phone, new_card, new_ip = (r.text for r in got[:3])
    assert new_phone != phone and new_card != card and new_ip != ip
    assert [r.text for r in got[3:7]] == [f"{new_phone} {new_ip}", f"{new_card} 12", f"{new_phone} 12", f"7 {new_card} 123"]
    assert got[7].text.endswith(f" {new_ip}") and "901820" not in got[7].text
    assert [r.text for r in got[8:]] == [f"12 34 56 {new_card}", f"{new_phone} {new_card}"]
    assert got[3].replaced == {"phone": 1, "ip": 1}


def test_pipeline_keeps_one_clean_document_of_each_kind(spark, sf):
    got = {r.doc_id: r.text for r in corpus_pipeline.run(spark, sf).collect()}
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    assert 0 < len(got) < len(docs) and len(set(got.values())) == len(got)
    assert all(docs[i] == text for i, text in got.items())


def test_rejected_texts_go_and_others_under_their_id_stay(spark):
    docs = spark.createDataFrame([(1, "same"), (2, "same"), (1, "other"), (3, None), (None, "")], "doc_id long, text string").withColumn("text_sha256", F.lit("clash"))
    got = corpus_pipeline.distinct_documents(spark, docs, "")
    assert got.columns == docs.columns
    assert {(r.doc_id, r.text) for r in got.collect()} == {(2, "same"), (1, "other"), (3, None), (None, "")}
    benchmark = spark.createDataFrame([("a", "same thing")], "item_id string, text string")
    judged = docs.withColumn("text", F.replace("text", F.lit("same"), F.lit("same thing")))
    left = corpus_pipeline.without(judged, corpus_pipeline.contamination(judged, benchmark).where("contaminated"))
    assert {(r.doc_id, r.text) for r in left.collect()} == {(1, "other"), (3, None), (None, "")}
