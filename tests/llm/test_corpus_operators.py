"""Corpus operators on small tables built here, compared with plain Python or read back exactly."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_boilerplate, keep_one_of_near_copies
from journey_credit.llm import quality_classifier
from journey_credit.llm.bpe import BytePairEncoder, encode_documents, read_tokenizer, with_decoded_text
from journey_credit.llm.chat import branches, conversation_digests, escaped, format_conversations, loss_texts, unescaped
from journey_credit.llm.components import connected_components
from journey_credit.llm.exact_dedup import exact_duplicates
from journey_credit.llm.line_dedup import drop_recurring_lines
from journey_credit.llm.mixing import mixed_documents, mixing_plan, times_taken
from journey_credit.llm.near_dedup import near_duplicates
from journey_credit.llm.pseudonyms import check_digit, permuted, pseudonymized
from journey_credit.llm.quality_classifier import classify_quality
from journey_credit.llm.queries import pseudonymized_documents
from journey_credit.llm.repetition import longest_repeats, repetition_rules
from journey_credit.llm.sharding import assign_shards, write_shards
from journey_credit.llm.words import word_rule

SCHEMA = "doc_id long, text string, source string, kept string, n string"


def table(spark, texts, sources=None):
    """Documents with two columns whose names the operators use themselves."""
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    return spark.createDataFrame([(i, t, s, "x", "y") for i, (t, s) in enumerate(zip(texts, sources, strict=True))], SCHEMA)


def prose(seed, n):
    """Made-up words, few of them common."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"w{rng.randrange(9999)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, [None, "", " \n\t ", "one", prose(1, 30000), prose(2, 80), prose(2, 80)])


def test_operators_accept_odd_and_empty_tables(spark, odd):
    for docs in (odd, odd.limit(0), odd.unionByName(odd)):
        n = docs.count()
        for result in (
            exact_duplicates(docs), near_duplicates(docs), repetition_rules(docs), classify_quality(docs),
            assign_shards(docs, 1000), drop_recurring_lines(docs),
        ):
            assert result.count() == n


def test_exact_duplicates_keep_the_longest_then_the_first(spark):
    docs = table(spark, ["a b", "ab", "a  b", "ab c", "a  b", None, " "])
    for digests in (False, True):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, digests=digests).collect()}
        assert got == {0: (2, 4, False), 1: (2, 4, False), 2: (2, 4, True), 3: (3, 1, True), 4: (2, 4, False),
                       5: (6, 2, False), 6: (6, 2, True)}


def test_copies_without_an_id_are_no_copies_of_others(spark):
    rows = [(None, "a  b"), (1, "a b"), (2, "a b"), (None, "a  b")]
    for digests in (False, True):
        got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), digests=digests).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == {
            (None, None, 1, True): 2, (1, 1, 2, True): 1, (2, 1, 2, False): 1}


def test_recurring_lines_stay_in_one_document(spark):
    notice = "Released on day {} under the usual terms of this house"
    docs = table(spark, [f"{prose(i, 20)}\n{notice.format(i)}\n{prose(i + 50, 20)}" for i in range(9)] + [None, ""])
    got = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert notice.format(0) in got[0].text and got[0].n_dropped_lines == 0
    for i in range(1, 9):
        assert got[i].text == f"{prose(i, 20)}\n{prose(i + 50, 20)}"
    assert got[9].text is None and got[10].text == ""


def test_passages_recur_in_two_documents_already(spark):
    passage, short = prose(70, 60), prose(71, 20)
    changed = passage.rsplit(" ", 1)[0] + " otherwise"
    docs = table(spark, [f"{prose(i, 30)}\n{p}\n{short}" for i, p in enumerate([passage, changed])] + [prose(9, 60)])
    got = [r.text for r in drop_recurring_lines(docs).orderBy("doc_id").collect()]
    assert got == [f"{prose(0, 30)}\n{passage}\n{short}", f"{prose(1, 30)}\n{short}", prose(9, 60)]
    assert drop_recurring_lines(docs, passage_docs=4).where("n_dropped_lines > 0").isEmpty()


def test_passages_recur_across_line_breaks(spark):
    parts = [prose(80, 2), prose(81, 30), "", prose(82, 25), prose(83, 4)]
    own = [prose(i, 30) for i in range(8)]
    texts = ["\n".join([own[i], *parts, own[i + 3]]) for i in range(2)]
    apart = "\n".join([parts[1], own[6], parts[3]])
    docs = table(spark, [*texts, apart])
    got = drop_recurring_lines(docs.unionAll(docs.where("doc_id = 1"))).orderBy("doc_id").collect()
    rest = f"{own[1]}\n{own[4]}"
    assert [r.text for r in got] == [texts[0], rest, rest, apart]


def test_long_lines_without_spaces_recur(spark):
    notice, link = "版权所有,未经许可不得转载,日期:2024年5月{}日", "https://house.example/terms/item/{}"
    docs = table(spark, [f"{prose(i, 20)}\n{notice.format(i)}\n{link.format(7)}\n{link.format(i)}\nOh yes." for i in range(6)])
    got = [r.text for r in drop_recurring_lines(docs).orderBy("doc_id").collect()]
    assert got[0].count("\n") == 4
    assert got[1:] == [f"{prose(i, 20)}\n{link.format(i)}\nOh yes." for i in range(1, 6)]


def test_pipeline_drops_passages_that_two_documents_share(spark):
    passage = prose(70, 60)
    docs = table(spark, [f"{prose(i, 90)}\n{passage}" for i in range(2)] + [passage]).withColumn("n_chars", F.length("text"))
    got = drop_boilerplate(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in got] == [f"{prose(0, 90)}\n{passage}", prose(1, 90)]
    assert [r.n_chars for r in got] == [len(r.text) for r in got]


def test_pipeline_keeps_documents_without_an_id(spark):
    rows = [(None, prose(1, 60)), (1, prose(2, 60)), (2, prose(2, 60)), (None, prose(3, 60))]
    got = keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text for r in got) == sorted(prose(i, 60) for i in (1, 2, 3))


def test_longest_repeats_match_brute_force():
    rng = random.Random(5)
    for _ in range(100):
        docs = [[rng.randrange(3) for _ in range(rng.randrange(20))] for _ in range(3)]
        expected = []
        for d in docs:
            reach = [[next((k for k in range(len(d)) if max(i, j) + k >= len(d) or d[i + k] != d[j + k]), 0)
                      for j in range(len(d)) if j != i] for i in range(len(d))]
            expected += [max(r, default=0) for r in reach]
        got = longest_repeats(np.array([w for d in docs for w in d], int), np.repeat(range(3), [len(d) for d in docs]))
        assert got.tolist() == expected


def test_repetition_rules(spark):
    passage = prose(7, 40)
    got = {r.doc_id: r for r in repetition_rules(table(spark, [prose(3, 200), f"{passage} {prose(4, 120)} {passage}", "a b\na b\n* #", None])).collect()}
    assert got[0].kept and not got[1].kept and not got[1].base_failed
    assert (got[1].longest_repeat, got[1].n_passage_words) == (40, 80)
    assert (got[2].n_words, got[2].word_chars, got[2].n_symbols, got[2].n_dup_lines, got[2].n_repeat_words) == (6, 6, 2, 1, 0)
    assert got[3].base_failed and not got[3].kept


def test_quality_classifier_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    right = classify_quality(docs).join(labels, "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")))
    assert right.first()[0] > 0.95


def test_quality_sample_is_bounded_without_ids(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality_classifier, "linear_scorer", lambda x, y: sizes.append(len(x)) or np.zeros(x.shape[1] + 1))
    classify_quality(table(spark, [prose(i, 20) for i in range(600)]).withColumn("doc_id", F.lit(None).cast("long")), train_docs=100)
    assert 50 < sizes[0] < 200


def test_mix_reaches_targets_and_reruns_agree(spark):
    docs = table(spark, [prose(i, 5 + i % 40) for i in range(900)], ["a", "b", None] * 300)
    plan, sized = mixing_plan(docs, (3, 1, 2), 1.5, 2)
    totals = {r.source: r for r in plan.collect()}
    size, words = sum(r.source_size for r in totals.values()), docs.count()
    assert abs(sum(r.target for r in totals.values()) - 1.5 * size) < 1 and words == 900
    assert abs(totals["a"].target - 2 * totals["a"].source_size) < 1e-6
    named = plan.withColumnRenamed("source", "of")
    taken = sized.join(named, sized.source.eqNullSafe(named["of"])).groupBy("source").agg(F.sum(F.col("size") * times_taken(named)).alias("t"))
    for r in taken.collect():
        assert abs(r.t - totals[r.source].target) <= 25
    first, second = (Counter(r.doc_id for r in mixed_documents(docs, (3, 1, 2), 1.5, 2).collect()) for _ in range(2))
    assert first == second and max(first.values()) == 2


def test_pseudonyms_keep_format_and_links():
    card = "411111111111111"
    text = f"a.b@x.example {card}{check_digit(card)} 2024-02-29 10.0.0.1 1234567812345678 2024-13-01"
    new, count = pseudonymized(text, b"k")
    words, old = new.split(), text.split()
    assert count == 4 and words[4:] == old[4:] and all(a != b for a, b in zip(words[:4], old[:4], strict=True))
    assert check_digit(words[1][:-1]) == words[1][-1] and re.fullmatch(r"\d{4}-\d\d-\d\d", words[2])
    assert pseudonymized(old[1], b"k")[0] == words[1] != pseudonymized(old[1], b"other")[0]
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permuted(i, size, b"k", "t") for i in range(size)) == list(range(size))


def test_pseudonyms_of_dates_and_phones_in_national_forms():
    # Numbers made up for this test.
    found = ["03/25/1984", "25/03/1984", "3/5/1984", "3.25.1984", "1984-3-5", "(212) 555-0123", "212-555-0123", "1-212-555-0123",
             "030 1234567", "(020) 7946 0958", "01712345678", "0049 30 1234567", "+49 30 1234567"]
    new = dict(zip(found, (pseudonymized(f"on {t}, or", b"k") for t in found), strict=True))
    assert all(n == 1 and t not in text and len(re.findall(r"\d", text)) >= 6 for t, (text, n) in new.items())
    digits = {t: re.findall(r"\d+", text) for t, (text, _) in new.items()}
    month, day, year = digits["03/25/1984"]
    assert int(day) > 12 and digits["25/03/1984"] == [day, month, year]
    assert "".join(digits["(212) 555-0123"]) == "".join(digits["212-555-0123"]) == "".join(digits["1-212-555-0123"])[1:]
    assert digits["0049 30 1234567"][1:] == digits["+49 30 1234567"][1:]
    for other in ("13/13/1984", "0.0123456789", "1234567", "100 200 3000", "2024", "v1.2.3", "1,000,000"):
        assert pseudonymized(other, b"k") == (other, 0)


def test_all_forms_of_a_phone_number_get_one_pseudonym():
    # Numbers made up for this test.
    forms = [["+49 30 1234567", "+49301234567", "+49-30-1234567", "0049 30 1234567", "+49 (30) 1234567"],
             ["(212) 555-0123", "+1 212 555 0123", "+12125550123", "1-212-555-0123", "212.555.0123", "001 212 555 0123"],
             ["+33 1 23 45 67 89", "+33123456789"], ["+353 1 234 5678", "+35312345678"], ["030 1234567", "(030) 1234567"]]
    for same in forms:
        new = [re.sub(r"\D", "", pseudonymized(f"call {text}.", b"k")[0]).lstrip("0") for text in same]
        old = [re.sub(r"\D", "", text).lstrip("0") for text in same]
        assert len({n[-9:] for n in new}) == 1 and all(a != b for a, b in zip(new, old, strict=True)), (same, new)
        assert all(a[0] == b[0] for a, b, text in zip(new, old, same, strict=True) if text[0] == "+")


def test_long_tokens_take_no_longer():
    start = time.process_time()
    token = "QUJD" * 250_000
    assert pseudonymized(f"{token} a@b.example", b"k")[0].startswith(token)
    assert pseudonymized("1a." * 300_000, b"k")[1] == 0
    assert time.process_time() - start < 2


def test_pseudonyms_need_a_key(spark, data_root, monkeypatch):
    monkeypatch.delenv("CORPUS_PSEUDONYM_KEY", raising=False)
    with pytest.raises(KeyError):
        pseudonymized_documents(spark, f"{data_root}/sf0.001")


def test_shards_fit_and_can_be_written(spark, tmp_path):
    docs = table(spark, [prose(i, 20) for i in range(300)])
    limit = 4000
    shards = write_shards(docs, limit, str(tmp_path / "shards")).collect()
    sizes = Counter()
    for r in shards:
        sizes[r.shard] += r.doc_bytes
    assert len(shards) == 300 and max(sizes.values()) <= limit and all(r.shard_bytes == sizes[r.shard] for r in shards)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 300


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(9), []
    for group in range(6):
        base = prose(group, 60).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(60)] = f"n{rng.randrange(99999)}"
            texts.append(" ".join(copy[rng.randrange(5) :] + [f"m{rng.randrange(99999)}"] * rng.choice([0, 0, 3])))
    texts += ["x", "X", "x y", None, ""]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({*zip(w, w[1:], strict=False)} or {*w})
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    parent[i] = min(parent[i], parent[j])
    got = {r.doc_id: r for r in near_duplicates(table(spark, texts), 2).collect()}
    assert [got[i].component_id for i in range(len(texts))] == parent
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 52), (52, 51)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50, 52: 50}


def test_best_branches_of_a_reply_tree(spark):
    # A made-up thread: two answers to one question, one of them continued.
    rows = [(1, 1, None, "user", "q", 1.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good <|x|>", 0.9),
            (1, 4, 3, "user", "more", 0.5), (1, 5, 4, "assistant", None, 0.9)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    paths = {}
    for r in branches(messages).collect():
        paths.setdefault(r.leaf_id, {})[r.height] = r.message_id
    assert paths == {2: {0: 2, 1: 1}, 5: {0: 5, 1: 4, 2: 3, 3: 1}}
    row = format_conversations(messages).withColumn("loss", loss_texts(F.col("formatted"), F.col("loss_spans"))).first()
    assert row.leaf_id == 5 and row.loss == ["good <|x|>", ""]
    assert format_conversations(messages, best=2).count() == 2


def test_escapes_are_reversible(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("<|\\/a>\n") for _ in range(12)) for _ in range(500)]
    rows = table(spark, texts).select("text", escaped(F.col("text")).alias("e")).select("text", "e", unescaped(F.col("e")).alias("u"))
    assert all(r.text == r.u and "<|" not in r.e for r in rows.collect())
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_encoding_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(4)
    texts = ["".join(rng.choice("aabbcd e  \n\t'sllé中😀12$.") for _ in range(rng.randrange(60))) for _ in range(400)]
    characters = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x110000)]))
    texts += ["".join(f"a{c}1{c} {c}" for c in characters[i : i + 20_000]) for i in range(0, len(characters), 20_000)]
    texts += ["<|endoftext|>a<|endoftext|", "a" * 5000, "", None]
    encoded = with_decoded_text(encode_documents(table(spark, texts), read_tokenizer(path)), read_tokenizer(path))
    for r in encoded.collect():
        assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.text == (texts[r.doc_id] or "")


def test_encoding_skips_prefixes_that_no_token_leaves_over():
    class Counted(dict):
        lookups = 0

        def get(self, *key):
            self.lookups += 1
            return super().get(*key)

    bpe = BytePairEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), word_rule())
    words = [" international", " communication", " understanding", " responsibility"]
    bpe.ids = Counted(bpe.ids)
    assert bpe.encode_words(words) == [[bpe.ids[w.encode()]] for w in words]
    assert bpe.ids.lookups < sum(map(len, words)) / 2
