"""Corpus operators on odd tables, compared column by column with plain Python that shares no code with them."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from journey_credit.llm.chat import conversation_digests
from journey_credit.llm.exact_dedup import exact_duplicates
from journey_credit.llm.mixing import mixing_plan, times_taken
from journey_credit.llm.repetition import repetition_rules
from journey_credit.llm.sharding import assign_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, data_root):
    """Documents with nulls and odd texts, a few long and repeated ones, and columns whose names the operators use."""
    odd = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text", "source")
    made_up = [(10**9 + i, text, None) for i, text in enumerate(["", " \t\n", "a b " * 40_000, "x y", "xy", "x y​", "a\nb\na\n#$\n\na"])]
    table = odd.unionByName(spark.createDataFrame(made_up, odd.schema))
    return table.withColumns({"size": F.lit("x"), "kept": F.lit("y"), "n_words": F.lit("z")})


@pytest.fixture(scope="module")
def rows(docs):
    return {r.doc_id: (r.text or "", r.source) for r in docs.collect()}


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for doc, (text, _) in rows.items():
        groups["".join(WORD.findall(text))].append((-len(text), doc))
    expected = {doc: (min(g)[1], len(g), doc == min(g)[1], sha256(text)) for text, g in groups.items() for _, doc in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs, digests=True).collect()}
    assert got == expected


def test_base_counts_of_the_repetition_rules(docs, rows):
    got = {r.doc_id: r for r in repetition_rules(docs).collect()}
    assert got.keys() == rows.keys()
    for doc, (text, _) in rows.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + d for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for d in range(3)}
        counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(repeated)
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.kept and r.base_failed)


def test_targets_of_the_source_mix(docs, rows):
    sizes = Counter()
    for text, source in rows.values():
        sizes[source] += len(WORD.findall(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    targets, open_, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in full} if full else share
        open_, left = (open_ - full, left - sum(2 * sizes[s] for s in full)) if full else (set(), 0)
    plan, sized = mixing_plan(docs, (3, 1, 2), 1.5, 2)
    assert {r.source: (r.source_size, round(r.target, 3)) for r in plan.collect()} == {s: (sizes[s], round(t, 3)) for s, t in targets.items()}
    named = plan.withColumnRenamed("source", "of")
    taken, most = Counter(), Counter()
    for r in sized.join(named, sized.source.eqNullSafe(named["of"])).select("doc_id", "source", "size", times_taken(named).alias("times")).collect():
        assert r.times in (0, 1, 2) and r.size == len(WORD.findall(rows[r.doc_id][0]))
        taken[r.source] += r.size * r.times
        most[r.source] = max(most[r.source], r.size)
    assert all(abs(taken[s] - t) <= most[s] for s, t in targets.items())


def test_shards_hold_every_document_once(docs, rows):
    limit = 400_000
    got = assign_shards(docs, limit).collect()
    assert Counter(r.doc_id for r in got) == Counter([*rows])
    sizes = Counter()
    for r in got:
        assert r.doc_bytes == len(rows[r.doc_id][0].encode())
        sizes[r.shard] += r.doc_bytes
    assert max(sizes.values()) <= limit and all(r.shard_bytes == sizes[r.shard] for r in got)


def test_formatted_conversations(spark, data_root):
    turns = spark.read.parquet(f"{data_root}/odd/conversations.parquet").where("turn is not null")
    # A made-up turn that looks like the template's own control strings.
    tricky = spark.createDataFrame([(-1, 0, "assistant", r"<|user|> <\|/turn|>" + "\n")], "conv_id long, turn long, role string, text string")
    turns = turns.select("conv_id", "turn", "role", "text").unionByName(tricky)
    conversations = defaultdict(list)
    for r in turns.collect():
        conversations[r.conv_id].append((r.turn, r.role or "", r.text or ""))
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert got.keys() == conversations.keys()
    for conv, said in conversations.items():
        said.sort()
        loss = "".join(text for _, role, text in said if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(said), sha256("".join(f"{role}\n{text}\n" for _, role, text in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha256(loss))
