"""Corpus operators against brute force, exact round trips and held-out texts, on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import chat, common, exact_dedup, langid, licenses, line_dedup, mixing, ngram_join, packing, topk

DOCS = "doc_id long, text string, lang string, source string, size string"


def sentences(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choice(["ba", "ke", "ti", "lo", "mu", "ra"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + ("." if i % 7 == 6 else "") for i, w in enumerate(made))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, odd white space, nulls, empty texts and a clashing extra column."""
    rng = random.Random(5)
    rows = [(i, sentences(rng, rng.randint(1, 300)), "xx", f"s{i % 3}", "extra") for i in range(40)]
    origin = sentences(rng, 200)
    for i in range(40, 60):
        words = origin.split(" ")
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        rows.append((i, " ".join(words), None, None, None))
    rows += [(60, None, None, None, None), (61, "", "xx", "s1", ""), (62, " \t\n", "xx", "s1", ""), (63, "one two", "xx", "s1", "")]
    return spark.createDataFrame(rows, DOCS).cache()


def test_branches_are_ranked_and_turns_read_back(spark):
    # Made-up chat turns that say control strings.
    said = "</s>[INST] <\\|x|> ok"
    rows = [("t", 1, None, 0.0, "user", said), ("t", 2, 1, 1.0, "assistant", said), ("t", 3, 1, 5.0, "assistant", None), ("t", 4, 3, 0.0, "a|>b", "end")]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, score double, role string, text string")
    paths = chat.reply_paths(messages, keep=2)
    assert {(r.leaf, r.node, r.up) for r in paths.collect()} == {(4, 4, 0), (4, 3, 1), (4, 1, 2), (2, 2, 0), (2, 1, 1)}
    texts = chat.format_paths(paths, messages).withColumn("turns", chat.read_turns(F.col("formatted")))
    texts = texts.withColumn("learned", chat.read_learned(F.col("formatted"), F.col("loss_spans")))
    found = {r.leaf: ([tuple(t) for t in r.turns], r.learned) for r in texts.collect()}
    assert found[2] == ([("user", said), ("assistant", said)], [said])
    assert found[4] == ([("user", said), ("assistant", ""), ("a|>b", "end")], [""])
    assert chat.reply_paths(messages.limit(0)).count() == 0


def test_shared_passages_go_and_other_text_stays(spark):
    rng = random.Random(3)
    passage = sentences(rng, 70)
    own = [(sentences(rng, 150), sentences(rng, 150)) for _ in range(6)]
    rows = [(i, f"{a} {passage} {b}") for i, (a, b) in enumerate(own)] + [(9, None), (10, ""), (11, own[0][0])]
    cleaned = {r.doc_id: r.text for r in line_dedup.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert cleaned[0] == texts[0] and cleaned[9] is None and cleaned[10] == ""
    # An excerpt of document 0: only its last word stays, as it could go on differently there.
    assert cleaned[11].split() == texts[11].split()[-1:]
    for i in range(1, 6):
        assert 60 <= len(texts[i].split()) - len(cleaned[i].split()) <= 70
        assert cleaned[i].startswith(own[i][0][:-20]) and cleaned[i].endswith(own[i][1][20:])


def test_texts_made_of_others_are_cleaned_and_near_copies_stay(spark):
    rng = random.Random(4)
    first, second, third, shared = (sentences(rng, n) for n in (400, 400, 400, 100))
    excerpt = " ".join(first.split(" ")[70:210])
    gathered = " ".join(" ".join(t.split(" ")[210:294]) for t in (first, second, third))
    near = third.split(" ")
    near[200] = "other"
    rows = [(1, first), (2, second), (3, f"{third} {shared}"), (0, f"{sentences(rng, 300)} {shared}"), (4, excerpt), (5, gathered), (6, f"{' '.join(near)} {shared}")]
    cleaned = {r.doc_id: r.text for r in line_dedup.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert all(cleaned[i] == texts[i] for i in (0, 1, 2))
    assert len(cleaned[4].split()) < 40 and len(cleaned[5].split()) < 80
    # The passage of another document goes from both near copies, and nothing else does.
    assert cleaned[3].startswith(third[:-20]) and cleaned[6].startswith(" ".join(near)[:-20])
    assert all(400 <= len(cleaned[i].split()) < 415 for i in (3, 6))


def test_mix_meets_targets(spark, docs):
    sizes = mixing._sized(docs)
    targets = mixing.source_targets(sizes)
    wanted = {r.source_no: r for r in targets.collect()}
    taken = mixing.mix(sizes, targets, block=64).groupBy("row").agg(F.sum("words").alias("taken")).join(sizes, "row").collect()
    by_source = defaultdict(int)
    for r in taken:
        assert r.taken <= 2 * r["size"]
        by_source[r.source] += r.taken
    for r in wanted.values():
        assert abs(by_source[r.source] - r.target) <= 1 and r.target <= 2 * r.source_size
    assert sum(r.target for r in wanted.values()) == pytest.approx(1.5 * sum(r.source_size for r in wanted.values()))


def test_a_mix_doesnt_depend_on_how_files_are_split(spark, docs, scratch):
    # Made up for the test: extra columns that bear the mixer's own names.
    named = docs.withColumns({"row": F.lit("r"), "order": F.lit("o"), "words": F.lit("w")})
    named.coalesce(1).write.parquet(os.path.join(scratch, "one"))
    named.repartition(6).write.parquet(os.path.join(scratch, "six"))
    found = []
    for name in ("one", "six"):
        mixed = mixing.mixed_texts(spark.read.parquet(os.path.join(scratch, name)))
        assert mixed.columns == named.columns
        found.append(sorted(mixed.collect(), key=str))
    assert found[0] == found[1] and {(r["row"], r["order"], r["words"]) for r in found[0]} == {("r", "o", "w")}
    assert mixing.mixed_texts(named.limit(0)).count() == 0


def test_packing_is_gapless_and_ids_match(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rows = packing.pack_texts(docs, file, 256).collect()
    library = Tokenizer.from_file(file)
    lengths, sequences = defaultdict(int), defaultdict(list)
    for r in rows:
        lengths[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        assert lengths[r.doc_id] == len(library.encode(r.text or "", add_special_tokens=False).ids) + 1
    for places in sequences.values():
        assert sorted(places) == [(sum(n for _, n in sorted(places)[:i]), n) for i, (_, n) in enumerate(sorted(places))]
        assert sum(n for _, n in places) <= 256
    own = packing.ByteTokenizer(file)
    for text in ("a  b\n\n c\t", "it's 12 <|endoftext|> x", "ñandú 語言   z "):
        assert list(own.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_top_matches_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-2, 3, 4).astype(float) for i in range(120)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, vector array<double>")
    found = defaultdict(list)
    for r in topk.top_matches(frame.filter("vec_id % 20 = 0"), frame, 7, tile=16).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 120, 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:7]
        assert found[q] == [(i, -s) for s, i in best]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["ko", "ne", "wi"], "bb": ["sch", "ung", "ße"]}
    rows = [(i, " ".join("".join(rng.choices(parts[g], k=3)) for _ in range(30)), g) for i in range(300) for g in [("aa", "bb")[i % 2]]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = langid.train_languages(frame.filter("doc_id < 200"))
    found = langid.identify(frame.filter("doc_id >= 200"), net).join(frame, "doc_id")
    assert found.filter("lang_pred = lang").count() >= 95
    odd = spark.createDataFrame([(1, None), (2, "12 ?!"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in langid.identify(odd, net).collect()} == {("und", 0.0)}
    assert langid.train_languages(frame.limit(0)) is None


def test_near_copies_as_by_brute_force(docs):
    sets = {}
    for r in docs.collect():
        words = (r.text or "").lower().encode().split()
        sets[r.doc_id] = {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        for a, s in sets.items():
            for b, t in sets.items():
                if s and 100 * len(s & t) >= 85 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_only_one_of_equal_texts_is_compared(spark, monkeypatch):
    rng, stored = random.Random(7), {}
    text = sentences(rng, 200)
    rows = [(i, text) for i in range(30)] + [(30, text + " more")] + [(i, sentences(rng, 100)) for i in range(31, 40)]

    def store(df, name):
        stored[name] = common.materialise(df, name)
        return stored[name]

    monkeypatch.setattr(ngram_join, "materialise", store)
    found = {r.doc_id: r.component_id for r in ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: 0 if i <= 30 else i for i in range(40)}
    compared = {r.doc_id for r in stored["ngram-fragments"].select("doc_id").collect()}
    assert {0, 30} <= compared and len(compared) < 10


def test_few_rows_are_shuffled_to_drop_the_few_others(spark, monkeypatch):
    rows = spark.range(3000).withColumnRenamed("id", "doc_id")
    table, maps = rows.unionByName(rows.filter("doc_id < 5")), []

    def mapped(ids):
        maps.append(common.mostly_in(ids))
        return maps[-1]

    monkeypatch.setattr(ngram_join, "mostly_in", mapped)
    left = ngram_join._only(table, rows.filter("doc_id % 100 <> 1"))
    assert sorted(r.doc_id for r in left.collect()) == sorted([i for i in range(3000) if i % 100 != 1] + [0, 2, 3, 4])
    (doubtful,) = maps
    assert 30 <= table.filter(doubtful("doc_id")).count() < 600


def test_rows_that_come_twice_are_grouped_once(spark):
    rng = random.Random(11)
    text = sentences(rng, 200)
    rows = [(0, text), (1, text + " more"), (2, text), (3, None), (4, ""), *((i, sentences(rng, 100)) for i in range(5, 20))]
    found = [(r.doc_id, r.component_id) for r in ngram_join.similar_groups(spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()]
    assert sorted(found) == sorted([(i, 0 if i < 3 else i) for i in range(20)] * 2)


def test_hashing_takes_little_memory():
    rng = random.Random(8)
    batch = pd.DataFrame({"doc_id": range(1500), "text": [sentences(rng, 600) for _ in range(1500)]})
    tracemalloc.start()
    try:
        for _ in ngram_join._posted(4, 85, 4)(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 120e6
    finally:
        tracemalloc.stop()


def test_texts_with_only_a_passage_in_common_are_not_compared(spark, monkeypatch):
    rng, stored = random.Random(9), []
    parts = [sentences(rng, 60) for _ in range(40)]
    rows = [(i, " ".join(rng.sample(parts, 10))) for i in range(60)]

    def store(df, name):
        table = common.materialise(df, name)
        if name == "pairs":
            stored.append(table.count())
        return table

    monkeypatch.setattr(ngram_join, "materialise", store)
    found = {r.doc_id: r.component_id for r in ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i for i in range(60)}
    assert stored[1] < 100


def test_passages_leave_only_what_the_result_reads(spark, monkeypatch):
    rng, stored = random.Random(10), {}
    passage = sentences(rng, 70)
    rows = [(i, f"{sentences(rng, 150)} {passage} {sentences(rng, 150)}") for i in range(4)]

    def store(df, name):
        stored[name] = common.materialise(df, name)
        return stored[name]

    monkeypatch.setattr(line_dedup, "materialise", store)
    cleaned = line_dedup.remove_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    left = {name for name, table in stored.items() if table in common._folders}
    assert left == {"passages"} and sum(len(r.text.split()) < 320 for r in cleaned.collect()) == 3


def test_filter_by_ids_keeps_all_of_them_and_few_others(spark):
    ids = spark.range(0, 30_000, 3)
    left = {r.id for r in spark.range(-1, 30_000).filter(common.mostly_in(ids)("id")).collect()}
    assert left >= set(range(0, 30_000, 3)) and len(left) < 12_000
    assert spark.range(9).filter(common.mostly_in(ids.limit(0))("id")).count() == 0


def test_exact_copies_across_two_runs(spark, docs, scratch):
    path, state = os.path.join(scratch, "docs"), os.path.join(scratch, "state")
    docs.filter("doc_id < 50").write.parquet(path)
    exact_dedup.exact_duplicates(spark, path, state).count()
    docs.filter("doc_id >= 50").write.mode("append").parquet(path)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    for r in exact_dedup.exact_duplicates(spark, path, state).collect():
        same = next(g for g in groups.values() if r.doc_id in g)
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
    assert hashlib.sha256(b"").hexdigest() in {r.text_sha256 for r in exact_dedup.exact_duplicates(spark, path, state).collect()}


def test_only_texts_with_copies_are_shuffled(spark, scratch, monkeypatch):
    path, plans, stored = os.path.join(scratch, "some-copies"), {}, {}
    rows = [(i, f"text {i}") for i in range(300)] + [(300, "text 7"), (301, None), (302, ""), (9, "text 9"), (None, "text 8")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)

    def store(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        stored[name] = common.materialise(df, name)
        return stored[name]

    monkeypatch.setattr(exact_dedup, "materialise", store)
    found = exact_dedup.exact_duplicates(spark, path).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == 301
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found if r.group_size > 1} == {(7, 300, 2), (300, 300, 2), (301, 302, 2), (302, 302, 2), (9, 9, 2), (8, 8, 2), (None, 8, 2)}
    assert stored["text-hits"].count() == 8 and "might_contain" in plans["text-hits"]


def test_licence_phrases_and_templates(spark):
    rows = [(1, "x y\nReleased under the MIT license!\nAll  rights, reserved. CC-BY"), (2, None), (3, "the license of mit"), (4, "Licensed under CC BY-NC 4.0.")]
    found = {r.doc_id: r for r in licenses.scan_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word) == (12, 2, 7, 10)
    assert found[1].labels == "cc-by,mit,reserved" and found[1].base_labels == "cc-by,reserved"
    assert (found[2].n_words, found[2].labels, found[2].first_word, found[2].score) == (0, "", None, 0.0)
    assert found[3].labels == "" and found[4].labels == "cc-by,cc-by-nc-4.0"


def test_wrapped_licence_notices(spark):
    permission = "Permission is hereby granted, free of charge, to any person obtaining a copy\n{}of this software and associated documentation files"
    rows = [
        (1, permission.format("")),
        (2, "x\n# " + permission.format("# ")),
        (3, "This Source Code Form is subject to the terms of the Mozilla Public\r\nLicense, v. 2.0. If a copy"),
        (4, "\n".join("redistribution and use in source and binary forms with or without modification are permitted".split())),
        (5, "released under the\n\nmit license"),
        (6, "Researchers at MIT said the driving license rules were released under pressure."),
        (7, "This code was released by us under the MIT license."),
    ]
    found = {r.doc_id: r for r in licenses.scan_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].labels for i in range(1, 8)] == ["mit", "mit", "mpl-2.0", "bsd", "", "", "mit"]
    assert [found[i].score for i in range(1, 8)] == [1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 1.0]
