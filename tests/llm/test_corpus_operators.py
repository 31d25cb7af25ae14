"""Corpus operators against brute force on small made-up texts with nulls, repeated rows and odd characters."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import re
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import bpe, chat, licenses, mixing, neighbours, quality, sharding, simhash, suffixes, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple]:
    """Random words with copies, near copies, a shared passage and odd rows; all invented."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices(string.ascii_lowercase, k=draw.randint(1, 8))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage = text(40)
    texts = [text(draw.randint(1, 150)) for _ in range(40)]
    texts += [texts[3], texts[3] + " end", f"{text(30)} {passage} {text(9)}", f"{passage}\n{text(5)}", (text(10) + "\n") * 5]
    texts += [None, "", " \n ", "É 😀 ½ " * 20, "a" * 4000, "Released under the MIT License. " + text(30), "x*y#z % & | < >"]
    rows = [(i, t, f"s{i % 4}" if i % 5 else None) for i, t in enumerate(texts)]
    return rows + [rows[8], (None, texts[5], "s1")]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_quality_counts_equal_brute_force(spark, rows, docs):
    found = by_id(quality.judge_quality(docs, spark.range(20).withColumnRenamed("id", "doc_id")))
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        row = found[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == failed and not (failed and row.kept)


def test_quality_rejects_text_unlike_the_trusted(spark):
    good = [(i, f"the cat sat on the mat and the dog ran to the hill near house {i} " * 2) for i in range(30)]
    junk = [(i, " ".join(f"{chr(97 + i % 26)}{k}@@@" for k in range(30))) for i in range(30, 40)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    kept = quality.judge_quality(docs, spark.range(15).withColumnRenamed("id", "doc_id")).where("score >= -0.2").select("doc_id")
    assert sorted(r[0] for r in kept.collect()) == list(range(30))


@pytest.mark.parametrize("sent", [0, quality.SENT_IDS])
def test_quality_scores_equal_brute_force(spark, monkeypatch, sent):
    monkeypatch.setattr(quality, "SENT_IDS", sent)
    # Invented texts: the junk has the endings of the good words in the same order.
    words = "walking people often wonder whether summer evenings really matter".split()
    good = [(i, " ".join(words * 3)) for i in range(30)]
    junk = [(i, " ".join(f"{i}q{k}{w[-3:]}" for k, w in enumerate(words * 3))) for i in range(30, 40)]
    monkeypatch.setattr(quality, "LEAST_BITS", 20)
    docs, trusted = spark.createDataFrame(good + junk, "doc_id long, text string"), spark.range(20).withColumnRenamed("id", "doc_id")
    found = by_id(quality.judge_quality(docs, trusted))
    grams = {i: [*t.split(), *zip(t.split(), [*t.split()[1:], None])] for i, t in good + junk}
    corpus, target = Counter(g for i in grams for g in grams[i]), Counter(g for i in range(20) for g in grams[i])
    part = target.total() / corpus.total()
    ratio = {g: math.log((target[g] + quality.PRIOR * part) / ((n + quality.PRIOR) * part)) for g, n in corpus.items()}
    for i in grams:
        assert found[i].score == pytest.approx(sum(ratio[g] for g in grams[i]) / len(grams[i]), abs=1e-5)
        assert (found[i].score >= quality.THRESHOLD) == (i < 30)


def test_quality_buckets_grow_with_the_corpus():
    sizes = [quality.corpus_buckets(10**n) for n in (0, 8, 10, 14)]
    assert sizes == sorted(set(sizes)) and sizes[0] == 1 << quality.LEAST_BITS


def test_simhash_groups_equal_brute_force(rows, docs):
    def expected(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(i, expected(t)) for i, t, _ in rows]
    group = {p: {p} for _, p in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[b]:
                    group[member] = group[a]
    found = by_id(simhash.group_near_duplicates(docs))
    for doc_id, p in prints:
        assert found[doc_id].fingerprint % (1 << 64) == p
        assert found[doc_id].component_id == min(i for i, q in prints if q in group[p] and i is not None)


def test_bit_sliced_comparison_finds_all_near_pairs():
    draw = np.random.default_rng(3)
    base = draw.integers(-(1 << 62), 1 << 62, 60)
    prints = np.concatenate([base, base ^ (1 << 5), base ^ 0b1111, base[:20] ^ 0b111])
    groups = np.sort(draw.integers(0, 3, len(prints)))
    pairs = {(i, j) for left, right in simhash.near_pairs(prints, groups, 3) for i, j in zip(left.tolist(), right.tolist())}
    wide = [int(p) % (1 << 64) for p in prints]
    assert pairs == {(i, j) for i in range(len(wide)) for j in range(i + 1, len(wide)) if groups[i] == groups[j] and (wide[i] ^ wide[j]).bit_count() <= 3}


def test_repeated_passages_equal_brute_force(rows, docs):
    order = lambda i: 1 << 62 if i is None else i
    first: dict[bytes, int] = {}
    for i, text, _ in rows:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first[data[p : p + 50]] = min(order(i), first.get(data[p : p + 50], 1 << 63))
    found = by_id(suffixes.repeated_bytes(docs))
    for i, text, _ in rows:
        data = (text or "").encode()
        gone = {p + k for p in range(len(data) - 49) if first[data[p : p + 50]] < order(i) for k in range(50)}
        assert bytes(found[i].kept) == bytes(b for p, b in enumerate(data) if p not in gone)
        assert (found[i].n_removed, found[i].n_spans) == (len(gone), sum(p - 1 not in gone for p in gone))


def test_a_phrase_of_many_documents_is_compared_in_bounded_memory():
    """Invented texts around one phrase: all their strings share an anchor."""
    draw = np.random.default_rng(3)
    edges = draw.integers(97, 100, (2, 20_000, 18), dtype=np.uint8)
    texts = list(dict.fromkeys(a.tobytes() + b"a phrase that very many documents share" + b.tobytes() for a, b in zip(*edges)))
    owners = draw.permutation(len(texts))
    first: dict[bytes, int] = {}
    strings = [(text[p : p + 50], int(owner)) for text, owner in zip(texts, owners) for p in range(len(text) - 49)]
    for string_, owner in strings:
        first[string_] = min(owner, first.get(string_, owner))
    tracemalloc.start()
    found = suffixes.first_documents(texts, np.arange(len(texts)), np.full(len(texts), 7, np.uint32), owners)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == [first[string_] for string_, _ in strings]
    assert peak < 90e6


def test_bpe_equals_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        codec = bpe.BytePairCodec(json.load(file))
    texts = [t or "" for _, t, _ in made_up_texts()] + ["<|endoftext|>a<|endoftext|>", "don't  we'LL \x00", "ab" * 999]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_mix_takes_near_the_target(docs):
    sized = docs.withColumn("size", mixing.count_words(F.col("text")))
    planned = mixing.plan_mix(sized, mixing.cyclic_schedule(sized)).withColumn("passes", F.size("positions"))
    sums = planned.groupBy("source").agg(F.sum(F.col("size") * F.col("passes")).alias("taken"), F.first("target").alias("target"), F.max("size").alias("most"), F.max("passes").alias("passes"))
    for row in sums.collect():
        assert abs(row.taken - row.target) <= row.most and row.passes <= 3


def test_training_order_survives_files_of_uneven_length(spark, tmp_path):
    # Invented texts that grow along the order, so that files are read last to first.
    table = spark.range(40).select(F.col("id").alias("doc_id"), F.expr("repeat(sha2(string(id), 256), int(id * id))").alias("text"))
    table.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "mix"))
    written = spark.read.parquet(str(tmp_path / "mix"))
    bpe.tokenized_documents(spark, written, "").write.parquet(str(tmp_path / "tokens"))
    found = spark.read.parquet(str(tmp_path / "tokens")).select("place", "doc_id").collect()
    assert [row.doc_id for row in written.select("doc_id").collect()] != list(range(40))
    assert sorted(map(tuple, found)) == [(i, i) for i in range(40)]


def test_shards_are_even_and_gapless(rows, docs):
    placed = sharding.shard_rows(docs.select("doc_id", "text"), ["doc_id", "text"], 5).collect()
    shards = [sorted(r.slot for r in placed if r.shard == s) for s in range(5)]
    assert len(placed) == len(rows) and all(s == list(range(len(s))) for s in shards)
    assert max(map(len, shards)) - min(map(len, shards)) <= 1


def test_shard_checksums_describe_the_texts_that_arrived(docs, spark, tmp_path, monkeypatch):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    deal = sharding.shard_rows
    monkeypatch.setattr(sharding, "shard_rows", lambda *a, **k: deal(*a, **k).withColumn("text", F.lit("lost")))
    found = sharding.sharded_documents(spark, str(tmp_path)).collect()
    assert {(r.size, r.text_crc32) for r in found} == {(12, zlib.crc32(b"lost"))}


def test_hypergeometric_draws_have_the_right_mean():
    draws = [sharding.draw_hypergeometric(30, 70, 20, (k + 0.5) / 500) for k in range(500)]
    assert abs(np.mean(draws) - 6) < 0.05 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.1


def test_chat_reads_back(spark):
    # Invented turns that imitate markers and escapes.
    turns = [(1, 0, "user", "[x]</s>\\"), (1, 1, "assistant", "a\\</s>[user]"), (1, 2, None, None), (1, 3, "assistant", "ü\n"), (None, 0, "user", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    said = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256("a\\</s>[user]ü\n".encode()).hexdigest()
    assert (found[1].n_turns, found[None].n_turns, found[None].loss_chars) == (4, 1, 0)


def test_chat_digests_cover_the_contexts(spark, monkeypatch):
    # Invented turns: two replies and a question that nobody answers.
    turns = [(1, i, "assistant" if i in (1, 3) else "user", "t" * i) for i in range(5)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table)
    held = sum(len(r.context + r.reply) for r in chat.training_examples(formatted).collect())
    found = chat.conversation_digests(table).first()
    assert (found.n_turns, found.formatted_chars) == (5, held + len("[user]tttt</s>"))
    build = chat.training_examples
    monkeypatch.setattr(chat, "training_examples", lambda c: build(c).withColumn("context", F.lit("[user]wrong</s>")))
    assert chat.conversation_digests(table).first().turns_sha256 != found.turns_sha256


def test_licence_notices_are_found_with_changes(spark):
    mit = licenses.NOTICES[1][1].split()
    changed = " ".join(["lead"] * 9 + mit[:20] + ["inserted"] + mit[20:])
    docs = spark.createDataFrame([(1, changed), (2, "Apache License, Version 2.0 and CC-BY-NC"), (3, None), (4, "plain words")], "doc_id long, text string")
    found = by_id(licenses.scan_licenses(docs))
    assert [found[i].labels for i in (1, 2, 3, 4)] == ["mit", "apache-2,cc-by-nc", "", ""]
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].n_words) == (2, 0, 6, 9)


def test_licence_phrases_equal_brute_force(spark):
    # Invented texts mixed from the words of the phrases.
    draw = np.random.default_rng(8)
    pool = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "é"]
    made = [draw.choice([" ", "-", "\n", ", "], 1)[0].join(draw.choice(pool, draw.integers(0, 60))) for _ in range(150)]
    made += ["cc by nc " * 3000, "under the mit license cc by-nc", "", None]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")))
    for i, text in enumerate(made):
        words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w]
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        row = found[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places})) and set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


def test_licence_spans_join_neighbouring_diagonals(spark):
    # An invented document: a notice with words put in and left out, filler, and the same notice again.
    notice = re.findall("[A-Za-z]+", licenses.NOTICES[1][1])
    text = " ".join(["x"] * 5 + notice[:15] + ["new"] * 6 + notice[15:30] + notice[33:] + ["y"] * 400 + notice)
    spans = licenses.quoted_spans(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")).where("notice = 1").collect()
    length = len(notice)
    assert sorted((r.first_word, r.end_word) for r in spans) == [(5, 5 + length + 3), (5 + length + 3 + 400, 5 + 2 * length + 3 + 400)]


def test_licence_variants_are_told_apart(spark):
    # Invented sentences around the wording of public notices.
    work = "This work is licensed under"
    gnu = f"{work} the GNU General Public License, version"
    cases = {
        f"{work} a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        f"{work} a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        f"{work} a Creative Commons Attribution 4.0 International License.": "cc-by",
        f"{gnu} 2.": "gpl-2",
        f"{gnu} 3.": "gpl-3",
        gnu.replace("General", "Lesser General") + " 3.": "lgpl-3",
        "Licensed under the Apache License, Version 1.1.": "apache-1.1",
        f"{work} a fair and proprietary international license.": "",
        "This work is licensed under a very kind and now well known Creative Commons Attribution 4.0 International License.": "cc-by",
        f"{gnu} 2. {work} a Creative Commons Attribution 4.0 International License.": "cc-by,gpl-2",
    }
    table = [(i, f"Some words before. {text} Some words after.") for i, text in enumerate(cases)]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(table, "doc_id long, text string")))
    assert [found[i].labels for i in range(len(cases))] == list(cases.values())


def test_url_trees_judge_held_out_urls(spark):
    urls_of = lambda a, b: [(i, f"https://h{i}.{'bad.biz' if i % 2 else 'good.edu'}/p/{i}?a=1" if i % 2 else f"http://w{i}.good.edu/en") for i in range(a, b)]
    split = lambda df: df.withColumns({"host": urls.url_host(F.col("url")), "path": urls.url_path(F.col("url"))})
    known = split(spark.createDataFrame(urls_of(0, 300), "id long, url string")).withColumn("label", (F.col("id") % 2).cast("double"))
    new = split(spark.createDataFrame(urls_of(300, 400), "id long, url string"))
    judged = urls.classify_urls(new, known).select("id", "blocked").collect()
    assert np.mean([(r.blocked > 0.5) == (r.id % 2 == 1) for r in judged]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "no scheme"), (3, "x://A.Example.NET/en/q?u=1")], "page_id long, url string")
    assert [(r.host, r.path, r.rule) for r in urls.judge_urls(odd).orderBy("page_id").collect()] == [("", "", None), ("", "", None), ("a.example.net", "/en/q", "example.net/en/")]


def test_url_rules_equal_brute_force(spark):
    # Invented URLs, with clashing column names, repeated rows and odd ones.
    draw = np.random.default_rng(4)
    pick = lambda *options: str(draw.choice(options))
    made = [
        pick("http://", "HTTPS://", "x", "://") + pick("", "a.", "WWW.", "not") + pick("example.net", "Example.COM", "site.org", "net", "other.biz")
        + pick("", "/", "/en/", "/de/x", "/fr/", "/fr", "?/en/", "#a") + pick("", "?u=http://b.net/", "#", "/p?a=1&b=2")
        for _ in range(300)
    ] + [None, "", "http://", "http://net\n/en/"]
    table = spark.createDataFrame([(i, u, "kept", 1, "old") for i, u in enumerate(made + made[:5])], "page_id long, url string, features string, prediction int, host string")
    found = {r.page_id: r for r in urls.judge_urls(table).collect()}
    assert len(found) == len(made) + 5 and {(r.features, r.prediction) for r in found.values()} == {("kept", 1)}
    for i, url in enumerate(made + made[:5]):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [r for r in urls.RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule), url
        assert rule is None or found[i].verdict == urls.RULES[rule]


def test_suffix_statistics_count_all_labelled_urls(spark, monkeypatch):
    monkeypatch.setattr(urls, "TRAINING_LIMIT", 5)
    rows = [(f"http://h{i}.s{i % 50}.biz/", f"h{i}.s{i % 50}.biz", "/", float(i % 50 < 25)) for i in range(500)]
    labelled = spark.createDataFrame(rows, "url string, host string, path string, label double")
    found = urls.with_suffix_shares(urls.with_features(labelled.drop("label")), labelled).select("suffix", "suffix_share").distinct().collect()
    assert {r.suffix: r.suffix_share for r in found} == {f"s{k}.biz": pytest.approx((11 if k < 25 else 1) / 12) for k in range(50)}
    assert urls.classify_urls(labelled.drop("label"), labelled).count() == 500


def test_neighbours_reach_recall(spark):
    vectors = np.random.default_rng(5).normal(size=(600, 12)).astype(np.float32)
    vectors[100:140] = vectors[100]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12)]
    usable = neighbours.usable_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>"))
    found = neighbours.search_index(neighbours.build_index(usable, 5), usable.where("vec_id % 20 = 0"), 5).collect()
    exact = vectors.astype(float) @ vectors.T.astype(float)
    np.fill_diagonal(exact, -np.inf)
    best = {i: set(np.lexsort((np.arange(600), -exact[i].round(9)))[:5].tolist()) for i in range(0, 600, 20)}
    assert len(found) == 150 and np.mean([r.vec_id in best[r.query_id] for r in found]) >= 0.9


def test_the_queries_of_a_block_search_a_graph_together(monkeypatch):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1000, 16))
    vectors[:400] = vectors[0] + 1e-7 * rng.normal(size=(400, 16))  # near copies, more than a search keeps
    points = neighbours.on_sphere(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    graph, searches, explore = neighbours.build_graph(points), [], neighbours.explore
    monkeypatch.setattr(neighbours, "explore", lambda *args: searches.append(1) or explore(*args))
    queries = points[400:600]
    found = neighbours.search_graph(points, graph, queries)
    assert len(searches) == len(graph)
    best = np.argsort(-(queries @ points.T), axis=1)[:, :20]
    assert np.mean([len({*a} & {*b}) / 20 for a, b in zip(best.tolist(), found.tolist())]) >= 0.9
    few = neighbours.search_graph(points[:50], neighbours.build_graph(points[:50]), queries)
    assert all({*range(50)} <= {*row} for row in few.tolist())


STAGES = [quality.good_documents, simhash.distinct_documents, suffixes.without_repeats, mixing.mixed_corpus, bpe.tokenized_documents]


@pytest.mark.parametrize("stage", STAGES)
@pytest.mark.parametrize("empty", [False, True])
def test_stages_take_clashing_columns_and_empty_tables(spark, docs, tmp_path, stage, empty):
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    clashing = docs.withColumns({c: F.lit("kept") for c in ("score", "size", "position", "root", "fingerprint", "n_words")})
    result = stage(spark, clashing.where("false") if empty else clashing, str(tmp_path))
    got = result.collect()
    assert result.columns[: len(clashing.columns)] == clashing.columns
    assert bool(got) != empty and {r.score for r in got} <= {"kept"}
