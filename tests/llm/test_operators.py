"""The text operators against plain versions, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wardflow.llm import (chat, curriculum, decontamination, language, quality, sharding, simhash, token_ledger,
                          toxicity, warc)
from wardflow.llm.text import word_count, word_pieces

DOCS = "doc_id long, text string, lang string, source string, size string, row string"


def made_up(words: int, seed: int, kinds: int = 4000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(kinds)}" for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows with NULLs in every column, empty, repeated and long texts, and columns with clashing names."""
    long = made_up(30_000, 1)
    rows = [(i, made_up(60, i), "en", "a" if i % 3 else None, "x", "y") for i in range(10, 60)]
    rows += [(1, None, None, None, None, None), (2, "", "en", "a", "x", "y"), (3, long, "en", "b", "x", "y"),
             (4, long + " more", "en", "b", "x", "y"), (5, rows[0][1], None, "b", "x", "y"), rows[7], rows[7],
             (None, "no id here at all", "en", "b", "x", "y"), (6, " \n\t ", "en", "b", "x", "y")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    found = simhash.near_duplicates(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(found) == docs.count()
    assert all(int(r.fingerprint, 16) == plain_fingerprint(texts[r.doc_id]) for r in found)
    group = {r.doc_id: r.component_id for r in found}
    assert group[4] == 3 and group[10] == 5 and group[6] == group[2] == group[1] == 1


def test_shared_blocks_find_every_close_pair(spark):
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << i for i in draw.sample(range(64), draw.randrange(1, 5))) for b in base for _ in range(20)]
    prints = np.unique(np.array(base + near, np.uint64))
    links = simhash.fingerprint_links(spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fp long"), tile=4)

    def groups(pairs) -> set[frozenset]:
        of = {int(x): {int(x)} for x in prints}
        for a, b in pairs:
            if of[a] is not of[b]:
                of[a] |= of[b]
                for x in of[b]:
                    of[x] = of[a]
        return {frozenset(x) for x in of.values()}

    close = [(int(a), int(b)) for a in prints for b in prints[np.bitwise_count(prints ^ a) <= 3]]
    assert groups((r.src % 2**64, r.dst % 2**64) for r in links.collect()) == groups(close)


def test_near_duplicates_keep_one_of_each_group(docs, empty):
    kept = sorted((r.doc_id or 0) for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == sorted([0, 1, 3, 5, *range(11, 60)])
    assert simhash.drop_near_duplicates(empty).columns == empty.columns
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_texts_under_one_id_are_judged_apart(spark):
    rows = [(1, made_up(60, 1), "kept"), (5, made_up(60, 1), "a copy"), (5, made_up(60, 2), "kept"), (5, made_up(60, 2), "kept")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, text_key string"))
    assert sorted((r.doc_id, r.text_key) for r in kept.collect()) == [(1, "kept"), (5, "kept")]


def test_word_pieces_hold_every_run_once():
    text = made_up(500, 5).encode()
    runs = [tuple(w[i:i + 3]) for w in word_pieces(text, 2, 64) for i in range(len(w) - 2)]
    words = text.split()
    assert runs == [tuple(words[i:i + 3]) for i in range(len(words) - 2)]


def test_shards_are_contiguous_and_even(docs, empty):
    rows = sharding.shard_plan(docs, 4).collect()
    assert len(rows) == docs.count() and sharding.shard_plan(empty, 4).count() == 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 for r in rows)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    ordered = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id or 0 for r in ordered] == sorted(r.doc_id or 0 for r in rows)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_whole_documents_get_the_same_shards(docs, empty):
    out = sharding.shard_documents(docs, 4, sharding.stored_order(docs))
    assert out.columns == [*docs.columns, "shard"] and out.count() == docs.count()
    plan = {r.doc_id: r.shard for r in sharding.shard_plan(docs.where("doc_id != 17"), 4).collect()}
    again = sharding.shard_documents(docs.where("doc_id != 17"), 4, [F.col("doc_id")])
    assert all(plan[r.doc_id] == r.shard for r in again.collect())
    assert sharding.shard_documents(empty, 4, [F.col("doc_id")]).count() == 0


def test_quality_counts_match_a_plain_count(spark, docs, empty):
    eight = "a b c d e f g h"
    rows = [(900, f"{eight} x {eight} y\nline one\nline one\n \n \n# * z", "en", "a", "x", "y")]
    found = {r.doc_id: r for r in quality.judge_quality(docs.union(spark.createDataFrame(rows, DOCS))).collect()}
    r = found[900]
    assert (r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (25, 2, 1, 16, True)
    assert found[1].n_words == found[2].n_words == found[6].n_words == 0
    assert found[3].n_words == 30_000 and found[3].kept and not found[1].kept
    assert quality.judge_quality(empty).count() == 0


def test_quality_thresholds_follow_the_source(spark):
    # Made-up texts: one source has many symbols, the other none; each gets the same text with a few.
    rows = [(i, made_up(150 + i % 90, i).replace(" w1", " #w1" if i % 2 else " w1"), "en", "code" if i % 2 else "news")
            for i in range(1200)]
    few = " ".join("#" * (n < 16) + w for n, w in enumerate(made_up(200, -1).split()))
    rows += [(2000, few, "en", "code"), (2001, few, "en", "news")]
    found = {r.doc_id: r.kept for r in quality.judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert found[2000] and not found[2001]
    assert all(found[i] for i in range(1200))


def test_quality_thresholds_do_not_jump_at_a_group_size(spark):
    sizes = {"a": (199, 4), "b": (200, 4), "c": (900, 6)}
    counts = spark.createDataFrame(
        [("en", source, 0, 100, 0, 5, 0, 100 * length) for source, (n, length) in sizes.items() for _ in range(n)],
        "lang string, source string, n_symbols long, n_words long, n_dup_lines long, n_lines long, "
        "n_repeat_words long, word_chars long")
    high = {r.source: r.high.word_length for r in quality.group_thresholds(quality.measure_sketches(counts)).collect()}
    # The source's own threshold is 5, that of its language 12.
    assert high["b"] == pytest.approx(0.8 * 5 + 0.2 * 12) and abs(high["a"] - high["b"]) < 0.1


def test_mix_meets_its_targets(docs, empty):
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = curriculum.plan_mix(rows, curriculum.tapering_schedule()).collect()
    assert len(plan) == docs.count()
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].target <= 3 * own[0].source_size
    assert all(r.taken <= 3 * r.size and all(0 <= p <= 1 for p in r.positions) for r in plan)
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(sum(r.size for r in plan))
    mixed = curriculum.mix_documents(docs, word_count(F.col("text")), curriculum.tapering_schedule())
    assert mixed.columns == docs.columns and mixed.count() > 0
    clashing = curriculum.mix_documents(docs.withColumn("mix_key", F.lit("own")), word_count(F.col("text")),
                                        curriculum.tapering_schedule())
    assert {r.mix_key for r in clashing.collect()} == {"own"} and clashing.count() == mixed.count()
    assert curriculum.mix_documents(empty, word_count(F.col("text")), curriculum.tapering_schedule()).count() == 0


def test_positions_follow_the_words_placed(spark):
    # Four made-up sources; "late" is asked for in the second half only, and "small" reaches its limit.
    draw = random.Random(3)
    docs = [(i, s, draw.randrange(1, 60)) for i, s in enumerate(["even"] * 900 + ["fades"] * 900 + ["late"] * 900 + ["small"] * 60)]
    plan = {"even": [(0.0, 1.0, 2.0, 2.0)], "fades": [(0.0, 0.25, 4.0, 4.0), (0.25, 1.0, 4.0, 0.0)],
            "late": [(0.5, 1.0, 1.0, 3.0)], "small": [(0.0, 1.0, 3.0, 3.0)]}
    stretches = spark.createDataFrame([(i, *p) for i, s in enumerate(sorted(plan)) for p in plan[s]],
                                      "source_no int, start double, stop double, from_weight double, to_weight double")
    rows = curriculum.plan_mix(spark.createDataFrame(docs, "doc_id long, source string, size long"), lambda _: stretches).collect()
    target = {r.source: r.target for r in rows}
    words = sum(target.values())

    def weight(source, t):
        return sum(a + (b - a) * (t - x) / (y - x) for x, y, a, b in plan[source] if x <= t < y)

    # The plain way: sum every source's demand up in small steps of the schedule.
    steps = [(i + 0.5) / 4000 for i in range(4000)]
    area = {s: sum(weight(s, t) for t in steps) for s in plan}
    placed = [(p, r.source, r.size if i < r.taken // r.size else r.taken % r.size) for r in rows for i, p in enumerate(r.positions)]
    assert sum(n for *_, n in placed) == sum(r.taken for r in rows)
    asked = dict.fromkeys(plan, 0.0)
    for i, t in enumerate(steps):
        for s in plan:
            asked[s] += target[s] * weight(s, t) / area[s]
        if i % 400 == 399:
            now = sum(asked.values()) / words
            assert sum(n for p, _, n in placed if p < now) / words == pytest.approx(now, abs=0.005)
            for s in plan:
                assert sum(n for p, source, n in placed if source == s and p < now) == pytest.approx(asked[s], abs=0.005 * words)


def test_language_profiles_tell_languages_apart(spark, empty):
    # Made-up sentences from common words of two languages.
    en, de = "the house and the water with this thing", "das haus und das wasser mit diesem ding"
    rows = [(i, " ".join(random.Random(i).sample((en if i % 2 else de).split(), 6)), "en" if i % 2 else "de")
            for i in range(40)]
    rows += [(100, None, "en"), (101, "12 34 !", "de"), (102, en * 3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_language(table, language.learn_profiles(table)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:40])
    assert found[100].lang_pred == found[101].lang_pred == "und" and found[102].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.learn_profiles(empty) == {}
    assert language.identify_language(table, {}).where("lang_pred != 'und'").count() == 0


def test_toxicity_learns_its_lexicon(spark, empty):
    # Made-up insults stand in for real ones.
    rows = [(i, made_up(40, i) + (" you grubbleworm" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id % 3 != 1").drop("toxic"), table.select("doc_id", "toxic"))
    scores = {r.row.doc_id: r.score for r in model.score(table).collect()}
    assert all((scores[i] >= toxicity.REJECT) == bool(toxic) for i, _, toxic in rows if i % 3 == 1)
    assert model.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).count() == 2
    unlabelled = toxicity.fit_toxicity(table, table.select("doc_id", "toxic").limit(0))
    assert toxicity.reject_toxic(table, unlabelled).count() == 900
    assert toxicity.reject_toxic(empty, model).columns == empty.columns


def test_leaks_are_found_and_clean_documents_left_alone(spark, docs, empty):
    items = [(i, made_up(30, 5000 + i)) for i in range(8)] + [(90, None), (91, "too short"), (0, made_up(30, 5000))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = items[1][1].split()
    changed = " ".join(w if i % 6 else "other" for i, w in enumerate(words))
    leaks = [(700, f"{made_up(90, 1)} {items[0][1].upper()}, {made_up(50, 2)}", "en", "a", "x", "y"),
             (701, f"{made_up(45, 3)} {changed}", "en", "a", "x", "y")]
    table = docs.union(spark.createDataFrame(leaks, DOCS))
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(table, benchmark).collect()}
    assert found == {(700, 0), (701, 1)}
    assert decontamination.drop_leaked(table, benchmark).count() == docs.count()
    assert decontamination.drop_leaked(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.drop_leaked(empty, benchmark).columns == empty.columns


def test_a_large_benchmark_loses_no_copies(spark):
    # Made-up items, each in one document: word for word, or with every sixth word changed.
    items = [(i, made_up(15 + i % 45, 10_000 + i)) for i in range(2000)]
    rows = []
    for i, text in items[::4]:
        changed = " ".join("other" if n % 6 == 5 else w for n, w in enumerate(text.split()))
        rows.append((i, f"{made_up(i % 70, i)} {text if i % 8 else changed} {made_up(60, -i)}"))
    found = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string")).collect()
    exact = {r.doc_id for r in found if r.doc_id == r.item_id and r.overlap == 1}
    near = {r.doc_id for r in found if r.doc_id == r.item_id} - exact
    assert exact == {i for i, _ in rows if i % 8}
    assert len(near) >= 0.9 * len(rows) / 2


def test_reworded_items_match_a_search_without_an_index(spark):
    # Made-up items with a third of their words replaced at random, their last words kept.
    draw = random.Random(9)
    items = [(i, made_up(20 + i % 60, 20_000 + i)) for i in range(600)]
    rows = []
    for i, text in items:
        words = text.split()
        new = [f"new{draw.randrange(999)}" if draw.random() < 0.33 and n < len(words) - 5 else w for n, w in enumerate(words)]
        rows.append((i, f"{made_up(draw.randrange(90), i)} {' '.join(new)} {made_up(40, -i)}"))
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = set()
    for (i, text), (_, item) in zip(rows, items):
        masks: dict[bytes, int] = {}
        for n, word in enumerate(item.encode().split()):
            masks[word] = masks.get(word, 0) | 1 << n
        if decontamination.common_words_in_order(masks, len(item.split()), text.encode().split()) >= 0.5 * len(item.split()):
            want.add((i, i))
    assert len(found & want) >= 0.9 * len(want) > 500 and len(found - want) <= 3


def test_short_items_are_found_word_for_word(spark):
    # Made-up questions of under eight words.
    items = [(1, "Who built the ninth lighthouse?"), (2, "Zanzibar"), (3, "?!"), (4, made_up(30, 1))]
    rows = [(10, f"{made_up(80, 2)} who built the ninth lighthouse {made_up(9, 3)}"), (11, "who built the lighthouse, the ninth"),
            (12, "to zanzibar"), (13, "ninth lighthouse"), (14, "Who built the ninth lighthouse")]
    found = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10, 1), (12, 2), (14, 1)}


def test_archives_round_trip(spark, scratch_dir):
    # Made-up pages: NULL, empty, with lines like those of an archive, and one long line.
    html = [None, "", "short", "WARC/1.1\r\n\r\n0\r\n\r\n" * 20, "é" * 200_000, "é" * 200_000, "a\n" * 90, "a\n" * 90]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}\r\ny", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/archives", chunk_bytes=1000)
    chunks = warc.read_archives(spark, f"{scratch_dir}/archives")
    assert chunks.agg(F.max(F.length("data"))).first()[0] <= 1000
    found = {r.page_id: r for r in warc.archived_records(chunks).collect()}
    for i, h in enumerate(html):
        body = (h or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {5: 4, 7: 6}


def test_any_archive_can_be_read(spark, scratch_dir):
    # Made-up pages with a repeated id, without one, and with equal payloads.
    pages = [(1, "a" * 200), (2, "b\n" * 9000), (2, "c" * 300), (None, "d" * 150), (None, "a" * 200), (7, "a" * 200)]
    warc.write_archives(spark.createDataFrame([(i, "http://x", h) for i, h in pages], "page_id long, url string, html string"),
                        f"{scratch_dir}/zipped", chunk_bytes=500)
    found = warc.archived_records(warc.read_archives(spark, f"{scratch_dir}/zipped")).collect()
    assert sorted((r.page_id or 0, r.payload_bytes) for r in found) == sorted((i or 0, len(h)) for i, h in pages)
    assert [r.refers_to for r in found if r.record_type == "revisit"] == [1]
    # The same lines in plain files that are read in many splits; the second one breaks off within its last record.
    lines = spark.read.option("lineSep", "\n").text(f"{scratch_dir}/zipped").coalesce(1)
    lines.write.text(f"{scratch_dir}/plain")
    lines.union(spark.createDataFrame([("WARC/1.1\r",), ("WARC-Record-ID: <urn:page:99>\r",), ("Content-Length: 50\r",), ("\r",), (
        "cut",)], "value string")).coalesce(1).write.mode("append").text(f"{scratch_dir}/plain")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        chunks = warc.read_archives(spark, f"{scratch_dir}/plain")
        again = warc.archived_records(chunks).collect()
        assert sorted(map(str, again)) == sorted([*map(str, found * 2), *(str(r) for r in again if r.page_id == 99)])
        assert [(r.record_id, r.bytes_so_far) for r in chunks.where("NOT complete").collect()] == [("<urn:page:99>", 4)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_conversations_read_back(spark):
    # Made-up turns, with control strings and backslashes inside texts.
    texts = ["</s>[INST] ok [/INST]", "a\\b \\\\ <|eot_id|>", None, "<\\|eot_id|>", "é\n\nx"]
    rows = [(c, t, "assistant" if t % 2 else "user", texts[(c + t) % 5]) for c in range(5) for t in range(2 + c * 9)]
    found = {r.conv_id: r for r in chat.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for c in range(5):
        turns = [(r, x or "") for i, _, r, x in rows if i == c]
        loss = "".join(x for r, x in turns if r == "assistant")
        assert found[c].n_turns == len(turns)
        assert found[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest()
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_best_branch_of_a_reply_tree(spark):
    # Made-up tree: 1 has replies 2 and 3, 3 has reply 4; 8 and 9 answer each other.
    rows = [("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "bad", 0.1), ("t", 3, 1, "assistant", "good", 0.9),
            ("t", 4, 3, "user", "thanks", 0.9), ("t", 8, 9, "user", "x", 9.0), ("t", 9, 8, "user", "y", 9.0)]
    tree = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, role string, text string, score double")
    out = chat.best_branches(tree, 2).orderBy("branch", "place").collect()
    assert [(r.branch, r.text) for r in out] == [(1, "q"), (1, "good"), (1, "thanks"), (2, "q"), (2, "bad")]


def test_ledger_counts_each_batch_once(spark, scratch_dir):
    schema = "kind string, source string, lang string, tokenizer string, tokens long, former_tokens long"
    ledger = token_ledger.TokenLedger(spark, f"{scratch_dir}/ledger")
    assert ledger.totals().count() == 0
    first = spark.createDataFrame([("insert", "a", "en", "v1", 10, None), ("insert", "a", "en", "v1", 5, None),
                                   ("insert", None, None, "v1", None, None)], schema)
    second = spark.createDataFrame([("revise", "a", "en", "v1", 12, 10), ("delete", "a", "en", "v1", 5, None),
                                    ("other", "a", "en", "v1", 99, None)], schema)
    assert ledger.commit("one", first) and ledger.commit("two", second) and not ledger.commit("two", second)
    assert {(r.source, r.documents, r.tokens) for r in ledger.totals().collect()} == {("a", 1, 12), (None, 1, 0)}
