"""The corpus operators against brute force, round trips and odd rows.  All texts are made up."""

from __future__ import annotations

import itertools
import os
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from reelstats.llm import (chat, decontamination, language_id, lattice_lm, line_chunks, mixing, near_duplicates, toxicity,
                           vector_search, weak_quality)

# All texts here are made up for the tests.
FIRST = "The quick brown fox jumps over the lazy dog while seven old sailors watch from the harbour wall and sing. "
SECOND = "Nobody in the village could remember a colder winter, and the baker gave warm bread to every child. "


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in any column, empty and very long texts, repeated rows and ids, and columns called like results."""
    rows = [(1, FIRST + SECOND, "en", "a", 0.5), (1, FIRST + SECOND, "en", "a", 0.5), (2, FIRST + SECOND, None, None, None),
            (None, "Some text without an id.", "en", "b", 1.0), (3, None, "en", "a", 1.0), (4, "", "en", "b", 1.0),
            (5, "!?! ...", None, "b", 1.0), (6, (SECOND + "\n") * 2000, "en", "a", 1.0), (6, "Another text of id six.", "en", "a", 1.0),
            (7, "x" * 50_000, "en", "b", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double").repartition(3)


SYLLABLES = "ba do ke li mu na po ri su ta ve zo".split()


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]


def test_languages_are_told_apart(spark, odd_docs):
    rows = [(f"der hund und die katze {k} schlafen nicht", "de") for k in range(5)] + [
        (f"the dog and the cat {k} are sleeping", "en") for k in range(5)] + [("le chien", None), (None, "fr")]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert set(profiles) == {"de", "en"}
    new = spark.createDataFrame([("die hunde und katzen",), ("these cats and dogs",), ("123",), (None,)], "text string")
    found = language_id.identify(new, profiles).collect()
    assert [r.lang_pred for r in found] == ["de", "en", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.identify(odd_docs, profiles).count() == 10
    assert {r.lang_pred for r in language_id.identify(odd_docs, {}).collect()} == {"und"}


def brute_hits(text: str | None, items: list[tuple[str, str]]) -> tuple[int, list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, ids = set(), set()
    for item, own in items:
        own = decontamination.words_of(own)
        for window in [own[k:k + 10] for k in range(max(1, len(own) - 9))] if own else []:
            for k in range(len(words) - len(window) + 1):
                if words[k:k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    ids.add(item)
    return len(hit), sorted(ids)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_items_are_found_like_by_brute_force(spark, block_bytes):
    items = [("q1", " ".join(prose(1, 14))), ("q2", "Short, one?"), ("q3", " ".join(prose(1, 12))), ("q4", "..."), ("q5", None)]
    texts = [" ".join(prose(2, 5)) + " -- " + ", ".join(prose(1, 13)).upper() + " end", "a SHORT one here; short one", None, "",
             " ".join(prose(1, 9)), "é " + " ".join(prose(1, 12))]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes)
    for row in found.collect():
        assert (row.n_hit, row["items"]) == brute_hits(row.text, [i for i in items if i[1]]), row
        covered = sum(len(decontamination.words_of(row.text[s.start:s.end])) for s in row.spans)
        assert covered == row.n_hit


def test_benchmark_scan_takes_odd_rows(spark, odd_docs):
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.find_items(odd_docs, none).filter("n_hit > 0").count() == 0


def test_mix_meets_its_targets(spark, odd_docs):
    draw = random.Random(5)
    rows = [(k, " ".join(["w"] * draw.randint(1, 30)), draw.choice("aaaaaabc")) for k in range(600)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), shard_words=1000, block_words=50)
    found = plan.toPandas()
    for _, own in found.groupby("source"):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 30
        assert own["size"].sum() == own.source_size.iloc[0]
    assert (found.taken <= 2 * found["size"]).all()
    drawn = mixing.draw_mix(plan)
    assert drawn.count() == found.copies.sum()
    assert drawn.groupBy("shard").count().count() > 3
    assert sorted(map(repr, plan.collect())) == sorted(map(repr, plan.collect()))
    odd = mixing.plan_mix(odd_docs).toPandas()
    assert len(odd) == 10 and odd[odd.text.isna()].taken.eq(0).all()


def test_mix_keeps_columns_called_like_its_own_steps(spark):
    rows = [(k, "word " * (k % 7), "ab"[k % 2], k, -k) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _index long, _order long")
    found = mixing.plan_mix(docs)
    assert sorted(tuple(r)[:5] for r in found.collect()) == rows
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_a_mix_of_very_many_words_has_no_more_blocks_than_can_be_drawn(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 10)
    docs = spark.createDataFrame([(k, "word " * 50, "a") for k in range(100)], "doc_id long, text string, source string")
    found = mixing.plan_mix(docs, block_words=1, shard_words=2000).toPandas()
    assert abs(found.taken.sum() - found.target.iloc[0]) <= 50
    assert {s for shards in found.shards for s in shards} == {0, 1, 2, 3}


def test_pipeline_stages_keep_the_columns_of_the_documents(spark, tmp_path):
    text = [" ".join(prose(k, 120)) + "." for k in range(12)]
    leak = " ".join(prose(99, 30))
    rows = [(k, t, "a", "mine", k, f"s{k}", -k) for k, t in enumerate([*text, f"{text[0]} {leak}"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, keep string, n_hit long, removed_lines string, "
                                       "quality_score long")
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(tuple, clean.collect())) == rows[:12]
    lines = corpus_pipeline.remove_repeated_passages(spark, docs.filter("doc_id < 12"), str(tmp_path))
    assert sorted(map(tuple, lines.collect())) == rows[:12]
    fine = corpus_pipeline.keep_fine_documents(spark, docs, str(tmp_path))
    assert fine.columns == docs.columns and set(map(tuple, fine.collect())) <= set(rows)


def test_a_source_of_many_documents_is_taken_exactly_twice(spark):
    many = spark.range(300_000).selectExpr("id doc_id", "'word' text", "'a' source")
    large = spark.range(20).selectExpr("-1 - id doc_id", "repeat('word ', 60000) text", "'b' source")
    taken = mixing.plan_mix(many.union(large)).filter("source = 'a'").groupBy("taken", "target").count().collect()
    assert [tuple(r) for r in taken] == [(2, 600_000.0, 300_000)]


def test_targets_stop_at_twice_the_source():
    targets = mixing.target_sizes({"a": 10, "b": 100, None: 100})
    assert targets["a"] == 20 and sum(targets.values()) == pytest.approx(315)
    assert targets["b"] * 2 == pytest.approx(targets[None])


def test_splitting_tree_uses_every_block_once():
    quotas = [40, 7, 0, 100]
    source, block = map(np.array, zip(*[(s, b) for s, n in enumerate(quotas) for b in range(n)]))
    shard = mixing.SplittingTree(quotas, 5, 3).shard_of(source, block)
    assert sorted(np.bincount(shard, minlength=5)) in ([29, 29, 29, 30, 30], [28, 29, 30, 30, 30])
    assert (shard == mixing.SplittingTree(quotas, 5, 3).shard_of(source, block)).all()


def test_similar_documents_share_a_class(spark, odd_docs):
    base = [prose(k, 120) for k in range(12)]
    rows = [(k, " ".join(b)) for k, b in enumerate(base)]
    for k in range(6):
        rows += [(20 + k, " ".join([*base[k][:60], "changed", *base[k][61:]])), (40 + k, " ".join(base[k]).upper() + "!")]
    rows += [(60, " ".join(base[9][:60] + prose(99, 60)))]
    found = {r.doc_id: r for r in near_duplicates.join_similar(
        spark.createDataFrame(rows, "doc_id long, text string"), block=2).collect()}
    for doc in found:
        own = doc % 20 if doc < 60 else 60
        assert (found[doc].class_id, found[doc].links) == (own, int(own < 6))
    assert found[0].copies == 2
    odd = near_duplicates.join_similar(odd_docs).collect()
    assert len(odd) == 10 and {r.class_id for r in odd if r.doc_id in (1, 2)} == {1}
    kept = near_duplicates.keep_first(odd_docs)
    assert kept.columns == odd_docs.columns and kept.filter("doc_id in (1, 2)").count() == 1 and kept.count() == 8
    assert near_duplicates.join_similar(odd_docs.limit(0)).count() == 0


def test_repeated_passages_stay_once(spark, odd_docs):
    passage = "".join(" ".join(prose(500 + k, 6)).capitalize() + ". " for k in range(12))
    own = ["".join(" ".join(prose(50 * d + k, 7)).capitalize() + ".\n" for k in range(10)) for d in range(1, 5)]
    rows = [(d, text + passage + "\n" + text[::-1]) for d, text in enumerate(own)] + [(9, "Unique text. It stays as it is.\n")]
    found = {r.doc_id: r for r in line_chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(passage in r.text for r in found.values()) == 1
    for doc, text in rows:
        assert doc == 9 and found[doc].text == text or doc < 9 and found[doc].text.startswith(own[doc][:60])
    odd = line_chunks.remove_repeats(odd_docs)
    assert odd.count() == 10 and odd.filter("text is null").count() == 1


def test_any_repeated_run_of_enough_words_is_cut_out(spark):
    draw, rows, passages = random.Random(5), [], []
    for k in range(60):
        words = prose(1000 + k, draw.randint(25, 70))
        # Every third passage is one line without punctuation, the others have lines of any length.
        passages.append(" ".join(w + "," * (k % 3 > 0 and draw.random() < 0.3) for w in words) + ". ")
        rows += [(2 * k + side, " ".join(prose(5000 + 2 * k + side, 40)) + ". " + passages[k] + " ".join(prose(9000 + 2 * k + side, 40)))
                 for side in (0, 1)]
    found = {r.doc_id: r.text for r in line_chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, passage in enumerate(passages):
        pair = [(found[2 * k + side], dict(rows)[2 * k + side]) for side in (0, 1)]
        assert sorted(new == old.replace(passage, "") for new, old in pair) == [False, True]
        assert sorted(new == old for new, old in pair) == [False, True]


def test_a_text_of_one_repeated_line_keeps_a_whole_passage(spark):
    docs = spark.createDataFrame([(1, "la la la\n" * 100)], "doc_id long, text string")
    assert line_chunks.remove_repeats(docs).first().text == "la la la\n" * 9


def test_junk_is_told_from_prose_without_labels(spark, odd_docs):
    fine = [" ".join(prose(k, 60)).capitalize() + "." for k in range(120)]
    junk = ["!! ".join(prose(k, 40)).upper() for k in range(15)] + ["na na na na " * 15 for _ in range(5)]
    docs = spark.createDataFrame([(t,) for t in fine + junk], "text string")
    model = weak_quality.learn(docs)
    new = spark.createDataFrame([(" ".join(prose(999, 50)) + ".",), ("?? ".join(prose(998, 50)).upper() + "!!",), (None,)], "text string")
    kept = [r.keep for r in weak_quality.score_quality(docs, model).collect()]
    assert kept == [True] * 120 + [False] * 20
    assert weak_quality.score_quality(new, model).first().keep
    assert weak_quality.score_quality(odd_docs, model).count() == 10
    assert weak_quality.learn(odd_docs.limit(0))[1] == 0


def test_gradients_match_differences():
    words = toxicity.Words(pa.array([" ".join(prose(1, 50)), "ba do"]))
    model = {k: v.astype(np.float64) for k, v in toxicity.new_model(1).items()}
    rows, kept = np.arange(len(words.text)), {}
    toxicity.forward(model, words, toxicity.embedded(model, words), rows, kept)
    slopes = toxicity.backward(model, words, toxicity.embedded(model, words), kept, np.ones(len(rows)))
    for name, place in (("forth", (2, 3)), ("back", (1, 20)), ("attention", (4,)), ("output", (9,)), ("input", (3, 30))):
        ends = []
        for step in (-1e-2, 1e-2):
            moved = {k: v.copy() for k, v in model.items()}
            moved[name][place] += step
            ends.append(toxicity.forward(moved, words, toxicity.embedded(moved, words), rows).sum())
        assert slopes[name][place] == pytest.approx((ends[1] - ends[0]) / 2e-2, rel=0.05, abs=2e-3), name


def test_a_passage_of_half_a_window_is_read_whole_at_any_place():
    for place in range(200):
        text = ["clean"] * place + [f"toxic{k}" for k in range(16)] + ["clean"] * (200 - place)
        words = toxicity.Words(pa.array([" ".join(text)]))
        passage = set(words.word[place:place + 16])
        assert any(passage <= set(window) for window in words.windows)


def test_toxic_words_are_learned(spark, odd_docs):
    texts = [random.Random(k).choices(prose(0, 300), k=60) for k in range(300)]
    for k in range(0, 300, 3):
        texts[k][k % 60] = "grumblefink"  # stands for an insult
    model = toxicity.train([" ".join(t) for t in texts[:240]], np.arange(240) % 3 == 0)
    found = toxicity.score_toxicity(spark.createDataFrame([(" ".join(t),) for t in texts[240:]], "text string").coalesce(1), model)
    assert np.mean([r.predicted == (k % 3 == 0) for k, r in enumerate(found.collect())]) >= 0.95
    scored = toxicity.score_toxicity(odd_docs, model)
    assert scored.count() == 10 and scored.filter("text is null and score = 0").count() == 1


def test_lattice_sums_over_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "▁ab"]
    weights = np.log(np.array([.1, .1, .2, .1, .1, .1, .1, .05, .15]))
    model = lattice_lm.Pieces(pieces, weights, 1)
    chance = dict(zip(pieces, np.exp(weights)))
    for word in ("ab", "abba", "b"):
        whole, total = "▁" + word, 0.0
        for cuts in itertools.product((0, 1), repeat=len(whole) - 1):
            parts = "".join(c + "|" * cut for c, cut in zip(whole, (*cuts, 0))).split("|")
            total += np.prod([chance.get(p, 0) for p in parts])
        assert model.log_chance([word])[0, 0] == pytest.approx(np.log(total * 0.15), rel=1e-5)


def test_long_words_cost_what_their_characters_cost():
    pieces, weights = ["▁", "a", "b", "ab"], np.log([0.2, 0.3, 0.2, 0.15, 1e-4, 0.15])
    model = lattice_lm.Model(lattice_lm.Pieces(pieces, weights, 2), np.array([100.0, 40.0]), np.array([20.0, 10.0]), np.ones(2) / 2)
    word = "ab" * 5000
    # The sum over all segmentations, scaled at each place: the last two sums and the log of what was taken out.
    before, now, taken = 0.0, 0.2, 0.0
    for k, letter in enumerate(word):
        before, now = now, now * (0.3 if letter == "a" else 0.2) + (before * 0.15 if letter == "b" else 0)
        before, now, taken = before / now, 1.0, taken + np.log(now)
    lattice = taken + np.log(0.15)
    rest = lattice_lm.DISCOUNT * np.array([20 / 100, 10 / 40])
    own = lattice_lm.OWN
    found = model.weights([word], np.zeros((1, 2)))[0, 1:]
    assert found == pytest.approx([lattice + np.log(rest[0]), lattice + np.log(rest[1] * (own + (1 - own) * rest[0]))], rel=1e-5)


def test_all_pieces_of_the_vocabulary_count():
    pieces, weights = lattice_lm.vocabulary(lattice_lm.default_vocabulary())
    model = lattice_lm.Pieces(pieces, weights, 1)
    for word in ("government", "international"):
        assert model.log_chance([word])[0, 0] >= weights[pieces.index("▁" + word)] + weights[-1] - 1e-4
    used = model.expected(["government", "of", "governments"], np.array([[True], [False], [True]]))[0]
    assert used[-1] == 2 and used[:-1].sum() < 4


def test_language_model_scores_every_document(spark, odd_docs):
    found = lattice_lm.learn_and_score(spark, odd_docs.selectExpr("doc_id", "text", "lang", "doc_id = 6 as held"), "held")
    rows = found.collect()
    assert len(rows) == 10 and all(r.score < 0 and np.isfinite(r.score) and r.n_known <= r.n_tokens for r in rows if r.n_tokens)
    assert {r.n_tokens for r in rows if r.doc_id in (3, 4)} == {1}


def brute_chat_cost(roles: list[str]) -> int:
    best = {chat.START: 0.0}
    for role in roles:
        new: dict[int, float] = {}
        for (state, cost), goal in itertools.product(best.items(), (1, 2, 3)):
            new[goal] = min(new.get(goal, np.inf), cost + chat.step(state, chat.role_of(role), goal)[0])
        best = new
    return int(min(c + chat.CLOSE[s] for s, c in best.items()))


def test_conversations_become_legal_at_least_cost(spark):
    draw = random.Random(3)
    talks = {k: draw.choices(["user", "assistant", "system", "tool"], k=draw.randint(1, 9)) for k in range(25)}
    rows = [(k, t, role, f"turn {t} <|end|>") for k, roles in talks.items() for t, role in enumerate(roles)]
    turns = spark.createDataFrame(rows + [(None, None, None, None)], "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r for r in chat.repair(turns).collect()}
    parts: dict[int, str] = {}
    for r in chat.repair(turns, part_turns=3).orderBy("conv_id", "part").collect():
        parts[r.conv_id] = parts.get(r.conv_id, "") + r.rendered
    for conv, roles in talks.items():
        assert whole[conv].cost == brute_chat_cost(roles)
        assert parts[conv].count("turn ") == len(roles)
        for text in (whole[conv].rendered, parts[conv]):
            assert re.fullmatch("(s)?(ua)+", "".join(m[0] for m in re.findall(r"<\|(system|user|assistant)\|>", text)))


def test_exact_search_equals_brute_force(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    found = vector_search.top_k(rows, rows.filter("vec_id % 50 = 0")).toPandas()
    vectors = {k: np.floor(np.array(v, float) * 256).astype(int) for k, v in duckdb.sql(
        f"select distinct vec_id, embedding from '{root}/embeddings.parquet'").fetchall()
        if k is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    for query in (k for k in vectors if k % 50 == 0):
        best = sorted((-int(v @ vectors[query]), k) for k, v in vectors.items() if k != query)[:5]
        own = found[found.query_id == query].sort_values("rank")
        assert list(zip(-own.score, own.vec_id)) == best


def test_toxicity_training_rows(spark):
    """Equal texts are taken once, rows without text or label never, and long texts like short ones."""
    docs = spark.createDataFrame([(k, ("word " * 3000 if k % 2 else "w ") + str(k // 4)) for k in range(40)] + [(90, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 3 and 1) for k in range(30)] + [(90, 1), (31, None)], "doc_id long, toxic int")
    rows = toxicity.choose(docs, labels, sample=6).collect()
    assert len(rows) == len({(r.toxic, r.text) for r in rows}) == 12
    assert sum(len(r.text) > 1000 for r in rows) > 2
    assert {(r.toxic, r.text) for r in toxicity.choose(docs, labels).collect()} == {
        (k % 3 and 1, docs_text) for k, docs_text in docs.limit(30).collect()}
