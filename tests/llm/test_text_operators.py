"""Operators on document texts, against brute force on rows made up here."""

from __future__ import annotations

import gc
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelens.llm import bpe, components, decontamination, language_id, language_model, near_duplicates, sharding, token_files
from farelens.llm.components import connected_components
from farelens.sources.workspace import new_run_dir

DOCS = "doc_id long, text string, row string, n_words string"
SYLLABLES = {"en": ["the", "ing", "th", "er", "and"], "fr": ["eau", "que", "les", "ch", "é"], "de": ["sch", "ung", "der", "ü", "pf"]}


def prose(rng: random.Random, words: int, language: str = "en") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: odd, short, long and repeated texts, repeated and
    missing ids, and columns named like those that operators add."""
    rng = random.Random(4)
    base = [prose(rng, 200) for _ in range(4)]
    near = [b.replace(b.split(" ")[50], "changed", 1) for b in base for _ in range(2)]
    odd = [None, "", " \n\t ", "one", "Two words", "123 !?", "日本語 テスト", "x<|endoftext|>y", "aaaa" * 3000, "a\x1cb\x85c"]
    texts = [*base, *near, *base, *odd, prose(rng, 30_000)]
    return [(i, t, "mine", "too") for i, t in enumerate(texts)] + [(3, base[0], "mine", "too"), (3, base[0], None, None), (None, "no id", "a", "b")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def tokenizer(name: str) -> tuple[str, object]:
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_bpe_gives_the_ids_of_the_merge_rules(docs, rows):
    path, library = tokenizer("byte_bpe_50k.json")
    out = bpe.encode_and_decode(docs, bpe.read_vocabulary(path))
    assert out.columns == [*docs.columns, "token_ids", "decoded_text"]
    expected = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids), t or "") for i, t, *_ in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.token_ids, "<u4").tolist()), r.decoded_text) for r in out.collect()) == expected


def test_bpe_on_random_text():
    path, library = tokenizer("byte_bpe_50k.json")
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab '\n\té²1st-.\x1c　", k=rng.randint(0, 60))) for _ in range(1500)]
    found = bpe.BytePairCodec(bpe.read_vocabulary(path)).encode(texts)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_no_codec_outlives_its_task(spark, data_root):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = spark.createDataFrame([(f"text {i}",) for i in range(40)], "text string").repartition(8)
    assert bpe.encode_and_decode(texts, bpe.read_vocabulary(path)).where("decoded_text = text").count() == 40

    def codecs_here(_):
        yield sum(type(x).__name__ == "BytePairCodec" for x in gc.get_objects())

    assert spark.sparkContext.parallelize(range(8), 8).mapPartitions(codecs_here).sum() == 0


def test_token_files_round_trip_in_order(spark, docs, rows, tmp_path):
    path, library = tokenizer("word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        token_files.write_token_files(docs, str(tmp_path / "ids"), f.read(), end_id=2)
    out = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    expected = Counter((i, tuple([*library.encode(t or "", add_special_tokens=False).ids, 2])) for i, t, *_ in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.token_ids, "<u4").tolist())) for r in out) == expected
    assert [r.doc_id for r in out] == sorted((i for i, *_ in rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in out] == np.cumsum([0, *[r.n_tokens for r in out]])[:-1].tolist()


def test_words_are_cut_where_the_library_cuts_them():
    path, library = tokenizer("word_bpe_49k.json")
    with open(path) as file:
        words = token_files.WordTokenizer(file.read())
    texts = [f"BELED{chr(c)}YES{chr(c)}, An{chr(c)}. {chr(c)}! a{chr(c)}-b" for c in range(0xC0, 0x180)]
    ids = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert words.encode(texts) == ids


def test_entropy_coder_restores_skewed_and_single_valued_ids():
    rng = np.random.default_rng(1)
    for ids in (np.full(5000, 7), rng.geometric(0.3, 9999), np.array([60000])):
        table, places = token_files.Table.of(ids)
        assert table.frequencies.sum() == 1 << table.bits
        assert (table.symbols[token_files.decode_block(len(ids), *token_files.encode_block(places, table), table)] == ids).all()


def shingles(text: str | None, words: int) -> set[tuple[bytes, ...]]:
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def linked_groups(sets: list[set], percent: int) -> list[int]:
    """The group of each set, found by comparing all pairs."""
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("rule", [near_duplicates.Rule(), near_duplicates.Rule(words=3, percent=85)])
def test_near_duplicates_match_all_pairs(docs, rows, rule):
    sets = [shingles(t, rule.words) for _, t, *_ in rows]
    group = linked_groups(sets, rule.percent)
    ids = defaultdict(list)
    for g, (i, *_) in zip(group, rows, strict=True):
        ids[g].append(i)
    expected = Counter((i, len(s), min((x for x in ids[g] if x is not None), default=None)) for (i, *_), s, g in zip(rows, sets, group, strict=True))
    out = near_duplicates.link_near_duplicates(docs, rule).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in out) == expected
    kept = near_duplicates.drop_near_duplicates(docs, rule)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_near_duplicates_in_a_large_group(spark):
    """Copies of one text with words replaced, added and cut off: some are linked
    only with copies that share their changes."""
    rng, texts = random.Random(5), []
    base = [f"w{i}" for i in range(150)]
    for family in range(12):
        parent = list(base)
        for at in rng.sample(range(150), 2 + family):
            parent[at] = f"f{family}-{at}"
        for copy in range(14):
            words = list(parent)
            for at in rng.sample(range(150), rng.randrange(6)):
                words[at] = f"c{family}-{copy}-{at}"
            texts.append(" ".join(words[rng.randrange(12) :] + ["more"] * rng.randrange(3)))
    rule = near_duplicates.Rule(words=3, percent=85)
    group = linked_groups([shingles(t, 3) for t in texts], 85)
    first = {g: i for i, g in reversed(list(enumerate(group)))}
    assert 1 < len(first) < len(texts) / 2 and len(texts) > 4 * near_duplicates.SMALL_BUCKET
    out = near_duplicates.link_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), rule)
    assert {r.doc_id: r.component_id for r in out.collect()} == {i: first[g] for i, g in enumerate(group)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (None, 3)]
    out = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in out} == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)}


def test_links_that_lead_to_roots_need_no_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "new_run_dir", lambda *args: written.append(new_run_dir(*args)) or written[-1])
    out = connected_components(spark.createDataFrame([(i, i % 3) for i in range(3, 30)], "a long, b long")).collect()
    assert {r.node: r.root for r in out} == {i: i % 3 for i in range(30)} and len(written) == 1


def covered(texts: list, items: list[tuple[str, str]]) -> list[tuple]:
    """Words, covered words and items of each text, window by window."""

    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(i)
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for k in range(len(w)):
            for size in {len(x) for x in windows}:
                if (x := tuple(w[k : k + size])) in windows and len(x) == size:
                    hit |= set(range(k, k + size))
                    found |= windows[x]
        out.append((len(w), len(hit), sorted(found)))
    return out


def test_decontamination_covers_what_a_plain_search_covers(spark, monkeypatch):
    rng = random.Random(8)
    items = [(str(i), " ".join(rng.choices("a b C é".split(), k=k))) for i, k in enumerate([0, 1, 5, 13, 14, 30, 30])]
    texts = [None, "", "!", "B"] + [" ".join(rng.choices("a b c É".split(), k=8)) + ", " + rng.choice(items)[1] for _ in range(25)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    # in one pass and in several, in one index and in many
    for limit, shard in ((decontamination.BENCHMARK_BYTES, decontamination.SHARD_BYTES), (60, 100)):
        monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", limit)
        monkeypatch.setattr(decontamination, "SHARD_BYTES", shard)
        out = decontamination.is_contaminated(decontamination.find_contamination(docs, benchmark)).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"]) for r in out] == covered(texts, items)


def test_shard_index_holds_every_word_and_finds_any_phrase():
    rng = np.random.default_rng(3)
    counts = [0, 1, 40, 0, 300, 40]
    hashes = rng.integers(0, 4, sum(counts)).astype(np.uint64)
    hashes[-40:] = hashes[1:41]  # a repeated text
    index, vocabulary, positions = decontamination.index_shard(hashes, np.cumsum([0, *counts]))
    assert len(index) == len(hashes) + len(counts) + 1
    text = np.full(len(index), -1)
    text[positions] = hashes
    for size in (1, 2, 5, 40):
        for start in rng.choice(positions[positions < len(index) - size], 20):
            phrase = text[start : start + size]
            if (phrase < 0).any():
                continue
            pattern = np.searchsorted(vocabulary, phrase.astype(np.uint64)) + decontamination.FIRST_WORD
            low, high = index.search(pattern[None], np.array([size]))
            found = sorted(index.locate(np.arange(low[0], high[0])).tolist())
            assert found == [i for i in range(len(text) - size) if (text[i : i + size] == phrase).all()]


def test_language_of_words_and_texts(spark):
    rng = random.Random(5)
    known = [(prose(rng, 60, x), x) for x in SYLLABLES for _ in range(40)]
    model = language_id.train(*map(list, zip(*known, strict=True)))
    held_out = [(prose(rng, 40, x), x) for x in SYLLABLES for _ in range(30)]
    names, scores = language_id.predict(model, pa.array([t for t, _ in held_out]))
    assert np.mean([a == b for a, (_, b) in zip(names, held_out, strict=True)]) > 0.95 and scores.max() <= 1
    mixed = language_id.describe(pa.array([prose(rng, 30, "fr") + " " + prose(rng, 30, "de")]))
    labels = [model.languages[i] for i in language_id.label_words(model, mixed).argmax(axis=1)]
    assert labels[5:25].count("fr") > 15 and labels[35:55].count("de") > 15
    assert language_id.predict(model, pa.array([None, "", "12 — ?"]))[0] == ["und"] * 3
    nothing = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language_id.identify(nothing, language_id.fit(nothing)).first()["lang_pred"] == "und"


def test_language_sample_has_no_repeats(spark):
    texts = [f"text {i}" for i in range(8) for _ in range(20)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    sample, languages = language_id.training_sample(docs, "lang", 5, 100)
    assert len(sample) == len(set(sample)) == 5 and languages == ["en"] * 5


def test_forward_backward_equals_one_long_pass():
    rng = np.random.default_rng(3)
    scores, moves, first = rng.normal(size=(200, 3)), rng.normal(size=(3, 3)), np.zeros(200, bool)
    first[[0, 70, 71]] = True

    def passes(order, step):
        state, out = np.ones(3), [None] * 200
        for t in order:
            state, out[t] = step(state, t)
        return np.array(out)

    def ahead(state, t):
        state = np.exp(scores[t]) * (np.ones(3) if first[t] else state @ np.exp(moves))
        return state / state.sum(), state / state.sum()

    def behind(state, t):
        here = np.exp(scores[t]) * state
        before = np.ones(3) if first[t] else np.exp(moves) @ here
        return before / before.sum(), state

    expected = passes(range(200), ahead) * passes(reversed(range(200)), behind)
    found, _ = language_id.forward_backward(scores, first, moves)
    assert np.allclose(found, expected / expected.sum(axis=1, keepdims=True), atol=1e-5)


def test_language_model_beats_word_shares_on_new_texts(spark):
    rng = random.Random(6)
    texts = [prose(rng, 120, rng.choice(list(SYLLABLES))) for _ in range(600)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = language_model.score_texts(docs, F.col("doc_id") % 4 != 0).orderBy("doc_id").collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in [*(t or "").encode().lower().split(), b""])
    total = sum(counts.values())
    for r, text in zip(out, texts, strict=True):
        words = [*(text or "").encode().lower().split(), b""]
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in out if r.doc_id % 4 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_learns_contexts_of_all_repeated_words(spark):
    rng = random.Random(8)
    # made-up words: many frequent ones, and two topics whose words all end alike
    frequent = [f"w{i}" for i in range(800)]
    topics = [[f"{name}{i}ing" for i in range(500)] for name in "ab"]
    texts = [" ".join(rng.choices(frequent, k=200)) for _ in range(800)]
    texts += [" ".join(rng.choices(topics[i % 2], k=200)) for i in range(600)]
    words = [rng.choices(t, k=200) for t in topics]
    apart = [" ".join(w) for w in words]
    both = rng.sample(sum(words, []), 400)
    mixed = [" ".join(both[:200]), " ".join(both[200:])]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate([*apart, *mixed, *texts])), "doc_id long, text string").coalesce(1)
    scores = [r.score for r in language_model.score_texts(docs, F.col("doc_id") > 3).orderBy("doc_id").take(4)]
    assert sum(scores[:2]) > sum(scores[2:]) + 20


def test_language_model_averages_many_tasks_in_rounds(spark, monkeypatch):
    vocabulary = language_model.Vocabulary.build(np.arange(3, dtype=np.uint64), np.array([30, 20, 20]), np.full(language_model.ENDING_UNITS, 7))
    docs = spark.createDataFrame([(f"one word{i} and another",) for i in range(40)], "text string").repartition(5)
    monkeypatch.setattr(language_model, "TASK_TOKENS", 40)
    at_once = language_model.train_model(docs, vocabulary, 200).weights
    monkeypatch.setattr(language_model, "MERGED", 2)
    in_rounds = language_model.train_model(docs, vocabulary, 200).weights
    assert np.abs(at_once - language_model.LogBilinearModel(vocabulary).weights).max() > 0.01
    assert np.allclose(at_once, in_rounds, atol=1e-4)


def test_language_model_probabilities_add_up_to_one():
    counts = np.arange(20, 1020)
    vocabulary = language_model.Vocabulary.build(np.arange(1000, dtype=np.uint64), counts, np.full(language_model.ENDING_UNITS, 7))
    assert len(vocabulary.shares) == 1000 + language_model.ENDING_UNITS and len(vocabulary.borders) > 10
    units = np.arange(len(vocabulary.shares))
    model = language_model.LogBilinearModel(vocabulary)
    model.train(vocabulary.with_starts(units, np.array([0, 700, len(units)])))
    texts = np.stack([np.full_like(units, vocabulary.before), np.full_like(units, vocabulary.before), np.full_like(units, 3), np.full_like(units, 5), units], axis=1)
    assert np.exp(model.log_probabilities(texts.ravel())[2::3]).sum() == pytest.approx(1, rel=1e-4)


def test_language_model_sums_once_for_repeated_words(monkeypatch):
    vocabulary = language_model.Vocabulary.build(np.arange(1000, dtype=np.uint64), np.arange(20, 1020), np.full(language_model.ENDING_UNITS, 7))
    model, text, summed = language_model.LogBilinearModel(vocabulary), np.arange(0, 900, 3), []
    multiply = np.matmul
    monkeypatch.setattr(np, "matmul", lambda a, b, out: summed.append(len(a) * b.shape[1]) or multiply(a, b, out=out))
    once = model.log_probabilities(vocabulary.with_starts(text, np.array([0, 300])))
    for_one = sum(summed)
    often = model.log_probabilities(vocabulary.with_starts(np.tile(text, 20), np.arange(0, 6001, 300)))
    assert sum(summed) == 2 * for_one and np.allclose(often, np.tile(once, 20), atol=1e-5)


def test_shards_are_exact_and_gapless(docs, rows):
    out = sharding.shuffle_into_shards(docs, 4).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.text) for r in out) == Counter((i, t) for i, t, *_ in rows)


def test_random_keys_do_not_repeat_between_partitions_or_seeds(spark):
    keys = [key.alias(f"k{seed}{n}") for seed in (0, 1) for n, key in enumerate(sharding.random_keys(seed))]
    drawn = [x for row in spark.range(0, 2000, 1, 5).select(*keys).collect() for x in row]
    assert len(set(drawn)) == len(drawn) == 8000


def test_communication_matrix_follows_the_uniform_law():
    draws = [sharding.communication_matrix([4, 6], 2, seed) for seed in range(4000)]
    assert all([sum(c) for c in zip(*m, strict=True)] == [5, 5] and [sum(r) for r in m] == [4, 6] for m in draws)
    seen = Counter(m[0][0] for m in draws)
    law = {0: 5, 1: 50, 2: 100, 3: 50, 4: 5}  # ways to have so many of 4 rows among 5 of 10, out of 210
    assert all(abs(seen[k] / 4000 - ways / 210) < 0.03 for k, ways in law.items())


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    path, _ = tokenizer("byte_bpe_50k.json")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for out in (
        bpe.encode_and_decode(none, bpe.read_vocabulary(path)),
        language_id.identify(none, language_id.fit(none)),
        language_model.score_texts(none, F.lit(True)),
        sharding.shuffle_into_shards(none, 3),
        decontamination.find_contamination(none, benchmark),
        near_duplicates.link_near_duplicates(none),
    ):
        assert out.count() == 0


def test_digests_of_the_ready_made_jobs(spark, data_root):
    path, library = tokenizer("byte_bpe_50k.json")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    for r in bpe.token_digests(spark, f"{data_root}/sf0.001").collect():
        ids = library.encode(docs[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
    for r in sharding.document_shards(spark, f"{data_root}/sf0.001").collect():
        assert r.text_crc32 == zlib.crc32(docs[r.doc_id].encode())
