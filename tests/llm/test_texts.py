"""Text operators against brute-force versions, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexigraph.llm import katz, mixing, pieces, queries, ranking, repeats, rules, secrets, similar_texts

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, id long"


def made_up_texts() -> list[str | None]:
    """Plain, repeated, nearly repeated, empty, null, blank, short and very long texts."""
    draw = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    plain = [" ".join(draw.choices(words, k=draw.randint(1, 220))) for _ in range(60)]
    near = [t.replace(t.split()[len(t.split()) // 2], "edit", 1) for t in plain[:25]]
    passage = " ".join(draw.choices(words, k=120))
    shared = [f"{plain[i]} {passage} {plain[i + 1]}" for i in range(30, 38)]
    long = " ".join(draw.choices(words, k=30_000))
    return [*plain, *plain[:9], *near, *shared, None, "", " \n\t ", "A b", "a B", "one two one two one two one two one two one two", long, "x" * 900]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("a", "b", None)[i % 3], "clash", -i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def by_key(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_rules_count_what_they_say(docs):
    got = by_key(rules.judge(docs, rules.fit_ratio(docs, docs.where("doc_id < 60"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
    for i, text in enumerate(made_up_texts()):
        w, covered = WORD.findall(text or ""), set()
        seen = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        for k in range(len(w) - 4):
            if seen[tuple(w[k:k + 5])] > 1:
                covered.update(range(k, k + 5))
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        assert got[i][:6] == (len(w), sum(map(len, w)), 0, len(lines) - len(set(lines)), len(covered), failed)
        assert not (failed and got[i][6])


def test_rules_reject_unlike_texts(spark):
    good = [(i, " ".join(random.Random(i).choices(["the", "cat", "sat", "on", "a", "mat"], k=40))) for i in range(50)]
    odd = [(100 + i, " ".join(random.Random(i).choices(["$$", "%%", "&&", "||", "##", "<<"], k=40))) for i in range(5)]
    df = spark.createDataFrame(good + odd, "doc_id long, text string")
    kept = by_key(rules.judge(df, rules.fit_ratio(df, df.where("doc_id < 100"))).select("doc_id", "ratio", "kept"))
    assert max(kept[i][0] for i, _ in odd) < min(kept[i][0] for i, _ in good)
    assert not any(kept[i][1] for i, _ in odd)


def test_all_trusted_texts_count(spark, tmp_path):
    docs = spark.range(120_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id") % 50).alias("text"))
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.trusted_ratio(spark, docs, str(tmp_path)).weights == pytest.approx([0.0] * (1 << 14))


def test_ranking_separates_held_out_texts(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(("ABC!!" if i % 4 == 0 else "abc") + draw.choice("xyz") for _ in range(30)), int(i % 4 > 0)) for i in range(200)]
    df = spark.createDataFrame([*rows, (900, None, 1), (901, "", 0)], "doc_id long, text string, good int")
    model = ranking.fit(df.where("doc_id < 100"), "good")
    got = by_key(ranking.score_documents(df, model))
    assert all((got[i][0] >= 0.7) == bool(label) for i, _, label in rows[100:])
    assert got[900] == got[901] and all(0 <= s[0] <= 1 for s in got.values())
    unfitted = by_key(ranking.score_documents(df, ranking.fit(df.where("good = 7"), "good")))
    assert all(score == pytest.approx(0.7) for score, in unfitted.values())


def test_ranking_compares_all_good_texts_with_all_poor_ones(spark):
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choice(("abc", "ABC!", "12", "x")) for _ in range(draw.randint(3, 40))), int(draw.random() < 0.6)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good int")
    model = ranking.fit(df, "good")
    x = (np.array([r["features"] for r in ranking.describe(df).sort("doc_id").collect()]) - model.mean) / model.scale
    good = np.array([r[2] for r in rows]) == 1
    apart = x[good][:, None] - x[~good][None]
    slope = (apart / (1 + np.exp(apart @ model.weights))[:, :, None]).mean((0, 1)) - 1e-3 * model.weights
    assert np.abs(slope).max() < 1e-3
    assert np.count_nonzero(x @ model.weights < model.cut) == np.count_nonzero(~good)


def test_ranking_learns_from_all_labels(spark, tmp_path, monkeypatch):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a! "), (F.col("id") % 3).cast("int")).alias("text"))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    rows.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    learnt, fit = [], ranking.fit
    monkeypatch.setattr(ranking, "fit", lambda labelled, *args: learnt.append(labelled.count()) or fit(labelled, *args))
    got = queries.ranked_documents(spark, str(tmp_path))
    assert learnt == [got.where("not held_out").count()]


def test_similar_groups(docs):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in range(3):
        for a in sets:
            for b in sets:
                if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert by_key(similar_texts.similar_groups(docs)) == {i: (len(s), group[i]) for i, s in sets.items()}


def test_prefix_tree_finds_all_similar_sets():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 60, draw.integers(1, 50))).astype(np.uint64) for _ in range(150)]
    tree = similar_texts.PrefixTree(sets)
    for s in sets:
        want = {i for i, t in enumerate(sets) if 4 * len(np.intersect1d(s, t)) >= 3 * len(np.union1d(s, t))}
        assert set(tree.similar(s, lambda place: False)) == want


def test_parities_lose_no_similar_set():
    draw = np.random.default_rng(2)
    base = np.unique(draw.integers(0, 1 << 62, 900)).astype(np.uint64)
    sets = [np.sort(draw.choice(base, draw.integers(1, len(base)), replace=False)) for _ in range(200)]
    for s in sets:
        near = [bool(similar_texts.may_link(len(s), similar_texts.parity(s), np.array([len(t)]), similar_texts.parity(t)[None])[0]) for t in sets]
        want = [4 * len(np.intersect1d(s, t)) >= 3 * len(np.union1d(s, t)) for t in sets]
        assert all(n for n, w in zip(near, want) if w)
        assert sum(near) < len(sets) / 2


def test_large_hub_is_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "HUB_ROWS", 4)
    draw = random.Random(9)
    base, passage = [f"w{i}" for i in range(60)], [f"p{i}" for i in range(30)]
    rows = [(i, " ".join([*base[:i], "edit", *base[i + 1:]])) for i in range(0, 60, 2)]
    # These share a passage and no more, but for two of them.
    rows += [(100 + i, " ".join([*passage, *(f"x{draw.randrange(10**6)}" for _ in range(30))])) for i in range(30)]
    rows.append((200, rows[-1][1] + " more"))
    got = by_key(similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: c for i, (_, c) in got.items()} == {i: 0 if i < 100 else 129 if i == 200 else i for i, _ in rows}


def test_repeats_are_removed_exactly(docs):
    texts = [(t or "").encode() for t in made_up_texts()]
    seen = Counter(t[k:k + 400] for t in texts for k in range(len(t) - 399))
    want = {}
    for i, t in enumerate(texts):
        gone = np.zeros(len(t), int)
        for k in range(len(t) - 399):
            if seen[t[k:k + 400]] > 1:
                gone[k:k + 400] = 1
        want[i] = (len(t), gone.sum(), (np.diff(gone, prepend=0) == 1).sum(), np.frombuffer(t, np.uint8)[gone == 0].tobytes())
    assert {k: (*v[:3], bytes(v[3])) for k, v in by_key(repeats.remove_repeats(docs)).items()} == want


def test_loser_tree_merges_runs():
    draw = random.Random(2)
    runs = [sorted("".join(draw.choices("ab", k=draw.randint(0, 9))).encode() for _ in range(draw.randint(0, 30))) for _ in range(7)]
    coded = [[(len(os.path.commonprefix([r[k - 1], s])) if k else 0, s, ()) for k, s in enumerate(r)] for r in runs]
    merged = list(repeats.merge_runs(coded))
    assert [m[1] for m in merged] == sorted(s for r in runs for s in r)
    assert all(m[0] == len(os.path.commonprefix([a[1], m[1]])) for a, m in zip(merged, merged[1:]))


def test_mix_meets_targets(docs):
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size")).persist()
    got = mixing.mix(sized).join(sized.select("doc_id", "source"), "doc_id").toPandas()
    assert len(got) == len(made_up_texts()) and set(got.copies) <= {0, 1, 2}
    total = got["size"].sum()
    for _, rows in got.groupby("source", dropna=False):
        taken = (rows.copies * rows["size"]).sum()
        assert abs(taken - rows.target.iloc[0]) <= rows["size"].max() and rows.target.iloc[0] <= 2 * rows["size"].sum() + 1e-6
    assert got.groupby("source", dropna=False).target.first().sum() == pytest.approx(1.5 * total)
    again = mixing.mix(sized.repartition(3)).toPandas()
    assert dict(zip(again.doc_id, again.copies)) == dict(zip(got.doc_id, got.copies))


def test_secrets(spark):
    # All secrets below are made up for this test.
    key = hashlib.sha256(b"made up").hexdigest()[:32]
    rows = [(i, f"plain words é here token = \"{hashlib.sha256(bytes([i])).hexdigest()[:40]}\" and more words follow it") for i in range(60)]
    rows += [(100, f"é password: hunter22 {key}"), (101, "AKIA" + "Z9" * 9), (102, None), (103, ""), (104, "token = abc"),
             (105, f"plain words é here token => \"{key.upper()}\" and more words follow it"), (106, "no secret in this plain text about a token of thanks")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = secrets.fit(df)
    found = {i: [tuple(s) for s in spans] for i, (spans,) in by_key(secrets.find_secrets(df, tagger)).items()}
    assert found[100] == [("assign", 2, 20), ("hex", 21, 53)] and found[101] == [("access", 0, 22)]
    assert found[102] == found[103] == found[104] == found[106] == []
    assert {s[0] for s in found[105]} == {"tagged"}  # no pattern covers this one
    masked = by_key(secrets.mask_secrets(df, tagger))
    assert masked[100] == ("é [secret] [secret]",) and masked[102] == (None,) and masked[106] == (rows[-1][1],)


def test_rare_secrets_are_learnt_from(spark):
    # All secrets below are made up for this test.
    held = {i * 97: f"plain words here token = \"{hashlib.sha256(bytes([i])).hexdigest()[:40]}\" and more words follow it" for i in range(12)}
    rows = [(i, held.get(i, f"no secret in this plain text number {i} about a token of thanks")) for i in range(4000)]
    key = hashlib.sha256(b"made up").hexdigest()[:32].upper()
    rows.append((5000, f"plain words here token => \"{key}\" and more words follow it"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_key(secrets.find_secrets(df, secrets.fit(df, most=50)))
    assert {s.kind for s in found[5000][0]} == {"tagged"}
    assert {i for i, (spans,) in found.items() if spans} == {*held, 5000}


def test_viterbi_is_the_best_path():
    draw = np.random.default_rng(4)
    score, move = draw.normal(size=(5, 3)), draw.normal(size=(3, 3))
    paths = np.array(np.meshgrid(*[range(3)] * 5)).reshape(5, -1).T
    value = [move[0, p[0]] + move[p[-1], 0] + sum(score[k, p[k]] for k in range(5)) + sum(move[a, b] for a, b in zip(p, p[1:])) for p in paths]
    assert secrets.best_labels(score, move) == paths[int(np.argmax(value))].tolist()


def test_katz_scores(docs):
    learn = F.col("doc_id") % 5 != 0
    got = by_key(katz.score_documents(docs, learn))
    texts = {i: [*WORD.findall((t or "").lower()), " "] for i, t in enumerate(made_up_texts())}
    count = Counter(w for i, t in texts.items() if i % 5 for w in t)
    total = sum(count.values())
    for i, t in texts.items():
        base = sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in t)
        assert got[i][:4] == (i % 5 != 0, len(t), sum(count[w] > 0 for w in t), total)
        assert got[i][4] == pytest.approx(base) and got[i][5] < 0


def test_katz_probabilities_add_up():
    draw = np.random.default_rng(3)
    table = draw.poisson(0.7, (9, 9))
    table[4] = draw.integers(1, 9, 9)
    types = Counter(table[table > 0].tolist())
    count, single = table.sum(1), table.sum(0)
    model = katz.Katz(int(table.sum()), 9, katz.discounts(types))
    scale, backoff = model.after(count, (table > 0) @ (single + 1), np.array([(table == r).sum(1) for r in range(1, 6)]))
    for before in range(9):
        # The last word stands for all unknown ones.
        found = model.score(np.append(table[before], 0), scale[before], backoff[before], np.append(single, 0))
        assert (10 ** found).sum() == pytest.approx(1)


def test_katz_keeps_every_pair(spark, monkeypatch):
    monkeypatch.setattr(katz, "CHUNK_TOKENS", 1)
    draw = random.Random(6)
    common, rare = [f"c{i}" for i in range(30)], [f"r{i}" for i in range(3000)]
    texts = [" ".join(draw.choice(common if draw.random() < 0.7 else rare) for _ in range(60)) for _ in range(400)]
    seen, count = Counter(), Counter()
    for t in texts[:300]:
        w = [" ", *t.split(), " "]
        seen.update(zip(w, w[1:]))
        count.update(w[1:])
    factor, mass = katz.discounts(Counter(seen.values())), sum(count.values()) + len(count) + 1
    held, open_ = Counter(), Counter()
    for (a, b), n in seen.items():
        held[a] += n * (factor[n] if n <= 5 else 1) / count[a]
        open_[a] += (count[b] + 1) / mass
    left = {a: max(1 - held[a], 1 / (count[a] + 2)) for a in count}

    def chance(a: str, b: str) -> float:
        if n := seen[a, b]:
            return n * (factor[n] if n <= 5 else 1) / count[a] * (1 - left[a]) / held[a]
        return (left[a] / (1 - open_[a]) if a in count else 1) * (count[b] + 1) / mass

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = by_key(katz.score_documents(df, F.col("doc_id") < 300))
    for i, t in enumerate(texts):
        w = [" ", *t.split(), " "]
        assert got[i][5] == pytest.approx(sum(np.log10(chance(a, b)) for a, b in zip(w, w[1:])))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of public tokenizers")
def test_pieces_equal_the_reference_encoder(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = pieces.read_model(spark, f"file://{path}")
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = spark.createDataFrame([(1000, "▁ mark"), (1001, "漢字😀\x00\r\n  x"), (1002, "   ")], "doc_id long, text string")
    got = by_key(pieces.encode_documents(docs.select("doc_id", "text").union(odd), model))
    texts = {**dict(enumerate(made_up_texts())), 1000: "▁ mark", 1001: "漢字😀\x00\r\n  x", 1002: "   "}
    assert {i: v[0] for i, v in got.items()} == {i: known.encode(t or "") for i, t in texts.items()}
    assert {i for i, v in got.items() if not v[2]} == {1000}


def test_frequent_shingles_equal_plain_counts():
    draw = np.random.default_rng(3)
    for n, least in ((0, 5), (3, 5), (5, 5), (4000, 5), (4000, 9), (4000, 1)):
        grams = draw.integers(0, 700, n).astype(np.uint64)
        value, count = np.unique(grams, return_counts=True)
        got = similar_texts.frequent(grams, least)
        assert [x.tolist() for x in got] == [value[count >= least].tolist(), count[count >= least].tolist()]


def test_parts_of_one_task_are_unpacked_one_at_a_time():
    texts = pa.array([f"made up words that many texts share {i} {i}" for i in range(40)])
    batches = list(similar_texts._postings(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), np.zeros(0, np.uint64), 3))
    whole = [b.num_rows for b in similar_texts._hubs(iter(batches))]
    assert len(whole) == 3 and sum(whole) > 0
