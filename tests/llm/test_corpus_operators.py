"""Corpus operators against brute force, round trips and held-out accuracy, on small built rows.

All texts are made up for the tests, toxic words and control strings among them."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from admitflow.llm import bpe, chat_format, components, fingerprints, licence_scan, quality_rules, simhash_dedup, source_mixing, substring_dedup, token_files, toxicity
from admitflow.llm.tables import tokenizer_file

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, anchor string, fingerprint string, tokens string"


def documents(spark, texts):
    """Documents with further columns whose names clash with those that operators use."""
    rows = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 2 else f"s{i % 3}", len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def invented(rng, n_words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n_words))


ODD = [None, "", " ", "\n\n", "a", "a   b", " lead", "trail ", "tab\there \t x", "x<|endoftext|> y", "don't we'll", "é́ ½ 日本語", "    a", "ab" * 700, "one one one one one one"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = ODD + [invented(rng, rng.randint(1, 300)) for _ in range(60)]
    passage = invented(rng, 50)
    out += [f"{invented(rng, 20)} {passage} {invented(rng, 30)}" for _ in range(6)]
    out += [out[20], out[20], out[21] + " more", "again and " * 60, invented(rng, 20_000, 100_000)]
    return out


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_bpe_equals_the_tokenizers_library_and_round_trips(spark, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = by_id(bpe.decode_documents(bpe.encode_documents(documents(spark, texts), path), path))
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["text"] == (text or "")


def brute_removed(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    covered = [{k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(i, i + window)} for w in split]
    return {i: (len(w), len(c), b" ".join(x for k, x in enumerate(w) if k not in c).decode()) for i, (w, c) in enumerate(zip(split, covered))}


@pytest.mark.parametrize(("window", "hot"), [(35, 50_000), (12, 50_000), (35, 3)])
def test_repeated_windows_are_removed_exactly(spark, texts, window, hot):
    got = by_id(substring_dedup.remove_repeats(documents(spark, texts), window, hot))
    assert {i: (r["n_words"], r["n_removed"], r["kept"]) for i, r in got.items()} == brute_removed(texts, window)


def brute_simhash(text):
    words = (text or "").encode().lower().split()
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_link_all_close_fingerprints(spark, texts):
    rng = random.Random(8)
    long = invented(rng, 900).split(" ")
    near = [" ".join(long[:i] + ["changed"] + long[i + 1 :]) for i in range(0, 40)]
    texts = [t for t in texts if len(t or "") < 20_000] + near
    prints = [brute_simhash(t) for t in texts]
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = component[i], component[j]
                component = [min(a, b) if c in (a, b) else c for c in component]
    got = by_id(simhash_dedup.near_duplicates(documents(spark, texts)))
    assert {i: r["fingerprint"] % 2**64 for i, r in got.items()} == dict(enumerate(prints))
    assert {i: r["component_id"] for i, r in got.items()} == dict(enumerate(component))


@pytest.mark.parametrize("others", [[0], [33], [0, 40]])
def test_fingerprints_that_differ_in_the_sign_bit_link(spark, others):
    rng = random.Random(6)
    flipped = sum(1 << bit for bit in [63, *others])
    signed = [np.array([p, p ^ flipped], np.uint64).view(np.int64).tolist() for p in (rng.getrandbits(64) for _ in range(20))]
    want = {frozenset(pair) for pair in signed}
    rows = spark.createDataFrame([(p,) for pair in signed for p in pair], "fingerprint long")
    assert {frozenset(link) for link in simhash_dedup.linked_fingerprints(rows).collect()} == want
    large = simhash_dedup.close_links(np.array(signed).ravel(), simhash_dedup.MAX_DISTANCE)
    assert {frozenset(link) for a, b in large for link in zip(a.tolist(), b.tolist())} == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (159, 200), (200, 159)]
    got = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in [*range(100, 160), 200]}}


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(2)
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [invented(rng, rng.randint(20, 200)) + (" you grobnik and splunter " * 2 if t else "") for t in toxic] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 3] + [(401, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = by_id(docs.select("doc_id", toxicity.score(model, F.col("text")).alias("score")))
    assert all((got[i]["score"] >= 0.7) == t for i, t in enumerate(toxic) if not i % 3)
    assert got[400]["score"] == got[401]["score"] < 0.7
    assert toxicity.train(docs, labels.where("toxic = 0")).intercept < 0


def test_text_statistics_equal_plain_counts(spark, texts):
    got = by_id(quality_rules.text_statistics(documents(spark, [*texts, "# a | b\n# a | b\n\n x"])))
    for i, text in enumerate([*texts, "# a | b\n# a | b\n\n x"]):
        words = [w.decode() for w in (text or "").encode().split()]
        groups = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for j, g in enumerate(zip(words, words[1:], words[2:])) if groups[g] > 1 for k in range(j, j + 3)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[1:] == want, text


def test_decision_list_finds_planted_thresholds(spark):
    rng = random.Random(3)
    rows = [(i, n := rng.randint(100, 900), n * 5, int(n * rng.choice([0, 0, 0.5])), rng.choice([0, 0, 0, n // 10]), 0) for i in range(900)]
    statistics = spark.createDataFrame(rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    good = {r[0]: int(not (r[3] or r[4])) for r in rows}
    labels = spark.createDataFrame([*good.items(), (None, 1), (5000, 0)], "doc_id long, quality int")
    rules = quality_rules.learn(statistics, labels)
    kept = by_id(statistics.select("doc_id", quality_rules.verdict(rules).alias("kept")))
    assert sum(kept[i]["kept"] == bool(g) for i, g in good.items()) >= 0.98 * len(rows)
    assert quality_rules.learn(statistics, labels.where("quality = 7")) == []


def test_conversations_read_back_and_mask_the_assistant(spark):
    said = ["plain", None, "", "</s>[INST] ok [/INST]", "<\\/s> [\\INST] \\ [", "é日本 🙂 ", "\n a  ", "</s", "[/INST"]
    rows = [(c, t, role, said[(c + t) % len(said)], "x") for c in range(len(said)) for t, role in enumerate(["system", "user", "assistant", None, "assistant", "[INST]"])]
    turns = spark.createDataFrame([*rows, (99, 0, "assistant", "twice", "x"), (99, 0, "assistant", "twice", "x")], "conv_id long, turn long, role string, text string, formatted string")
    back = chat_format.read_back(chat_format.format_conversations(turns, tokenizer_file("byte_bpe_50k.json"))).collect()
    for r in back:
        mine = [(role or "", text or "") for c, _, role, text, _ in rows if c == r["conv_id"]] or [("assistant", "twice")] * 2
        assert [tuple(t) for t in r["turns"]] == mine
        assert r["learned"] == "".join(text for role, text in mine if role == "assistant")
    assert len(back) == len(said) + 1


def test_raking_meets_all_targets(spark):
    cells = spark.createDataFrame([("a", "en", "p", 900), ("a", "de", "p", 100), ("b", "en", "q", 50), ("b", "de", "p", 40), ("b", "de", "q", 10)], "source string, lang string, topic string, tokens long")
    targets = {d: source_mixing.flattened_targets(cells, d, 0.5) for d in ("source", "lang", "topic")}
    fitted = source_mixing.rake(cells, targets, rounds=16, tolerance=1e-4).collect()
    for d, target in targets.items():
        shares = dict(target.collect())
        for value, share in shares.items():
            mass = sum(r["mass"] for r in fitted if r[d] == value)
            assert mass / 1100 == pytest.approx(share / sum(shares.values()), rel=1e-2)


def test_callers_name_dimensions_and_targets(spark):
    """Half of the tokens are English; a quarter is wanted, so two thirds of all can stay."""
    docs = spark.createDataFrame([(i, "one two", "en" if i % 2 else "de", str(i % 3)) for i in range(1200)], "doc_id long, text string, code string, source string")
    targets = {"lang": spark.createDataFrame([("en", 1.0), ("de", 3.0)], "lang string, share double")}
    got = source_mixing.keep_probabilities(docs, {"lang": F.col("code")}, targets).groupBy("lang").agg(F.avg("probability"), F.avg(F.col("kept").cast("int"))).collect()
    assert {r[0]: r[1] for r in got} == {"de": pytest.approx(1), "en": pytest.approx(1 / 3, rel=1e-2)}
    assert {r[0]: r[2] for r in got} == {"de": 1.0, "en": pytest.approx(1 / 3, abs=0.08)}


def test_texts_that_share_an_id_are_told_apart(spark):
    rng = random.Random(6)
    passage, alone = invented(rng, 40, 9_000), invented(rng, 40, 9_000)
    docs = spark.createDataFrame([(1, passage), (1, alone), (None, passage), (None, " ".join(alone.split()[::-1]))], "doc_id long, text string")
    got = substring_dedup.remove_repeats(docs, 38).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in got) == [("1", 0), ("1", 40), ("None", 0), ("None", 40)]


def test_rare_groups_do_not_change_how_much_stays(spark):
    rows = [(i, "word " * 50, ["en", "en", "de"][i % 3], f"s{i % 4}") for i in range(600)]
    rare = [(1000, "a licensed word", None, None), (1001, "one @ word", "fr", "s0")]
    for more in ([], rare[:1], rare):
        docs = spark.createDataFrame(rows + more, "doc_id long, text string, lang string, source string")
        got = source_mixing.keep_probabilities(docs).collect()
        assert sum(r["tokens"] * r["probability"] for r in got) >= 0.495 * sum(r["tokens"] for r in got)
        assert all(r["probability"] == pytest.approx(1, rel=1e-2) for r in got if r["doc_id"] >= 1000)


def test_mixing_keeps_each_document_by_its_probability(spark, texts):
    docs = documents(spark, texts)
    got = by_id(source_mixing.keep_probabilities(docs))
    assert len(got) == len(texts) and max(r["probability"] for r in got.values()) == pytest.approx(1)
    assert all(r["kept"] for r in got.values() if r["probability"] == 1)
    assert source_mixing.keep_probabilities(docs.limit(0)).count() == 0


def test_fingerprints_recover_differing_paragraphs(spark, texts):
    rng = random.Random(4)
    lines = [invented(rng, 12).replace("\n", "") for _ in range(60)]
    pairs = [("\n".join(lines), "\n".join(lines[:k] + ["other"] + lines[k + m :])) for k, m in [(0, 1), (5, 2), (20, 30), (59, 1)]]
    pairs += [(lines[0], "\n".join(lines[1:])), (None, ""), ("", "a"), ("a\na\na", "a"), (texts[20], texts[20]), (texts[-1], texts[21])]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "doc_id long, a string, b string")
    digests = frame.select("doc_id", *(fingerprints.paragraph_digests(F.col(c)).alias(c) for c in "ab"))
    found = F.transform(fingerprints.difference(F.col("a"), F.col("b")), lambda d: d["key"])
    for r in digests.select("*", found.alias("found"), fingerprints.likeness(F.col("a"), F.col("b")).alias("near"), *(fingerprints.fingerprint(F.col(c)).alias(f"print_{c}") for c in "ab")).collect():
        a, b = set(r["a"]), set(r["b"])
        assert len(a) == len(r["a"]) and len(r["found"]) == len(a ^ b) and set(r["found"]) == a ^ b
        assert r["near"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert (r["print_a"] == r["print_b"]) == (a == b)


def test_licences_are_found_in_other_spellings(spark):
    from admitflow.llm.licence_texts import LICENCES

    mit = "Copyright (c) 2031 Nobody\n\n" + LICENCES[0][1].replace("sublicense", "sub-license").upper().replace(". ", ".\n")
    unnamed = [f"{line}\n\n{LICENCES[0][1]}" for line in ("Copyright (c) Jane Roe", "Copyright Jane Roe and others", "(C) 2031 X")]
    texts = [mit, "Some words.\nreleased under the  MIT licence\nmore", "MIT", None, "", mit + " and more", *unnamed, "copyright holders\n" + LICENCES[0][1]]
    got = by_id(licence_scan.scan(documents(spark, texts), licence_scan.known_licences(spark)))
    assert [got[i]["text_license"] for i in range(10)] == ["MIT", None, None, None, None, None, "MIT", "MIT", "MIT", None]
    assert [got[i]["licenses"] for i in range(6)] == [["MIT"], ["MIT"], [], [], [], []]


def test_licences_of_a_folder_equal_plain_comparison(spark, tmp_path):
    """Whole texts read from files, found whatever their case, line breaks and punctuation."""
    rng = random.Random(2)
    for name in ("Invented-1", "Invented-2", "Other-2.5"):
        (tmp_path / name).write_text(f"Copyright 1999 {name}\n" + "\n".join(invented(rng, 30) for _ in range(40)))
    listed = licence_scan.licence_files(str(tmp_path))
    assert [name for name, _ in listed] == ["Invented-1.0", "Invented-2.0", "Other-2.5"]
    assert licence_scan.licence_files(str(tmp_path / "none")) == []
    texts = [t.split("\n", 1)[1] for _, t in listed] + [None, "", "w1 w2"]
    texts += [t.upper().replace(" ", "\n  ") for t in texts[:3]] + [texts[0] + " more", texts[1][:-4]]
    plain = {" ".join("".join(c if c.isalnum() else " " for c in t.split("\n", 1)[1].lower()).split()): name for name, t in listed}
    expected = [plain.get(" ".join("".join(c if c.isalnum() else " " for c in (t or "").lower()).split())) for t in texts]
    got = by_id(licence_scan.scan(documents(spark, texts), licence_scan.known_licences(spark, listed)))
    assert [got[i]["text_license"] for i in range(len(texts))] == expected and sum(e is not None for e in expected) == 6


def test_other_tokenizers_are_refused():
    spec = open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read(), open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read()
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBPE(spec[1])
    with pytest.raises(ValueError, match="word rules"):
        token_files.WordEncoder(spec[0])


def test_token_files_read_back_in_order(spark, texts, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    manifest = token_files.write(documents(spark, texts), f"{tmp_path}/ids", path, end_id=2, n_files=4)
    got = by_id(token_files.read(spark, f"{tmp_path}/ids"))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[i]["start"] == start and zlib.crc32(got[i]["ids"]) == zlib.crc32(ids.tobytes())
        start += len(ids)
    first = manifest.orderBy("shard").first()
    assert token_files.TokenFile(first["path"]).find(1) == got[1]["ids"]
    assert token_files.TokenFile(first["path"]).find(-5) is None
    unnamed = spark.createDataFrame([(3, "three"), (None, "none"), (3, "again")], "doc_id long, text string")
    token_files.write(unnamed, f"{tmp_path}/unnamed", path, end_id=2, n_files=2)
    assert [r["doc_id"] for r in token_files.read(spark, f"{tmp_path}/unnamed").orderBy("start").collect()] == [None, 3, 3]
    token_files.write(documents(spark, []), os.path.join(tmp_path, "none"), path, end_id=2)
    assert token_files.read(spark, os.path.join(tmp_path, "none")).count() == 0


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    frames = [
        bpe.encode_documents(docs, tokenizer),
        substring_dedup.remove_repeats(docs),
        docs.select(toxicity.score(toxicity.train(docs, labels), F.col("text"))),
        quality_rules.text_statistics(docs),
        simhash_dedup.near_duplicates(docs),
        licence_scan.scan(docs, licence_scan.known_licences(spark)),
    ]
    assert [f.count() for f in frames] == [0] * len(frames)
    assert quality_rules.learn(quality_rules.text_statistics(docs), labels) == []


def test_texts_are_shuffled_once_to_find_and_remove_repeats(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"{passage} one"), (2, f"two {passage}"), (3, "three")], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = substring_dedup.remove_repeats(docs)
        assert sorted((r["doc_id"], r["kept"]) for r in kept.collect()) == [(1, "one"), (2, "two"), (3, "three")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ReusedExchange" in kept._jdf.queryExecution().executedPlan().toString()
