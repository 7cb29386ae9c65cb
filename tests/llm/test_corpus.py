"""The corpus operators against plain versions of themselves, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from claimlens.llm import (components, decontamination, language, licences, line_frequency, line_labels, ngram_model, packing,
                           queries, simhash, url_reputation, warc)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, print string"


def prose(seed: int, words: int, syllables: str = "ba ko ri tu ne sal mor vi") -> str:
    rng, parts = random.Random(seed), syllables.split()
    made = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + 12]) + "." for i in range(0, words, 12))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the tests: copies, near copies, null, empty, blank, very long, and a column with a clashing name."""
    texts = [None, "", " \n\t", "one", "Two words", prose(1, 30_000), *(prose(i, 20 + 37 * i) for i in range(40))]
    texts += [texts[20]] * 5 + [texts[21] + " more", texts[21] + " other"]
    rows = [(i, t, ("en", None)[i % 7 == 3], ("a", "b", None)[i % 3], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(df) -> dict:
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_packing_holds_each_token_once(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in texts_of(docs).items()}
    pieces, sequences = {}, {}
    for r in packing.pack_documents(docs, TOKENIZER).collect():
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"] and len(ids[r["doc_id"]]) == r["doc_tokens"]
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, found in pieces.items():
        ends = [0, *(s + n for s, n in sorted(found))]
        assert [s for s, _ in sorted(found)] == ends[:-1] and ends[-1] == len(ids[i])
    assert pieces.keys() == ids.keys()
    for found in sequences.values():
        ends = [0, *(s + n for s, n in sorted(found))]
        assert [s for s, _ in sorted(found)] == ends[:-1] and ends[-1] <= 4096
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


@pytest.mark.parametrize("lengths", [[2500] * 300, [4095] * 50, [1] * 5000, [random.Random(3).randint(1, 4095) for _ in range(3000)]])
def test_windows_are_full(lengths):
    sequences = list(packing.pack(lengths, 4096))
    assert sum(n for s in sequences for *_, n in s) == sum(lengths)
    assert len(sequences) <= sum(lengths) / 4096 / 0.98 + 1


def test_part_checksum():
    data = os.urandom(4000)
    assert packing.part_checksum(zlib.crc32(data[:1200]), zlib.crc32(data), 700) == zlib.crc32(data[1200:])


def test_least_squares_is_optimal():
    rng = np.random.default_rng(0)
    a, b = rng.random((20, 50)), rng.random(20)
    x = packing.non_negative_least_squares(a, b)
    slope = a.T @ (b - a @ x)
    assert (x >= 0).all() and slope.max() < 1e-6 and abs(slope[x > 0]).max() < 1e-6


def test_word_encoder_equals_tokenizer():
    encode = packing.WordEncoder(TOKENIZER)
    for text in ["a<|endoftext|>b <|ENDOFTEXT|>", "É.É, x.. 'S it'S. don't, 12.5, ß. ΑΣ. a\u00a0b.\tc\x1cd", "  ", ".", ",a", "Ａ.",
                 "été École señor über straße ÿ × ÷ a÷b œuvre e\u0301te\u0301 ﬁn don'T'll l'été été's."]:
        assert encode(text) == np.array(encode.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs_search(docs, empty):
    prints = {i: plain_fingerprint(t) for i, t in texts_of(docs).items()}
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == group:
            break
        group = new
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    kept = simhash.drop_near_duplicates(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(group.values()) and kept.columns == docs.columns
    assert simhash.simhash_groups(empty).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_near_links_connect_what_is_near(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) - (1 << 63) for _ in range(50)}
    for p in list(prints):
        for _ in range(6):
            p ^= sum(1 << b if b < 63 else -1 << b for b in rng.sample(range(64), rng.randint(0, 6)))
            prints.add(p)
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    found = {r["node"]: r["component"] for r in components.connected_components(simhash.near_links(df, distance)).collect()}
    mask = (1 << 64) - 1
    near = {p: [q for q in prints if ((p ^ q) & mask).bit_count() <= distance] for p in prints}
    group = {p: p for p in prints}
    while (new := {p: min(group[q] for q in near[p]) for p in prints}) != group:
        group = new
    assert all(found.get(p, p) == g for p, g in group.items())


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (8, 7), (7, 8)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, 8, *range(200, 260)]}}


def test_boilerplate_lines_go(spark, docs, empty):
    rows = [(i, f"menu\ntext {i}\n" + ("rare\n" if i < 2 else "") + "end", "en", "a", "x") for i in range(40)]
    rows += [(100 + i, "copied page\nof two lines", "en", "a", "x") for i in range(40)]
    rows += [(200, None, "en", "a", "x"), (201, "menu\nend", "en", "a", "x"), (202, "menu\nother site", "en", None, "x")]
    rows += [(300 + i, f"menu\nsmall site {i}", "en", "b", "x") for i in range(3)] + [(310 + i, f"same\n{i}", "en", "c", "x") for i in range(2)]
    rows += [(320 + i, "end\nmenu", "en", "a", "x") for i in range(2)]
    found = texts_of(line_frequency.drop_site_boilerplate(spark.createDataFrame(rows, SCHEMA), ratio=0.2))
    assert found[0] == "text 0\nrare" and found[5] == "text 5"
    assert found[100] == "copied page\nof two lines" and found[200] is None
    assert found[201] == "" and found[202] == "menu\nother site"
    assert found[302] == "small site 2" and found[310] == "same\n0"
    assert found[320] == found[321] == "end\nmenu"  # a copied page, not a bare frame
    assert line_frequency.drop_site_boilerplate(docs).count() == docs.count()
    assert line_frequency.drop_site_boilerplate(empty).count() == 0


def test_archives_round_trip(spark):
    long = "page " * 400
    html = {1: long, 2: None, 3: "short", 4: "short", 5: long, 6: "ü\r\n\r\nWARC/1.1\r\n" * 90, 7: "x" * 3_000_000, 8: "", 9: long}
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://a.example/{i} \n", h) for i, h in html.items()],
                                  "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(pages, frame_bytes=3000)
    found = {int(r["record_id"]): r for r in warc.read_archives(index).collect()}
    assert found.keys() == html.keys()
    for i, text in html.items():
        data, r = (text or "").encode(), found[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", "9") if i in (1, 5) else ("response", None))
        assert i in (1, 5) or bytes(r["payload"]) == data
    one = warc.fetch_records(index.where("record_id = '6'")).collect()
    assert [bytes(r["payload"]).decode() for r in one] == [html[6]]
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_language_of_held_out_texts(spark, empty):
    kinds = {"aa": "ba ko ri tu ne sal mor vi", "bb": "ze qua lix pom dra huj ekt wy", "cc": "sch ung ein ver ber ge lich keit"}
    rows = [(i, prose(i, 60, kinds[k]), k, None, None) for i, k in enumerate(list(kinds) * 40)]
    learned = language.learn_dictionaries(spark.createDataFrame(rows, SCHEMA))
    test = [(i, prose(1000 + i, 60, kinds[k]), k, None, None) for i, k in enumerate(list(kinds) * 20)]
    test += [(900, None, None, None, None), (901, "", None, None, None), (902, "12 + 3! ½ ²", None, None, None)]
    found = {r["doc_id"]: r for r in language.identify_language(spark.createDataFrame(test, SCHEMA), learned).collect()}
    assert all(r["lang_pred"] == r["lang"] and r["accepted"] and 0 <= r["score"] <= 1 for i, r in found.items() if i < 900)
    assert all(found[i]["lang_pred"] == "und" and not found[i]["accepted"] for i in (900, 901, 902))
    assert language.learn_dictionaries(empty) == {} and language.identify_language(empty, {}).count() == 0


def test_items_inside_documents(spark, docs, empty):
    items = [(i, prose(500 + i, 8 + 9 * i)) for i in range(12)] + [(50, prose(501, 17)), (60, None), (61, ""), (62, "four words are few")]
    texts = {i: prose(700 + i, 3000) for i in range(12)}
    for i in range(12):  # an item amid a long text, with other case, marks and line breaks
        texts[i] = texts[i][:5000] + " " + items[i][1].upper().replace("\n", " - ") + " " + texts[i][5000:]
    table = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA).union(docs.where("doc_id > 11"))
    found = decontamination.find_items(table, spark.createDataFrame(items, "item_id long, text string"), items_at_once=5).collect()
    words = decontamination.WordHashes()
    shingles = {i: set(decontamination.shingle_hashes(t, 5, words).tolist()) for i, t in texts_of(table).items()}
    wanted = {}
    for i, t in items:
        own = set(decontamination.shingle_hashes(t, 5, words).tolist())
        if own and i != 50:  # a copy of item 1
            wanted |= {(d, i): len(own & s) / len(own) for d, s in shingles.items() if len(own & s) >= 0.8 * len(own)}
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in found} == pytest.approx(wanted) and len(wanted) >= 12
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_items(docs, no_items).count() == 0
    assert decontamination.drop_contaminated(empty, no_items).count() == 0


def test_short_items_are_never_missed():
    words = decontamination.WordHashes()
    items = [prose(2000 + i, 5 + i % 12) for i in range(240)]
    index = decontamination.ItemIndex(items, [np.unique(decontamination.shingle_hashes(t, 5, words)) for t in items], 32)
    for i, item in enumerate(items):
        text = f"{prose(3000 + i, 200)} {item} {prose(4000 + i, 200)}"
        assert i in dict(index.search(decontamination.shingle_hashes(text, 5, words), 0.8))


def test_quality_counts_and_verdicts(spark, docs, empty):
    good = [(i, prose(i, 90), None, None, None) for i in range(60)]
    bad = [(100 + i, prose(i, 90).replace(" ", " | ").replace("a", "#"), None, None, None) for i in range(60)]
    table = spark.createDataFrame(good + bad, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 100)) for i, *_ in good[::2] + bad[::2]], "doc_id long, quality int")
    model = line_labels.learn_line_model(table, labels)
    assert all(r["kept"] == (r["doc_id"] < 100) for r in line_labels.rate_texts(table, model).collect())
    for r in line_labels.rate_texts(docs, model).where("n_words < 3000").collect():
        text = r["text"] or ""
        words = text.encode().split()
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, run in enumerate(runs) if Counter(runs)[run] > 1 for k in range(3)} if len(set(runs)) < len(runs) else ()
        lines = [x for x in text.split("\n") if x.split()]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
    assert line_labels.text_statistics("a b c a b c\nx\n\nx\n") == (8, 8, 0, 1, 6)
    assert line_labels.learn_line_model(empty, labels).labels([b"any"]) == [1]


def test_menus_of_good_texts_are_boilerplate(spark):
    """Made-up pages with their site's menu and footer."""
    menu, footer = "Home | News | About | Contact", "Terms | Privacy | Cookies"
    good = [(i, f"{menu}\n{prose(i, 90)}\n{footer}", None, ("a", None)[i % 2], None) for i in range(60)]
    bad = [(100 + i, prose(i, 90).replace(" ", " | ").replace("a", "#"), None, "b", None) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, *_ in good + bad], "doc_id long, quality int")
    model = line_labels.learn_line_model(spark.createDataFrame(good + bad, SCHEMA), labels)
    lines = prose(500, 90).encode().split(b"\n")
    assert model.labels([menu.encode(), *lines, footer.encode()]) == [0, *[1] * len(lines), 0]


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(5)
    model = line_labels.LineModel(rng.normal(size=9) * 3, rng.normal(size=(2, 2)))
    lines = [b"Some words here.", b"| a | b |", b"MENU", b"Some words here.", b"1 2 3", b"The end"]
    score = line_labels.line_features(lines) @ model.weights

    def value(path):
        return sum(s for s, y in zip(score, path) if y) + sum(model.steps[a, b] for a, b in zip(path, path[1:]))

    paths = [[n >> k & 1 for k in range(6)] for n in range(64)]
    assert model.labels(lines) == max(paths, key=value)


def test_licence_notices(spark, docs, empty):
    model = licences.learn_licences([line for i in range(50) for line in prose(i, 40).split("\n")])
    texts = {1: "Some text.\nThis project is released under the MIT License.", 2: "Distributed under the Mozilla Public License 2.0.",
             3: "All rights reserved.", 4: "She lost her driver's license in May.", 5: "Released under the Foobar license.", 6: None, 7: ""}
    table = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA)
    found = {r["doc_id"]: (r["line"], r["licence"]) for r in licences.find_licences(table, model).collect()}
    assert found == {1: (1, "mit"), 2: (0, "mpl-2.0"), 3: (0, "proprietary"), 5: (0, "unknown")}
    assert licences.find_licences(empty, model).count() == 0


def test_every_notice_of_a_long_line_is_found():
    model = licences.learn_licences([line for i in range(50) for line in prose(i, 40).split("\n")] + 50 * ["It was the end of a day in which all of them were at the house."])
    common = "the of a and it was in which they had been at this house for all day but not on that road".split()

    telling = model.telling_words()

    def found(line):
        notices = model.notices(line, 0.5)
        assert not notices or not telling.isdisjoint(licences.WORD.findall(line.lower()))
        return [family for *_, family, _ in notices]

    assert found("The code is licensed under the MIT License. The texts are available under CC BY-SA 4.0.") == ["mit", "cc-by-sa"]
    assert found("SPDX-License-Identifier: Apache-2.0") == ["apache-2.0"] and found("") == found(" \t") == []
    assert found("Copyright 2024 Example Inc. All rights reserved.") == ["proprietary"]
    rng, hits = random.Random(1), 0
    for _ in range(50):
        words = rng.choices(common, k=400)
        words.insert(rng.randrange(400), "All rights reserved")
        hits += found(" ".join(words)) == ["proprietary"]
    assert hits >= 45


def tokens_of(text: str | None) -> list[str]:
    return [*(w.decode() for w in (text or "").encode().lower().split()), "\n"]


def test_tokens_of_portions(docs, monkeypatch):
    monkeypatch.setattr(ngram_model, "PORTION_BYTES", 5000)
    texts = [*texts_of(docs).values(), " É\x1cA\tÉ\x0b\x0c\r\n b\u00a0C ", None]
    batches = [pa.array(texts[:9], pa.string()), pa.array([], pa.string()), pa.array(texts[9:], pa.string())]
    found = []
    for words, places, starts in ngram_model.portions(iter(batches)):
        assert len(set(words)) == len(words)
        found += [[words[k] for k in places[s:e]] for s, e in zip(starts, [*starts[1:], len(places)])]
    assert found == [tokens_of(t) for t in texts]


@pytest.mark.parametrize("order", [2, 3])
def test_language_model(spark, docs, empty, order):
    texts = texts_of(docs)
    train = docs.where("doc_id % 4 <> 0")
    model = ngram_model.learn_model(train, order=order, shards=5)
    counts = Counter(w for i, t in texts.items() if i % 4 for w in tokens_of(t))
    tokens, size = sum(counts.values()), len(counts)
    for r in ngram_model.score_texts(docs, model, shards=5).collect():
        words = tokens_of(texts[r["doc_id"]])
        base = sum(math.log10((counts[w] + 0.1) / (tokens + 0.1 * (size + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), tokens)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
        assert r["doc_id"] % 4 == 0 or len(words) < 50 or r["score"] > r["base_score"]
    # after any context, the probabilities of all words and the unknown one add up to 1
    read = ngram_model.Model(model, 5)
    every = np.arange(-1, size)
    context = np.full(len(every), read.words.ids(["ba"])[0])
    for level in read.levels[:1]:
        nodes, log = level.step(context, every, read.words.log(every))
        assert (10 ** log).sum() == pytest.approx(1, abs=2e-3) and (nodes >= 0).any()
    assert ngram_model.score_texts(empty, ngram_model.learn_model(empty)).count() == 0


def test_shards_grow_with_the_texts(docs, empty, monkeypatch):
    size = sum(len((t or "").encode()) for t in texts_of(docs).values())
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", size // 100)
    assert 100 <= ngram_model.shards_for(docs) <= 101 and ngram_model.shards_for(empty) == 64


@pytest.mark.parametrize("shard_bytes", [32_000_000, 40])
def test_document_scores_heed_two_words_before(spark, scratch, monkeypatch, shard_bytes):
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", shard_bytes)
    held_out = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 10 == 0]
    learned = [i for i in range(400) if i not in held_out][:300]
    rows = [(i, ("red ox runs", "old ox sleeps")[k % 2]) for k, i in enumerate(learned)]
    rows += [(held_out[0], "red ox runs"), (held_out[1], "red ox sleeps")]  # their word pairs are equally common
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    score = {r["doc_id"]: r["score"] for r in queries.document_scores(spark, scratch).collect()}
    assert score[held_out[0]] > score[held_out[1]] + 0.5


def test_elias_fano():
    rng = np.random.default_rng(2)
    for top in (0, 3, 1000, 10**9):
        values = np.sort(rng.integers(0, top + 1, 500))
        assert (ngram_model.EliasFano(*ngram_model.EliasFano.encode(values))[np.arange(500)] == values).all()


def test_url_verdicts(spark):
    urls = ["http://a.example.org/es/1", "https://Example.org/en/12?x", "http://x.com/de/", "http://x.com/fr/#a", "http://bad.net/1",
            "http://good.net", None, "no scheme", "x://y://z/?q", "http://neworg/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    outcomes = spark.createDataFrame([(f"http://{h}.net/{i}", h == "bad") for h in ("bad", "good", "fine") for i in range(60)], "url string, bad boolean")
    judged = url_reputation.judge_urls(pages, outcomes, ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"])
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert found == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("x.com", "/de/", "com/de/", "block"), 3: ("x.com", "/fr/", "com/fr/", "allow"), 4: ("bad.net", "/1", None, "block"),
        5: ("good.net", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("y:", "//z/", None, "allow"),
        9: ("neworg", "/", None, "allow")}
    assert url_reputation.judge_urls(pages.limit(0), outcomes.limit(0)).count() == 0


def test_few_pages_lean_on_their_domain(spark):
    rows = [(f"h{i}.bad.com", i % 5 > 0) for i in range(100)] + [(f"h{i}.good.com", i % 20 == 0) for i in range(100)]
    rows += [("new.bad.com", None), ("new.good.com", None)]
    found = {r["host"]: r for r in url_reputation.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["new.bad.com"]["bad_share"] > 0.6 > 0.2 > found["new.good.com"]["bad_share"]
    assert all(r["bad_share_low"] < r["bad_share"] for r in found.values())
