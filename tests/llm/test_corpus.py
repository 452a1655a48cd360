"""Corpus operators against plain-Python answers on small made-up rows, odd ones included."""

import hashlib
import os
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tidings.llm import (exact_copies, licenses, mixing, near_copies, packing, personal_data, placement, quality,
                         toxicity, web_archive)

SCHEMA = "doc_id long, text string, lang string, source string, row string, n_chars long"
PROSE = "the quiet river bends past the old mill and every boat slows down there before dusk "
LONG = " ".join(f"word{n} and{n % 7} more{n % 13}" for n in range(4000))
TEXTS = [None, "", " \t\n", "one", "One", "two  words", "two words", "two\nwords", PROSE * 3, PROSE * 3, PROSE * 3 + "x",
         LONG, LONG + " tail", "##### $$$ || " * 40, "mail a.b@c.org, a@b.com_x@y.org or +1 (555) 010-9999",
         "ip 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
         "iban DE89 3704 0044 0532 0130 00 ok", 'password="abcdef0123456789abcdef"', "été 🙂 x@y.fr"]


@pytest.fixture(scope="module")
def docs(spark):
    # Made up for the tests: ids are null, repeated or in no order, and 'row' clashes with the operators' own names.
    rows = [(n if n % 6 else None, t, [None, "en", "fr-FR", "x"][n % 4], [None, "a", "b"][n % 3], "r", len(t or ""))
            for n, t in enumerate(TEXTS * 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def test_exact_copies(docs, empty):
    rows = exact_copies.find_exact_copies(docs).collect()
    groups = {}
    for doc_id, text in pairs(docs):
        digest = hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text).encode()).hexdigest()
        groups.setdefault(digest, []).append(doc_id)
    smallest = {d: min((i for i in ids if i is not None), default=None) for d, ids in groups.items()}
    expected = Counter((i, smallest[d], len(ids), d) for d, ids in groups.items() for i in ids)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == expected
    assert Counter(r["text_sha256"] for r in rows if r["kept"]) == Counter(groups.keys())
    assert exact_copies.find_exact_copies(empty).count() == 0


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, empty):
    rows = near_copies.find_near_copies(docs).collect()
    expected = Counter((i, f"{plain_fingerprint(t):016x}") for i, t in pairs(docs))
    assert Counter((r["doc_id"], r["fingerprint"]) for r in rows) == expected
    assert near_copies.find_near_copies(empty).count() == 0


def test_near_links_reach_everything_within_two_bits(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    chain = [int(b) for b in base]
    for value in base[:30]:  # chains of steps of one and two bits, in one half or across both
        for _ in range(8):
            value = value ^ np.uint64(1 << int(rng.integers(0, 64))) ^ np.uint64(1 << int(rng.integers(0, 64)))
            chain.append(int(value))
    prints = np.unique(np.array(chain, np.uint64))
    group = np.arange(len(prints))
    for _ in prints:
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
        lower = np.where(near, group[None, :], len(prints)).min(axis=1)
        if (lower == group).all():
            break
        group = lower
    rows = spark.createDataFrame([(int(k), int(k), int(p)) for k, p in enumerate(prints.view(np.int64))],
                                 "doc_id long, row long, fingerprint long")
    found = {r["doc_id"]: r["first"]["id"] for r in near_copies.group_near_copies(rows).collect()}
    assert found == {k: int(g) for k, g in enumerate(group)}


def test_personal_data(docs, empty):
    def plain(text):
        found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if max(map(int, m[0].split("."))) <= 255]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            d = [int(c) for c in m[0] if c.isdigit()][::-1]
            if 13 <= len(d) <= 19 and (sum(d[::2]) + sum(2 * x - 9 * (x > 4) for x in d[1::2])) % 10 == 0:
                found.append(("card", m))
        found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in found)

    found = personal_data.find_personal_data(docs)
    base = personal_data.span_list(found["found"], ["email", "ip", "card", "phone"])
    rows = found.select("doc.doc_id", base.alias("base"), "found").collect()
    assert Counter((r["doc_id"], r["base"]) for r in rows) == Counter((i, plain(t)) for i, t in pairs(docs))
    assert {s["value"] for r in rows for s in r["found"]["iban"]} == {"DE89 3704 0044 0532 0130 00"}
    assert {s["value"] for r in rows for s in r["found"]["secret"]} == {"abcdef0123456789abcdef"}
    assert personal_data.find_personal_data(empty).count() == 0


def test_ibans_end_where_their_country_says(spark):
    # Published example numbers, in sentences made up for the test.
    ibans = ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "FR1420041010050500013M02606", "NO93 8601 1117 947",
             "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    after = ["", " Please pay", " BIC COBADEFF", " 2500 EUR", " A", ", then", "\nDE"]
    rows = [(n, f"to {iban}{end}", iban) for n, (iban, end) in enumerate((i, e) for i in ibans for e in after)]
    rows += [(99, "to DE89 3704 0044 0532 0130 01 Please", None), (100, "to DE89 3704 0044 0532 0130 000", None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, iban string"))
    assert all([s["value"] for s in r["found"]["iban"]] == [r["doc"]["iban"]] * (r["doc"]["iban"] is not None)
               for r in found.collect())


def test_quality_facts_and_bands(spark, docs, empty):
    assert quality.text_facts("a b c\na b c\n\n\nx # a b c") == (11, 11, 1, 1, 9)
    rows = quality.apply_quality_rules(docs).select("doc.*", "base_failed", "kept").collect()
    assert len(rows) == len(TEXTS) * 2 and all(r["base_failed"] for r in rows if not r["text"])
    assert quality.apply_quality_rules(empty).count() == 0
    words = np.random.default_rng(0).choice("the river bends past old mill and boats slow down before dusk".split(), (200, 80))
    prose = [(n, " ".join(w), "en") for n, w in enumerate(words)]
    noise = [(1000 + n, " ".join(f"{x}%%%$" for x in w), "en") for n, w in enumerate(words[:10])]
    judged = quality.apply_quality_rules(spark.createDataFrame(prose + noise, "doc_id long, text string, lang string"))
    kept = {r["doc_id"] for r in judged.where("kept").select("doc.doc_id").collect()}
    assert len(kept & set(range(200))) >= 190 and not kept & set(range(1000, 1010))


def test_much_copied_text_does_not_narrow_the_band(spark):
    words = np.random.default_rng(0).choice("the river bends past old mill and boats slow down before dusk".split(), (200, 80))
    prose = [(n, " ".join(w), "en") for n, w in enumerate(words)]
    copies = [(1000 + n, (" " if n % 2 else "\n").join(words[0]), "en") for n in range(1000)]
    judged = quality.apply_quality_rules(spark.createDataFrame(prose + copies, "doc_id long, text string, lang string"))
    assert judged.where("kept AND doc.doc_id < 200").count() >= 190


def test_language_model_is_a_distribution():
    grams = quality.packed_ngrams(quality.symbols(PROSE * 5 + LONG[:5000]))
    model = quality.estimate(*np.unique(grams, return_counts=True))
    for context in (grams[100] // quality.SYMBOLS, grams[500] // quality.SYMBOLS, 47 * 48 * 48 + 47 * 48 + 47):
        after = context * quality.SYMBOLS + np.arange(quality.SYMBOLS)
        assert np.exp(model.score(after)).sum() == pytest.approx(1, abs=1e-3)


def test_language_model_tells_all_characters_apart(spark):
    letters = [chr(c) for c in range(0x400, 0x460)] + [chr(c) for c in range(0x4E00, 0x4F00)]
    few, many = ([(" ".join(a + b for b in some),) for a in some] for some in (letters[:30], letters))
    counted = [quality.count_ngrams(spark.createDataFrame(rows, "text string")).count() for rows in (few, many)]
    assert counted[1] > 50 * counted[0]
    joined = "".join(letters)
    assert len(np.unique(quality.packed_ngrams(quality.symbols(joined)))) >= len(letters)


def test_model_in_parts_judges_like_a_whole_one(spark, docs, monkeypatch):
    def judged():
        rows = quality.apply_quality_rules(docs).select("doc.*", "log_perplexity", "kept").collect()
        return sorted((r["text"] or "", r["lang"] or "", r["kept"], r["log_perplexity"] or 0.0) for r in rows)

    whole = judged()
    monkeypatch.setattr(quality, "PART_NGRAMS", 8000)
    assert len(list(quality.fit(docs))) > 1
    for a, b in zip(whole, judged(), strict=True):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3], rel=1e-5)


def test_mix_meets_targets(spark, docs, empty):
    rows = [(n, "w " * (5 + n * 37 % 900), s) for n, s in enumerate(["a", "b", "c", "d", None] * 60) if s != "a" or n < 30]
    result = mixing.measure_mix(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)).toPandas()
    assert (result["taken"] <= 2 * result["size"]).all()
    sources = result.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert sources["target"].sum() == pytest.approx(1.5 * result["size"].sum())
    assert ((sources["taken"] - sources["target"]).abs() <= mixing.BLOCK_WORDS).all()
    assert mixing.measure_mix(docs).count() == len(TEXTS) * 2 and mixing.measure_mix(empty).count() == 0
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len(r["text"].split()) for r in mixed.collect())
    assert words == mixing.measure_mix(docs).groupBy().sum("taken").first()[0]


def test_packing_round_trip(docs, empty):
    pieces = packing.pack_documents(docs).toPandas()
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert sequences.sum().max() <= packing.CAPACITY
    assert (sequences.cumsum() - pieces["length"] == pieces["offset"]).all()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    expected = Counter(zlib.crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes())
                       for _, t in pairs(docs))
    whole = pieces[pieces["length"] == pieces["doc_tokens"]]
    assert not Counter(map(zlib.crc32, whole["ids"])) - expected
    assert pieces["length"].sum() == sum(len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for _, t in pairs(docs))
    assert packing.pack_documents(empty).count() == 0


def test_differencing_balances():
    lengths = np.random.default_rng(3).integers(1, 500, 400).tolist()
    windows = packing.balance(lengths, 8)
    sums = [sum(lengths[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(400)) and max(sums) - min(sums) <= 5


def test_archives_round_trip(spark, scratch):
    odd = "line\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40  # looks like a record
    texts = ["é" * 40_000, odd, odd, "short", "short", None, "", "x" * 2000, "x" * 2000, "x" * 2000]
    pages = spark.createDataFrame([(n if n != 8 else None, f"http://h/{n}", t) for n, t in enumerate(texts)],
                                  "page_id long, url string, html string")
    web_archive.write_archives(pages, scratch + "/warc")
    rows = web_archive.read_archives(spark, scratch + "/warc").collect()
    got = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in rows}
    digest = {n: hashlib.sha1((t or "").encode()).hexdigest() for n, t in enumerate(texts)}
    size = {n: len((t or "").encode()) for n, t in enumerate(texts)}
    refers = {1: 2, 7: 9, 8: 9}
    assert len(rows) == len(texts) and got == {
        (n if n != 8 else None): ("revisit" if n in refers else "response", refers.get(n), size[n], digest[n])
        for n in range(len(texts))}
    assert {bytes(r["payload"]) for r in rows if r["payload"] is not None} == {(t or "").encode() for t in texts}
    web_archive.write_archives(pages.limit(0), scratch + "/none")
    assert web_archive.read_archives(spark, scratch + "/none").count() == 0


def test_lexicon_matches_one_edit():
    lexicon = toxicity.Lexicon(["idiot", "scum"], ["lowei"])
    matches = {"idiot": 0, "idot": 1, "idiiot": 1, "idxot": 1, "idiots": 1, "idxxt": None, "scum": 0, "scvm": None,
               "loweischaft": 0, "lowxischaft": 1, "lower": 1, "the": None, "": None}
    assert {word: lexicon.match(word) for word in matches} == matches


def test_toxicity_held_out(spark, empty):
    # Invented insults stand for the abusive words of real labels.
    rng = np.random.default_rng(5)
    rows, labels = [], []
    for n in range(400):
        words = rng.choice(PROSE.split(), 40).tolist()
        toxic = n % 4 == 0
        if toxic:
            words[5] = ["blorkhead", "zumpface"][n % 8 // 4]
        if toxic and n >= 300:
            words[5] = words[5].replace("r", "w").replace("mp", "np")  # one letter off
        rows.append((n, " ".join(words)))
        labels.append((n, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame(labels[:300], "doc_id long, toxic int"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(docs, model)).collect()}
    assert min(scores[n] for n in range(300, 400, 4)) > max(scores[n] for n in range(300, 400) if n % 4)
    none = toxicity.fit(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= none.score([""])[0] <= 1


def test_licences_are_inherited(spark, empty):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("ab/x.py", "code"),
             ("a/b/y.py", "code\nLicensed under the Apache License, Version 2.0.\nmore"), (None, "text"), ("a/b/y2.py", None),
             ("a/d/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("a/d/z", "")]
    rows = licenses.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: (r["licence"], r["inherited_from"]) for r in rows} == {
        "a/LICENSE": ("MIT", None), "a/b/c/x.py": ("MIT", "a"), "ab/x.py": (None, None), "a/b/y.py": ("Apache-2.0", None),
        None: (None, None), "a/b/y2.py": ("MIT", "a"), "a/d/COPYING.txt": ("GPL-3.0", None), "a/d/z": ("GPL-3.0", "a/d")}
    assert licenses.scan_licences(empty.selectExpr("source AS path", "text")).count() == 0


def test_wrapped_headers_and_whole_licence_files(spark):
    # Standard texts in files made up for the test: wrapped anew, with a holder's name, between other comments and code.
    folder = os.path.join(os.path.dirname(licenses.__file__), "licence_texts")
    files, expected = [], {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            text = file.read()
        licence = name.removesuffix(".txt").removesuffix(".header")
        if name.endswith(".header.txt"):
            lines = [line for part in text.split("\n\n") for line in [*textwrap.wrap(part, 60), ""]]
            forms = {"py": "#!/usr/bin/env python\n# Copyright (C) 2020 Ann Example\n#\n" + "".join(f"# {x}\n" for x in lines),
                     "c": "/*\n * Copyright 2020 Ann Example\n *\n" + "".join(f" * {x}\r\n" for x in lines) + " */\n",
                     "css": "/* reads rows\n\n" + "\n".join(lines) + "*/\n"}
            for form, header in forms.items():
                files.append((f"src/{name}.{form}", header + "import os\nrows = read(os.environ)\n" * 40))
                expected[files[-1][0]] = (licence, None)
        else:
            files += [(f"{licence}/LICENSE", "Copyright (c) 2020 Ann Example\n\n" + text), (f"{licence}/a/b.py", "x = 1")]
            expected |= {f"{licence}/LICENSE": (licence, None), f"{licence}/a/b.py": (licence, licence)}
    files.append(("src/plain.py", "# This program reads the source and writes a copy without blank lines.\nimport os\n"))
    rows = licenses.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: (r["licence"], r["inherited_from"]) for r in rows} == expected | {"src/plain.py": (None, None)}


def test_placement_is_even_and_stable(docs, empty):
    names = [f"s{n}" for n in range(20)]
    before, after = placement.claim_slots(names), placement.claim_slots(names + ["new"])
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.15 * len(before)
    placed = placement.place_documents(docs, names).select("doc.text", "shard", "doc.doc_id")
    assert placed.count() == len(TEXTS) * 2
    assert placed.where("doc_id IS NULL").select("shard").distinct().count() > 1
    assert placement.place_documents(empty, names).count() == 0
