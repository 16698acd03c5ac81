"""Corpus operators against brute force on small, odd rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chatterlens.llm import (contamination, language, lengths, neighbours, packing, sharding, simhash, substrings,
                             tokens, toxicity, urls)
from chatterlens.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string"


def prose(rng, count, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))


def documents(spark, texts):
    """Rows with an extra column whose name an operator uses inside."""
    return spark.createDataFrame([(i, t, "en", "s", None, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    passage = prose(rng, 70)
    made = [prose(rng, rng.randrange(20, 160)) for _ in range(30)]
    made += [made[0], made[0], made[1] + " more", prose(rng, 30) + "\n" + passage, passage + "\t" + prose(rng, 9)]
    made += [passage, passage[:-3], None, "", " \n ", "one", prose(rng, 60, 1), prose(rng, 90, 1), prose(rng, 4000) + " " + passage]
    return made


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 130)}, 200: 200, 201: 200}


def test_nearest_vectors_are_exact_at_factor_one(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 4, 5).astype(float).tolist()) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(60)]
    rows += [(900, None), (901, [0.0] * 5), (902, [float("nan")] * 5), (903, [None, 1.0, 1.0, 1.0, 1.0]), (904, [float("inf")] * 5)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    good = {i: np.array(v) for i, v in rows if i < 900 and any(v)}
    found = neighbours.nearest_vectors(df, df.where("vec_id % 20 = 0"), k=20, factor=1.0, shards=3, block_rows=10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {q: [(i, s) for s, i in sorted((-float(v @ good[q]), i) for i, v in good.items() if i != q)[:20]
                       for s in [-s]] for q in good if q % 20 == 0}
    assert neighbours.nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_language_evidence_and_rejects(spark):
    rng = random.Random(1)
    words = {"en": ["the", "house", "with", "and"], "de": ["das", "haus", "mit", "und"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang, "host", None, None) for i in range(60) for lang in ("en", "de")]
    model = language.fit_languages(spark.createDataFrame(rows, DOCS))
    asked = spark.createDataFrame([(1, "the house", None, None, 0, None), (2, "mit haus", None, "a", 0, None), (3, "12 --", "en", "a", 0, None),
                                   (4, None, "de", "a", 0, None), (5, "", None, "a", 0, None), (6, "the " * 9000, "xx", "a", 0, None)], DOCS)
    found = language.with_language(asked, model, declared="lang", levels=("source",))
    assert {r.doc_id: r.language for r in found.collect()} == {1: "en", 2: "de", 3: None, 4: None, 5: None, 6: "en"}
    assert found.columns == [*asked.columns, "language", "language_probability"]
    kept = language.in_known_language(spark.createDataFrame(rows + [(99, "?!", "en", "host", None, None)], DOCS))
    assert kept.count() == len(rows)


def test_no_known_language_leaves_all_undecided(spark):
    rows = spark.createDataFrame([(1, "some text", None, "s", None, None), (2, None, "en", "s", None, None)], DOCS)
    for df in (rows, rows.limit(0)):
        found = language.with_language(df, language.fit_languages(df), declared="lang", levels=("source",))
        assert found.columns == [*df.columns, "language", "language_probability"]
        assert found.count() == found.where("language is null").count() == df.count()
        assert language.in_known_language(df).count() == df.count()


def test_rare_languages_are_known_in_large_tables(spark):
    common = spark.range(30_000).select(F.lit("the house with and").alias("text"), F.lit("en").alias("lang"))
    rare = {f"x{k}": f"q{chr(97 + k)}{chr(97 + k)}z" * 3 for k in range(12)}  # made-up languages of one text each
    model = language.fit_languages(common.union(spark.createDataFrame([(t, lang) for lang, t in rare.items()], "text string, lang string")))
    assert model.languages == sorted(["en", *rare])
    assert all(model.languages[model.log_likelihoods(t.encode()).argmax()] == lang for lang, t in rare.items())


def test_token_ids_equal_the_plain_tokenizer():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode, rng = tokens.encoder(tokens.vocabulary()), random.Random(5)
    parts = ["a", "Word", " ", "  ", "\n", "\t", "é", "'s", "12", "½", "!", "中", "　", "<|endoftext|>"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    for space in (" " * 5000, "\n" * 4097 + " ", " \t\r" * 3000 + "\n", "\u3000" * 4096):
        for text in (space, "a" + space, space + "b", f"a{space}b  c{space}!", f"{space}<|endoftext|>{space}x"):
            assert encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert encode("") == b"" and len(encode("a" + " " * 2_000_000 + "b")) > 8


def test_packing_is_gapless_and_tight(spark, texts):
    found = packing.packed_documents(documents(spark, texts), length=64).collect()
    encode = tokens.encoder(tokens.vocabulary())
    by_doc, by_sequence = {}, {}
    for r in found:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text in enumerate(texts):
        ids, at = encode(text or "") + packing.END, 0
        for n, r in enumerate(sorted(by_doc[doc], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and r.length == 64 or n == 0
            assert r.ids_crc32 == zlib.crc32(ids[4 * at:4 * (at + r.length)])
            at += r.length
        assert 4 * at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_sequence) <= sum(r.length for r in found) / 64 * 1.05 + 1
    assert packing.packed_documents(documents(spark, texts).limit(0)).count() == 0


def test_url_rules_match_one_by_one(spark):
    made = ["http://a.example.org/es/x", "HTTP://Example.ORG/en/12?q#f", "https://org/", "http://x.com/fr/", "http://x.com/de/a/b", "http://com",
            "no url", None, "", "x://", "http://notorg/", "http://example.org.net/es/", "http://b.example.org?/es/", "http://org.", "http://é.com/de/"]
    pages = spark.createDataFrame([(i % 40, made[i % len(made)], "r") for i in range(200)], "page_id bigint, url string, rule string")

    def judge(url):
        m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in urls.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    found = urls.match_url_rules(pages, rules, parts=5)
    want = sorted(((r.page_id, *judge(r.url)) for r in pages.collect()), key=str)
    assert sorted((tuple(r) for r in found.collect()), key=str) == want
    assert urls.match_url_rules(pages.limit(0), rules).count() == 0


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(words):
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def cut_by_brute_force(texts, window):
    seen, want = {}, {}
    for doc, text in enumerate(texts):
        words = words_of(text)
        runs = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
        gone = {i + k for i, run in enumerate(runs) if seen.setdefault(run, doc) < doc for k in range(window)}
        want[doc] = (len(words), len(gone), digest(w for i, w in enumerate(words) if i not in gone))
    return want


def test_repeated_passages_equal_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_WORDS", 300)
    rows = substrings.without_repeats(documents(spark, texts), 12).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, digest(words_of(r.text))) for r in rows} == cut_by_brute_force(texts, 12)
    assert {r.text for r in rows if texts[r.doc_id] is None} == {None} and {r.spans for r in rows} == {"x"}
    assert substrings.without_repeats(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("shard_words", [300, 400_000])
def test_new_words_between_repeated_lines_stay(spark, monkeypatch, shard_words):
    """Earlier documents hold the text before and after, but not the words between two copies of a line."""
    rng, made = random.Random(11), []
    for _ in range(150):
        before, line, after = prose(rng, rng.randrange(35, 70)), prose(rng, rng.randrange(10, 21)), prose(rng, rng.randrange(35, 70))
        between = [prose(rng, rng.randrange(1, 9)) for _ in range(rng.randrange(1, 5))]
        made += [f"{before} {line}", f"{line} {after}", " ".join([before, *(f"{line} {new}" for new in between), line, after])]
    monkeypatch.setattr(substrings, "SHARD_WORDS", shard_words)
    rows = substrings.without_repeats(documents(spark, made), 50).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, digest(words_of(r.text))) for r in rows} == cut_by_brute_force(made, 50)


def test_context_limits(spark, texts):
    encode = tokens.encoder(tokens.vocabulary())
    sizes = [len(encode(t or "")) // 4 for t in texts]
    rows = lengths.context_limits(lengths.encoded_lengths(documents(spark, texts)), block=50).collect()
    assert {r.tokens for r in rows} == set(sizes)
    for r in rows:
        within = [s for s in sizes if s <= r.tokens]
        assert (r.documents, r.documents_within, r.tokens_within) == (sizes.count(r.tokens), len(within), sum(within))
        assert r.tokens_truncated == sum(min(s, r.tokens) for s in sizes)
        assert r.share_within == pytest.approx(len(within) / len(sizes))


def test_simhash_groups_equal_brute_force(spark, texts):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda c: c[0].lower(), (text or "").encode()))
        runs = [words[i:i + 4] for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    found = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == dict(enumerate(zip(prints, group)))
    kept = {r.doc_id for r in simhash.without_near_duplicates(documents(spark, texts)).collect()}
    assert kept == {i for i, t in enumerate(texts) if group[i] == i or not (t or "").strip()}


def test_bit_slices_find_all_links_in_crowded_blocks(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 5, np.uint64)
    values = {int(rng.choice(centres)) ^ sum(1 << b for b in set(rng.integers(0, 64, 3).tolist())) for _ in range(900)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), radius=4, members=100)
    found = dict(map(tuple, connected_components(links).collect()))
    root = {v: v for v in signed}
    changed = True
    array = np.array(signed)
    bits = array.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4
    label = array.copy()
    while changed:
        new = np.where(near, label[None, :], np.iinfo(np.int64).max).min(axis=1)
        changed, label = bool((new != label).any()), new
    assert {v: found.get(v, v) for v in root} == dict(zip(signed, label.tolist()))


def test_contamination_equals_exact_containment(spark, texts):
    rng = random.Random(9)
    words = (texts[4] + " " + texts[5]).split()
    items = [" ".join(words[3:15]), "W" + " ".join(words[20:60])[1:].replace(" ", ", "), " ".join(words[5:25] + ["other"] * 4), "w1 w2", "", None,
             prose(rng, 20), " ".join(words[2:9]), " ".join(words[6:9]), words[11]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")

    def shingles(text, length):
        found = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(found[i:i + length]) for i in range(len(found) - length + 1)}

    want = {}
    for i, item in enumerate(items):
        length = min(5, len(re.findall(r"[^\W_]+", item or "")))
        wanted = shingles(item, length) if length else set()
        want |= {(d, i): n for d, t in enumerate(texts) if wanted and (n := len(shingles(t, length) & wanted)) >= 0.8 * len(wanted) - 1e-9}
    for limit in (0, 10**6):
        found = contamination.contaminated_documents(documents(spark, texts), bench, broadcast_rows=limit).collect()
        assert {(r.doc_id, r.item_id): r.shared for r in found} == want
    assert {8, 9} <= {i for _, i in want}
    kept = contamination.without_contaminated(documents(spark, texts), bench)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_short_and_unspaced_items_are_found(spark):
    texts = ["He said: Blue  moon, rising.", "blue sky, moon rising", "昨天我们问中国的首都是哪里？然后回家", "中国的河流", "ถามว่าเมืองหลวงคือที่ใดครับ", "blue"]
    items = ["blue moon rising", "中国的首都是哪里", "เมืองหลวงคือที่ใด", "首都", "?!"]
    found = contamination.contaminated_documents(
        documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (2, 1), (4, 2), (2, 3)}


def test_shards_are_balanced_and_move_little(spark):
    rows = spark.createDataFrame([(None if i % 3 == 0 else i, i) for i in range(3001)], "key bigint, other bigint").withColumn("slot", F.lit("x"))

    def dealt(shards):
        return {r.other: (r.shard, r.slot) for r in sharding.assign_shards(rows, "key", [F.col("other")], shards).collect()}

    eight, nine = dealt(8), dealt(9)
    for found, shards in ((eight, 8), (nine, 9)):
        slots = {s: sorted(slot for shard, slot in found.values() if shard == s) for s in range(shards)}
        assert len(found) == 3001 and all(v == list(range(len(v))) for v in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(eight[k][0] != nine[k][0] for k in eight if k % 3) < 0.45 * 2000
    assert sharding.assign_shards(rows.limit(0), "key", [F.col("other")], 8).count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    rows = []
    for i in range(900):  # the insults are made up
        toxic = i % 5 == 0
        rows.append((f"{prose(rng, 40)} {'grumblefoot' if toxic else 'pleasant'}{rng.randrange(9)} {prose(rng, 20)}", int(toxic)))
    labelled = spark.createDataFrame(rows[:600] + [(None, 0), ("", 1), ("odd", None)], "text string, label int")
    model = toxicity.fit_toxicity(labelled)
    scored = toxicity.with_toxicity(spark.createDataFrame(rows[600:], "text string, label int"), model).collect()
    assert all((r.score >= 0.3) == bool(r.label) for r in scored)
    odd = toxicity.with_toxicity(spark.createDataFrame([(1, None), (2, ""), (3, "a " * 300000)], "doc_id bigint, text string"), model)
    assert all(0 <= r.score <= 1 for r in odd.collect())
    assert toxicity.fit_toxicity(labelled.limit(0)).score("x") == 0.5
