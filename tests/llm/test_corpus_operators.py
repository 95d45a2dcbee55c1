"""Corpus operators against brute force, exact round trips and odd rows on small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quire.llm import fingerprints, licenses, mixing, passages, quality, shards, simhash, urls
from quire.llm.components import connected_components

DOCS = "doc_id bigint, text string, source string, n_chars bigint, stats string"


def prose(seed: int, words: int) -> str:
    """Made-up sentences that no other seed repeats."""
    pick = random.Random(seed)
    made = ["".join(pick.choices("abcdefghij", k=pick.randint(3, 9))) for _ in range(words)]
    for at in range(7, words, 8):
        made[at] += "."
    return " ".join(made)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Empty, null, blank, very long, repeated and nearly repeated texts, a null id, and a column named like an inner one."""
    long = prose(9, 30_000)
    texts = [
        (1, prose(1, 200)), (2, prose(2, 120)), (3, prose(1, 200)), (4, None), (5, ""), (6, " \n\t "), (7, long),
        (8, long + " end"), (9, "one two"), (None, prose(3, 90)), (2, prose(2, 120)), (10, prose(4, 60) + "\n" + prose(2, 120)),
    ]
    rows = [(i, t, None if n % 5 == 4 else f"s{n % 3}", None if t is None else len(t), "own") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_simhash_matches_its_definition():
    text = prose(5, 40).upper() + "\u00a0X"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) == expected
    assert simhash.simhash("one two") == xxh64_intdigest(b"one two", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3, 4])
def test_close_fingerprints_are_all_found(spark, max_bits):
    pick = random.Random(max_bits)
    known = {pick.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    for fp in list(known):
        for bits in range(1, 6):
            known.add(fp ^ sum(1 << b for b in pick.sample(range(64), bits)))
    signed = lambda fp: fp - (1 << 64) if fp >> 63 else fp
    table = spark.createDataFrame([(signed(fp),) for fp in known], "fp bigint")
    found = {(r.a, r.b) for r in simhash.close_fingerprints(table, max_bits).collect()}
    expected = {
        tuple(sorted((signed(a), signed(b)))) for a in known for b in known if 0 < (a ^ b).bit_count() <= max_bits
    }
    assert found == expected


def test_signatures_are_not_broadcast(spark):
    """Every fingerprint has 64 of them, so they outgrow one machine while the documents still look small."""
    plan = simhash.close_fingerprints(spark.range(1000))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200)]
    links += [(5, 5), (7, None), (301, 300), (300, 301)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    expected = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {201: 200, 202: 200, 301: 300}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_near_copies(spark, odd_docs, no_docs):
    groups = {(r.doc_id, r.component_id) for r in simhash.simhash_groups(odd_docs).collect()}
    assert {(1, 1), (3, 1), (4, 4), (5, 4), (6, 4), (7, 7), (8, 7), (9, 9), (2, 2), (None, None)} <= groups
    kept = simhash.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 2, 4, 7, 9, 10]
    assert simhash.drop_near_copies(no_docs).count() == 0


def test_quality_statistics(spark, odd_docs):
    texts = ["a b c a b c d", "x\nx\n \n\ny\nx", "#tag $5 <b>\u00e9\u00e9</b>", "w w w w", "a b", None, "\u00a0 \u2003"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "i int, t string"))
    for row in quality.with_statistics(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(row[quality.STATS]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}),
        )


def test_learned_rules_hold_on_unseen_documents(spark, odd_docs, no_docs):
    pick = random.Random(3)
    rows = []
    for i in range(600):
        good = pick.random() < 0.8
        text = prose(1000 + i, 80)
        rows.append((i, text if good else text.replace("a", "#"), int(good)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    rules = quality.learn_rules(docs.drop("quality"), docs.where("doc_id < 300").select("doc_id", "quality"))
    assert rules
    unseen = quality.judged(docs, rules).join(docs.where("doc_id >= 300").select("doc_id", "quality"), "doc_id")
    assert unseen.where(F.col("kept") != (F.col("quality") == 1)).count() <= 3
    one_kind = docs.where("quality = 1").select("doc_id", "quality")
    assert quality.learn_rules(docs.drop("quality"), one_kind) == []
    assert quality.learn_rules(docs.drop("quality"), one_kind.limit(0)) == []
    kept = quality.keep_good(odd_docs, rules)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 7, 8, 10, None}
    assert quality.judged(no_docs, rules).count() == 0


@pytest.mark.parametrize("feature", quality.FEATURES)
def test_documents_without_words_are_judged(spark, feature):
    docs = spark.createDataFrame([(1, ""), (2, None), (3, " \n"), (4, prose(4, 80))], "doc_id int, text string")
    judged = quality.judged(docs, [(quality.Condition(feature, True, 1e9),)])
    assert {(r.doc_id, r.base_failed, r.kept) for r in judged.collect()} == {
        (1, True, False), (2, True, False), (3, True, False), (4, False, True)
    }


def test_repeated_passages(spark, odd_docs, no_docs):
    cleaned = passages.drop_repeats(odd_docs)
    rows = defaultdict(list)
    for r in cleaned.collect():
        rows[r.doc_id].append(r)
    assert sum(map(len, rows.values())) == odd_docs.count()
    before = {r.doc_id: r.text for r in odd_docs.collect()}
    assert rows[1][0].text == before[1] and rows[3][0].text == "" and rows[3][0]._repeats.first_ids == [1]
    assert rows[10][0].text == before[10].split("\n")[0] + "\n"
    assert rows[4][0].text is None and rows[None][0].text == before[None]
    assert rows[7][0].text == before[7] and len(rows[8][0].text) < 100
    assert [r.text for r in rows[2]] == [before[2]] * 2
    assert passages.drop_repeats(no_docs).count() == 0


def test_shared_passage_is_cut_out_whole(spark):
    shared = "No full stop here " + " ".join(f"w{i}" for i in range(50)) + "! Ab. Cd."
    texts = [(i, f"{prose(i, 40)}.\n{shared}\n{prose(50 + i, 40)}.") for i in range(1, 5)]
    rows = passages.drop_repeats(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    for row in rows:
        expected = texts[row.doc_id - 1][1]
        assert row.text == (expected if row.doc_id == 1 else expected.replace(shared + "\n", ""))


def test_parts_join_to_the_text():
    for text in ["", " ", "a", "A b. C!\n\nd? e " + "x " * 100, "你好。再见！", " 你 a。b", "y" * 1000, "\n\n. .", prose(2, 500)]:
        assert "".join(passages.pieces(text, passages.parts_of(text))) == text


@pytest.mark.parametrize("length", [50, 70])
def test_passage_is_found_wherever_it_starts_in_a_sentence(spark, length):
    plain = lambda seed, words: prose(seed, words).replace(".", "")
    texts = [(i, f"{plain(i, 20 + i)} {plain(1000 + i // 2, length)} {plain(500 + i, 20)}") for i in range(60)]
    for row in passages.drop_repeats(spark.createDataFrame(texts, "doc_id int, text string")).collect():
        assert row._repeats.removed_words >= 30 * (row.doc_id % 2) and (row.doc_id % 2 or row.text == texts[row.doc_id][1])


def test_text_without_spaces_is_measured_by_characters(spark):
    pick = random.Random(6)
    chars = lambda n: "".join(chr(pick.randint(0x4E00, 0x9000)) for _ in range(n))
    shared = "".join(chars(12) + "。" for _ in range(5))
    texts = [(i, chars(40) + "。" + shared + chars(40)) for i in range(2)]
    found = {r.doc_id: r.text for r in passages.drop_repeats(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert found == {0: texts[0][1], 1: texts[1][1].replace(shared, "")}


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    pick = random.Random(4)
    rows = [(i, " ".join(["w"] * pick.randint(0, 300)), pick.choice(["a", "a", "a", "b", "c", None])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    plan = mixing.mix_plan(docs).collect()
    assert len(plan) == len(rows)
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mix_plan(docs.repartition(7)).collect()))
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in plan:
        assert 0 <= r.copies <= 2 and r.taken == r.copies * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6 and taken[source] == pytest.approx(target, rel=0.01)
    mixed = mixing.mixed(odd_docs)
    assert mixed.columns == odd_docs.columns
    plan = mixing.mix_plan(odd_docs).collect()
    assert len(plan) == odd_docs.count() and mixed.count() == sum(r.copies for r in plan)
    assert mixing.mix_plan(no_docs).count() == 0


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(sizes, 1.5, (5, 2, 1), 2).collect()}
    assert found == {"a": 20.0, "b": pytest.approx(2995 * 2 / 3), "c": pytest.approx(2995 / 3), None: 0.0}


def test_document_fingerprints(spark, odd_docs, no_docs):
    rows = fingerprints.fingerprints(odd_docs, buckets=4).collect()
    ring = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    edited = [fingerprints.edited(t, u) for (_, t), (_, u) in zip(ring, ring[1:] + ring[:1])]
    expected = sorted((str(i), len(t), hashlib.sha256(e.encode()).hexdigest()) for (i, t), e in zip(ring, edited))
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in rows) == expected
    marks = {r.doc_id: r.fingerprint for r in rows}
    assert marks[1] == marks[3] != marks[2] and marks[4] == marks[5]
    assert all(0 <= r.near_next <= 1 and r.near_edited >= 0.6 for r in rows)
    assert fingerprints.fingerprints(no_docs).count() == 0
    assert fingerprints.fingerprints(odd_docs.where("doc_id = 1")).first().near_next == 1


def test_prefix_hashes_compare_spans():
    a, b = fingerprints.PrefixHashes("xxthe same words\U0001f642 here"), fingerprints.PrefixHashes("the same words\U0001f642 there")
    assert fingerprints.common_extension(a, 2, b, 0) == len("the same words\U0001f642 ")
    assert a.span(2, 8) == b.span(0, 6) != b.span(1, 7)
    same = fingerprints.fingerprint(prose(1, 300))
    changed = fingerprints.fingerprint(prose(1, 300).replace(prose(1, 300)[1000:1003], "??", 1))
    assert fingerprints.likeness(same, changed) > 0.85 and fingerprints.likeness(same, fingerprints.fingerprint("")) == 0


def test_likeness_of_changed_texts():
    text = prose(1, 1000)
    words = text.split(" ")
    changed = " ".join([*words[:20], "other", *words[21:-20], "word", *words[-19:]])
    moved = " ".join([*words[500:], *words[:500]])
    mark = fingerprints.fingerprint
    assert fingerprints.likeness(mark(text), mark(changed)) > 0.9
    assert fingerprints.likeness(mark(text), mark(moved)) > 0.9
    assert fingerprints.likeness(mark(text), mark(prose(2, 1000))) < 0.05
    assert fingerprints.likeness(mark("ab" * 50_000), mark("ab" * 50_000)) == 1
    assert len(mark("a" * 100_000).places) < 8 * fingerprints.MARKS


@pytest.mark.parametrize("seed", range(12))
def test_likeness_is_near_the_share_of_equal_text(seed):
    """Texts with some stretches replaced, against the share of characters that stayed."""
    pick = random.Random(seed)
    text, other = prose(seed, pick.choice([300, 2000])), prose(seed + 100, 2000)
    changed, kept = text, [True] * len(text)
    edits = pick.randint(0, 3)
    for _ in range(edits):
        at, size = pick.randrange(len(text)), pick.randrange(len(text) // 3)
        size = min(size, len(text) - at, len(other) - at)
        changed = changed[:at] + other[at : at + size] + changed[at + size :]
        kept[at : at + size] = [False] * size
    mark = fingerprints.fingerprint(text)
    found = fingerprints.likeness(mark, fingerprints.fingerprint(changed))
    longest = max(b - a for a, b in zip([0, *mark.places], mark.places))
    # Both edges of a replaced stretch cost the spans they stand in.
    assert 0 <= sum(kept) / len(text) - found <= 2 * edits * longest / len(text)
    again = fingerprints.Fingerprint.parse(str(mark))
    assert fingerprints.likeness(again, fingerprints.fingerprint(changed)) == found


def test_license_notices_match_brute_force(spark, odd_docs, no_docs):
    words = lambda t: [w for w in re.split("[^a-z0-9]+", t.lower()) if w]
    own = lambda t: {tuple(words(t)[i : i + 5]) for i in range(len(words(t)) - 4)}
    texts = [(i, prose(i, 70 * (i % 4)) + "\n" + text + "\n" + prose(i + 99, 30)) for i, (_, text) in enumerate(licenses.TEMPLATES)]
    texts += [(500, "Licensed under the Apache tree"), (501, None), (502, "released UNDER the mit-license!")]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    found = {(r.doc_id, r.license) for r in licenses.license_notices(docs).collect()}
    wanted = [(name, own(template)) for name, template in licenses.TEMPLATES]
    expected = set()
    for i, text in texts:
        held = [(len(w & own(text or "")) / len(w), name, w) for name, w in wanted]
        held = [h for h in held if h[0] >= 0.8]
        expected |= {
            (i, name) for share, name, w in held
            if not any(more > share and 2 * len(w & v) >= min(len(w), len(v)) for more, _, v in held)
        }
    assert found == expected
    assert {(i, name) for i, (name, _) in enumerate(licenses.TEMPLATES)} <= found
    assert licenses.license_notices(odd_docs).count() == licenses.license_notices(no_docs).count() == 0
    assert licenses.license_notices(docs, [("short", "two words")]).count() == 0


def test_edited_notices_get_their_own_names(spark):
    """Notices as comments, in capitals, with another first word and, in long ones, another word inside."""
    rows, pick = [], random.Random(5)
    for name, template in licenses.TEMPLATES:
        words = template.split()
        if len(words) > 30:
            words[pick.randrange(5, 12)] = "changed"
        if len(words) > 12:
            words[0] = "other"
        lines = [" ".join(words[at : at + 9]) for at in range(0, len(words), 9)]
        rows.append((len(rows), prose(len(rows), 40) + "\n# " + "\n# ".join(lines).upper() + "\n" + prose(len(rows) + 500, 40), name))
    docs = spark.createDataFrame(rows, "doc_id int, text string, name string")
    found = {(r.doc_id, r.license) for r in licenses.license_notices(docs).collect()}
    right = {(i, name) for i, _, name in rows}
    assert len(found & right) >= 0.9 * len(right) and len(found - right) <= 0.05 * len(right)


def test_url_rules_and_parts(spark):
    urls_and_verdicts = [
        ("https://www.EXAMPLE.com/en/a?x#y", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?q=/en/", "example.com", "", None, "allow"),
        ("http://a.net/es/1", "a.net", "/es/1", "net/es/", "block"),
        ("http://free-casino.example.org/es/", "free-casino.example.org", "/es/", None, "block"),
        ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("a://b://c", "b:", "//c", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls_and_verdicts)], "page_id int, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judged_urls(pages).collect()}
    assert found == {i: u[1:] for i, u in enumerate(urls_and_verdicts)}
    assert urls.judged_urls(pages.limit(0)).count() == 0


def test_cascade_is_exact(spark):
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 9 == 0).alias("listed"))
    levels = urls.bloom_cascade(keys)
    assert len(levels) > 1
    assert keys.where(urls.in_cascade(F.col("key"), levels) != F.col("listed")).count() == 0
    assert urls.bloom_cascade(keys.where("not listed")) == []


@pytest.mark.parametrize("count", [1, 2, 3, 64, 1000, 4097])
def test_training_order_is_a_permutation(count):
    found = shards.shuffled(np.arange(count), count, key=7)
    assert sorted(found.tolist()) == list(range(count))
    assert count < 10 or found.tolist() != shards.shuffled(np.arange(count), count, key=8).tolist()
