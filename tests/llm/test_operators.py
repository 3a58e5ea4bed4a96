"""Each corpus operator against a brute-force version or a known answer.

All texts, names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mdengine.llm import language, lm_scoring, mixing, packing, passages, pii, quality_rules, simhash, topk, url_rules

SCHEMA = "doc_id long, text string, lang string, source string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(text: str) -> list[str]:
    return [w for w in re.split("[ \t\n\x0b\f\r]+", text or "") if w]


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, blanks, repeated rows, a very long text, and columns with names the operators use themselves."""
    rows = [(1, None, "en", "a"), (2, "", None, "a"), (3, " \n\t", "en", None), (4, "One two three", "en", "a"),
            (4, "One two three", "en", "a"), (5, "one TWO\nthree", None, None), (6, "1 2 3 !!", "de", "b"),
            (7, prose(1, 30_000), "en", "b"), (8, "ein zwei é ß", "de", "b"), (9, "中文 x", "de", "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.withColumns({n: F.lit(1) for n in ("id", "group", "fingerprint", "score", "kept", "size", "row")})


OPERATORS = {
    "scoring": lambda d: lm_scoring.score_texts(d, F.col("doc_id") % 2 == 0),
    "mixing": lambda d: mixing.mix_sources(d, mixing.tempered_weights(d, "source", F.length("text"), 0.5)),
    "personal data": pii.find_personal_data,
    "packing": lambda d: packing.pack_documents(d, TOKENIZER, 1),
    "near duplicates": lambda d: simhash.near_duplicates(d, 4, 4),
    "language": lambda d: language.predict_language(d, language.learn_prototypes(d)),
    "quality": quality_rules.judge_quality,
    "passages": passages.shared_passages,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd_docs, name):
    rows = OPERATORS[name](odd_docs).count()
    if name not in ("mixing", "packing", "passages"):
        assert rows == odd_docs.count()
    assert OPERATORS[name](odd_docs.limit(0)).count() == 0


def test_scores_equal_a_walk_through_dictionaries(spark):
    texts = ["a b a b c", "B a", None, "a b c d", "x y", "c"]
    training = [True, True, True, False, True, False]
    docs = spark.createDataFrame(list(zip(range(6), texts, training)), "doc_id long, text string, training boolean")
    got = {r.doc_id: r for r in lm_scoring.score_texts(docs, F.col("training"), order=3, strength=2.0).collect()}

    tokens = [[*words((t or "").lower()), "</s>"] for t in texts]
    counts = Counter()
    for doc, learn in zip(tokens, training):
        row = ["</s>", *doc]
        counts.update(tuple(row[i - k:i + 1]) for i in range(1, len(row)) for k in range(min(i, 2) + 1) if learn)
    single = {g: n for g, n in counts.items() if len(g) == 1}
    seen, distinct = sum(single.values()), len(single)

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (seen + 0.1 * (distinct + 1))
        return (counts[gram] + 2.0 * probability(gram[1:])) / (counts[gram[:-1]] + 2.0)
    for i, doc in enumerate(tokens):
        row = ["</s>", *doc]
        want = sum(math.log10(probability(tuple(row[max(0, j - 2):j + 1]))) for j in range(1, len(row)))
        assert got[i].score == pytest.approx(want)
        assert got[i].base_score == pytest.approx(sum(math.log10(probability((w,))) for w in doc))
        assert (got[i].n_tokens, got[i].train_tokens) == (len(doc), seen)
        assert got[i].n_known == sum(counts[(w,)] > 0 for w in doc)


def test_the_model_looks_two_words_back(spark):
    texts = ["a b c", "x b d"] * 20 + ["a b c", "a b d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") < 40).collect()}
    assert got[40] > got[41] + 0.1


def test_draws_follow_the_poisson_distribution(spark):
    for mean in (0.4, 6.0, 40.0):
        row = spark.range(20_000).select(mixing.poisson(F.lit(mean), F.col("id")).alias("n")).agg(
            F.mean("n"), F.variance("n"), F.mean(F.expr("double(n = 0)"))).first()
        assert row[0] == pytest.approx(mean, rel=0.05)
        assert row[1] == pytest.approx(mean, rel=0.08)
        assert row[2] == pytest.approx(math.exp(-mean), abs=0.02)


def test_sources_get_their_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"),
                                    F.expr("if(id % 3 = 0, 'small', if(id = 1, null, 'large'))").alias("source"))
    weights = spark.createDataFrame([("small", 3.0), ("large", 1.0)], "source string, weight double")
    mix = mixing.mix_sources(docs, weights)
    share = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    assert share["small"] / share["large"] == pytest.approx(3, rel=0.1)
    assert None not in share
    ids = [r.doc_id for r in mix.collect()]
    assert ids == [r.doc_id for r in mixing.mix_sources(docs.repartition(5), weights).collect()]
    assert ids != sorted(ids)


PLAIN = [("write to jo.doe@mail.example.com, or", [("email", 9, 32)]),
         ("host 10.0.0.255 not 10.0.0.256", [("ip", 5, 15)]),
         ("card 4111 1111 1111 1111 not 4111 1111 1111 1112", [("card", 5, 24)]),
         ("call +1 (555) 010-9999 now", [("phone", 5, 22)]),
         ("é a@b.c.d@e.f", [("email", 2, 9)]), ("a@b 1.2.3 +12", [])]
HIDDEN = [("write to jo dot doe at mail dot example dot com.", "email"), ("jo [at] example (dot) com", "email"),
          ("jо@еxample.com", "email"), ("call +1 five five five 0 1 0 nine nine nine nine", "phone"),
          ("１０.0.0.1", "ip")]


@pytest.mark.parametrize("text, spans", PLAIN)
def test_plain_personal_data(text, spans):
    assert pii.find_all(text) == (spans, [])


@pytest.mark.parametrize("text, kind", HIDDEN)
def test_disguised_personal_data(text, kind):
    found = pii.find_all(text)
    assert kind in [s[0] for s in found[0] + found[1]]
    for _, start, end in found[1]:
        assert text[start:end].strip() == text[start:end] != ""


@pytest.mark.parametrize("hidden, kind", [
    ("jo dot doe at mail dot example dot com", "email"), ("jo (at) example dot com", "email"),
    ("jo@example dot com", "email"), ("jo [at] example dot ca", "email"), ("jo@mail dot example dot jp", "email"),
    ("jo at example (dot) com", "email"), ("jo {at} example [dot] museum", "email"),
    ("10 dot 0 dot 0 dot 1", "ip"), ("10 [dot] 0 [dot] 0 [dot] 1", "ip")])
def test_disguised_personal_data_is_covered_whole(hidden, kind):
    assert pii.find_all(f"write to {hidden}, or") == ([], [(kind, 9, 9 + len(hidden))])


@pytest.mark.parametrize("hidden", [
    "j" * 70 + " at example dot com", "jo at a dot b dot c dot d dot e dot com", "jo\u200bhn@example.com",
    "john at example.com", "тom.тaylor@example.com", "jo dot a dot b dot c dot d dot e dot f at example dot com"])
def test_long_and_mixed_disguises_are_covered_whole(hidden):
    assert ("email", 9, 9 + len(hidden)) in pii.find_all(f"write to {hidden}, or")[1]


def test_disguises_may_widen_plain_finds():
    assert pii.find_all("to jo dot doe@example.com") == ([("email", 10, 25)], [("email", 3, 25)])
    assert pii.find_all("call +٤٩ ١٥٥ ٥٥٥ ٠١٠٠ now") == ([], [("phone", 5, 21)])


def test_prose_is_left_alone():
    assert pii.find_all("Find us at example.com. It is available at www.example.org now.") == ([], [])
    text = "We met at noon. One, two, three dots; look at the dot on the map at seven. Version 1.2.3 of 2024-01-02."
    assert pii.find_all(text) == ([], [])


def test_long_runs_take_time_in_proportion():
    assert pii.find_all("a dot " * 100_000 + "x at " * 100_000)[1] == []
    assert pii.find_all("a" * 300_000 + " " + "1" * 300_000 + "." * 1000)[1] == []


def test_mask(spark):
    texts = {"see 10.0.0.1 or a@b.cd": "see <ip> or <email>", "none": "none", "": "", None: None,
             "jo at ex dot com, 10.0.0.1 ": "<email>, <ip> "}
    docs = spark.createDataFrame([(1, t, t) for t in texts], "n int, text string, before string")
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns and {r.before: r.text for r in masked.collect()} == texts
    assert pii.mask("abcdef", [("ip", 3, 5), ("email", 1, 4)]) == "a<email>f"


def test_search_is_exact_with_ties_and_large_values(spark):
    rng = np.random.default_rng(3)
    for scale in (3, 10**8):
        vectors = rng.integers(-scale, scale + 1, (900, 24))
        vectors[10:40] = vectors[10]
        rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
        df = spark.createDataFrame([*rows, (2000, None), (2001, [1, None]), (2002, [5])], "vec_id long, vector array<long>")
        got = {}
        for r in topk.top_inner_products(df.filter("vec_id % 20 = 0"), df, 5).sort("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.id, r.score))
        for q in range(0, 900, 20):
            scores = vectors @ vectors[q]
            want = sorted(((int(i), int(s)) for i, s in enumerate(scores) if i != q), key=lambda x: (-x[1], x[0]))[:5]
            assert got[q] == want
        assert 2000 not in got


def test_segment_bounds_are_never_below_the_product():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 200, 30))
    for segments in (1, 4, 16, 64):
        bound = topk.segment_features(a, segments) @ topk.segment_features(b, segments).T
        assert (bound >= a @ b.T - 1e-9).all()


def test_packed_ids_are_the_tokenizers(spark):
    texts = ["Hello, WORLD's end.", "naïve Éá ΣΟΣ İx", "<|endoftext|> a<|ENDOFTEXT|>", "x--y,́ 42nd \x1c z",
             "don't stop... 中文   é", "", None, prose(5, 9000), *(prose(i, 40 * i) for i in range(1, 40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, TOKENIZER, 1).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], text
        assert [p.length for p in pieces[:-1]] == [4096] * (len(pieces) - 1)
        assert [p.start for p in pieces] == [4096 * k for k in range(len(pieces))]
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096


def test_bins_are_nearly_full():
    rng = random.Random(0)
    lengths = [min(1000, int(rng.lognormvariate(5, 1)) + 1) for _ in range(4000)]
    bins = packing.best_two_fit(lengths, 1000)
    assert sorted(i for b in bins for i in b) == list(range(4000))
    assert max(sum(lengths[i] for i in b) for b in bins) <= 1000
    assert len(bins) <= math.ceil(sum(lengths) / 1000) + 1


def test_two_pieces_replace_the_smallest():
    bins = packing.best_two_fit([6, 3, 2, 2], 10)
    assert sorted(sorted([6, 3, 2, 2][i] for i in b) for b in bins) == [[2, 2, 6], [3]]


def test_fingerprints_bit_by_bit():
    for text in ("", "A b", "a b c d", prose(2, 300), "é x y z w v"):
        parts = text.encode().lower().split()
        shingles = [b" ".join(parts[i:i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert simhash.fingerprint(text, 4) == sum(
            1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tile", [16, 4096])
def test_no_link_is_lost(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile)
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1}
    for v in list(values)[:100]:
        for _ in range(3):
            for bit in rng.sample(range(64), 3):
                v ^= 1 << bit
            values.add(v)
    values = sorted(values)
    group = {v: v for v in values}
    for v in values:
        for w in values:
            if (v ^ w).bit_count() <= 4 and group[v] != group[w]:
                old, new = group[w], group[v]
                group.update({x: new for x, g in group.items() if g == old})
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    df = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    found = {r.node: r.component for r in simhash.components(simhash.link_fingerprints(df, 4)).collect()}
    pairs = {(group[v], found.get(signed(v), signed(v))) for v in values}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_held_out_languages(spark):
    letters = {"xx": "aeioulmn", "yy": "bdgkprtz", "zz": "aeghstwy"}
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(12)), lang)
            for i, lang in enumerate(list(letters) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict_language(docs.filter("doc_id >= 90"), language.learn_prototypes(docs.filter("doc_id < 90")))
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(None,), ("12 !",)], "text string")
    assert {r.lang_pred for r in language.predict_language(odd, language.learn_prototypes(docs)).collect()} == {"und"}


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("b.example.org", "/", "allow"), ("com", "/d", "block")]


def test_url_rules_by_hand(spark):
    urls = {"http://A.Example.org/es/1?x": ("example.org/es/", "block"), "https://example.org/e": ("org/", "allow"),
            "http://b.example.org/es/": ("example.org/es/", "block"), "http://notexample.org": (None, "allow"),
            "http://x.com/de#y": ("com/d", "block"), "http://com/e": (None, "allow"), "no url": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == urls
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), otherwise="block").collect()} == {"block"}


def test_cascade_has_no_mistakes(spark):
    universe = spark.range(30_000).select(F.col("id").cast("string").alias("key"))
    listed = universe.filter("key % 7 = 0")
    cascade = url_rules.Cascade(listed, universe)
    assert len(cascade.filters) > 1
    assert universe.filter(cascade.has(F.col("key")) != (F.col("key") % 7 == 0)).count() == 0


def test_quality_counts_by_hand(spark):
    repeated = "a b c d e f g h "
    texts = {1: repeated * 2 + "x", 2: "a a a a a a a a a a", 3: "one\none \none\n\n # <two>", 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in quality_rules.measure_texts(docs).collect()}
    assert got == {1: (17, 17, 0, 0, 16), 2: (10, 10, 0, 0, 10), 3: (5, 15, 3, 1, 0), 4: (0, 0, 0, 0, 0)}


def test_cutoffs_follow_the_source(spark):
    rows = [(i, prose(i, 40) + (" |" * 12 if i % 2 else ""), "en", "tables" if i % 2 else "prose") for i in range(600)]
    rows.append((1000, prose(1000, 40) + " |" * 12, "en", "prose"))
    got = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA))
    assert [r.doc_id for r in got.filter("not kept").collect()] == [1000]


def test_cutoffs_lie_close_to_even_groups_and_below_one_in_uneven_ones(spark):
    """Made-up texts: a few signs or capitals stand out among plain prose, signs alone even among tables."""
    rows = [(i, prose(i, 60), "en", "prose") for i in range(300)]
    rows += [(i, prose(i, 40).replace(" ", " " + "|" * (i % 3 * 3)), "en", "tables") for i in range(300, 600)]
    rows += [(1000, prose(1000, 60) + " #" * 12, "en", "prose"), (1001, prose(1001, 50) + prose(1, 10).upper(), "en", "prose"),
             (1002, prose(1002, 60) + (" " + prose(3, 40)) * 2 + prose(1003, 200), "en", "prose"),
             (1003, " ".join("|#$%&*<>"[i % 8] * (i % 7 + i % 11 + 1) for i in range(70)), "en", "tables")]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA))
    assert got.filter("base_failed").count() == 0
    assert sorted(r.doc_id for r in got.filter("not kept").collect()) == [1000, 1001, 1002, 1003]


def test_fuzzy_passages(spark):
    shared = prose(0, 80).split()
    edited = [*shared[:30], "new", *shared[31:55], *shared[57:]]
    rows = [(1, f"{prose(1, 100)} {' '.join(shared)} {prose(2, 50)}"), (2, f"{prose(3, 20)} {' '.join(edited)}"),
            (3, " ".join(shared)), (4, prose(4, 200)), (5, f"{prose(5, 90)} {' '.join(shared[:30])} {prose(6, 90)}")]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.other_id) for r in got} == {(2, 1), (3, 1)} or {r.id for r in got} == {2, 3}
    second = next(r for r in got if r.id == 2)
    assert (second.passage_start, second.passage_end) == (20, 98)


def test_long_edited_copies_align():
    """A copy of a million words with one in twenty replaced; it matches apart from those."""
    words = np.random.default_rng(5).integers(0, 2**32, 1_000_000, dtype=np.uint32)
    edited = words.copy()
    edited[10::20] ^= 1
    at = list(range(0, len(words) - 20, 20))
    (found,) = passages.align_chain(words, edited, at, at, 0.8)
    assert found[:4] == (0, len(words), 0, len(words)) and found[4] == pytest.approx(0.95)


def test_alignment_length_is_exact():
    rng = random.Random(2)
    for _ in range(50):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 15))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert passages.common_words(np.array(a, int), np.array(b, int)) == table[-1][-1]


def test_passage_of_lines_that_were_all_seen_before(spark):
    """Each line is common by itself; only the two long texts share them in a row."""
    lines = [" ".join(f"line{i}word{j}" for j in range(14)) for i in range(5)]
    rows = [(i, f"intro{i} {line} outro{i}") for i, line in enumerate(lines)]
    rows += [(10, "first " + " ".join(lines)), (11, "second " + " ".join(lines) + " end")]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.other_id) for r in got} in ({(11, 10)}, {(10, 11)})
    assert {(r.passage_start, r.passage_end) for r in got} == {(1, 71)}


def test_copied_part_of_a_loose_chain_is_kept(spark):
    """52 words are copied, 28 written anew, and 20 copied again: too few match on the whole."""
    text = prose(0, 100).split()
    edited = [*text[:52], *prose(1, 28).split(), *text[80:]]
    rows = [(1, f"{prose(2, 60)} {' '.join(text)} {prose(3, 60)}"), (2, f"{prose(4, 60)} {' '.join(edited)} {prose(5, 60)}")]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert [(r.id, r.passage_start, r.passage_end, r.match) for r in got] == [(2, 60, 112, 1.0)]


def test_every_copy_within_a_document_is_listed(spark):
    text, run = prose(0, 140), "la " * 150
    rows = [(1, f"{prose(1, 60)} {text} {prose(2, 60)} {run}"),
            (2, f"{prose(3, 30)} {text} {prose(4, 200)} {text} {prose(5, 40)} {run}")]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {(r.id, r.passage_start, r.passage_end) for r in got} == {(2, 30, 170), (2, 370, 510), (2, 550, 700)}


def test_edited_passages_of_common_phrases(spark):
    """Every twentieth word is changed, and each phrase in between was seen in a document of its own before."""
    rows, first, second = [], [], []
    for i in range(30):
        text = prose(i, 120).split()
        rows += [(len(rows), f"{prose(1000 + 10 * i + k, 9)} {' '.join(text[20 * k + 1:20 * k + 20][part])} {prose(2000 + 10 * i + k, 9)}")
                 for k in range(6) for part in (slice(0, 11), slice(8, 19))]
        first.append((1000 + i, f"{prose(3000 + i, 40)} {' '.join(text)} {prose(4000 + i, 40)}"))
        edited = [f"new{j}" if j % 20 == 0 else word for j, word in enumerate(text)]
        second.append((2000 + i, f"{prose(5000 + i, 40)} {' '.join(edited)} {prose(6000 + i, 40)}"))
    docs = spark.createDataFrame([*rows, *first, *second], "doc_id long, text string").coalesce(1)
    found = {r.id for r in passages.shared_passages(docs).collect() if r.other_id == r.id - 1000 and
             r.passage_end - r.passage_start >= 100}
    assert len(found) >= 29
