"""Corpus operators against brute force, on small made-up rows with odd cases."""

import collections
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from launchpulse.llm import (
    curriculum_mix, exact_search, induced_sort, letter_model, line_first_cleaning, near_duplicates, page_text,
    piece_lattice, repeated_lines, repeated_passages, shared_substrings, toxicity,
)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def made_up_texts():
    """Random prose with shared passages, edited copies, exact copies, an emoji-rich text, empty and NULL texts."""
    rng = np.random.default_rng(5)
    prose = lambda n: " ".join(rng.choice(WORDS, n)) + "."
    shared = prose(40)
    base = [prose(int(n)) for n in rng.integers(5, 120, 14)]
    base += [f"{prose(15)}\n{shared}\t{prose(12)}", f"{shared} {prose(9)}", base[3], base[3] + " end", base[4].replace("mu", "nu", 1)]
    base += ["", None, "one", "  \n\n ", "né ✓ " * 30, "same line here\nsecond line\nthird line\n" * 3, "x" * 3000]
    return [(i, t, "web" if i % 3 else None) for i, t in enumerate(base)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*made_up_texts(), (None, "no id at all " * 12, "web"), (None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").cache()


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def ordered(docs):
    return sorted(docs.where("doc_id is not null").collect(), key=lambda r: r["doc_id"])


def test_repeated_passages_match_brute_force(docs):
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(docs).collect() if r["doc_id"] is not None}
    seen, cut = set(), 0
    for row in ordered(docs):
        own = words(row["text"])
        removed = set()
        for k in range(len(own) - 19):
            window = tuple(own[k : k + 20])
            removed.update(range(k, k + 20)) if window in seen else seen.add(window)
        kept = b" ".join(w for k, w in enumerate(own) if k not in removed).decode()
        r = got[row["doc_id"]]
        assert (r["n_words"], r["n_removed"], r["text"]) == (len(own), len(removed), kept)
        cut += len(removed)
    assert cut > 100


def test_shared_substrings_match_brute_force(docs):
    got = {r["doc_id"]: r for r in shared_substrings.remove_shared_substrings(docs).collect() if r["doc_id"] is not None}
    seen = set()
    for row in ordered(docs):
        raw = (row["text"] or "").encode()
        own = [raw[k : k + 50] for k in range(len(raw) - 49)]
        removed = {j for k, s in enumerate(own) if s in seen for j in range(k, k + 50)}
        seen.update(own)
        r = got[row["doc_id"]]
        assert (r["n_bytes"], r["n_removed"]) == (len(raw), len(removed))
        assert bytes(r["kept"]) == bytes(b for k, b in enumerate(raw) if k not in removed)
        assert r["n_spans"] == sum(k - 1 not in removed for k in removed)


def test_suffixes_sort_with_and_without_memory(monkeypatch):
    rng = np.random.default_rng(1)
    for turn in range(60):
        monkeypatch.setattr(induced_sort, "MEMORY_ITEMS", 2 if turn % 2 else 1 << 20)
        text = rng.integers(0, 3, int(rng.integers(1, 50)))
        order, same = induced_sort.sorted_suffixes(text, 5)
        starts = [tuple(text[k : k + 5]) for k in order]
        assert sorted(order) == list(range(len(text))) and starts == sorted(starts)
        assert [bool(s) for s in same[1:]] == [a == b and len(a) == 5 for a, b in zip(starts, starts[1:])]


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for row in ordered(docs):
        own = [w.lower() for w in words(row["text"])]
        sets[row["doc_id"]] = set(zip(own, own[1:])) or ({tuple(own)} if own else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = [r for r in near_duplicates.near_duplicate_groups(docs).collect() if r["doc_id"] is not None]
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) and r["n_shingles"] == len(sets[r["doc_id"]]) for r in got)
    assert near_duplicates.drop_near_duplicates(docs.union(docs)).count() == len(set(group.values())) + 2


def test_pipeline_keeps_texts_that_share_short_phrases_only(spark):
    """Swapped words change five shingles of five words each, but only two of two words."""
    one = [f"w{k}" for k in range(100)]
    other = [f"new{k}" if k % 25 == 12 else w for k, w in enumerate(one)]
    rows = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(other)), (3, " ".join(one))], "doc_id long, text string")
    same = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(one[:-1]))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, rows, "").collect()) == [1, 2]
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, same, "").collect()] == [1]


def test_signatures_estimate_similarity():
    shingles = np.arange(1, 2001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    one, two = (near_duplicates.super_minhash(s) for s in (shingles[:1500], shingles[500:]))
    assert abs((one == two).mean() - 0.5) < 0.15


def test_sketches_never_part_linked_sets(spark):
    """Sets around the limit of similarity, some with an equal part and some of other sizes."""
    rng = np.random.default_rng(3)
    rows, linked = [], []
    for size in (1, 4, 9, 45, 90, 900, 5000):
        for differ in (0, 1, size // 9, size // 9 + 1, size // 4, size // 4 + 1, size):
            for added in (0, differ):
                pool = rng.integers(0, 1 << 63, size + added, dtype=np.uint64)
                a, b = pool[:size], pool[min(differ, size + added - 1):]
                both = len(np.intersect1d(a, b))
                linked.append(100 * both >= 80 * (len(a) + len(b) - both))
                sketch = lambda x: near_duplicates.parity_sketch(x).view(np.int64).tolist()
                rows.append((len(rows), sketch(a), len(a), sketch(b), len(b)))
    pairs = spark.createDataFrame(rows, "i int, a array<long>, n_a long, b array<long>, n_b long")
    may = [r[0] for r in pairs.orderBy("i").select(near_duplicates._may_link("a", "n_a", "b", "n_b")).collect()]
    assert all(m for m, is_linked in zip(may, linked) if is_linked)
    assert 10 < sum(linked) and sum(may) < len(may) - 10


def test_repeated_lines_keep_the_first_place(spark):
    passage = "a b\nc d\ne f\ng h"
    rows = [(2, f"new\n{passage}\nend"), (1, passage), (3, f"{passage}\n{passage}"), (4, None), (5, "\n\n\n\n"), (None, passage)]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"])
           for r in repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (passage, 4, 0), 2: ("new\nend", 6, 4), 3: ("", 8, 8), 4: (None, 0, 0), 5: ("\n\n\n\n", 5, 0),
                   None: ("", 4, 4)}


def test_line_quality_counts(docs):
    for r in line_first_cleaning.clean_lines(docs).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        count = collections.Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        covered = {j for k in range(len(own) - 4) if count[tuple(own[k : k + 5])] > 1 for j in range(k, k + 5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(own), sum(map(len, own)), len(covered))


def test_line_rules_keep_prose_and_drop_menus(spark):
    prose = "A plain sentence with enough words to read, said once."
    other = "Another one follows it, and says something else entirely."
    rows = [(1, f"{prose}\n{other}"), (2, "Home | News | Sport | Shop | About | Help | Jobs | Press | Terms | More"),
            (3, f"{prose}\n{other}\nAll rights reserved.")]
    got = {r["doc_id"]: r for r in line_first_cleaning.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[k]["kept"] for k in (1, 2, 3)] == [True, False, True]
    assert got[3]["clean_text"] == f"{prose}\n{other}"


def test_mix_meets_its_targets(docs):
    rows = curriculum_mix.curriculum_mix(docs).collect()
    total = sum(r["size"] for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"] and r["taken"] == sum(u["words"] for u in r["uses"])
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert abs(sum(target.values()) - total) < 1e-6 * total
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    order = curriculum_mix.training_order(docs)
    assert order.columns == docs.columns
    assert sum(len(words(r["text"])) for r in order.collect()) == sum(taken.values())


def test_pipeline_mixes_whole_documents(spark, docs):
    given = {r["text"] for r in docs.collect()}
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert mixed and all(r["text"] in given for r in mixed)
    off = collections.Counter()
    for r in mixed:
        off[r["source"]] += len(words(r["text"]))
    rows = curriculum_mix.curriculum_mix(docs).collect()
    longest = max(r["size"] for r in rows)
    assert all(abs(off[r["source"]] - r["target"]) <= longest / 2 + 0.5 for r in rows)


def test_search_is_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [(k, [float(x) for x in np.float32(rng.normal(size=8))]) for k in range(100)]
    vectors += [(100 + k, vectors[0][1]) for k in range(30)] + [(200, None), (220, [float("nan")] * 8), (240, [1.0, None]), (None, vectors[1][1])]
    got = exact_search.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), lambda i: i % 20 == 0).collect()
    whole = {k: np.floor(64 * np.array(v)).astype(int) for k, v in vectors[:130]}
    expected = set()
    for q in range(0, 130, 20):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:20]
        expected |= {(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected


def test_page_text():
    page = """<html><head><title>t</title></head><body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
    <div id=content><h1>Head&amp;line</h1><p>First <b>bo</b>ld para with several words in it.<p>Second&nbsp;one,   spaced.</p></div>
    <div class="cookie-notice">We use cookies</div><section id="comments"><p>A very long comment that goes on and on and on.</p></section>
    <script>var a = "</p>";</script><footer>&copy; me</footer></body"""
    assert page_text.main_text(page) == "Head&line First bold para with several words in it. Second one, spaced."
    assert [page_text.main_text(p) for p in (None, "", "<nav>x</nav>", "bare", "<p>cut <a hre")] == ["", "", "", "bare", "cut"]
    assert page_text.main_text("<div>" * 20_000 + "deep") == "deep"


@pytest.mark.parametrize("wrapper", [
    'div class="has-sidebar"', 'div class="no-sidebar"', 'article class="post category-social"', 'div id="content" class="widget"',
    'article class="share"',
])
def test_class_names_do_not_take_the_article(wrapper):
    text = "The first paragraph says a few things. " * 3
    page = f"""<body><{wrapper}><p>{text}</p><p>{text}</p><div class="sidebar-left"><p>Our other offers.</p></div></{wrapper.split()[0]}>
    <ul class="comment-list"><li><article class="comment">{"A very long comment. " * 40}</article></ul></body>"""
    assert page_text.main_text(page) == f"{text}{text}".strip()
    assert page_text.main_text(f"<div class=ad>{text}</div><article><p>Short.</p></article>") == "Short."


@pytest.fixture(scope="module")
def vocabulary():
    return piece_lattice.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_best_segmentations_match_brute_force(vocabulary):
    def all_of(word, end):
        if end == 0:
            return [(0.0, ())]
        return [(s + score, ids + own) for start, own, score in piece_lattice.edges(word, end, vocabulary) for s, ids in all_of(word, start)]

    segmenter = piece_lattice.Segmenter(vocabulary)
    for text in ("thank", "a singing", "x▁é", "in the end"):
        best = [round(s, 3) for s, _ in sorted(all_of(" " + text, len(text) + 1), reverse=True)[:4]]
        parts = piece_lattice.split(text)
        segmenter.learn(set(parts))
        _, score, others = segmenter.segment(parts, 4)
        assert [round(s, 3) for s in (score, *(s for s, _ in others))] == best


def test_pieces_decode_to_the_same_text(docs, vocabulary):
    for r in piece_lattice.decode(piece_lattice.encode(docs, vocabulary), vocabulary).collect():
        assert r["decoded"] == (r["text"] or "")


def test_toxicity_reads_disguised_words(spark):
    # Made-up labels: one mild insult marks the toxic texts.
    rng = np.random.default_rng(2)
    rows = [(k, " ".join(rng.choice(WORDS, 30)) + (" you idiot" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.select("doc_id", "toxic"))
    asked = ["alpha idiot beta", "alpha 1d10t beta", "alpha i d i o t beta", "alpha idiooot beta", "alpha beta gamma", "", None]
    got = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model)
    assert [r["predicted"] for r in got.orderBy("doc_id").collect()] == [1, 1, 1, 1, 0, 0, 0]


@pytest.mark.parametrize("insult, disguised", [
    ("idiot", ["idi07", "idio7", "1d10t!!", "i.d.i.o.t", "i-d-i-o-t", "i d i o t.", "i d i o t!", "a i d i o t", "*idi0t*", "IDIOOOT"]),
    ("ass", ["a$$", "@$$", "@$$!"]), ("die", ["d i e", "d.1.e"]), ("débile", ["débi1e", "d é b i l e", "DÉBI1E", "d*bile"]),
    ("дурак", ["д у р а к", "дурааак"]),
])
def test_disguises_of_all_forms_are_read(spark, insult, disguised):
    # Made-up labels: one mild insult marks the toxic texts.
    rng = np.random.default_rng(2)
    rows = [(k, " ".join(rng.choice(WORDS, 30)) + (f" you {insult}" if k % 4 == 0 else " a"), int(k % 4 == 0)) for k in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.select("doc_id", "toxic"))
    asked = [f"alpha {word} beta" for word in disguised] + ["alpha beta!! gamma*** 2024", "a b c"]
    got = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model)
    toxic = {asked[r["doc_id"]]: r["predicted"] for r in got.collect()}
    assert toxic == {text: int(k < len(disguised)) for k, text in enumerate(asked)}


def test_letter_model_needs_no_text(spark):
    empty = spark.createDataFrame([], "text string")
    assert letter_model.LetterModel(letter_model.gram_counts(empty)).restore("m0r0n")


@pytest.mark.parametrize("operator", [
    repeated_passages.remove_repeated_passages, shared_substrings.remove_shared_substrings, repeated_lines.remove_repeated_lines,
    near_duplicates.near_duplicate_groups, near_duplicates.drop_near_duplicates, line_first_cleaning.clean_lines,
    curriculum_mix.curriculum_mix, curriculum_mix.training_order,
])
def test_empty_tables_and_clashing_columns(docs, operator):
    assert operator(docs.limit(0)).count() == 0
    clash = docs.where("doc_id < 5")
    for name in ("n_words", "n_removed", "kept", "size", "target", "hash", "start", "words", "lines", "row_key", "slot", "doc", "shard",
                 "group", "cut", "row", "use", "body"):
        clash = clash.withColumn(name, F.lit("own"))
    plain, crowded = operator(docs.where("doc_id < 5")), operator(clash)
    same = [c for c in plain.columns if c in ("doc_id", "text", "n_removed", "kept", "taken")]
    assert sorted(map(str, crowded.select(*same).collect())) == sorted(map(str, plain.select(*same).collect()))
