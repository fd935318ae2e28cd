"""Whitening, clustering and personal data against plain brute-force versions."""

import hashlib
import random
import re

import numpy as np
import pytest

from launchpulse.llm import centroid_clusters, exact_spectrum, jobs, personal_data, whitening

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _embeddings(spark, folder, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, v string, cluster string")
    df.write.parquet(str(folder / "embeddings.parquet"))
    return str(folder)


def _odd_vectors(n=300, d=64):
    """Rows with copies, NULL vectors and components that are no numbers, and columns named like working columns."""
    r = np.random.default_rng(3)
    rows = [(i, [float(x) for x in r.normal(size=d) * 0.2 + 3], "x", "y") for i in range(n)]
    rows += [(n + i, rows[0][1], None, None) for i in range(40)]
    return rows + [(900, None, None, None), (901, [None] * d, None, None), (902, [float("nan")] * d, None, None),
                   (903, [float("inf")] * d, None, None)]


def _whole(rows):
    usable = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    return [r[0] for r in usable], np.array([np.floor(64 * np.float32(r[1]).astype(float)) for r in usable]).astype(np.int64)


def test_whitened_vectors(spark, tmp_path):
    rows = _odd_vectors()
    ids, x = _whole(rows)
    x += 1_000_000
    got = jobs.whitened_vectors(spark, _embeddings(spark, tmp_path, rows)).toPandas()
    assert sorted(got["vec_id"].unique()) == sorted(ids) and len(got) == 16 * len(ids)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    away = n * x - total
    assert got.groupby("vec_id")["deviation"].first().to_dict() == dict(zip(ids, (away**2).sum(axis=1)))
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    expected = (x - fit.mean(axis=0)) @ directions[:, :16] / np.sqrt(values[:16])
    assert np.allclose(np.abs(table), np.abs(expected), atol=1e-8)
    assert np.allclose(got.groupby("component")["explained"].first(), values[:16] / values.sum(), rtol=1e-9)
    _, first = np.unique(x, axis=0, return_index=True)
    white = table[first] - table[first].mean(axis=0)
    assert np.abs(white.T @ white / n - np.eye(16)).max() < 1e-9
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert [r["whitened"] for r in whitening.whiten(spark.createDataFrame(rows, schema)).collect()] == [[]] * len(rows)
    line = whitening.whiten(spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [9.0])], schema)).collect()
    assert {r["vec_id"]: abs(r["whitened"][0]) for r in line} == pytest.approx({1: 1, 2: 1})


def test_equal_and_missing_roots():
    m = np.diag([5, 5, 5, 2, 0, 7]).astype(object)
    assert exact_spectrum.characteristic_polynomial(m) == [0, -1750, 2175, -1010, 224, -24, 1]
    values, vectors = exact_spectrum.principal_components(m, 16)
    vectors = vectors.astype(float)
    assert [float(x) for x in values] == [7, 5, 5, 5, 2]
    assert np.allclose(vectors @ vectors.T, np.eye(5)) and np.allclose(vectors @ m.astype(float), np.diag([7, 5, 5, 5, 2]) @ vectors)


def test_vector_clusters(spark, tmp_path):
    rows = _odd_vectors() + [(904, [1.0] * 63, None, None)]
    got = {r["vec_id"]: tuple(r)[1:] for r in jobs.vector_clusters(spark, _embeddings(spark, tmp_path, rows)).collect()}
    ids, x = _whole(rows[:-1])
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:16]].copy()
    for _ in range(3):
        cluster = ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for j in range(16):
            if (cluster == j).any():
                centroids[j] = x[cluster == j].sum(axis=0) // (cluster == j).sum()
    away = ((x[:, None] - centroids) ** 2).sum(axis=2)
    cluster, best = away.argmin(axis=1), away.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert got == {i: (c, b, best[cluster == c].sum(), best.sum(), digest[c]) for i, c, b in zip(ids, cluster, best)}


def test_clusters_of_few_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert centroid_clusters.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], schema)
    assert {(r["cluster"], r["distance"]) for r in centroid_clusters.cluster_vectors(same, dimensions=2).collect()} == {(0, 0)}


def test_bounds_never_exceed_distances():
    r = np.random.default_rng(5)
    for size in (2, 1000, 10**6):
        v, c, p = (r.integers(-size, size, (n, 4)) for n in (200, 9, 5))
        p = centroid_clusters.choose_pivots(p)
        bounds = centroid_clusters.lower_bounds(centroid_clusters.squared_distances(v, p), c, p)
        assert (bounds**2 <= centroid_clusters.squared_distances(v, c)).all() and bounds.max() > 0


def _searched(text):
    """Spans of the four base kinds by a plain search for each pattern."""
    out = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            right = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                     "card": 12 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]
            if right:
                out.append((m.start(), order, m.end()))
    return sorted(out)


def test_spans_equal_a_plain_search():
    r, automaton, found = random.Random(1), personal_data.anchors(), 0
    for _ in range(30000):
        signs = r.choice(["a@.1", "019 -", "+1 (.)-0", "0.12", "ab@.-+1 0é", "0 "])
        text = "".join(r.choice(signs) for _ in range(r.randint(0, 40)))
        expected = _searched(text)
        assert [s for s in personal_data.find_spans(text, automaton) if s[1] < 4] == expected, text
        found += len(expected)
    assert found > 1000


def test_personal_data_spans(spark, tmp_path):
    # Made-up personal data.
    texts = [None, "", "Ünd bob@mail.example.com, 10.0.0.1; card 4111 1111 1111 1111 or +1 (555) 010-9999.", "clean text of 2025-2026, p. 12",
             "1" * 3000 + " a@b.cd " + "@" * 3000 + "1.2.3.4." * 20000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(2, texts[2], "again")]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.personal_data_spans(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in got) == [0, 1, 2, 2, 3, 4]
    for r in got:
        spans = _searched(texts[r["doc_id"]] or "")
        listed = ",".join(f"{list(BASE)[k]}:{s}:{e}" for s, k, e in spans)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and r["spans"] == listed
        assert [r[f"n_{kind}"] for kind in BASE] == [sum(k == i for _, k, _ in spans) for i in range(4)]
    assert jobs.personal_data_spans(spark, str(tmp_path)).where("false").count() == 0


def test_long_runs_are_read_once():
    text = "1" * 300000 + "." + "a" * 300000 + "@" * 100000 + "1 " * 300000 + "+1" + " " * 300000
    assert personal_data.find_spans(text, personal_data.anchors()) == []


def test_announced_identifiers_and_mask(spark):
    # Made-up identifiers.
    text = ('IBAN: DE89 3704 0044 0532 0130 00, token = "04dbebab91ab", ftp://bob:pw@host.org/x, mailto:bob@localhost, '
            "hotel:12345, tel:555-1234, account 2019-2020, the token of 2025")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = personal_data.find_personal_data(docs, mask=True).first()
    assert row["masked"] == ('IBAN: <account>, token = "<account>", <login>/x, mailto:<contact>, hotel:12345, tel:<contact>, '
                             "account 2019-2020, the token of 2025")
    assert personal_data.find_personal_data(docs.limit(0), mask=True).count() == 0
