import math

import numpy as np
import pytest

import oracle
from launchpulse.functions.labels import compact_number_label
from launchpulse.operators.approx import approx_active_titles, approx_category_quantiles
from launchpulse.operators.features import launch_features
from launchpulse.sources.tables import read_table


def _history(spark, scale="sf0.01"):
    return read_table(spark, oracle.data_dir(scale), "snapshot_history")


def _values(scale="sf0.01"):
    con = oracle.duck(oracle.data_dir(scale))
    rows = con.execute(
        "SELECT category, player_count::DOUBLE FROM snapshot_history WHERE app_id IS NOT NULL AND "
        '"timestamp" IS NOT NULL AND category IS NOT NULL AND player_count IS NOT NULL'
    ).fetchall()
    out = {}
    for c, v in rows:
        out.setdefault(c, []).append(v)
    return out


def test_compact_labels_match_python_formatting(spark):
    con = oracle.duck(oracle.data_dir("sf0.01"))
    vals = [r[0] for r in con.execute(
        "SELECT DISTINCT player_count::DOUBLE FROM snapshot_history WHERE player_count IS NOT NULL "
        "UNION SELECT DISTINCT reddit_subscribers::DOUBLE FROM snapshot_history WHERE reddit_subscribers IS NOT NULL"
    ).fetchall()] + [999999.0, 1250.0, -5000.0, 1.05e9, 0.5, 2.5]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = dict(df.select("v", compact_number_label("v").alias("l")).collect())

    def expected(v):
        for div, unit in ((1e9, "B"), (1e6, "M"), (1e3, "K")):
            if v >= div:
                return f"{v / div:.1f}{unit}"
        return f"{v:.0f}"

    for v in vals:
        assert got[v] == expected(v), v


def test_approx_quantiles_within_rank_bound(spark):
    got = {(r["category"], r["day"]): r for r in approx_category_quantiles(_history(spark)).collect()}
    con = oracle.duck(oracle.data_dir("sf0.01"))
    rows = con.execute(
        "SELECT category, CAST(\"timestamp\" AT TIME ZONE 'UTC' AS DATE), list(player_count ORDER BY player_count) "
        'FROM snapshot_history WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL AND category IS NOT NULL '
        "GROUP BY ALL"
    ).fetchall()
    assert len(rows) == len(got)
    for cat, day, vals in rows:
        g = got[(cat, day)]
        n = len(vals)
        assert g["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i for i, v in enumerate(vals) if v == g[col]]
            assert ranks, (cat, day, col)
            assert min(abs(r - q * n) for r in ranks + [ranks[-1] + 1]) <= 0.01 * n + 1


def test_approx_titles_close_to_exact(spark):
    got = approx_active_titles(_history(spark)).collect()
    con = oracle.duck(oracle.data_dir("sf0.01"))
    exact = dict(((c, w), (n, t)) for c, w, n, t in con.execute(
        "SELECT category, CAST(date_trunc('week', \"timestamp\" AT TIME ZONE 'UTC') AS DATE), count(*), "
        'count(DISTINCT app_id) FROM snapshot_history WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL '
        "AND category IS NOT NULL GROUP BY ALL").fetchall())
    assert len(got) == len(exact)
    for r in got:
        n, t = exact[(r["category"], r["week"])]
        assert r["rows"] == n
        assert abs(r["titles"] - t) <= 0.05 * t


@pytest.mark.parametrize("accuracy", [50, 1000, 100_000])
def test_exact_quantiles_through_sketch_brackets(spark, accuracy):
    from launchpulse.operators.quantiles import exact_quantiles

    probs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    h = _history(spark).where("app_id IS NOT NULL AND timestamp IS NOT NULL")
    got = {r["category"]: r for r in exact_quantiles(h, ["category"], "player_count", probs, names, accuracy).collect()}
    con = oracle.duck(oracle.data_dir("sf0.01"))
    cols = ", ".join(f"quantile_cont(player_count, {q})" for q in probs)
    exp = con.execute(f'SELECT category, count(player_count), {cols} FROM snapshot_history WHERE app_id IS NOT NULL '
                      f'AND "timestamp" IS NOT NULL AND player_count IS NOT NULL GROUP BY category').fetchall()
    assert len(got) == len(exp)
    for row in exp:
        g = got[row[0]]
        assert g["n"] == row[1]
        for i, name in enumerate(names):
            assert g[name] == pytest.approx(row[2 + i], rel=1e-9, abs=1e-9)


def test_exact_quantiles_with_heavy_ties(spark):
    from launchpulse.operators.quantiles import exact_quantiles

    vals = [0.0] * 700 + [float(i) for i in range(300)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    r = exact_quantiles(df, ["g"], "v", [0.5, 0.75, 0.9], ["a", "b", "c"], accuracy=20).first()
    s = np.sort(np.array(vals))
    assert (r["a"], r["b"], r["c"]) == tuple(float(np.quantile(s, q)) for q in (0.5, 0.75, 0.9))
