"""Comparable launches against a search over all pairs."""

import numpy as np
import pytest

from launchpulse.ml.prepare import CANDIDATE_FEATURES
from launchpulse.operators import similar
from launchpulse.operators.features import launch_features
from launchpulse.sources.tables import read_table


def _all_pairs(table):
    """(title, other): distance, by comparing all titles; the five nearest of each."""
    before = [c for c in table.columns if c.endswith("_pre")]
    t = table[table[before].notna().any(axis=1)].sort_values("app_id").reset_index(drop=True)
    x = t[[c for c in CANDIDATE_FEATURES if c in t]].astype(float)
    x = x.fillna(x.median()).fillna(0)
    x = ((x - x.mean()) / x.std(ddof=0).replace(0, 1)).to_numpy()
    out = {}
    for i, row in t.iterrows():
        right = ((row["release_date"] - t["release_date"]).dt.total_seconds() >= 7 * 86400) & t["steam_peak_players_7d"].notna()
        away = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        near = sorted((away[j], int(t["app_id"][j])) for j in np.flatnonzero(right))[:5]
        out |= {(int(row["app_id"]), other): d for d, other in near}
    return out, t.set_index("app_id")["steam_peak_players_7d"]


@pytest.mark.parametrize("cell", [2000, 6])
def test_nearest_earlier_launches(spark, sf001, monkeypatch, cell):
    monkeypatch.setattr(similar, "CELL_TITLES", cell)
    history = read_table(spark, sf001, "snapshot_history")
    expected, peaks = _all_pairs(launch_features(history).toPandas())
    rows = similar.comparable_launches(history).collect()
    assert {(r["app_id"], r["similar_app_id"]): pytest.approx(r["distance"]) for r in rows} == expected and len(rows) == len(expected)
    assert all(r["peak_players"] == peaks[r["similar_app_id"]] for r in rows)
    assert similar.comparable_launches(history.where("false")).count() == 0
