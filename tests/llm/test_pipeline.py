"""The corpus pipeline keeps callers' columns and makes each stage's decisions take effect."""

import os
import random

import corpus_pipeline


def test_pipeline_on_a_small_corpus(spark, tmp_path):
    # Made-up texts: toxic ones hold a made-up insult.
    r = random.Random(2)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    rows, labels = [], []
    for i in range(300):
        toxic = i % 5 == 1
        text = "\n".join(" ".join([word() for _ in range(8)] + ["zorglub"] * toxic) for _ in range(6))
        rows.append((i, text, "web" if i % 3 else None, len(text), f"mine {i}", i / 7, "x", i))
        labels.append((i, 1, int(toxic)))
    rows += [(300 + k, rows[0][1], "web", 1, "copy", 0.0, "y", 0) for k in range(5)]
    rows.append((400, None, None, None, None, None, None, None))
    schema = "doc_id long, text string, source string, n_chars long, pieces string, score double, n_removed string, size int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*schema.replace(" long", "").replace(" string", "").replace(" double", "").replace(" int", "").split(", "),
                           "piece_pieces", "piece_score", "others"]
    got = out.collect()
    given = {row[0]: row for row in rows}
    assert got
    for row in got:
        mine = given[row["doc_id"]]
        assert (row["pieces"], row["score"], row["n_removed"], row["size"]) == mine[4:]
        assert "zorglub" not in row["text"] and len(row["piece_pieces"]) > 0
        assert row["n_chars"] == len(row["text"])
    assert {300, 301, 302, 303, 304}.isdisjoint(row["doc_id"] for row in got)
    assert os.path.exists(f"{tmp_path}/documents.parquet")
