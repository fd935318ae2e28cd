import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from launchpulse.ml import forest


def _rows(spark, n=600):
    rows = spark.range(n).withColumns({"a": F.col("id") % 37, "b": F.col("id") * 7919 % 601})
    return rows.select(F.col("id").alias("app_id"), (F.col("a") * 100 + F.col("b")).cast("double").alias("label"),
                       array_to_vector(F.array(F.col("a").cast("double"), F.col("b").cast("double"))).alias("features")).cache()


def test_a_tree_grows_until_its_leaves_are_pure():
    x = np.arange(300.0)
    y = x * 7919 % 601
    nodes, gains = forest.grow(np.column_stack([np.ones(300), y, x % 10, x]), max_depth=300)
    found = nodes["value"][forest.leaves(nodes, np.column_stack([x % 10, x]))]
    assert found.tolist() == y.tolist()
    assert gains.sum() == pytest.approx(((y - y.mean()) ** 2).sum())


@pytest.mark.parametrize("part_rows", [100, forest.PART_ROWS])
def test_forest_in_parts_predicts_repeats_and_reloads(spark, tmp_path, part_rows):
    rows = _rows(spark)
    model = forest.fit_forest(rows, trees=12, seed=3, part_rows=part_rows)
    parts = model.trees.groupBy("tree").count().collect()
    assert len(parts) == 12 and all((r["count"] > 3) == (part_rows == 100) for r in parts)
    made = sorted(tuple(r) for r in model.transform(rows).select("app_id", "label", "prediction").collect())
    assert len(made) == 600
    assert np.sqrt(np.mean([(y - p) ** 2 for _, y, p in made])) < 0.1 * np.std([y for _, y, _ in made])
    PipelineModel(stages=[model]).write().save(str(tmp_path / "model"))
    back = PipelineModel.load(str(tmp_path / "model"))
    again = forest.fit_forest(rows.repartition(5), trees=12, seed=3, part_rows=part_rows)
    for other in (back, again):
        assert sorted(tuple(r) for r in other.transform(rows).select("app_id", "label", "prediction").collect()) == made
    assert sum(model.featureImportances) == pytest.approx(1)
