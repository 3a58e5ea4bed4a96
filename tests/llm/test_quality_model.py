"""The quality classifier: its statistics, its trees, and held-out accuracy on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mdengine.llm import quality_model as model

SYLLABLES = ["ba", "ri", "ton", "el", "mu", "sa", "ver", "lo"]


def written(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 200))]
    spoil = rng.randrange(3)
    if not good:
        words = ([w.upper() + "!!" for w in words], [w + "###" for w in words], words[:4] * 20)[spoil]
    return " ".join(words) + ".\nAnd more."


def test_statistics_of_known_texts():
    rows = model.text_statistics(pa.array(["AB ab, é\n\nab ab, é", None, " \n", "x!"]))
    first = dict(zip(model.STATISTICS, rows[0].tolist()))
    assert first["capitals"] == pytest.approx(2 / 20) and first["stops"] == pytest.approx(2 / 20)
    assert first["distinct_words"] == pytest.approx(3 / 6) and first["commonest_word"] == pytest.approx(2 / 6)
    assert first["repeated_pairs"] == pytest.approx(2 / 6) and first["stutters"] == 0
    assert not rows[1].any() and not rows[2].any()
    assert rows[3][model.STATISTICS.index("exclamations")] == pytest.approx(0.5)


def test_flat_trees_equal_a_walk_node_by_node():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 5)).astype(np.float32)
    trees = model.grow_trees(rows, (rows[:, 0] * rows[:, 1] > 0).astype(int))

    def walk(row):
        total = trees.start
        for features, thresholds, leaves in zip(trees.features, trees.thresholds, trees.leaves):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))
    scores = trees.score(rows)
    assert scores == pytest.approx([walk(r) for r in rows])
    assert ((scores > 0.5) == (rows[:, 0] * rows[:, 1] > 0)).mean() > 0.95


@pytest.mark.parametrize("sample_rows", [200, 20_000])
def test_held_out_texts(spark, sample_rows):
    rng = random.Random(2)
    rows = [(i, i % 4 > 0, written(rng, i % 4 > 0)) for i in range(800)]
    described = model.describe_texts(spark.createDataFrame(rows, "doc_id long, good boolean, text string"))
    trees = model.learn_quality(described.filter("doc_id < 600").withColumn("label", F.col("good").cast("int")), sample_rows=sample_rows)
    held_out = model.score_quality(described.filter("doc_id >= 600"), trees).collect()
    assert sum((r.quality_score > 0.5) == r.good for r in held_out) >= 0.97 * len(held_out)


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, None), (2, "", 1), (2, "", 1), (3, "x " * 300_000, 0), (4, "some words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn("statistics", F.lit(1))
    described = model.describe_texts(docs)
    trees = model.learn_quality(described)
    scores = {r.doc_id: r.quality_score for r in model.score_quality(described, trees).collect()}
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores.values()) and scores[1] == scores[2]
    untaught = model.learn_quality(described.filter("label is null"))
    assert {r.quality_score for r in model.score_quality(described, untaught).collect()} == {0.5}
    assert model.score_quality(described.limit(0), trees).count() == 0
