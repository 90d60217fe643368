"""Layout classification scored on labelled files withheld from training."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lading.operators.layout import classify_layouts
from lading.sources.files import read_table


def test_held_out_accuracy(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    labels = read_table(spark, d, "layout_labels")
    marked = labels.withColumn("held", (F.xxhash64("source_file", F.lit(3)) % 5) == 0)
    train = marked.where(~F.col("held")).drop("held")
    held = marked.where("held").select("source_file", F.col("layout").alias("truth"))
    pred = classify_layouts(read_table(spark, d, "load_texts"), train)
    assert pred.count() == read_table(spark, d, "load_texts").count()
    scored = held.join(pred, "source_file").collect()
    accuracy = sum(r["truth"] == r["layout"] for r in scored) / len(scored)
    assert len(scored) > 30 and accuracy >= 0.85, accuracy
