"""Order counts in the fingerprints of short texts, too; the texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopstream.llm.order_minhash import fingerprint, likeness


def test_moved_halves_of_short_texts(spark):
    rows = []
    for size in (50, 100, 150, 200, 250):
        for seed in range(10):
            words = [f"w{seed}x{i}" for i in range(size)]
            rows.append((size, " ".join(words), " ".join(words[size // 2 :] + words[: size // 2])))
    table = spark.createDataFrame(rows, "size int, text string, moved string")
    alike = likeness(fingerprint(F.col("text")), fingerprint(F.col("moved")))
    found = {r["size"]: r["alike"] for r in table.groupBy("size").agg(F.avg(alike).alias("alike")).collect()}
    print(found)
    assert all(0.2 < x < 0.65 for x in found.values()), found
