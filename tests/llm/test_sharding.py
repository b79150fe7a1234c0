"""Shards have equal sizes and equal shares of every source."""

from collections import Counter

from shopstream.llm.sharding import interleaved_shards, write_shards


def test_every_shard_has_the_mixture(spark, tmp_path):
    sources = ["web"] * 5000 + ["books"] * 903 + [None] * 333 + ["code"] * 5 + ["null"] * 7
    rows = [(i, s, f"text {i}", -1) for i, s in enumerate(sources)]
    table = spark.createDataFrame(rows, "doc_id long, source string, `a.b` string, Slot int")
    placed = interleaved_shards(table, shards=7, rows_per_bucket=10)
    assert placed.columns == ["doc_id", "source", "a.b", "shard", "slot"]
    found = placed.collect()
    assert sorted((r[0], r[1], r[2]) for r in found) == sorted(r[:3] for r in rows)
    size = Counter(r["shard"] for r in found)
    assert set(size) == set(range(7)) and max(size.values()) - min(size.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in found) == [(s, i) for s in range(7) for i in range(size[s])]
    for source, n in Counter(sources).items():
        shares = Counter(r["shard"] for r in found if r["source"] == source)
        assert all(abs(shares[s] - n / 7) < 2 for s in range(7))
    # Every short stretch of a shard has the mixture, too, in an order that is not the table's.
    first = [r for r in found if r["shard"] == 0 and r["slot"] < 100]
    assert abs(sum(r["source"] == "web" for r in first) - 80) <= 3
    assert [r["doc_id"] for r in sorted(first, key=lambda r: r["slot"])] != sorted(r["doc_id"] for r in first)

    again = interleaved_shards(table.repartition(5), shards=7, rows_per_bucket=10)
    assert sorted(map(tuple, again.select("doc_id", "shard", "slot").collect())) == sorted((r[0], r["shard"], r["slot"]) for r in found)
    other = interleaved_shards(table, shards=7, seed=1)
    assert sorted(map(tuple, other.select("doc_id", "shard").collect())) != sorted((r[0], r["shard"]) for r in found)

    write_shards(placed, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards/shard=3").count() == size[3]


def test_repeated_rows_few_rows_and_none(spark):
    rows = [(1, "a")] * 9 + [(None, None)] * 4
    found = interleaved_shards(spark.createDataFrame(rows, "doc_id long, source string"), shards=4).collect()
    assert sorted((r["shard"], r["slot"]) for r in found) == [(0, 0), (0, 1), (0, 2), (0, 3)] + [(s, i) for s in (1, 2, 3) for i in range(3)]
    two = interleaved_shards(spark.createDataFrame(rows[:2], "doc_id long, source string")).collect()
    assert len({r["shard"] for r in two}) == 2
    assert interleaved_shards(spark.createDataFrame([], "doc_id long, source string")).count() == 0
