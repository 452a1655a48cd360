"""The source mix does not depend on how its files are read, and its shards hold what the sources are due."""

from collections import Counter

import pytest

from tidings.llm import mixing

# Made-up documents of three sources and without one; some are empty, some share an id.
ROWS = [(n % 900, " ".join(f"{'abcd'[n % 4]}{n}w{i}" for i in range(n * 37 % 400)), [None, "web", "books", "code"][n % 4])
        for n in range(1000)]


@pytest.fixture(scope="module")
def path(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents") / "docs")
    spark.createDataFrame(ROWS, "doc_id long, text string, source string").repartition(7).write.parquet(folder)
    return folder


def test_same_mix_however_the_files_are_read(spark, path):
    docs = spark.read.parquet(path)
    first = Counter(map(tuple, mixing.measure_mix(docs).collect()))
    spread = Counter(map(tuple, mixing.measure_mix(docs.repartition(13)).collect()))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        small_splits = Counter(map(tuple, mixing.measure_mix(spark.read.parquet(path)).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert first == spread == small_splits and sum(first.values()) == len(ROWS)


def test_shards_hold_the_mixed_blocks(spark, path, monkeypatch):
    monkeypatch.setattr(mixing, "SHARDS", 4)
    docs = spark.read.parquet(path)
    blocks = mixing.mix_blocks(docs).toPandas()
    words = blocks["text"].str.split().str.len()
    assert (words > mixing.BLOCK_WORDS).sum() == 0 and (words < mixing.BLOCK_WORDS).sum() <= 8
    measured = mixing.measure_mix(docs).toPandas()
    assert words.sum() == measured["taken"].sum()
    # Every word is taken as often as its block, so at most twice, and words keep their source.
    often = Counter(word for text in blocks["text"] for word in text.split())
    assert max(often.values()) <= mixing.MOST_PASSES and set(often) <= {w for _, text, _ in ROWS for w in text.split()}
    assert all(word[0] == {None: "a", "web": "b", "books": "c", "code": "d"}[source if isinstance(source, str) else None]
               for source, text in zip(blocks["source"], blocks["text"]) for word in text.split())
    # Counts per shard spread around a fourth of each source's slots.
    for _, own in blocks.groupby("source", dropna=False):
        counts = own["shard"].value_counts().reindex(range(4), fill_value=0)
        assert ((counts - len(own) / 4).abs() < 5 * len(own) ** 0.5).all()
    assert mixing.mix_blocks(docs.limit(0)).count() == 0
