"""Each stage of the corpus pipeline on odd rows, and all of them in turn."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tidings.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, doc string, kept string, size long"
WORDS = ("the river bends past an old mill where boats slow down before dusk and children count lanterns along "
         "quiet banks while bakers carry warm bread uphill to markets that open early every winter morning").split()


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    # Made up for the test: nulls, copies, ties and columns named like the operators' own.
    texts = [prose(n) for n in range(60)]
    texts += [texts[0], texts[0].replace(" ", "\n"), texts[1], None, None, "", "  ", "short", prose(1) + " once", "x " * 300,
              " ".join(prose(n, 2000) for n in range(3))]
    rows = [(None if n % 13 == 12 else n // 2, text, ["en", None, "en-GB", "??"][n % 4], ["a", None, "b"][n % 3],
             len(text or ""), 7, "clash", "clash", 3) for n, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    spark.createDataFrame(rows + rows[:2], SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def texts_of(df):
    return [r["text"] for r in df.select("text").collect()]


def test_filter_keeps_columns_and_drops_short_and_repetitive_texts(spark, docs):
    kept = pipeline.keep_good_documents(spark, docs, "")
    assert kept.schema == docs.schema
    texts = texts_of(kept)
    assert all(t and len(t.split()) >= 50 for t in texts) and "x " * 300 not in texts and len(texts) >= 50


def test_one_of_equal_texts_stays(spark, docs):
    kept = pipeline.drop_exact_copies(spark, docs, "")
    assert kept.schema == docs.schema
    normal = [" ".join((t or "").replace("\n", " ").split(" ")) for t in texts_of(docs)]
    assert kept.count() == len({" " if t.isspace() else t for t in normal})
    rows = docs.where(F.translate("text", "\n", " ") == prose(0)).select("doc_id").collect()
    stays = kept.where(F.translate("text", "\n", " ") == prose(0)).select("doc_id").collect()
    assert [r[0] for r in stays] == [min(r[0] for r in rows if r[0] is not None)]


def test_near_copies_leave_one_text_and_mixing_keeps_words(spark, docs):
    kept = pipeline.drop_near_copies(spark, docs, "")
    assert kept.schema == docs.schema and kept.where(F.coalesce(F.trim("text"), F.lit("")) == "").count() == 1
    assert texts_of(kept).count(prose(5)) == 1
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.where("text IS NULL OR trim(text) = ''").count() == 0
    assert {w for t in texts_of(mixed) for w in t.split()} <= {w for t in texts_of(docs) for w in (t or "").split()}


def test_all_stages_in_turn(spark, docs):
    root = docs.inputFiles()[0].rsplit("/", 2)[0]
    pieces = pipeline.run(spark, root).toPandas()
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert len(pieces) and lengths.max() <= packing.CAPACITY
    empty = docs.limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
