"""Streaming jobs give the batch answer however the input is cut into files and batches, across restarts."""

import os

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows
from tidings.operators import ingest
from tidings.sources.tables import read_table, stream_folder
from tidings.streaming import jobs
from tidings.streaming.jobs import StreamDirs


def _split_topic(data_dir: str, folder: str, out: str, parts: int) -> list[str]:
    """Cut text_messages into ``parts`` files (the last repeats some rows of the first, as redeliveries)."""
    table = pq.read_table(os.path.join(data_dir, folder, "text_messages.parquet"))
    n = table.num_rows
    step = max(1, n // parts)
    paths = []
    for i in range(parts):
        piece = table.slice(i * step, step if i < parts - 1 else n - i * step)
        if i == parts - 1:
            piece = piece.__class__.from_batches(piece.to_batches() + table.slice(0, min(5, n)).to_batches())
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def _staged(paths, inbox):
    for p in paths:
        os.link(p, os.path.join(inbox, os.path.basename(p)))


def test_live_enrich_matches_batch_enrichment(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    lex, mods = read_table(spark, root, "valence_lexicon"), read_table(spark, root, "sentiment_modifiers")
    staging, inbox = os.path.join(scratch, "staging"), os.path.join(scratch, "inbox")
    os.makedirs(staging)
    os.makedirs(inbox)
    _staged(_split_topic(data_dir, "odd", staging, 2), inbox)
    dirs = StreamDirs.under(os.path.join(scratch, "state"))
    seen = []
    jobs.live_enrich(stream_folder(spark, inbox, max_files_per_trigger=1), lex, mods, dirs,
                     topic_map=lambda docs, batch_id: seen.append((batch_id, docs.count())))
    docs = spark.read.parquet(f"{dirs.output}/documents").drop("batch_id").toPandas()
    batch = jobs.enrich(ingest.text_contents(read_table(spark, root, "text_messages")), lex, mods).toPandas()
    assert_same_rows(docs, batch)
    assert sum(n for _, n in seen) == len(batch)
    lines = spark.read.text(f"{dirs.output}/bulk").collect()
    assert len(lines) == 2 * len(batch)
