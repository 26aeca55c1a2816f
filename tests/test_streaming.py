"""Streaming jobs end with the batch results, across batches, restarts and replays.

Each input table is split into several files. The stream first sees half of
them, is run to the end, then sees the rest and is resumed. Finally the last
committed batch is forgotten from the checkpoint, as after a crash between
writing and committing, and the job is resumed again: the replayed batch must
not add anything twice.
"""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from collections import Counter

import pytest

from mentionlake.plans import  mentions
from mentionlake.sources.tables import read_table, spread

PIECES = 4


def _split(spark, data_dir, table, scratch):
    """The table as PIECES Parquet files in a folder of their own."""
    whole = os.path.join(scratch, f"{table}_whole")
    read_table(spark, data_dir, table).repartition(PIECES).write.parquet(whole)
    files = sorted(glob.glob(os.path.join(whole, "*.parquet")))
    source = os.path.join(scratch, table)
    os.makedirs(source)
    return files, source


def _land(files, source):
    for f in files:
        shutil.copy(f, source)


def _forget_last_commit(folder):
    commits = sorted(glob.glob(os.path.join(folder, "checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    assert commits, "the job committed no batch"
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _rows(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def _graph_rows(df):
    return {r["atccode"]: (tuple(map(tuple, r["pubmed"])), tuple(map(tuple, r["clinical_trials"]))) for r in df.collect()}


def _lose_a_bucket(spark, table, staging):
    """Delete one bucket that the last batch replaced, as a stop between its deletion and its renewal does."""
    last = max(glob.glob(os.path.join(staging, "batch_id=*")), key=lambda p: int(p.rpartition("=")[2]))
    bucket = spark.read.parquet(last).select("bucket").first()["bucket"]
    shutil.rmtree(os.path.join(table, f"bucket={bucket}"))


def test_streamed_rows_are_spread_over_the_cores(spark, capsys):
    spread(spark.readStream.format("rate").load()).explain()
    assert "REPARTITION" in capsys.readouterr().out
