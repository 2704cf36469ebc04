"""Which batches of an output are complete, and which are merged into larger files.

Batches are written one after another. A batch that stops half-way leaves some of
its files behind and runs again later; until then nothing may be built on them.
``finish`` records a batch once all its files are there. A merge writes a new
folder from finished batches only, then names it in a pointer file, which readers
see change from one moment to the next.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession

from flumen.sinks import fs

FINISHED = "_FINISHED"
POINTER = "_CURRENT"


def last_finished(spark: SparkSession, root: str) -> int:
    """The latest complete batch, or -1."""
    path = os.path.join(root, FINISHED)
    return int(fs.read_text(spark, path)) if fs.exists(spark, path) else -1


def finish(spark: SparkSession, root: str, batch_id: int) -> None:
    """Record that all files of a batch are there."""
    if batch_id > last_finished(spark, root):
        fs.write_text_atomic(spark, os.path.join(root, FINISHED), str(batch_id))


def merged(spark: SparkSession, root: str) -> dict:
    """What the last merge recorded: ``last``, the latest batch in it, and more of the writer's own."""
    path = os.path.join(root, POINTER)
    return json.loads(fs.read_text(spark, path)) if fs.exists(spark, path) else {"last": -1}


def switch(spark: SparkSession, root: str, **state) -> None:
    """Let readers use a merge that is complete."""
    fs.write_text_atomic(spark, os.path.join(root, POINTER), json.dumps(state))
