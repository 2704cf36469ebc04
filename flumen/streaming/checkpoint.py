"""Pairing of an output folder with the checkpoint that owns it.

A file output written by one checkpoint and later fed by a fresh checkpoint
silently loses or repeats batches, because batch ids restart at 0. The first
run records its checkpoint inside the output; a later run with a different
checkpoint is refused.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from flumen.sinks import fs

OWNER_MARKER = "_checkpoint_owner"


class CheckpointMismatch(RuntimeError):
    """The output already belongs to another checkpoint."""


def bind_output(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Tie ``output`` to ``checkpoint``, or refuse when it is tied to another one."""
    marker = os.path.join(output, OWNER_MARKER)
    wanted = os.path.normpath(checkpoint)
    if fs.exists(spark, marker):
        owner = fs.read_text(spark, marker).strip()
        if owner != wanted:
            raise CheckpointMismatch(
                f"output {output} is written by checkpoint {owner}, not {wanted}; "
                "use a new output folder for a new checkpoint"
            )
        return
    fs.mkdirs(spark, output)
    fs.write_text_atomic(spark, marker, wanted)
