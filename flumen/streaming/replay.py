"""Capped, checkpointed replay of a stored topic backlog.

A live job reads Kafka through Structured Streaming, where the source caps each
micro-batch. A backlog kept as a table has no broker to cap batches, so this
reader plans them. It writes what is new in the log once, sorted into a folder
for each batch, and a batch reads only its own folder. A plan becomes valid with
one small file that appears complete or not at all; what an interrupted plan left
behind is never read.

One small file for each batch then tells Structured Streaming to run it, one
file per micro-batch, and its checkpoint keeps track of what is done. A batch that
was interrupted runs again with the same records, so handlers that overwrite
their own batch (see ``flumen.sinks.tables.write_batch``) produce every batch
exactly once.

A job that lags far behind can catch up: its file then names many batches, which
run in one micro-batch, as each batch by itself costs a second or more however
little it holds. Each row says which batch it belongs to, so caps, outputs and
offset ranges stay those of the single batches.

A new plan starts where the last one ended and goes to the log's end at that
time. Records that arrive later, new partitions included, are in the next plan.
"""

from __future__ import annotations

import datetime
import json
import os
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flumen.sinks import fs

Handler = Callable[[DataFrame, int], None]

STEP_SCHEMA = "batch_id long"
#: Batches that a lagging job takes at once.
CATCH_UP = 256


@dataclass(frozen=True)
class Plan:
    """Batches made of one part of the log."""

    folder: str
    first_batch: int
    #: Offsets of a partition in each batch.
    step: int
    #: Topic, partition, first offset and end of what is new in each partition.
    partitions: list[tuple[str, int, int, int]]
    #: Ids of the batches that hold records.
    batches: list[int]

    @property
    def next_batch(self) -> int:
        return self.first_batch + max(-(-(end - first) // self.step) for _, _, first, end in self.partitions)

    def ranges(self, batch_id: int) -> list[tuple[str, int, int, int]]:
        """Topic, partition, first offset and end of a batch."""
        skip = (batch_id - self.first_batch) * self.step
        return [(t, p, first + skip, min(first + skip + self.step, end)) for t, p, first, end in self.partitions if first + skip < end]


class InjectedFailure(RuntimeError):
    """Raised on purpose after a batch is written, to exercise a restart."""


def _groups(batches: list[int], together: int, alone: int | None) -> list[list[int]]:
    """The batches in order, up to ``together`` at a time; ``alone`` shares with no other."""
    groups: list[list[int]] = []
    for b in batches:
        if not groups or len(groups[-1]) >= together or alone in (b, groups[-1][-1]):
            groups.append([])
        groups[-1].append(b)
    return groups


class CappedReplay:
    """Reads a stored topic log in batches of at most ``cap`` offsets per partition, or all at once without a cap."""

    def __init__(
        self,
        spark: SparkSession,
        records: DataFrame,
        checkpoint_dir: str,
        cap: int | None = None,
        group_id: str | None = None,
        commits_path: str | None = None,
    ):
        self.spark = spark
        self.records = records
        self.plans = os.path.join(checkpoint_dir, "plans")
        self.backlog = os.path.join(checkpoint_dir, "backlog")
        self.steps = os.path.join(checkpoint_dir, "steps")
        self.progress = os.path.join(checkpoint_dir, "stream")
        self.cap = cap
        self.group_id = group_id
        self.commits_path = commits_path

    def _all_plans(self) -> list[Plan]:
        names = sorted(n for n in fs.list_names(self.spark, self.plans) if n.startswith("plan-"))
        return [Plan(**json.loads(fs.read_text(self.spark, os.path.join(self.plans, n)))) for n in names]

    def plan(self) -> list[Plan]:
        """Plan what is new in the log and store it by batch. Returns all plans so far."""
        plans = self._all_plans()
        ends = {(t, p): end for plan in plans for t, p, _, end in plan.partitions}
        planned = self.spark.createDataFrame([(*key, end) for key, end in ends.items()], "topic string, partition int, planned long")
        new = (
            self.records.select("topic", "partition", "offset")
            .join(F.broadcast(planned), ["topic", "partition"], "left")
            .where("planned is null or offset >= planned")
            .groupBy("topic", "partition")
            .agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end"))
            .orderBy("topic", "partition")
            .collect()
        )
        if not new:
            return plans
        first_batch = plans[-1].next_batch if plans else 0
        step = self.cap or max(r["end"] - r["first"] for r in new)
        name = f"plan-{first_batch:012d}"
        folder = os.path.join(self.backlog, f"{name}-{uuid.uuid4().hex[:12]}")
        parts = F.broadcast(self.spark.createDataFrame(new, "topic string, partition int, first long, end long"))
        inside = self.records.join(parts, ["topic", "partition"]).where("offset >= first and offset < end")
        batch_id = F.expr(f"{first_batch} + (offset - first) div {step}").alias("batch_id")
        inside.select(*self.records.columns, batch_id).hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(folder)
        batches = sorted(int(n.split("=")[1]) for n in fs.list_names(self.spark, folder) if n.startswith("batch_id="))
        plan = Plan(folder, first_batch, step, [tuple(r) for r in new], batches)
        fs.mkdirs(self.spark, self.plans)
        fs.write_text_atomic(self.spark, os.path.join(self.plans, f"{name}.json"), json.dumps(asdict(plan)))
        return [*plans, plan]

    def _release(self, most: int | None, together: int, alone: int | None) -> dict[int, Plan]:
        """Let the stream see the next planned batches, ``most`` at most. Returns the plan of every batch."""
        plans = self._all_plans()
        # A file is named after its first and last batch, or after its only one.
        names = [n[6:-5].split("-") for n in fs.list_names(self.spark, self.steps) if n.startswith("batch-")]
        known = {b for ends in names for b in range(int(ends[0]), int(ends[-1]) + 1)}
        if most is None or known.issuperset(b for plan in plans for b in plan.batches):
            plans = self.plan()
        of_batch = {b: plan for plan in plans for b in plan.batches}
        fs.mkdirs(self.spark, self.steps)
        for group in _groups(sorted(of_batch.keys() - known)[:most], together, alone):
            # The stream takes files in the order of their times.
            name = "-".join(f"{b:012d}" for b in sorted({group[0], group[-1]}))
            steps = "\n".join(json.dumps({"batch_id": b}) for b in group)
            fs.write_text_atomic(self.spark, os.path.join(self.steps, f"batch-{name}.json"), steps, modified=(group[0] + 1) * 1000)
        return of_batch

    def batch(self, plan: Plan, batch_id: int) -> DataFrame:
        """Records of a batch, copies included, as delivered."""
        return self.spark.read.schema(self.records.schema).parquet(os.path.join(plan.folder, f"batch_id={batch_id}"))

    def _batches(self, of_batch: dict[int, Plan], group: list[int]) -> DataFrame:
        """Records of several batches, each with its ``batch_id``."""
        folders: dict[str, list[str]] = {}
        for b in group:
            folder = of_batch[b].folder
            folders.setdefault(folder, []).append(os.path.join(folder, f"batch_id={b}"))
        schema = StructType([*self.records.schema, StructField("batch_id", LongType())])
        parts = [self.spark.read.schema(schema).option("basePath", folder).parquet(*paths) for folder, paths in folders.items()]
        return reduce(DataFrame.unionByName, parts)

    def run(self, handler: Handler, fail_after_batch: int | None = None, most: int | None = None, together: int = 1) -> list[int]:
        """Plan what is new and run every batch that is not done; returns the ids run in this call.

        Gaps in the offsets count towards the cap, but a batch without any record
        is left out, its id with it. ``most`` runs that many batches at most, and
        plans only when none is waiting. ``fail_after_batch`` stops the run with
        ``InjectedFailure`` right after that batch is written and before it is
        committed.

        With ``together`` above 1, up to so many waiting batches go to the handler
        in one call: rows that have their ``batch_id``, and the id of the last batch.
        The handler writes each batch as its own.
        """
        of_batch = self._release(most, together, fail_after_batch)
        if not of_batch:
            return []
        done: list[int] = []
        failures: list[Exception] = []

        def step(steps: DataFrame, _: int) -> None:
            waiting = sorted(r["batch_id"] for r in steps.collect())
            for group in _groups(waiting, together, fail_after_batch):
                last = group[-1]
                try:
                    handler(self._batches(of_batch, group) if together > 1 else self.batch(of_batch[last], last), last)
                    if last == fail_after_batch:
                        raise InjectedFailure(f"stopped after writing batch {last}")
                    self._commit_group_offsets({b: of_batch[b].ranges(b) for b in group})
                except Exception as failure:
                    failures.append(failure)
                    raise
                done.extend(group)

        steps = self.spark.readStream.schema(STEP_SCHEMA).option("maxFilesPerTrigger", 1).option("maxFileAge", "36500d").json(self.steps)
        query = steps.writeStream.foreachBatch(step).option("checkpointLocation", self.progress).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        except StreamingQueryException as stopped:
            raise (failures[0] if failures else stopped) from stopped
        return done

    def run_once(self, handler: Handler) -> int | None:
        """Run the next batch; returns its id, or None when nothing is new."""
        return next(iter(self.run(handler, most=1)), None)

    def _commit_group_offsets(self, ranges: dict[int, list[tuple[str, int, int, int]]]) -> None:
        """Record where the consumer group resumes after each batch: one JSON line per partition, like a broker's offset commit."""
        if self.group_id is None or self.commits_path is None:
            return
        now = datetime.datetime.now(datetime.timezone.utc).isoformat()
        lines = [
            json.dumps({
                "group_id": self.group_id, "topic": topic, "partition": partition, "committed_offset": end,
                "commit_time": now, "metadata": f"batch={batch_id}",
            })
            for batch_id, of_batch in ranges.items()
            for topic, partition, _, end in of_batch
        ]
        fs.mkdirs(self.spark, self.commits_path)
        fs.write_text_atomic(self.spark, os.path.join(self.commits_path, f"batch-{max(ranges)}.json"), "\n".join(lines) + "\n")
