"""Sums over all tasks of a barrier stage, exchanged through the shared folder.

A barrier call of Spark takes a second or more, which is too long for something that
is needed thousands of times in a stage.  Here every task writes its part as a file
and reads those of the others as soon as they are there."""

from __future__ import annotations

import time
import uuid

import numpy as np
from pyarrow import fs
from pyspark import BarrierTaskContext


class SumOverTasks:
    """Adds up arrays over the tasks of a barrier stage; all tasks get the same sums.

    ``root`` is a folder that all tasks can reach.  Each attempt at a stage uses a new
    folder in it, named by the stage's only barrier call."""

    def __init__(self, root: str):
        context = BarrierTaskContext.get()
        self.task, self.tasks = context.partitionId(), len(context.getTaskInfos())
        self.files, path = fs.FileSystem.from_uri(root)
        self.folder = f"{path}/{context.allGather(uuid.uuid4().hex)[0]}"
        self.files.create_dir(self.folder)
        self.round = 0

    def _part(self, number: int, task: int) -> str:
        return f"{self.folder}/{number}-{task}"

    def __call__(self, values: np.ndarray) -> np.ndarray:
        own = self._part(self.round, self.task)
        with self.files.open_output_stream(f"{own}.part") as out:
            out.write(values.tobytes())
        self.files.move(f"{own}.part", own)
        total = np.zeros_like(values)
        for task in range(self.tasks):
            part = self._part(self.round, task)
            while self.files.get_file_info(part).type != fs.FileType.File:
                time.sleep(0.0005)
            with self.files.open_input_stream(part) as source:
                total += np.frombuffer(source.read(), values.dtype)
        if self.round:  # every task has written this round's part, so all have read the last one's
            self.files.delete_file(self._part(self.round - 1, self.task))
        self.round += 1
        return total
