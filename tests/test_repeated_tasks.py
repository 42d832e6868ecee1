"""Files written by tasks that fail once; only a session of its own can repeat tasks."""

import subprocess
import sys
from pathlib import Path

JOB = '''
import sys
from pyspark import TaskContext
from tickforge.session import build_session
from tickforge.sources.columnar import read_arrow_files, write_arrow_files

spark = build_session(master="local[2,3]")

rows = spark.range(0, 1000, 1, 3)

class LostOnce:
    """A frame whose tasks are lost the first time, after their work is done."""
    schema = rows.schema

    def mapInArrow(self, work, schema):
        def run(batches):
            done = list(work(batches))
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("the first attempt is lost")
            yield from done
        return rows.mapInArrow(run, schema)

assert write_arrow_files(LostOnce(), sys.argv[1]) == 3
found = read_arrow_files(spark, sys.argv[1], rows.schema)
assert sorted(r[0] for r in found.collect()) == list(range(1000))
'''


def test_a_repeated_task_leaves_no_double_rows(tmp_path):
    done = subprocess.run([sys.executable, "-c", JOB, str(tmp_path / "arrow")], capture_output=True, text=True, timeout=200,
                          cwd=Path(__file__).parent.parent)
    assert done.returncode == 0, done.stderr[-2000:]
