import pickle
import subprocess
import sys

import pyarrow as pa

from aislewatch.llm.language_id import Landmarks

WORKER_SCRIPT = """
import pickle, sys, pyarrow
sys.modules["aislewatch"] = None
print(pickle.load(sys.stdin.buffer).kernel(pyarrow.array(["abc"])).round(3))
"""


def test_broadcast_value_works_without_package_on_worker():
    payload = pickle.dumps(Landmarks(pa.array(["abc"])))
    worker = subprocess.run(
        [sys.executable, "-c", WORKER_SCRIPT], input=payload, capture_output=True
    )
    assert worker.stdout.strip() == b"[[1.]]", worker.stderr.decode()
