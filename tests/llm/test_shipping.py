"""Task code is serialized with the job, so it must run on executors without the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from tillroll.llm.dom import parse_page
from tillroll.llm.dom_features import node_features
from tillroll.llm.secret_scan import SecretScanner
from tillroll.llm.warc_salvage import salvage

WORKER_SCRIPT = """
import pickle, sys
sys.modules["tillroll"] = None
parse, describe, scanner, salvage = pickle.load(sys.stdin.buffer)
print(len(describe(parse("<p class=lead>one"))), scanner.spans("plain"), list(salvage(b"")))
"""


def test_task_code_runs_without_package_installed():
    pickled = cloudpickle.dumps((parse_page, node_features, SecretScanner(), salvage))
    assert (
        subprocess.check_output([sys.executable, "-c", WORKER_SCRIPT], input=pickled)
        == b"3 [] []\n"
    )
