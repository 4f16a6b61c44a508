"""Check that broadcast values can be unpickled without the package installed.

Local workers can import it from the working directory, which would mask failures on remote executors.
"""

import pickle

import pytest
from pyspark import SparkContext


@pytest.fixture(autouse=True)
def broadcasts_need_no_copy_of_the_package(monkeypatch):
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        # Spark itself broadcasts large closures as bytes, with their code serialized by value.
        assert isinstance(value, bytes) or b"townledger." not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)
