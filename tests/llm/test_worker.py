"""Memory that worker processes keep between tasks."""

import gc
import random
import tracemalloc
import weakref

import pyarrow as pa
import pytest

from encore.llm import worker
from encore.llm.jaccard_groups import similar_documents
from encore.llm.piece_transducer import PieceTransducer, encode_texts, read_model


class Thing:
    def __init__(self):
        self.itself = self  # freed by the garbage collector only


@pytest.mark.parametrize("free", [worker.release, lambda: worker.kept("other", Thing)])
def test_one_thing_is_kept_until_its_memory_is_needed(free):
    worker.release()
    first = weakref.ref(worker.kept("one", Thing))
    assert worker.kept("one", Thing) is first()
    free()
    assert first() is None
    worker.release()


def test_similarity_releases_what_tokenization_kept(spark, monkeypatch):
    """Both operators' functions are run in this process, as in a worker that Spark reuses."""
    frame = type(spark.range(1))
    plain, functions = frame.mapInArrow, []
    monkeypatch.setattr(frame, "mapInArrow", lambda df, f, *rest: functions.append(f) or plain(df, f, *rest))
    docs = spark.createDataFrame([(1, "some made-up words")], "doc_id long, text string")
    encode_texts(docs, read_model())
    similar_documents(docs)
    encoded, counted = functions[:2]
    batches = docs.toArrow().to_batches()
    assert list(encoded(batches)) and worker._kept
    assert list(counted(batches)) and not worker._kept


def test_remembered_tokenizer_states_take_little_memory():
    rng, coder = random.Random(3), PieceTransducer(read_model())
    words = ["".join(rng.choices("aeinorst", k=9)) for _ in range(6_000)]  # made up for the test
    tracemalloc.start()
    try:
        coder.encode(" ".join(words))
        coder.segment.cache_clear()
        coder.agree.cache_clear()
        gc.collect()
        taken = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert taken < 3_000_000


def test_long_texts_reach_workers_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 3_000, 1, 1).selectExpr("id as doc_id", "repeat('made up ', 250) as text")
    encode_texts(docs, read_model())
    sizes = docs.mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long"
    )
    assert max(r.size for r in sizes.collect()) < 2_000_000
