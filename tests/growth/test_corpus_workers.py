"""Test that the corpus operators' memory usage does not accumulate across stages."""

from aislerank.llm.byte_pairs import BytePairTokenizer
from tests.growth.test_workers import get_worker_allocator


def test_tokenizer_workers_use_system_allocator(spark, monkeypatch):
    monkeypatch.delitem(
        spark.sparkContext.environment, "ARROW_DEFAULT_MEMORY_POOL", raising=False
    )
    BytePairTokenizer(spark, [bytes([byte]) for byte in range(256)])
    assert get_worker_allocator(spark) == "system"
