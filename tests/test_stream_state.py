"""The state of stream jobs over small made-up extracts."""

from __future__ import annotations

from decimal import Decimal

from orderlens.sources.schemas import ORDER_PAYMENTS
from orderlens.streaming import jobs


def test_a_small_extract_keeps_its_state_in_few_partitions(spark, tmp_path):
    rows = [{"order_id": f"o{i % 7}", "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 1, "payment_value": Decimal(i)} for i in range(20)]
    spark.createDataFrame([[row.get(c) for c in ORDER_PAYMENTS.names] for row in rows], ORDER_PAYMENTS).write.parquet(str(tmp_path / "extract"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        query = jobs.start_payments_rollup(spark, str(tmp_path / "extract"), str(tmp_path / "table"), str(tmp_path / "progress"), max_files_per_trigger=None)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"]} == {spark.sparkContext.defaultParallelism}
    found = {r.order_id: r.payment_value for r in jobs.read_maintained(spark, str(tmp_path / "table")).collect()}
    assert found == {f"o{k}": sum(range(k, 20, 7)) for k in range(7)}
