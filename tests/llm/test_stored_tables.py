"""Tables written between steps."""

import pyarrow as pa
from textclf.llm.tables import BATCH_ROWS, stored


def test_batches_are_small_only_while_a_table_is_written(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["id"])

    before = spark.conf.get(BATCH_ROWS)
    found = stored(spark.range(0, 100, 1, 1).mapInArrow(sizes, "id long"), "sizes", batch_rows=30)
    assert sorted(r["id"] for r in found.collect()) == [10, 30, 30, 30]
    assert spark.conf.get(BATCH_ROWS) == before
