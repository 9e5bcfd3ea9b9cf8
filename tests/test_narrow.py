"""Narrowing a table by a bit map loses no wanted row, and clears no unwanted one."""

from postlake.operators.narrow import cleared, narrowed


def test_every_row_is_narrowed_or_cleared(spark):
    table, keys = spark.range(5000), spark.range(0, 5000, 50).withColumnRenamed("id", "key")
    kept = {r.id for r in narrowed(table, "id", keys, "key").collect()}
    rest = {r.id for r in cleared(table, "id", keys, "key").collect()}
    assert set(range(0, 5000, 50)) <= kept and not kept & rest and len(kept | rest) == 5000
    assert narrowed(table, "id", keys.limit(0), "key").count() == 0 and cleared(table, "id", keys.limit(0), "key").count() == 5000
