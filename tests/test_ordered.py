"""Running totals and last known values, with groups that span several chunks."""

from __future__ import annotations

import random

from postventa.operators.ordered import CHUNK, in_chunks, last_known, running_total


def test_values_go_on_from_chunk_to_chunk(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "a", "a", "b", None]), at, rng.randrange(-5, 9), rng.choice([None, None, None, f"v{at}"])) for at in range(4000)]
    table = spark.createDataFrame(rows, "k string, at int, amount int, seen string").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chunked = in_chunks(table, ["k"], ["at"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert chunked.filter("k = 'a'").select(CHUNK).distinct().count() > 2
    found = last_known(running_total(chunked, ["k"], ["at"], "amount", "total"), ["k"], ["at"], "seen").collect()
    total, seen, wanted = {}, {}, {}
    for k, at, amount, value in rows:
        total[k] = total.get(k, 0) + amount
        seen[k] = value or seen.get(k)
        wanted[at] = (total[k], seen[k])
    assert {r["at"]: (r.total, r.seen) for r in found} == wanted
    assert running_total(in_chunks(table.limit(0), ["k"], ["at"]), ["k"], ["at"], "amount", "total").count() == 0
