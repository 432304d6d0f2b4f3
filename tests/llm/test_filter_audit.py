"""Filter orders against applying the filters one after the other."""

from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from roadgauge.llm.filter_audit import audit_orders, count_bits, surviving_documents

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def fails(name, row, rows):
    words = (row.text or "").encode().split()
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in row.text or "") > 2 * len(row.text or ""),
        "D": any(c in "#$%&*|" for c in row.text or ""),
        "E": row.doc_id is not None and any(o.doc_id is not None and o.doc_id < row.doc_id and (o.text or "") == (row.text or "") for o in rows),
    }[name]


def expected(rows, good, toxic):
    failed = [{f for f in "ABCDE" if fails(f, r, rows)} for r in rows]
    out = {}
    for part in {r.source or "" for r in rows}:
        own = [i for i, r in enumerate(rows) if (r.source or "") == part]
        removed = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                left = [i for i in left if f not in failed[i]]
                removed[f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(f in failed[i] for i in own) - len(gone), sum(failed[i] == {f} for i in own),
                    sum(rows[i].doc_id in good for i in gone), sum(rows[i].doc_id in toxic for i in gone), f]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = removed[row[-1]]
    return out


def found(docs, labels):
    return {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in audit_orders(surviving_documents(docs, labels)).collect()}


def test_equals_filtering_step_by_step(spark, data_dir):
    folder = data_dir / "sf0.001"
    docs, labels = (spark.read.parquet(str(folder / f"{t}.parquet")) for t in ("documents", "labels"))
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 3)))
    marks = labels.collect()
    want = expected(docs.collect(), {r.doc_id for r in marks if r.quality == 1}, {r.doc_id for r in marks if r.toxic == 1})
    assert len(want) == 3 * 600 and found(docs, labels) == want


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.withColumn("source", F.when(F.col("doc_id") > 4, "web")).withColumnRenamed("score", "good")
    docs = docs.union(docs.where("doc_id = 5").withColumn("doc_id", F.lit(50).cast("long")))
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (50, 1, None), (None, 1, 1), (2, None, 1)], "doc_id long, quality int, toxic int")
    assert found(docs, labels) == expected(docs.collect(), {1, 50}, {1, 2})
    assert found(docs.limit(0), labels) == {}


def test_counts_of_bits():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 3, 4, 1000, 4097):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert count_bits(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]
