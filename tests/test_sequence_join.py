"""The sequence join: many missing ids pair as a plain join would pair them, in more than one task."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tidelist.operators.detections import attach_sequences, variant_digests


def test_many_missing_ids_give_the_same_rows_in_many_tasks(spark):
    ids = [None] * 400 + ["a", "a", "b", "c"]
    detections = [(key, f"s{i % 7}", i) for i, key in enumerate(ids)]
    records = [(None, "ACGT", None, "p1"), (None, None, "12S", "p2"), ("a", "AC", "COI", "p1"), ("a", "AC", "COI", "p1"), ("b", "GG", "COI", None), ("z", "TT", "COI", "p1")]
    det = spark.createDataFrame(detections, "occurrenceID string, site string, organismQuantity int").repartition(5)
    seq = spark.createDataFrame(records, "occurrenceID string, DNA_sequence string, target_gene string, pcr_primer_name_forward string")
    expected = Counter((*d, *r[1:]) for d in detections for r in ([r for r in records if r[0] == d[0]] or [(None,) * 4]))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = attach_sequences(det, seq)
        assert Counter(map(tuple, joined.collect())) == expected
        tasks = joined.where(F.col("occurrenceID").isNull()).groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 3 and max(r["count"] for r in tasks) < 500
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_digests_tell_variants_apart_as_their_letters_do(spark):
    rows = [("ACGT",), ("ACGT",), ("acgt",), ("ACGTA",), ("ACGT ",), (None,), (None,)]
    got = [r[0] for r in variant_digests(spark.createDataFrame(rows, "DNA_sequence string").coalesce(1)).collect()]
    assert [got.index(x) for x in got] == [rows.index(r) for r in rows]
    assert got[-1] is None and {len(x) for x in got[:-2]} == {16}
