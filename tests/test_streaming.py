"""Streaming jobs over files that have already landed."""

from officina.streaming import entities
from officina.workspace import path_exists


def test_small_files_share_a_batch(spark, tmp_path):
    predicates = {"nom": "<p/nom>", "labo": "<p/labo>"}
    lines = [f'<s/{1000000 + i}> {p} "{v}" .' for i in range(20) for p, v in (("<p/nom>", i), ("<p/labo>", i % 3), ("<p/labo>", i % 3))]

    def run(some):
        spark.createDataFrame([(x,) for x in some], "line string").repartition(5).write.mode("append").parquet(f"{tmp_path}/landing")
        entities.start_entities(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint", predicates).awaitTermination()

    run(lines[:31])
    run(lines[31:])  # names and repeated holders of one package come apart
    got = sorted(tuple(r) for r in entities.entity_table(spark, f"{tmp_path}/out", list(predicates)).collect())
    assert got == [(1000000 + i, str(i), str(i % 3)) for i in range(20) for _ in range(2)]
    assert path_exists(spark, f"{tmp_path}/out/entities/batch=1") and not path_exists(spark, f"{tmp_path}/out/entities/batch=2")
