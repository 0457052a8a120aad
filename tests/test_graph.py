"""Connected components over record-to-key edges."""

from landfall.operators.graph import connected_components


def test_long_chain_and_separate_components(spark):
    # Made-up graph: a chain of 300 nodes linked through consecutive keys, plus three isolated pairs.
    edges = [(f"n{i:04d}", f"k{i}") for i in range(300)] + [(f"n{i:04d}", f"k{i + 1}") for i in range(300)]
    edges += [("x1", "a"), ("x2", "a"), ("y1", "b"), ("y2", "b"), ("z1", "c"), ("z2", "c")]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert {got[f"n{i:04d}"] for i in range(300)} == {"n0000"}
    assert got["x2"] == "x1" and got["y2"] == "y1" and got["z2"] == "z1"
    assert len(got) == 306


def test_linking_people_stores_little_for_each_record(spark):
    import os
    from datetime import datetime

    from landfall.plans.records import person_identity_clusters
    from landfall.session import shared_root

    def stored() -> int:
        return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(shared_root(spark)) for f in files)

    # Made-up people: record i has id i // 2 and a name that it shares with record i + 1 or i - 1 of the next id.
    rows, before = 20_000, stored()
    objects = spark.createDataFrame([(1, "id,name,age,gender", datetime(2026, 1, 1))], "object_id long, header_line string, uploaded_at timestamp")
    records = spark.range(rows).selectExpr(
        "1L AS object_id", "id AS record_no", "concat(id div 2 + 1, ',person ', if(id div 100 % 2 = 0, (id + 1) div 2, id), ',30,f') AS record_text")
    found = person_identity_clusters(objects, records).collect()
    assert len(found) == rows and sum(1 / r.cluster_records for r in found) < rows / 2
    assert stored() - before < 100 * rows
