"""Connected components against a plain search, on small graphs made up here."""

import random

from jobscope.operators.linking import connected_components


def test_components_equal_a_plain_search(spark):
    rnd = random.Random(9)
    chain = [(i, i + 1) for i in range(500, 540)]
    star = [(300, i) for i in range(301, 360)] + [(300, 7), (300, 7), (7, 300)]
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(110)] + chain + star + [(999, 999)]
    root = {node: node for edge in edges for node in edge if edge[0] != edge[1]}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    df = spark.createDataFrame(edges, "a long, b long").repartition(3)
    assert {r.node: r.component for r in connected_components(df).collect()} == root
    assert connected_components(df.limit(0)).count() == 0
