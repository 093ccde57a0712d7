from doclayers.llm.components import connected_components


def test_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    links = [*chain, (100, 90), (100, 80), (90, 80), (80, 80), (7, None), (None, None), (7, 6), ("200", "201")]
    df = spark.createDataFrame([(str(a).zfill(3) if a is not None else None, str(b).zfill(3) if b is not None else None) for a, b in links], "a string, b string")
    found = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert found == {**{str(i).zfill(3): "000" for i in range(1, 41)}, "090": "080", "100": "080", "201": "200"}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").isEmpty()
