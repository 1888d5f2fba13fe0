import random

from factsift.llm.components import connected


def smallest_reachable(links):
    label = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_chains_stars_and_repeats(spark):
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(100, 140)]
    star = [(5, n) for n in range(200, 230)] + [(7, 7)]
    loose = [(rng.randrange(1000, 1040), rng.randrange(1000, 1040)) for _ in range(25)]
    links = chain + star + loose + loose[:5]
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == smallest_reachable(links)


def test_no_links(spark):
    assert connected(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
