"""Host scores against the same equations solved as one dense system."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.llm.link_trust import DAMPING, host_scores


def dense_scores(hosts, seeds, links):
    at = {h: i for i, h in enumerate(hosts)}
    trust, distrust = np.zeros((len(hosts),) * 2), np.zeros((len(hosts),) * 2)
    total = {s: sum(n for a, _, n, _ in links if a == s) for s, *_ in links}
    untrusted = {h for h, kind in seeds if kind == "distrust"}
    for source, target, n, part in links:
        trust[at[target], at[source]] = n / total[source]
        if source not in untrusted:
            distrust[at[source], at[target]] = part
    found = []
    for kind, moves in (("trust", trust), ("distrust", distrust)):
        start = np.array([(1 - DAMPING) * ((h, kind) in seeds) for h in hosts])
        found.append(np.linalg.solve(np.eye(len(hosts)) - DAMPING * moves, start))
    return {h: (found[0][i], found[1][i]) for h, i in at.items()}


def test_scores_settle_on_long_chains_and_rings(spark):
    hosts = [f"h{i:02d}" for i in range(30)]
    ring = [(hosts[i], hosts[(i + 1) % 20], 2, 0.5) for i in range(20)]
    chain = [(hosts[i], hosts[i + 1], 1, 1.0) for i in range(20, 29)]
    links = ring + chain + [(hosts[3], hosts[25], 1, 0.25), (hosts[7], hosts[1], 3, 0.5)]
    seeds = [(hosts[0], "trust"), (hosts[29], "distrust"), (hosts[12], "distrust")]
    got = host_scores(
        spark.createDataFrame(seeds, "host string, kind string"),
        spark.createDataFrame(links, "source string, target string, n long, part double"),
    )
    found = {r.host: (r.trust, r.distrust) for r in got.collect()}
    want = dense_scores(hosts, seeds, links)
    for host in hosts:
        assert found.get(host, (0.0, 0.0)) == pytest.approx(want[host], abs=5e-6)


def test_links_without_seeds_give_no_scores(spark):
    links = spark.createDataFrame([("a", "b", 1, 1.0)], "source string, target string, n long, part double")
    assert host_scores(spark.createDataFrame([], "host string, kind string"), links).count() == 0
