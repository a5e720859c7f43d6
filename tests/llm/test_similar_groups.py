"""Connected groups against a plain walk over the links."""

from __future__ import annotations

import random

import numpy as np

from hrlens.llm import similar_groups
from hrlens.llm.similar_groups import link_all, link_by_key


def walked(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        ahead = [start] if start not in found else []
        while ahead:
            at = ahead.pop()
            if at not in found:
                found[at] = start
                ahead += near[at]
    return found


def test_components_of_chains_stars_and_odd_links(spark, monkeypatch):
    monkeypatch.setattr(similar_groups, "PORTION", 50)
    pick = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1400)]
    star = [(5000, 5000 + i) for i in range(1, 300)]
    loose = [(pick.randrange(10_000, 10_400), pick.randrange(10_000, 10_400)) for _ in range(170)]
    links = chain + star + loose + loose[:20] + [(b, a) for a, b in chain[:50]] + [(7, 7), (None, 3), (4, None), (-5, 2**62)]
    pick.shuffle(links)
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    rows = similar_groups.connected_components(table).collect()
    assert len(rows) == len({row.id for row in rows})
    assert {row.id: row.component for row in rows} == walked(links)


def test_components_without_links(spark):
    assert similar_groups.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_members_of_a_large_group_are_not_compared_with_all_others():
    kinds = np.random.default_rng(3).integers(0, 3, 3000)
    looked_at = []

    def partners(i, earlier):
        looked_at.append(len(earlier))
        return earlier[kinds[earlier] == kinds[i]]

    group = link_all(len(kinds), partners, lambda i, j: abs(i - j) < 500)
    assert [len(set(group[kinds == kind])) for kind in range(3)] == [1, 1, 1] and len(set(group)) == 3
    one_kind = []
    link_all(3000, lambda i, earlier: one_kind.append(len(earlier)) or earlier, lambda i, j: True)
    assert sum(one_kind) <= 64 * 3000


def test_ids_meet_only_under_a_key_of_their_own():
    """Chance keys join 2,000 ids to a chain; each is compared with its two neighbours and not with the whole chain."""
    keys, items = np.repeat(np.arange(2000), 2), np.arange(4000) // 2 + np.arange(4000) % 2
    met = []

    def similar(rows, others):
        met.extend(zip(items[rows].tolist(), items[others].tolist(), strict=True))
        return items[rows] % 10 == 0

    group = link_by_key(keys, items, similar)
    assert sorted(met) == [(i, i + 1) for i in range(2000)]
    assert group.tolist() == [i - (i % 10 == 1) for i in range(2001)]


def test_large_keys_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_groups, "KEY_CHARS", 40)
    rows = [(key, i, str(i % 7)) for key, ids in enumerate([range(100), range(90, 130), range(200, 202)]) for i in ids]
    table = spark.createDataFrame(rows, "key long, id long, text string")

    def compare(task):
        texts = np.array(task["text"].to_pylist())
        return lambda a, b: texts[a] == texts[b]

    links = similar_groups.links_by_key(table, "text", compare)
    got = {row.id: row.component for row in similar_groups.connected_components(links).collect()}
    assert got == {i: i % 7 for i in range(130)}
