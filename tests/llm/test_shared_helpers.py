"""Connected components, remembered word ids and the search of one block against
plain versions, on made-up values."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfolio.llm import components, nearest
from sparkfolio.llm.text import WordIds, hash_words


def smallest_of_each(links):
    leaders = {node: node for link in links for node in link}
    for a, b in links:
        low, high = sorted((leaders[a], leaders[b]))
        leaders = {node: low if leader == high else leader for node, leader in leaders.items()}
    return {node: leader for node, leader in leaders.items() if node != leader}


@pytest.mark.parametrize("links_per_task", [3, 1000])
def test_components_of_chains_stars_and_later_links(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", links_per_task)
    draw = random.Random(1)
    chain = [(n, n + 1) for n in range(1, 30)]
    star = [(100, n) for n in range(101, 130)] + [(5000, 129)]
    loose = [(draw.randint(200, 260), draw.randint(200, 260)) for _ in range(35)]
    links = [*chain, *star, *loose, (7, 7), (2, 1)]
    draw.shuffle(links)
    roots = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in roots.collect()} == smallest_of_each(links)
    later = [(1, 100), (200, 6000), (6000, 6001)]
    joined = components.connected_components(spark.createDataFrame(later, "a long, b long"), roots)
    assert {r.node: r.root for r in joined.collect()} == smallest_of_each(links + later)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_word_ids_come_back_in_order():
    draw = random.Random(5)
    known = WordIds(limit=40)
    for _ in range(30):
        texts = [[f"w{draw.randint(0, 60)}" for _ in range(draw.randint(0, 12))] for _ in range(draw.randint(0, 5))]
        flat = [word for text in texts for word in text]
        hashes = hash_words(flat)
        known.make_room()
        new = known.unknown(hashes)
        known.add(hashes[new], [[int(flat[place][1:])] * (int(flat[place][1:]) % 4) for place in new])
        found = known.sequences(hashes, list(map(len, texts)))
        expected = [[int(word[1:]) for word in text for _ in range(int(word[1:]) % 4)] for text in texts]
        assert [ids.tolist() for ids in found][:len(texts)] == expected


@pytest.mark.parametrize("rows,k", [(5, 7), (2000, 20), (700, 600)])
def test_search_of_a_block_is_exact(rows, k):
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 9, (6, 4))
    vectors = np.floor(centres[draw.integers(0, 6, rows)] + draw.normal(0, 2, (rows, 4)))
    ids = draw.permutation(rows)
    queries = np.concatenate([vectors[:3], vectors[:1] * 50])
    query_ids = np.append(ids[:3], rows + 5)
    query, found, scores = nearest.search_block(query_ids, queries, ids, vectors, nearest.far_apart(vectors, 8), k)
    for place in range(4):
        order = sorted((-score, i) for score, i in zip(vectors @ queries[place], ids) if i != query_ids[place])[:k]
        assert list(zip(-scores[query == place], found[query == place])) == order


def test_search_with_repeated_ids(spark):
    rows = [(20, [1.0]), (20, [1.0]), (20, [0.5]), (1, [2.0]), (1, [2.0]), (2, [-1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.top_by_inner_product(frame, F.col("vec_id") == 20, k=5)
    assert sorted(map(tuple, found.collect())) == [(20, 1, 1, 32 * 128), (20, 2, 1, 32 * 128), (20, 3, 2, -32 * 64)]
