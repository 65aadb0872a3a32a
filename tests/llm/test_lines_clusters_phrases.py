"""Repeated lines, vector clusters and collocations against plain versions on small
rows.  All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfolio.llm import centroids, collocations, repeated_lines

LINES = ["Home | About", "  home | about\t", "All rights reserved", "é", "", " \v ", "x", "\r", "İ y"]


def made_up_pages() -> list[str | None]:
    draw = random.Random(4)
    pages: list[str | None] = []
    for number in range(80):
        lines = [draw.choice(LINES) if draw.random() < 0.5 else f"line {draw.randint(0, 60)}" for _ in range(draw.randint(1, 12))]
        pages.append("\n".join(lines))
    return [*pages, None, "", "\n\n", "home | about\n" * 3000 + "end"]


def plain_key(line: str) -> str:
    return re.sub("[A-Z]", lambda found: found[0].lower(), line.strip(" \t\n\v\f\r"))


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("min_documents,min_chars", [(10, 1), (3, 2), (1, 0)])
def test_repeated_lines_match_a_plain_version(spark, keep_first, min_documents, min_chars):
    pages = made_up_pages()
    owners = defaultdict(set)
    for number, text in enumerate(pages):
        for line in (text if text is not None else "").split("\n") if text is not None else []:
            owners[plain_key(line)].add(number)
    seen, expected = set(), {}
    for number, text in enumerate(pages):
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = plain_key(line)
            repeated = text is not None and len(key) >= min_chars and len(owners[key]) >= min_documents
            if not repeated or keep_first and key not in seen:
                kept.append(line)
            seen.add(key)
        expected[number] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    rows = [(number, text, "x", -1) for number, text in enumerate(pages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, n_lines int").repartition(5)
    found = repeated_lines.drop_repeated_lines(docs, min_documents=min_documents, min_chars=min_chars, keep_first=keep_first)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == expected


def test_a_line_shared_by_most_documents_over_many_batches(spark):
    """The counts of one key add up over ranges and batches."""
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        docs = spark.range(60).select(F.col("id").alias("doc_id"), F.expr(
            "concat('menu\nmenu\n', IF(id < 9, 'nine', 'rest'), '\n', id)").alias("text"))
        for min_documents, nine in ((9, 0), (10, 1)):
            found = repeated_lines.drop_repeated_lines(docs, min_documents=min_documents)
            assert {r.doc_id: r.text for r in found.collect()} == {
                number: "nine\n" * nine * (number < 9) + str(number) for number in range(60)}
        one = repeated_lines.drop_repeated_lines(docs, keep_first=True).where("text LIKE '%menu%'").collect()
        assert [(r.doc_id, r.text) for r in one] == [(0, "menu\nnine\n0")]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_repeated_lines_odd_rows(spark):
    schema = "doc_id long, text string"
    rows = [(1, "a\nb"), (1, "b\na\nc"), (2, "a"), (None, "a"), (None, None), (3, None)]
    found = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, schema), min_documents=2)
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter(
        [(1, "b"), (1, "b\nc"), (2, ""), (None, "a"), (None, None), (3, None)])
    assert repeated_lines.drop_repeated_lines(spark.createDataFrame([], schema)).count() == 0


def test_hilbert_curve_visits_neighbours():
    for sides, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * sides), axis=-1).reshape(-1, sides)
        places = centroids.hilbert_places(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def plain_clusters(vectors: dict[int, list[int]], clusters: int, rounds: int) -> tuple[list, dict]:
    drawn = sorted(vectors, key=lambda number: hashlib.sha256(f"3:{number}".encode()).hexdigest())[:clusters]
    centres = [vectors[number] for number in drawn]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, centre)), place) for place, centre in enumerate(centres))

    for _ in range(rounds):
        members = defaultdict(list)
        for vector in vectors.values():
            members[nearest(vector)[1]].append(vector)
        centres = [[sum(column) // len(members[place]) for column in zip(*members[place])] if members[place] else centre
                   for place, centre in enumerate(centres)]
    return centres, {number: nearest(vector) for number, vector in vectors.items()}


@pytest.mark.parametrize("scale", [1024.0, 2.0 ** 24])
def test_clusters_match_a_plain_version(spark, monkeypatch, scale):
    draw = random.Random(6)
    centres = [[draw.uniform(-1, 1) for _ in range(5)] for _ in range(4)]
    rows = [(number, [float(np.float32(x + draw.gauss(0, 0.3))) for x in draw.choice(centres)]) for number in range(400)]
    rows += [(400 + number, rows[7][1]) for number in range(150)]  # one vector, many times
    odd = [(900, None), (901, []), (902, [1.0] * 4), (903, [1.0] * 6), (904, [None] + [1.0] * 4),
           (905, [float("nan")] * 5), (906, [float("inf")] * 5), (907, [1e30] * 5), (None, [1.0] * 5)]
    monkeypatch.setattr(centroids, "_BLOCK_ROWS", 16)
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("x"))
    first = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    assigned, centers = centroids.cluster_vectors(frame, first, clusters=6, rounds=4, width=5, scale=scale)
    whole = {number: [int(np.floor(x * scale)) for x in vector] for number, vector in rows}
    expected_centres, expected = plain_clusters(whole, 6, 4)
    assert {r.vec_id: (r.distance, r.cluster) for r in assigned.collect()} == expected
    centers = sorted(centers.collect())
    assert [r.centroid for r in centers] == expected_centres
    assert [r.cluster_inertia for r in centers] == [
        sum(distance for distance, place in expected.values() if place == number) for number in range(6)]
    assert {r.inertia for r in centers} == {sum(distance for distance, _ in expected.values())}


def test_clusters_of_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(5, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [0.0, 0.0])], schema)
    assigned, centers = centroids.cluster_vectors(few, F.col("vec_id"), width=2)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in assigned.collect()) == [(5, 0, 0), (5, 0, 0), (6, 2, 0)]
    assert centers.count() == 3
    for table in centroids.cluster_vectors(spark.createDataFrame([], schema), F.col("vec_id")):
        assert table.count() == 0


def plain_collocations(rows, longest, min_count, compact_pct, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for start in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[start:start + size])] += 1
    out = {}
    for lang, found in counts.items():
        candidates = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= min_count}
        covered = set()
        for longer, a in candidates.items():
            for size in range(2, len(longer)):
                for start in range(len(longer) - size + 1):
                    part = longer[start:start + size]
                    if 100 * a >= compact_pct * candidates[part]:
                        covered.add(part)
        scored = []
        for phrase in candidates.keys() - covered:
            a = candidates[phrase]
            score, cut = min((1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], start=1):
            out[lang, rank] = (phrase.decode(), -a, left, right, totals[lang], -score)
    return out


@pytest.mark.parametrize("options", [{}, {"sketch_width": 1 << 14}, {"longest": 2}, {"compact_pct": 60, "longest": 4},
                                     {"min_count": 1, "top": 40}])
def test_collocations_match_a_plain_version(spark, monkeypatch, options):
    draw = random.Random(8)
    words = ["New", "york", "is", "a", "big", "city", "é", "ÉA", "\x01", "x y", "İ", "the", "of"]
    rows = [(None, None), ("en", ""), ("en", " . ,"), (None, "york " * 900)]
    for number in range(250):
        text = "".join(draw.choice(words) + draw.choice(["  ", " ", " ", "\t", ", ", ".", "\n", "\r\n"]) for _ in range(30))
        rows.append((draw.choice(["en", "en", "de", "und", None]), f"{text} in New York City today {text[:40]}"))
    monkeypatch.setattr(collocations, "_CHUNK_CHARS", 5000)
    settings = {"longest": 5, "min_count": 20, "compact_pct": 100, "top": 2000} | options
    frame = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows],
                                  "lang string, text string, phrase string, n long").repartition(3)
    found = collocations.collocations(frame, **settings).collect()
    settings.pop("sketch_width", None)
    expected = plain_collocations(rows, **settings)
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == expected
    assert len(expected) > 10


def test_a_phrase_takes_in_all_its_parts(spark):
    """Five words that only ever occur together."""
    frame = spark.createDataFrame([("en", "a b c d e. " * 120)], "lang string, text string")
    assert [tuple(r) for r in collocations.collocations(frame).collect()] == [
        ("en", 1, "a b c d e", 120, 120, 120, 600, 5000)]
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_scores_are_exact_past_64_bits(spark):
    draw = random.Random(2)
    rows = []
    for _ in range(200):
        n = draw.randint(10 ** 12, 10 ** 15)
        left, right = draw.randint(10 ** 6, n // 10), draw.randint(10 ** 6, n // 10)
        rows.append((draw.randint(100, min(left, right)), left, right, n))
    scores = spark.createDataFrame(rows, "a long, l long, r long, n long").selectExpr("a", "l", "r", "n", f"{collocations.SCORE_SQL} AS score")
    assert all(r.score == 1000 * r.a * r.n // (r.l * r.r) for r in scores.collect())
