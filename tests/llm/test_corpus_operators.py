"""Corpus operators against plain versions on small rows.  All texts are made up."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkfolio.llm import (backoff, main_text, near_duplicates, nearest, packing, quality,
                            repeated_passages, repetition, subwords, warc)
from sparkfolio.llm.text import hash_words, split_words
from sparkfolio.session import ensure_checkpoint_dir

SCHEMA = "doc_id long, text string, id string, n long, root long"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def made_up_texts() -> list[str | None]:
    """Prose, near copies, exact copies, shared passages and odd texts."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=3)) for _ in range(300)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(5, 90))) for _ in range(60)]
    for source in range(0, 20):
        copy = texts[source].split(" ")
        copy[draw.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    passage = " ".join(draw.choices(words, k=30))
    texts += [f"{texts[i]}\n{passage} {texts[i + 1]}" for i in range(20, 30)]
    texts += [texts[0], texts[0], None, "", " \n\t", "one", "one", "ONE", "é x y", "la " * 60, " ", "w " * 5000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the operators use inside."""
    rows = [(number, text, "x", 7, 7) for number, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and repeated rows."""
    text = "some words that come again and again " * 5
    return spark.createDataFrame([(None, text, None, None, None), (1, text, None, None, None),
                                  (1, text, None, None, None), (None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def groups_by_all_pairs(texts: list[str | None], size: int) -> tuple[dict[int, set], dict[int, int]]:
    """Shingle sets, and the smallest number that links of similar sets lead to."""
    sets = {}
    for number, text in enumerate(texts):
        words = split_words(text, lower=True)
        shingles = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets[number] = shingles or ({tuple(words)} if words else set())
    group = {number: number for number in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return sets, group


@pytest.mark.parametrize("block", [500, 500_000])
def test_near_duplicates_beyond_the_centre_of_a_group(spark, monkeypatch, block):
    """Many changed copies of one text, a good part of them too far from it."""
    draw = random.Random(5)
    words = [f"w{number}" for number in range(80)]
    texts = []
    for _ in range(90):
        copy = list(words)
        for place in draw.sample(range(80), draw.randint(0, 9)):
            copy[place] = f"x{draw.randint(0, 2)}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", block)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows_by_id(near_duplicates.near_duplicates(docs, words_per_shingle=2))
    _, group = groups_by_all_pairs(texts, 2)
    assert len(set(group.values())) > 1
    assert {number: row["component_id"] for number, row in found.items()} == group


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, size):
    sets, group = groups_by_all_pairs(made_up_texts(), size)
    found = rows_by_id(near_duplicates.near_duplicates(docs, words_per_shingle=size))
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_near_duplicates_odd_rows(odd, nothing):
    found = near_duplicates.near_duplicates(odd).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True)]
    assert near_duplicates.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("sketch", [{}, {"sketch_width": 5, "sketch_depth": 1}, {"sketch_width": 3001, "sketch_depth": 3}])
def test_repeated_passages_match_all_windows(docs, sketch):
    seen, expected = set(), {}
    for number, text in enumerate(made_up_texts()):
        words = split_words(text)
        covered = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                covered[start:start + 20] = [True] * 20
            seen.add(window)
        expected[number] = [word for word, gone in zip(words, covered) if not gone], len(words), sum(covered)
    found = rows_by_id(repeated_passages.remove_repeated_passages(docs, **sketch))
    assert {k: (split_words(r.text), r.n_words, r.n_removed) for k, r in found.items()} == expected
    assert found[0].id == "x" and found[62].text is not None
    assert [r.text for r in found.values() if r.n_removed == 0] == [
        made_up_texts()[k] for k, r in found.items() if r.n_removed == 0]


def test_merged_sketch_has_a_fixed_size_and_counts_all_anchors(docs, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_MERGED_CELLS", 1024)
    counts = np.zeros((2, 3001), int)
    for text in made_up_texts():
        runs, chosen = repeated_passages.window_anchors(hash_words(split_words(text)), 20)
        for row, cells in enumerate(repeated_passages._sketch_cells(runs[np.unique(chosen)], 3001, 2)):
            np.add.at(counts[row], cells - row * 3001, 1)
    for parts in (1, 7):
        bits = repeated_passages.sketch_anchors(docs.repartition(parts), 20, 3001, 2)
        assert bits.tolist() == np.packbits(counts.ravel() > 1).tolist()


def test_repeated_passages_odd_rows(odd, nothing):
    assert repeated_passages.remove_repeated_passages(odd).count() == 4
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_longest_repeats_match_all_suffix_pairs():
    draw = random.Random(1)
    texts = [[draw.randrange(kinds) for _ in range(draw.randrange(40))] for kinds in (1, 2, 3, 5) * 10]

    def longest(text: list[int], start: int) -> int:
        best = 0
        for other in set(range(len(text))) - {start}:
            shared = 0
            while max(start, other) + shared < len(text) and text[start + shared] == text[other + shared]:
                shared += 1
            best = max(best, shared)
        return best

    found = repetition.longest_repeats([np.array(text, np.uint64) for text in texts])
    assert [part.tolist() for part in found] == [[longest(text, i) for i in range(len(text))] for text in texts]


def test_repetition_rules(docs, odd, nothing):
    found = rows_by_id(repetition.repetition_rules(docs))
    for number, text in enumerate(made_up_texts()):
        words = split_words(text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        row = found[number]
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.word_chars == sum(len(word.decode()) for word in words)
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert found[20].kept and not found[made_up_texts().index("la " * 60)].kept
    assert repetition.repetition_rules(odd).count() == 4
    assert repetition.repetition_rules(nothing).count() == 0


def test_packing_places_every_token_once(docs, odd, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    found = packing.pack_documents(docs, file, capacity=256, keep_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        pieces[row.doc_id] += row.ids
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
    assert pieces == {k: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
                      for k, text in enumerate(made_up_texts())}
    for parts in sequences.values():
        place = 0
        for offset, length in sorted(parts):
            assert offset == place
            place += length
        assert place <= 256
    assert len(sequences) <= math.ceil(sum(map(len, pieces.values())) / 256) + 1
    assert packing.pack_documents(odd, file).count() == 4
    assert packing.pack_documents(nothing, file).count() == 0


def test_backoff_probabilities_add_up(spark, odd, nothing):
    """Over every word that training knows and one unknown, the chances of the
    next token after a given one sum to one."""
    learned = ["a b a c a b d", "b a b a b", "c c c d", "a b"]
    asked = [f"{before} {after}" for before in "abcdz" for after in "abcdz"]
    rows = [(i, text) for i, text in enumerate(learned)] + [(100 + i, text) for i, text in enumerate([*asked, *"abcdz"])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in backoff.backoff_scores(frame, F.col("doc_id") >= 100, order=2).collect()}
    counts = Counter(word for text in learned for word in [*text.split(), "end"])
    total = counts.total()
    assert found[100].train_tokens == total
    alone = {word: (counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1)) for word in [*"abcdz", "end"]}
    whole = {text: 10 ** found[100 + i].score for i, text in enumerate([*asked, *"abcdz"])}
    # Nothing follows the unknown word z in training, so after it words have the
    # chances they have alone; that gives the other factors one by one.
    z_first = whole["z"] / alone["end"]
    ends = {word: whole[f"z {word}"] / z_first / alone[word] for word in "abcdz"}
    first = {word: whole[word] / ends[word] for word in "abcdz"}
    for before in "abcdz":
        after = [whole[f"{before} {word}"] / first[before] / ends[word] for word in "abcdz"]
        assert sum(after) + ends[before] == pytest.approx(1)
    assert backoff.backoff_scores(odd, F.col("doc_id") == 5).count() == 4
    assert backoff.backoff_scores(nothing, F.lit(False)).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_backoff_matches_a_plain_recursion(spark, monkeypatch, order):
    monkeypatch.setattr(backoff, "_BLOCK_BYTES", 500)
    draw = random.Random(order)
    texts = [" ".join(draw.choices("abcde", [9, 5, 3, 2, 1], k=draw.randint(0, 25))) for _ in range(80)] + ["z a b z", "z"]
    tokens = [["<"] * (order - 1) + text.split() + [">"] for text in texts]
    runs = [[tuple(part[end - order + 1:end + 1]) for end in range(order - 1, len(part))] for part in tokens]
    counts = Counter(run[place:] for own in runs[:60] for run in own for place in range(order))
    words = {run[0]: n for run, n in counts.items() if len(run) == 1}
    followers = defaultdict(dict)
    for run, n in counts.items():
        followers[run[:-1]][run[-1]] = n
    shares = {size: backoff.discounts(Counter(n for run, n in counts.items() if len(run) == size))
              for size in range(2, order + 1)}

    def chance(run: tuple[str, ...]) -> float:
        if len(run) == 1:
            return (words.get(run[0], 0) + 0.5) / (sum(words.values()) + 0.5 * (len(words) + 1))
        after = followers.get(run[:-1])
        if not after:
            return chance(run[1:])
        kept = {word: n * (shares[len(run)][n - 1] if n <= 5 else 1) / (sum(after.values()) + 0.5) for word, n in after.items()}
        if run[-1] in kept:
            return kept[run[-1]]
        return (1 - sum(kept.values())) / (1 - sum(chance((*run[1:-1], word)) for word in after)) * chance(run[1:])

    for before in {run[:-1] for own in runs for run in own}:
        assert sum(chance((*before, word)) for word in [*words, "unknown"]) == pytest.approx(1)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in backoff.backoff_scores(frame, F.col("doc_id") >= 60, order=order).collect()}
    assert found == pytest.approx({i: sum(math.log10(chance(run)) for run in own) for i, own in enumerate(runs)})


def test_backoff_stores_less_than_the_texts_take_several_times(spark, monkeypatch):
    """The runs of a text are far more than its words, so as plain rows they fill the disks."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(3000)]
    texts = [" ".join(draw.choices(words, [1 / (rank + 1) for rank in range(3000)], k=500)) for _ in range(200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ensure_checkpoint_dir(spark)
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def stored() -> int:
        return sum(path.stat().st_size for path in folder.rglob("*") if path.is_file())

    before = stored()
    whole = {r.doc_id: r.score for r in backoff.backoff_scores(frame, F.col("doc_id") >= 150).collect()}
    assert 0 < stored() - before < 4 * sum(map(len, texts))
    # Runs that begin alike may be in several parts of the table.
    monkeypatch.setattr(backoff, "_BLOCK_BYTES", 100_000)
    monkeypatch.setattr(backoff, "_SPLIT", 20)
    split = {r.doc_id: r.score for r in backoff.backoff_scores(frame, F.col("doc_id") >= 150).collect()}
    assert split == pytest.approx(whole)


def test_backoff_task_takes_few_bytes_a_token():
    """A task holds all texts of a block at once, and an executor several such tasks."""
    size, known = 1_000_000, 20_000
    codes = np.random.default_rng(6).zipf(1.2, size) % known
    after = len(np.unique(np.append(-1, codes[:-1]) * known + codes))
    numbers, once = np.arange(1, known + 1), np.ones(after, np.int64)
    nothing = np.empty((6, 0), np.int64)
    answers = pd.DataFrame({"level": [1, 2], "part": 0, "n": [known, after], "lacking": 0, "sums": [b"", backoff._pack(*nothing)],
                            "data": [backoff._pack(numbers, numbers), backoff._pack(once)]})
    level = backoff._Level(np.zeros(7), np.empty(0, np.uint64), nothing)
    model = backoff._Model(2, 1, 1, 1.0, 1_000_000, [level, level])
    texts = pd.DataFrame({"place": [0], "n": [size], "data": [backoff._pack(codes)]})
    tracemalloc.start()
    try:
        _, words, places = backoff._read(texts, 2)
        *_, longest = model.runs(words, answers)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(longest.codes) == size + 1 and (longest.counts == 1).all()
    assert peak < 45 * size


def test_quality_learns_held_out_labels(spark, nothing):
    draw = random.Random(2)
    rows, labels = [], []
    for number in range(400):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(20, 60))]
        good = number % 2
        rows.append((number, " ".join(words) if good else " ".join(word.upper() + "!!" for word in words), None, None, None))
        labels.append((number, good))
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    found = quality.quality_scores(spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA), labels).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 401 and len(held) > 80 and all(0 <= r.score <= 1 for r in found)
    assert sum(r.predicted == r.doc_id % 2 for r in held) >= 0.98 * len(held)
    assert quality.quality_scores(nothing, labels).count() == 0


def test_top_search_matches_all_products(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(0, 0.2, (300, 8))
    vectors[10:20] = vectors[0]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd_rows = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<double>").repartition(3)
    found = nearest.top_by_inner_product(frame, F.col("vec_id") % 20 == 0, k=7)
    whole = np.floor(64 * vectors)
    expected = set()
    for query in range(0, 300, 20):
        order = sorted((-(whole[query] @ whole[i]), i) for i in range(300) if i != query)[:7]
        expected |= {(query, rank, i, int(-score)) for rank, (score, i) in enumerate(order, 1)}
    assert {tuple(row) for row in found.collect()} == expected
    assert nearest.top_by_inner_product(frame.limit(0), F.lit(True)).count() == 0


def test_archives_give_back_every_page(spark, scratch):
    pages = [(3, "http://a", "<p>é</p>"), (1, "http://b\r\nX: y", "<p>é</p>"), (2, None, None), (4, "http://c", ""),
             (None, "http://d", "<p>é</p>"), (5, "http://e", "long " * 9000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    index = warc.write_archives(frame, scratch)
    found = {r.page_id: r for r in warc.read_archives(index).collect()}
    kinds = {k: (r.record_type, r.refers_to) for k, r in found.items()}
    assert kinds == {1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2),
                     None: ("response", None), 5: ("response", None)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == warc.payload_digest(payload)
        assert found[page_id].payload in (None, payload)
    assert [r.page_id for r in warc.read_archives(index.where("page_id = 5")).collect()] == [5]
    assert warc.read_archives(warc.write_archives(frame.limit(0), scratch)).count() == 0


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = ('<body><div class="top-menu"><a href=x>Home</a></div><div class="post-content"><h1>A  title</h1><p>First '
            '&amp; foremost, a sentence.<p>Next<br>line.<aside>Buy now, it is cheap.</aside></div><div class="comments">'
            '<p>I do not agree at all with this.</p></div><script>var t = "</p>";</script><div class=footer>Rights</div>')
    rows = [(1, "u", page, "old"), (2, None, None, "old"), (3, "u", "", "old"), (4, "u", "<p>" * 3000 + "deep", "old")]
    found = {r.page_id: r for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found[1].text == "A title\n\nFirst & foremost, a sentence.\n\nNext line."
    assert found[1].n_chars == len(found[1].text)
    assert (found[2].text, found[3].text, found[2].n_chars) == ("", "", 0)


@pytest.mark.parametrize("box", [
    "<datalist id=d><option>Oslo<option><b>Rome</b> old</datalist>", "<datalist id=d><option value=Oslo><option>Rome",
    "<span><option>Oslo</span>", "<select><option>Oslo<option>Rome</select>", "<option>Oslo</option>"])
def test_main_text_after_options_without_end_tag(box):
    page = (f'<body><header><input list=d>{box}</header><article class="post-content"><h1>A title</h1>'
            '<p>First of all, a sentence that says something.</p></article>')
    assert main_text.extract([page], main_text.fitted_trees()) == [
        "A title\n\nFirst of all, a sentence that says something."]
    blocks = main_text.PageReader(f"{box}<p>Next").blocks
    assert [text for _, parts in blocks if (text := "".join(parts))] == ["Next"]


@pytest.mark.parametrize("box", [
    "<button>Menu", "<button>Menu<button>Search</button>", "<svg><svg><path/></svg>Logo<text>x</text></svg>",
    "<select><option>Oslo<select><option>Rome</select>", "<span><button><b>Menu</b></span>"])
def test_main_text_after_controls_and_drawings(box):
    page = (f'<body><header>{box}</header><article class="post-content"><h1>A title</h1>'
            '<p>First of all, a sentence that says something.</p></article>')
    assert main_text.extract([page], main_text.fitted_trees()) == [
        "A title\n\nFirst of all, a sentence that says something."]


@pytest.mark.parametrize("names", [["", "", ""], [" class=oben", " id=inhalt", " class=unten"]])
def test_main_text_where_names_say_nothing(names):
    top, middle, bottom = names
    sentence = "The river rose all night, and by the morning the lower fields were under water."
    page = (f"<body><div{top}><a href=a>Home</a> <a href=b>News</a> <a href=c>Sport</a></div><div{middle}><h1>High water</h1>"
            f"<p>{sentence}</p><p>{sentence} {sentence}</p></div><div{bottom}>Copyright 2020, all rights reserved.</div>")
    assert main_text.extract([page], main_text.fitted_trees()) == [
        f"High water\n\n{sentence}\n\n{sentence} {sentence}"]


def test_main_text_in_a_column_named_like_the_result(spark):
    page = '<article class="post-content"><p>First of all, a sentence that says something.</p></article>'
    found = main_text.main_text(spark.createDataFrame([(1, page), (1, page)], "page_id long, text string"), "text").collect()
    assert [(r.page_id, r.text) for r in found] == [(1, "First of all, a sentence that says something.")] * 2


def test_main_text_keeps_formulas():
    """As shown: without the source that a formula may carry along."""
    page = ('<article class="post-content"><p>It is known, of course, that <math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m'
            '</mi></mrow><annotation encoding="application/x-tex">E{=}m</annotation><annotation src="m"/></semantics></math>'
            ' holds.</p></article>')
    assert main_text.extract([page], main_text.fitted_trees()) == ["It is known, of course, that E=m holds."]


def test_main_text_on_unseen_layouts():
    draw, right, wrong = random.Random(99), 0, 0
    for _ in range(60):
        page = main_text.PageReader(main_text.compose_page(draw))
        kept = main_text.decode(page.nodes, main_text.fitted_trees().chances(page.nodes))
        for node, _ in page.blocks:
            right, wrong = right + ((node in kept) == node.marked), wrong + ((node in kept) != node.marked)
    assert wrong <= 0.02 * right


def test_subwords_match_the_library(docs, nothing):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model, library = subwords.SubwordModel(file), SentencePieceProcessor(model_file=file)
    texts = [text or "" for text in made_up_texts()] + ["  two  blanks ", "日本 <s> <0x0A>", "a\n\nb\t", "a" * 50]
    assert model.encode(texts) == library.encode(texts)
    assert [model.decode(ids) for ids in model.encode(texts)] == texts
    back = subwords.decode_ids(subwords.encode_texts(docs, model), model, text_col="back")
    assert back.where(F.col("back") != F.coalesce("text", F.lit(""))).count() == 0
    assert subwords.encode_texts(nothing, model).count() == 0
    checked = subwords.round_trip(docs, model).select("text", "ids", "restored").collect()
    assert all(row.restored for row in checked)
    assert [row.ids for row in checked] == library.encode([row.text or "" for row in checked])


def test_words_are_split_at_ascii_space_only():
    assert split_words("A b\x0bC\x1cd", lower=True) == ["a b".encode(), b"c\x1cd"]
    assert len(set(hash_words([b"a", b"b", b"a"]).tolist())) == 2
