"""The text operators on small rows, odd ones included, held against plain versions of their rules."""

from __future__ import annotations

import glob
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm import brute
from tillwise.llm import (
    contamination,
    language_id,
    language_model,
    line_dedup,
    ngram_join,
    passage_dedup,
    personal_data,
    source_mix,
    vector_dedup,
    warc,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, Size string, extra int"


def _prose(seed: int, n: int, letters: str = "aeioustrnlé") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


PASSAGE = " ".join(_prose(1, 70))
ITEMS = {"a": " ".join(_prose(2, 30)), "b": "One two three.", "c": None, "d": "", "e": " ".join(_prose(2, 30)[5:20])}


def _texts() -> dict[int, str | None]:
    """Texts with copies, near copies, shared lines and passages, benchmark text, and nothing in them."""
    whole = " ".join(_prose(3, 200))
    edited = whole.split()
    edited[50] = "other"
    texts = {
        1: None,
        2: "",
        3: " \n\t\n",
        4: whole,
        5: whole.upper().replace("É", "é"),
        6: " ".join(edited),
        7: "A first line, shared.\nshort\n" + " ".join(_prose(7, 40)),
        8: "  a FIRST line, shared. \nshort\nA first line, shared.\n" + " ".join(_prose(8, 40)),
        9: " ".join(_prose(9, 30)) + " " + PASSAGE + " " + " ".join(_prose(10, 30)),
        10: PASSAGE + "\n" + " ".join(_prose(11, 5)),
        11: "x " + PASSAGE.replace(" ", "  "),
        12: "Before. " + ITEMS["a"].upper().replace("É", "é") + " After, one TWO three!",
        13: "one two",
        14: "one two",
        15: " ".join(_prose(12, 60_000)) + " " + PASSAGE,
        16: "É é " * 30,
        17: "w" * 300_000,
    }
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with nulls in the other columns and names that clash with those the operators add."""
    rows = [(k, v, None if k % 5 == 0 else "xx", None if k % 7 == 0 else f"s{k % 2}", None, "kept?", k) for k, v in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(list(ITEMS.items()), "item_id string, text string")


def test_lines_that_an_earlier_document_holds_go(docs, texts):
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == brute.line_dedup(texts)


def test_lines_of_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "the same line\nend"), (1, "the same line\nend"), (None, "the same line\nmore"), (None, None)]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "-", r.n_dropped) for r in kept) == [(0, "-", 0), (0, "more", 1), (1, "the same line\nend", 0), (1, "the same line\nend", 0)]


@pytest.mark.parametrize("piece", [ngram_join.PIECE, 2])
def test_near_duplicates_match_all_pairs(spark, docs, texts, monkeypatch, piece):
    monkeypatch.setattr(ngram_join, "PIECE", piece)
    more = {100 + i: " ".join(w if (j * 7 + i * 3) % 61 else f"edit{i}" for j, w in enumerate(_prose(20, 90))) for i in range(12)}
    extra = spark.createDataFrame([(k, v) for k, v in more.items()] + [(None, "no id"), (4, texts[4])], "doc_id bigint, text string")
    found = ngram_join.near_duplicates(docs.select("doc_id", "text").unionByName(extra)).collect()
    expected = brute.near_duplicates(texts | more)
    assert len(found) == len(texts) + len(more) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected
    assert len({c for _, c in expected.values()}) < len(expected) - 5


@pytest.mark.parametrize("percent", [70, 80, 85])
def test_pairs_at_the_limit_share_a_key(percent):
    rng, chosen = np.random.default_rng(6), ngram_join.chosen_groups(percent)
    apart = 0
    for _ in range(20):
        one, other = rng.integers(0, 1 << 63, (2, 2000, ngram_join.GROUPS), np.uint64)
        near = np.where(rng.random(one.shape) < percent / 100, one, other)
        apart += int((ngram_join._keys(one, chosen) != ngram_join._keys(near, chosen)).all(axis=1).sum())
    assert apart <= 2


def test_count_tree_finds_what_all_pairs_find():
    rng = np.random.default_rng(4)
    points = np.sort(rng.poisson(3, (200, 16)), axis=0)
    tree = ngram_join.CountTree(points)
    least = np.full(200, 40)
    assert set(tree.search(points[77], least)) == set(np.flatnonzero(np.minimum(points, points[77]).sum(axis=1) >= 40))


@pytest.mark.parametrize("block_words", [contamination.BLOCK_WORDS, 20])
def test_benchmark_text_is_found(docs, items, texts, block_words):
    found = contamination.mark_benchmark_text(docs, items, block_words=block_words).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in found} == brute.benchmark_hits(texts, ITEMS)
    assert found[0].extra == found[0].doc_id


def test_benchmark_text_is_cut_out(docs, items, texts):
    cut = {r.doc_id: r.text for r in contamination.mark_benchmark_text(docs, items, remove=True).collect()}
    assert cut.pop(12) == "Before.  After, !"
    assert all(cut[k] == v for k, v in texts.items() if k != 12)


def test_repeated_passages_go(docs, texts, monkeypatch):
    monkeypatch.setattr(passage_dedup, "PART", 2)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text or "") for r in passage_dedup.remove_repeated_passages(docs).collect()}
    assert found == brute.repeated_passages(texts)


@pytest.mark.parametrize("text", ["one two", "a text of no more than ten words in all"])
def test_a_short_text_alone(spark, text):
    alone = spark.createDataFrame([(1, text)], "doc_id bigint, text string").coalesce(1)
    for length, percent in ((4, 85), (5, 80)):
        found = ngram_join.near_duplicates(alone, length, percent).collect()
        assert [(r.doc_id, r.component_id) for r in found] == [(1, 1)]
    kept = passage_dedup.remove_repeated_passages(alone).collect()
    assert [(r.n_words, r.n_removed, r.text) for r in kept] == [(len(text.split()), 0, text)]


def test_mix_gives_each_source_its_target(spark, docs, texts):
    weights = source_mix.cycled_weights(docs)
    assert sorted((r.source or "~", r.weight) for r in weights.collect()) == [("s0", 5.0), ("s1", 2.0), ("~", 1.0)]
    found = source_mix.mix_sources(docs, weights).collect()
    size = {k: len(brute.words(v)) for k, v in texts.items()}
    assert {r.doc_id: r.size for r in found} == size
    assert all(r.taken <= 3 * r.size for r in found)
    source = {r.doc_id: r.source for r in found}
    taken, target, full = Counter(), {}, Counter()
    for r in found:
        taken[source[r.doc_id]] += r.taken
        full[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert math.isclose(sum(target.values()), sum(size.values()))
    limited = {s for s in target if math.isclose(target[s], 3 * full[s])}
    rates = {round(target[s] / {"s0": 5, "s1": 2, None: 1}[s], 6) for s in set(target) - limited}
    assert limited and len(rates) == 1
    again = source_mix.mix_sources(docs.repartition(5), weights).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in found}
    served = source_mix.mixture(docs, weights).collect()
    assert sum(r.words for r in served) == sum(taken.values())
    assert [r.finish_time for r in served] == sorted(r.finish_time for r in served)


def test_language_is_told_on_texts_held_out(spark):
    languages = {"aa": "aeiouprst", "bb": "aeioukzvnj", "cc": "éèàourst"}
    rows = [(i, " ".join(_prose(i, 1 + i % 50, letters)).capitalize(), lang) for i, (lang, letters) in enumerate(list(languages.items()) * 200)]
    table = spark.createDataFrame(rows + [(9000, None, "aa"), (9001, "12 %", None), (9002, "", "bb")], "doc_id bigint, text string, lang string")
    model = language_id.train(table.where("doc_id % 5 != 0"), epochs=10)
    found = {r.doc_id: r for r in language_id.identify(table, model).collect()}
    tested = [(found[i].lang_pred == lang) for i, text, lang in rows if i % 5 == 0 and len(text) > 20]
    assert sum(tested) > 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [(found[i].lang_pred, found[i].rejected) for i in (9000, 9001, 9002)] == [("und", True)] * 3


def test_archives_give_back_what_was_written(spark, scratch_dir):
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://a/ b\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", ""), (5, "u", "x" * 3_000_000), (None, "u", "<p>é</p>"), (6, "u", "WARC/1.1\r\n\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2), f"{scratch_dir}/a")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{scratch_dir}/a").collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        payload, r = (html or "").encode(), found[f"urn:page:{'' if page is None else page}"]
        first = max(p for p, _, h in pages if p and (h or "") == (html or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if page == first else ("revisit", f"urn:page:{first}"))
        assert bytes(r.payload) == (payload if page == first else b"")
    content = open(glob.glob(f"{scratch_dir}/a/part-*")[0], "rb").read()
    with pytest.raises(ValueError, match="cut off|stray"):
        list(warc._decoded(content[:-12], "x"))


def test_archives_have_a_size_limit(spark, scratch_dir):
    noise = random.Random(5)
    pages = [(i, "u", "".join(noise.choices("abcdefghij ", k=20_000))) for i in range(60)]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(1), f"{scratch_dir}/many", archive_bytes=100_000)
    found = warc.read_archives(spark, f"{scratch_dir}/many").collect()
    assert {(r.record_id, bytes(r.payload)) for r in found} == {(f"urn:page:{i}", html.encode()) for i, _, html in pages} and len(found) == 60
    sizes = [os.path.getsize(f) for f in glob.glob(f"{scratch_dir}/many/part-*")]
    # Each has the dictionary (at most 64 KB) and goes over the limit by less than a record.
    assert len(sizes) >= 5 and max(sizes) < 100_000 + (1 << 16) + 20_100


def test_records_with_wrong_headers_are_refused():
    good = warc._record(1, "u", b"abc", None, False, "1970-01-01T00:00:00Z")
    assert warc.parse_record(good)["payload"] == b"abc"
    for bad in (good.replace(b"abc", b"abd"), good.replace(b"WARC-Date", b"WARC-Day"), good[:-5], good.replace(b"WARC/1.1", b"HTTP/1.1", 1)):
        with pytest.raises(ValueError):
            warc.parse_record(bad)


@pytest.mark.parametrize("piece", [vector_dedup.PIECE, 16])
def test_close_vectors_are_linked(spark, monkeypatch, piece):
    monkeypatch.setattr(vector_dedup, "PIECE", piece)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 64))
    near = base[0] + rng.normal(size=(80, 64)) * 0.15
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(np.concatenate([base, near, near[:3], 2 * near[:2]]))]
    odd = [(900, None, 0), (901, [], 0), (902, [0.0] * 64, 0), (903, [float("nan")] * 64, 0), (904, [None] * 64, 0), (905, rows[60][1], None), (906, [1.0, 2.0], 0), (907, [2.0, 4.0], 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")).collect()}
    links = [(906, 907)]
    for label in (0, 1):
        ids = [i for i, _, k in rows if k == label]
        unit = np.array([np.float32(rows[i][1]) for i in ids], float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        links += [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.93, 1)))]
    degree = Counter(x for pair in links for x in pair)
    parts = brute.components([i for i, _, _ in rows + odd], links)
    assert sum(n for n, _ in found.values()) >= 0.97 * 2 * len(links)
    assert all(found[i][0] <= degree[i] for i in found)
    assert {i: c for i, (_, c) in found.items()} == parts


def test_nearest_lattice_point():
    points = np.random.default_rng(2).normal(size=(500, 8)) * 2
    found = vector_dedup.nearest_e8(points)
    distance = ((points - found) ** 2).sum(axis=1)
    assert len(vector_dedup.STEPS) == 240
    assert all((((points - found - step) ** 2).sum(axis=1) >= distance - 1e-9).all() for step in vector_dedup.STEPS)


def test_text_scores(docs, texts):
    found = {r.doc_id: r for r in language_model.score_texts(docs, docs.doc_id % 3 != 0).collect()}
    tokens = {k: [*brute.words((v or "").translate(brute.UPPER)), None] for k, v in texts.items()}
    counts = Counter(t for k, ts in tokens.items() if k % 3 for t in ts)
    total, distinct = sum(counts.values()), len(counts)
    for k, ts in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in ts)
        r = found[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ts), sum(t in counts for t in ts), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_class_probabilities_follow_the_counts():
    classes = language_model.CLASSES
    pairs = np.zeros((classes, classes))
    pairs[1, 2], pairs[2, 1], pairs[3, 4], pairs[4, 3] = 5000, 5000, 3000, 3000
    likely = 10.0 ** language_model.train(pairs)
    assert np.allclose(likely.sum(axis=1), 1, atol=1e-3)
    assert likely[1, 2] > 0.9 and likely[3, 4] > 0.9


def test_personal_data(spark):
    # Invented contact data.
    rows = [
        (1, "Mail a.b+c@mail.example.com, call +1 (017) 555-7713 or see 10.0.0.256 and 010.0.0.255."),
        (2, "Card 4539 1488 0343 6467 and 4539148803436468; phone +44 20 7946 0958, again 44 20 7946 0958."),
        (3, None),
        (4, "é@x @@a.b x@y " + "9" * 50_000),
        (5, ""),
    ]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(table, personal_data.train(table)).collect()}
    at = lambda row, kind, part: f"{kind}:{rows[row - 1][1].rindex(part)}:{rows[row - 1][1].rindex(part) + len(part)}"
    assert found[1].pattern_spans == ",".join([at(1, "email", "a.b+c@mail.example.com"), at(1, "phone", "+1 (017) 555-7713"), at(1, "ip", "010.0.0.255")])
    assert (found[2].n_card, found[2].n_phone) == (1, 1)
    assert at(2, "phone", "44 20 7946 0958") in found[2].spans
    assert found[4].pattern_spans == ""
    assert found[3].spans == found[5].spans == ""


def test_numbers_of_thousands_of_digits(spark):
    # An invented address with very many leading zeros, and one part that is far too large.
    text = "0" * 5000 + "10.0.0.1 and " + "9" * 5000 + ".1.1.1"
    assert [(kind, end) for _, kind, end in personal_data.pattern_spans(text) if kind == 1] == [(1, 5008)]


def test_texts_of_very_many_lines(spark):
    texts = {i: "\n".join(f"line number {j * i}" for j in range(100_000)) for i in (1, 2)}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    start = time.monotonic()
    found = {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(table).collect()}
    assert found == {1: 0, 2: 50_000} and time.monotonic() - start < 60


def _found_in(text: str, others: list[str]) -> list[str]:
    """What the field, learnt from ``others``, finds in a text, as kind and characters."""
    learnt = [[(m.kind, m.name, personal_data.shape(t[m.start : m.end])) for m in personal_data.mentions(t, personal_data.pattern_spans(t))] for t in others]
    batch = pa.record_batch({"_text": pa.array([text])})
    told = next(personal_data._find(personal_data.fit(learnt), ["spans"], iter([batch]))).column(0)[0].as_py()
    parts = [x.split(":") for x in told.split(",") if x]
    return [f"{kind} {text[int(a) : int(b)]}" for kind, a, b in parts]


# Invented contact data.
CONTACTS = ["Card 4539 1488 0343 6467, version 2.0", "Card 4539148803436467 of 7 May", "Mail anna7@example.com, page 12", "Call +1 (017) 555-7713, room 31"] * 5


def test_a_number_that_the_patterns_miss_is_found_alone():
    # An invented card number with a mistyped digit.
    assert _found_in("Paid by 4539148803436468 in May.", CONTACTS) == ["card 4539148803436468"]
    assert _found_in("Paid by 4539148803436468 in May.", []) == []


def test_the_name_of_an_address_is_found_again():
    # Invented contact data.
    text = "Mail john.smith@example.com. John.Smith, or john.smith, not smith, has version 2.0; ask john.smith."
    expected = ["email john.smith@example.com", "email John.Smith", "email john.smith", "email john.smith"]
    assert _found_in(text, CONTACTS) == expected
    assert _found_in("Ask john.smith.", CONTACTS) == []


def test_empty_tables(spark, docs, items, scratch_dir):
    none, no_items = docs.where("false"), items.where("false")
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert ngram_join.near_duplicates(none).count() == 0
    assert passage_dedup.remove_repeated_passages(none).count() == 0
    assert contamination.mark_benchmark_text(none, items).count() == 0
    assert contamination.mark_benchmark_text(docs, no_items).where("n_hit > 0").count() == 0
    assert source_mix.mix_sources(none, source_mix.cycled_weights(none)).count() == 0
    assert language_model.score_texts(none, docs.doc_id > 0).count() == 0
    untaught = language_id.train(none)
    assert language_id.identify(none, untaught).count() == 0
    assert {(r.lang_pred, r.score, r.rejected) for r in language_id.identify(docs, untaught).collect()} == {("und", 0.0, True)}
    assert personal_data.find_personal_data(none, personal_data.train(none)).count() == 0
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_pipeline(spark, docs, items, texts, scratch_dir):
    # Columns with the names of the stages' own results, and others that no stage knows.
    docs = docs.selectExpr("*", "doc_id * 2 as score", "'yes' as rejected", "doc_id as N_hit", "doc_id as `_x`", "doc_id as `a b`")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    items.write.parquet(f"{scratch_dir}/benchmark.parquet")
    seen, given = [], spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, given, scratch_dir)
        if number < 4:
            assert result.columns == docs.columns
        result.write.parquet(f"{scratch_dir}/{number}")
        given = spark.read.parquet(f"{scratch_dir}/{number}")
        if number < 4:
            assert given.where("score != doc_id * 2 or rejected != 'yes' or n_hit != doc_id or `_x` != doc_id or `a b` != doc_id").isEmpty()
        seen.append({r.doc_id: r.text for r in given.select("doc_id", "text").collect()})
    assert set(seen[0]) == set(texts) - {1, 2, 3}
    assert seen[1][8] == "short\n" + texts[8].split("\n")[3]
    assert 5 not in seen[2] and 6 not in seen[2] and {4, 7, 9, 13} <= set(seen[2])
    assert 12 not in seen[3] and {4, 7, 9, 10} <= set(seen[3])
    assert set(seen[4]) <= set(seen[3])
    assert corpus_pipeline.run(spark, scratch_dir).count() >= len(seen[4])
