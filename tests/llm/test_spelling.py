"""Spelling variants against all pairs of words, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm import brute
from tillwise.llm import spelling


def _near(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or (len(a) == len(b) and a[same + 1 :] == b[same + 1 :]))


def _expected(texts: list[str | None]) -> dict:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(brute.UPPER)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [o for o in counts if abs(len(w) - len(o)) < 2 and _near(w, o)] for w in counts}
    form = {w: min(near[w], key=lambda o: (-counts[o], o)) for w in counts if near[w]}
    form = {w: o for w, o in form.items() if counts[o] >= 10 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(150)]
    # Words of one letter, words at the limit of the tries, and very long ones.
    words += ["a" * n for n in (7, 8, 9, 39, 40, 41, 42)] + ["ab" * 20, "ab" * 20 + "b", "b" + "ab" * 20, "x" * 30_000, "x" * 14_000 + "y" + "x" * 15_999]
    texts = [None, "", "123 !", "Été-ÉTÉ × ÷", "variant " * 2 + "variants " * 20 + "variantes " * 300]
    for i, w in enumerate(words):
        for spelt, times in ((w, (1, 2, 3, 25, 400)[i % 5] if len(w) < 100 else 2), (w[: i % 6] + w[i % 6 + 1 :], 2 if i % 3 else 0)):
            texts += [" ".join([spelt.upper() if i % 2 else spelt] * times)]
    found = spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)).collect()
    expected = _expected(texts)
    assert {r.word: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert any(form != root for form, root, *_ in expected.values() if form)


def test_texts_without_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",), ("once only",)], "text string")).count() == 0
