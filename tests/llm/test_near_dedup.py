"""Near-duplicate groups against brute force, on texts made up for the tests."""

import random

import pytest

from shopstar.llm.near_dedup import near_duplicates


def made_up_texts(seed):
    """Edited copies of texts of all lengths, and many texts of their own around one common passage."""
    draw = random.Random(seed)
    words = lambda n: [f"w{draw.randrange(5_000)}" for _ in range(n)]
    texts = []
    for length in [1, 2, 3, 4, 6, 8, 12, 20, 40, 60, 70, 90, 150, 400]:
        base = words(length)
        for edits in [0, 1, 1, 2, 3, length // 40, length // 30, length // 25]:
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words(1))
            texts.append(copy + words(draw.choice([0, 0, 1])))
    passage = words(60)
    texts += [words(draw.choice([5, 15, 30, 60])) + passage + words(draw.choice([0, 5, 30])) for _ in range(150)]
    return [" ".join(text) for text in texts]


def brute_force(texts, size, percent):
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)})
    component = list(range(len(texts)))

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                low, high = sorted((top(i), top(j)))
                component[high] = low
    return [(i, len(own), top(i), top(i) == i) for i, own in enumerate(sets)]


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, size, percent):
    texts = made_up_texts(size)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = sorted(tuple(r) for r in near_duplicates(docs, size, percent).collect())
    assert found == brute_force(texts, size, percent)
