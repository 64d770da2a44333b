"""Periodic runs against a search over all periods, and the exact convolution behind them."""

import numpy as np

from credrisk.llm import periodic_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        since = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                since = i if since is None else since
            elif since is not None:
                if i + q - since >= max(24, 3 * q):
                    found.setdefault((since, i + q), q)
                since = None
    return [(a, length, q) for a, q, length in sorted((a, q, b - a) for (a, b), q in found.items())]


def test_convolution_gives_squared_differences_at_all_distances():
    rng = np.random.default_rng(0)
    blocks, following = (rng.integers(0, periodic_runs.PRIME, (3, n)) for n in (16, 47))
    got = periodic_runs.squared_differences(blocks, following)
    for row in range(3):
        for d in range(32):
            want = sum((int(x) - int(y)) ** 2 for x, y in zip(blocks[row], following[row, d:d + 16]))
            assert got[row, d] == want % periodic_runs.PRIME


def test_all_runs_of_random_sequences_are_found():
    rng = np.random.default_rng(1)
    for _ in range(400):
        n = int(rng.integers(0, 250))
        words = rng.integers(0, rng.integers(1, 6), n)
        for _ in range(rng.integers(0, 4) if n else 0):
            start = int(rng.integers(0, n))
            period = 1 + int(rng.integers(0, max(1, (n - start) // 3)))
            for i in range(start, int(rng.integers(start, n + 1))):
                words[i] = words[start + (i - start) % period]
        assert list(map(tuple, periodic_runs.find_runs(words).tolist())) == plain_runs(words.tolist())


def test_collapsed_texts_keep_the_first_period(spark, docs, rows):
    # Made-up repetitions: within one text, up to its end, and two texts that repeat only together.
    more = ["start " + "la di da\n" * 9 + "end", "x " * 24, "x " * 23, "x " * 12, "x " * 12, "a b " * 20 + "c " * 30]
    texts = {i: text for i, text, _ in rows} | {-k: t for k, t in enumerate(more, 1)}
    df = docs.select("doc_id", "text").union(spark.createDataFrame([(-k, t) for k, t in enumerate(more, 1)], "doc_id long, text string"))
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(df.coalesce(2)).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        words = (text or "").encode().split()
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i]["n_words"] == len(words) and [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["text"] == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    best = {r["doc_id"]: r for r in periodic_runs.summarise_runs(periodic_runs.collapse_runs(df)).collect()}
    assert tuple(best[-6])[1:6] == (2, 40, 30, 1, 30000)
    assert tuple(best[-3])[1:6] == (0, None, None, None, None)


def test_empty_table_gives_an_empty_result(no_docs):
    assert periodic_runs.summarise_runs(periodic_runs.collapse_runs(no_docs)).count() == 0
