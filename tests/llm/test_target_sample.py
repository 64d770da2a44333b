"""The draw towards a target against a plain computation, and exact selection of a key."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from credrisk.llm import target_sample
from credrisk.session import new_output_dir


def plain_draw(rows, target, longest=1):
    def features(text):
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return [zlib.crc32(r.encode()) % 10000 for r in runs], len(words)

    found = [(i, *features(text)) for i, text in rows]
    s, t = [0] * 10000, [0] * 10000
    for _, runs, _ in found:
        for b in runs:
            s[b] += 1
    for text in target:
        for b in features(text)[0]:
            t[b] += 1
    gains = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10000) / ((s[b] + 1) * (sum(t) + 10000)))) for b in range(10000)]
    scored = {}
    for i, runs, n in found:
        weight = sum(gains[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scored[i] = (len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n)
    order = sorted((i for i, r in scored.items() if r[3] >= 20), key=lambda i: (-scored[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(order[:10 * len(order) // 100])}
    return {i: (*r[:3], rank.get(i)) for i, r in scored.items()}


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_a_plain_computation(spark, docs, rows, monkeypatch, longest):
    monkeypatch.setattr(target_sample, "FEW_KEYS", 3)
    target = [rows[5][1], "abc de DE, e_d", None]
    found = target_sample.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    got = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert got == plain_draw([(i, text) for i, text, _ in rows], target, longest)


def test_repeated_rows_and_rows_without_an_id_are_ranked_once_each(spark):
    df = spark.createDataFrame([(7, "word " * 20)] * 30 + [(None, "word " * 25)] * 30, "doc_id long, text string")
    found = target_sample.draw_like_target(df, df.limit(0), percent=50)
    assert sorted(r["rank"] for r in found.collect() if r["rank"]) == list(range(1, 31))
    nothing = target_sample.draw_like_target(df.limit(0), df)
    assert nothing.count() == 0 and nothing.columns == found.columns


def test_a_key_is_selected_by_its_exact_rank(spark, monkeypatch):
    monkeypatch.setattr(target_sample, "FEW_KEYS", 1)
    monkeypatch.setattr(target_sample, "BLOCK_KEYS", 100)
    rng = np.random.default_rng(3)
    keys = sorted(zip(rng.integers(-5, 5, 900).tolist(), rng.integers(0, 40, 900).tolist()))
    df = spark.createDataFrame(keys, "score long, doc long").repartition(4)
    path = new_output_dir(spark, "keys")
    target_sample.ascending_keys(df).write.parquet(path)
    blocks = spark.read.parquet(path)
    for rank in (1, 2, 450, 899, 900):
        assert target_sample.key_at_rank(blocks, rank) == keys[rank - 1]
    assert target_sample.key_at_rank(blocks, 901) is None and target_sample.key_at_rank(blocks, 0) is None
