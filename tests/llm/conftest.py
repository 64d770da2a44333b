import random

import pytest

SCHEMA = "doc_id long, text string, source string, size long, target double, kept string, a int, row string, node string"


def _texts():
    """Made-up texts: random words, copies with few or no changes, a shared passage, and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    passage = rng.choices(words, k=25)
    texts = [None, "", " \n\t", "one", "One", "two words", "two  words", "x\x0by", "a b", "Ünï ▁ \u0000 <s> 😀", "z" * 3000]
    for n in (3, 19, 20, 21, 60, 200, 600):
        for _ in range(6):
            base = rng.choices(words, k=n)
            texts += [" ".join(base), "\n".join(base), " ".join(base).upper() + " "]
            for changes in (1, 1, 2, n // 20):
                near = list(base)
                for _ in range(changes):
                    near[rng.randrange(n)] = rng.choice(words)
                texts.append(" ".join(near))
            texts.append(" ".join(base[: n // 2] + passage + base[n // 2:]))
    texts.append(" ".join(rng.choices(words, k=20) * 30))
    return texts


@pytest.fixture(scope="session")
def rows():
    texts = _texts()
    order = random.Random(3).sample(range(len(texts)), len(texts))
    return [(i * 3, texts[at], (None, "b", "a", "a", "é")[i % 5]) for i, at in enumerate(order)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 5, 0.5, "no", 1, "r", None) for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
