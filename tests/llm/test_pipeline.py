"""All stages of the corpus pipeline in a row."""

import re
import string

import numpy as np
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from credrisk.llm.sentencepiece_codec import read_model


def test_pipeline_gives_ids_that_decode_to_the_kept_texts(spark, tmp_path):
    # Made-up texts of random words; "grumf" marks toxic ones.
    rng = np.random.default_rng(12)
    words = ["".join(rng.choice(list(string.ascii_lowercase), 6)) for _ in range(400)]
    texts = {i: " ".join(rng.choice(words, 60)) for i in range(300)}
    toxic = set(range(0, 300, 5))
    texts |= {i: texts[i] + " grumf grumf" for i in toxic}
    near, exact = {300 + i: texts[10 * i + 1] + " more" for i in range(5)}, {310 + i: texts[10 * i + 2] for i in range(5)}
    rows = [(i, text, f"s{i % 2}") for i, text in (texts | near | exact).items()] + [(400, "", "s0")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i in toxic)) for i in texts], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "source", "n_tokens", "ids"]
    got = result.collect()
    library, all_texts = SentencePieceProcessor(model_proto=read_model()), {i: text for i, text, _ in rows}
    for r in got:
        assert library.decode(r["ids"]) == all_texts[r["doc_id"]] and r["n_tokens"] == len(r["ids"]) and r["source"] == f"s{r['doc_id'] % 2}"
    kept = {r["doc_id"] for r in got}
    assert not kept & (toxic | set(near) | set(exact))
    # The mix takes one and a half times all words: with two sources, 3 to 1 by weight but at most twice their size.
    assert len(got) > len(kept) > 150 and not any(re.search("grumf", all_texts[i]) for i in kept)
