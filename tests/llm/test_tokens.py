"""Segmentation and token shards: exact round trips, and the N best against all segmentations."""

import os
import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from quire.llm import pieces, shards

# Made up to hold everything that is hard to restore.
TEXTS = ["", " ", "a", "Hello  world\n\n\ttabs", "a \u2581 mark", "你好 🙂 e\u0301", "x" * 300, "don't, won't!  ", "\x1c!\x1c \r\n\x00", None]


@pytest.fixture(scope="module")
def tokenizers():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")


def all_segmentations(segmenter, word):
    """Costs of every way to cut a word into known pieces."""
    costs = []
    for n in range(len(word)):
        for cuts in combinations(range(1, len(word)), n):
            parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
            if all(segmenter.known.get(p) for p in parts):
                costs.append(sum(segmenter.known[p][0] for p in parts))
    return sorted(costs)


@pytest.mark.parametrize("n_best", [1, 2, 5])
def test_n_best_are_the_best(tokenizers, n_best):
    segmenter = pieces.load_segmenter(str(tokenizers / "piece_bpe_32k.model"), n_best)
    pick = random.Random(n_best)
    for _ in range(30):
        word = " " + "".join(pick.choices("aeinorst", k=8))
        found = segmenter.search(word)
        assert [c for c, _ in found] == pytest.approx(all_segmentations(segmenter, word)[:n_best])
        assert len({ids for _, ids in found}) == len(found)
    costs = [c for c, _ in segmenter.encode("nation, stone")]
    assert costs == pytest.approx(all_segmentations(segmenter, " nation, stone")[:n_best])


def test_every_text_is_restored(tokenizers, docs):
    segmenter = pieces.load_segmenter(str(tokenizers / "piece_bpe_32k.model"))
    for row in pieces.encoded(docs, segmenter).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.restored and row.costs == sorted(row.costs)
        for ids in [row.ids, *row.other_ids]:
            assert segmenter.decode(np.array(ids, np.int32)) == text
    assert pieces.encoded(docs.limit(0), segmenter).count() == 0


def test_shards_hold_every_document(spark, tokenizers, docs, tmp_path):
    ranks = tokenizers / "byte_bpe_50k.tiktoken"
    layout = shards.write_shards(docs, str(tmp_path / "out"), str(ranks), length=16, shard_records=4)
    rows = shards.read_shards(spark, layout).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(layout.sequences))
    stored = b"".join(p.read_bytes() for p in sorted((tmp_path / "out").glob("part-*")))
    assert len(stored) == layout.sequences * layout.stride
    assert int.from_bytes(stored[5 * layout.stride :][:8], "big") == 5
    assert [r.slot for r in shards.read_shards(spark, layout, from_slot=6).orderBy("slot").collect()][0] == 6
    encoder = shards.TextEncoder(ranks.read_bytes())
    stored_ids = sorted(i for r in rows for i in np.frombuffer(r.tokens, "<u2").tolist())
    assert stored_ids == sorted(i for t in TEXTS for i in [*encoder.ids(t or ""), encoder.end_of_text])
    empty = shards.write_shards(docs.limit(0), str(tmp_path / "none"), str(ranks))
    assert empty.sequences == 0 and shards.read_shards(spark, empty).count() == 0
