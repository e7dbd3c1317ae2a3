"""Likelihoods of texts against plain word counts."""

import math
from collections import Counter

import numpy as np
import pytest

from matchform.llm import language_model

from .samples import corpus, frame
from .test_line_dedup import FOLD


def test_base_scores_match_plain_counts_with_and_without_a_table_of_frequent_words(spark):
    rows = corpus()
    words = lambda text: [*(text or "").translate(FOLD).split(), None]
    counts = Counter(w for r in rows[:50] for w in words(r[1]))
    size = sum(counts.values()) + len(counts) + 1
    for frequent in (1 << 20, 5):
        model = language_model.fit_language_model(frame(spark, rows[:50]), frequent)
        found = {r.doc_id: r for r in language_model.score_texts(frame(spark, rows), model).collect()}
        for doc_id, text, *_ in rows:
            tokens = words(text)
            r = found[doc_id]
            assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in counts for w in tokens))
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / size) for w in tokens))
            assert r.score <= 0
    assert np.allclose((10.0**model.transitions).sum(axis=2), 1, atol=1e-3)
