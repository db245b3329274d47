import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefold.llm.common import table
from storefold.llm.quality import (VoteModel, base_failed, fit_votes, good_documents, judge_documents,
                                   rules, text_figures)


def slow_figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    twice = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1
             for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(twice))


def test_figures_match_their_definitions():
    draw = random.Random(2)
    for _ in range(200):
        text = "".join(draw.choice(["a", "é b ", "\n", "x y\n", " ", "#", "|", "\x1c", "\t", "Word "])
                       for _ in range(draw.randrange(120)))
        assert text_figures(text.encode())[:5] == slow_figures(text)
    assert text_figures(None)[:5] == (0, 0, 0, 0, 0)


def prose(draw, n):
    """Invented sentences."""
    return " ".join("".join(draw.choice(["ta", "mi", "ro", "ke", "su", "lo"]) for _ in
                            range(draw.randrange(1, 5))) for _ in range(n))


def test_sound_documents_stay_and_junk_goes(spark, documents):
    draw = random.Random(4)
    rows = [(i, prose(draw, 150)) for i in range(400)]
    rows += [(1000 + i, prose(draw, 150).replace(" ", "%%% ")) for i in range(40)]
    rows += [(2000 + i, prose(draw, 150).upper().replace(" ", "!! ")) for i in range(40)]
    rows += [(3000, "too short"), (3001, prose(draw, 12) * 20), (3002, None), (None, ""),
             (0, rows[0][1])]
    docs = documents(rows).withColumn("quality", F.lit("own"))
    judged = {(r["doc_id"], r["kept"]) for r in judge_documents(docs).collect()}
    assert {i for i, kept in judged if kept} == set(range(400))
    kept = good_documents(docs)
    assert kept.dtypes == docs.dtypes and kept.count() == 401
    assert good_documents(docs.limit(0)).count() == 0


def test_reliable_rules_outweigh_unreliable_ones():
    """Votes drawn from a known model: two rules see most bad documents, the others know little."""
    draw = np.random.default_rng(1)
    bad = draw.random(20_000) < 0.1
    truth = np.array([[0.01, 0.02, 0.15, 0.1, 0.2], [0.9, 0.85, 0.2, 0.15, 0.3]])
    votes = (np.where(draw.random((len(bad), 5)) < truth[bad.astype(int)], -1, 1)
             * (draw.random((len(bad), 5)) < 0.9))
    patterns, row, count = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    model = fit_votes(patterns, count)
    assert model.sound == pytest.approx(0.9, abs=0.02)
    assert np.abs(model.objects - truth).max() < 0.05

    def share_right(by):
        return ((by.quality(patterns)[row.ravel()] < 0.5) == bad).mean()
    # No verdict from these votes can beat the one of the model that they were drawn from.
    assert share_right(model) > share_right(VoteModel(0.9, truth)) - 0.002
    assert share_right(model) > 0.95 > 0.7 > ((votes == -1).any(axis=1) == bad).mean()


def test_verdicts_agree_with_labels_better_than_passing_every_rule(spark, sf001):
    docs, labels = (table(spark, sf001, name) for name in ("documents", "labels"))
    no_objection = F.forall(F.array(*[v.cast("int") for v in rules().values()]), lambda v: v >= 0)
    judged = judge_documents(docs).withColumn("strict", no_objection & ~base_failed()).join(labels, "doc_id")
    known = judged.where(~F.col("base_failed")).select(
        labels["quality"], "kept", "strict").collect()
    right = sum(bool(r[0]) == r.kept for r in known)
    assert right > 0.97 * len(known) and right > sum(bool(r[0]) == r.strict for r in known)
    # One objection does not drop a document.
    assert any(r.kept and not r.strict for r in known)
