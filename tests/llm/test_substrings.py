import hashlib
import random

from storefold.llm.substrings import without_repeats


def by_force(rows):
    """Every window of every document against all earlier documents."""
    first, out = {}, {}
    texts = {i: (t or "").split(" ") if t else [] for i, t in rows}
    for i, words in texts.items():
        for k in range(len(words) - 49):
            window = tuple(words[k:k + 50])
            first[window] = min(i, first.get(window, i))
    for i, words in texts.items():
        gone = {j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i
                for j in range(k, k + 50)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        out[i] = (len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_matches_comparison_of_all_windows(spark, documents):
    draw = random.Random(3)
    words = lambda n, size=900: [f"w{draw.randrange(size)}" for _ in range(n)]
    shared, common = words(130), words(55)
    rows = [(i, " ".join(words(draw.randrange(90)) + draw.choice(
        [shared, shared[:70], shared[40:], common, common[:49], []]) + words(draw.randrange(90))))
            for i in range(60)]
    rows += [(70, " ".join(["same"] * 400)), (71, " ".join(["same"] * 180)),
             (72, " ".join(["one", "two"] * 90)), (73, " ".join(["two", "one"] * 60)),
             (74, rows[3][1]), (75, rows[3][1]), (76, None)]
    found = {r["doc_id"]: tuple(r)[1:] for r in without_repeats(documents(rows)).collect()}
    assert found == by_force(rows)
    assert sum(r[1] for r in found.values()) > 1000


def test_odd_rows(spark, documents):
    long = " ".join(f"n{i}" for i in range(60))
    docs = documents([(1, long), (1, long), (None, long), (2, " \t" + long.replace(" ", "\n")), (3, "")])
    found = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in
                   without_repeats(docs).collect())
    assert found == [(0, 60, 0), (1, 60, 0), (1, 60, 0), (2, 60, 60), (3, 0, 0)]
    assert without_repeats(docs.limit(0)).count() == 0
