import random

from storefold.llm.token_counts import PieceCounter, count_tokens


def by_force(word, pieces):
    word, n = b" " + word, 0
    while word:
        size = next((k for k in range(len(word), 1, -1) if word[:k] in pieces), 1)
        word, n = word[size:], n + 1
    return n


def test_counts_equal_greedy_longest_match():
    draw = random.Random(1)
    word = lambda n: bytes(draw.choice(b"abc \xc3") for _ in range(n))
    for _ in range(60):
        pieces = {word(draw.randrange(1, 7)) for _ in range(draw.randrange(40))}
        counter = PieceCounter(pieces)
        assert all(counter[w] == by_force(w, pieces) for w in (word(draw.randrange(1, 15))
                                                               for _ in range(100)))


def test_odd_documents(spark, documents):
    docs = documents([(1, "the then"), (2, None), (3, " \n"), (1, "the then"), (4, "the " * 30000)])
    found = count_tokens(docs.select("doc_id", "text"), [b" the", b"n"]).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 3), (1, 2, 3), (2, 0, 0), (3, 0, 0),
                                               (4, 30000, 30000)]
    assert count_tokens(docs.limit(0), []).count() == 0
