import hashlib
import random

from pyspark.sql import functions as F

from storefold.llm.infill import arrange, fill_in_middle, joined, restore, restored


def plain_python(doc_id, text):
    """The arrangement of a document, with ordinary string slices."""
    drawn = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    i, j = sorted((a % (n + 1), b % (n + 1)))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or c % 100 >= 90:
        return "plain", text
    if d % 100 < 20:
        return "spm", f"<S>{text[j:]}<P>{text[:i]}<M>{text[i:j]}"
    return "psm", f"<P>{text[:i]}<S>{text[j:]}<M>{text[i:j]}"


def test_pieces_give_the_same_texts_as_string_slices_and_lead_back():
    draw, forms = random.Random(3), set()
    for doc_id in range(3000):
        text = "".join(draw.choice(["a", "é", "漢", "😀", "<", ">", "P", "S", "M", "\n", " "])
                       for _ in range(draw.randrange(12)))
        made = arrange(doc_id, text.encode())
        form, output = plain_python(doc_id, text)
        assert (made.form, joined(made.pieces).decode(), made.n) == (form, output, len(text))
        assert joined(restore(output.encode(), form)).decode() == text
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_round_trip_of_a_table_with_odd_rows(spark, documents):
    rows = [(i, f"text number {i} ü") for i in range(50)]
    rows += [(50, None), (51, ""), (None, "without id"), (52, "long " * 100_000), (1, rows[1][1])]
    docs = documents(rows).withColumn("n", F.lit("own"))
    made = fill_in_middle(docs)
    assert made.columns == [*docs.columns, "n_", "form", "prefix_chars", "middle_chars", "output_sha256"]
    back = restored(made).orderBy("doc_id").collect()
    assert sorted((r["doc_id"] or -1, r["text"]) for r in back) == sorted((i or -1, t or "") for i, t in rows)
    for r in back:
        assert r["restored_sha256"] == hashlib.sha256(r["text"].encode()).hexdigest()
        assert r["output_sha256"] == hashlib.sha256(plain_python(r["doc_id"], r["text"])[1].encode()).hexdigest()
    assert restored(fill_in_middle(docs.limit(0))).count() == 0
